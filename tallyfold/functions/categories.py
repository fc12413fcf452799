"""Index one-hot encoded rows by category, so a nearest-neighbour search can prune rows with too many mismatches.

One-hot columns are inferred from the vectors as runs of mutually exclusive binary features. A run that does not
correspond to a real column slows the search but never changes its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyfold.functions.arrays import row_slices

OneHotColumn = tuple[list[int], np.ndarray]


class CategoryNode(NamedTuple):
    """Sorted ``rows`` that match on the first ``depth`` columns; ``parts`` maps the next column's codes to children."""

    depth: int
    rows: slice
    parts: dict[int, CategoryNode]


class PreparedQueries(NamedTuple):
    """Queries prepared for a tree. ``rounded`` holds them as float32 in its feature order, with a 1 appended.

    ``open_lengths[c]`` is their squared norm from column c onwards. ``constant`` is their squared distance along the
    constant features, and ``gaps[c][code]`` their squared distance to a category of column c (0: no indicator set).
    """

    rounded: np.ndarray
    open_lengths: np.ndarray
    constant: np.ndarray
    gaps: list[np.ndarray]


class CategoryTree(NamedTuple):
    """Prefix tree over category codes, where ``order`` sorts the vectors by category.

    ``features`` lists the constant features, then the indicators (column c starts at ``starts[c]``), then the numerics.
    ``low`` and ``high`` are their bounds. ``depths`` holds each sorted vector's leaf depth, and ``leaf_rows`` is the
    leaf size averaged over vectors. ``columns[:half]`` partition the vectors about as finely as ``columns[half:]``.
    """

    order: np.ndarray
    features: np.ndarray
    starts: list[int]
    low: np.ndarray
    high: np.ndarray
    root: CategoryNode
    depths: np.ndarray
    leaf_rows: float
    columns: list[OneHotColumn]
    half: int
    branch_rows: int

    @classmethod
    def of(cls, vectors: np.ndarray, leaf_size: int) -> CategoryTree:
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        is_set = vectors == high
        is_binary = (is_set | (vectors == low)).all(axis=0)
        columns = sorted(
            _find_one_hot_columns(is_set, np.flatnonzero(is_binary & (low < high))),
            key=_category_balance,
        )
        numerics = np.flatnonzero(~is_binary)
        return cls._grown(
            len(vectors), columns[::2], columns[1::2], numerics, low, high, leaf_size
        )

    def swapped(self) -> CategoryTree:
        """Build a tree over the same vectors with the two halves of the columns swapped."""
        halves = (self.columns[self.half :], self.columns[: self.half])
        inverse_order = self.features.argsort()
        numerics = self.features[self.starts[-1] :]
        return self._grown(
            len(self.order),
            *halves,
            numerics,
            self.low[inverse_order],
            self.high[inverse_order],
            self.branch_rows,
        )

    @classmethod
    def _grown(
        cls,
        row_count: int,
        leading_columns: list[OneHotColumn],
        trailing_columns: list[OneHotColumn],
        numerics: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        leaf_size: int,
    ) -> CategoryTree:
        columns = leading_columns + trailing_columns
        order = (
            np.lexsort([codes for _, codes in reversed(columns)])
            if columns
            else np.arange(row_count)
        )
        sorted_codes = [codes[order] for _, codes in columns]
        stack, depths, pair_count = (
            [root := CategoryNode(0, slice(0, row_count), {})],
            np.empty_like(order),
            0,
        )
        while stack:
            depth, rows, children = stack.pop()
            if depth == len(columns) or rows.stop - rows.start <= leaf_size:
                depths[rows] = depth
                pair_count += (rows.stop - rows.start) ** 2
                continue
            start = rows.start
            for code, count in enumerate(
                np.bincount(sorted_codes[depth][rows]).tolist()
            ):
                if count:
                    children[code] = CategoryNode(
                        depth + 1, slice(start, start := start + count), {}
                    )
            stack += children.values()
        feature_groups = [
            np.flatnonzero(low == high),
            *(group for group, _ in columns),
            numerics,
        ]
        features = np.concatenate(feature_groups)
        starts = np.cumsum(list(map(len, feature_groups[:-1]))).tolist()
        bounds = low[features], high[features]
        return cls(
            order,
            features,
            starts,
            *bounds,
            root,
            depths,
            pair_count / row_count,
            columns,
            len(leading_columns),
            leaf_size,
        )

    def order_of(self, queries: np.ndarray) -> np.ndarray:
        """Return indices that sort the queries by as many leading indicators as fit in a float64 mantissa."""
        leading_indicators = np.arange(self.starts[0], self.starts[-1])[
            : np.finfo(float).nmant
        ]
        bit_weights, midpoints = np.zeros((2, len(self.features)))
        bit_weights[self.features[leading_indicators]] = 0.5 ** np.arange(
            len(leading_indicators)
        )
        midpoints[self.features] = self.low / 2 + self.high / 2
        return np.einsum("ij,j->i", queries > midpoints, bit_weights).argsort()

    def arrange(self, queries: np.ndarray) -> PreparedQueries:
        values = np.empty(queries.shape[::-1])
        rounded = np.ones((len(queries), queries.shape[1] + 1), np.float32)
        for chunk in row_slices(len(queries), 512):
            rounded[chunk, :-1] = reordered = queries[chunk].take(self.features, axis=1)
            values[:, chunk] = reordered.T
        sq_distances = []
        constant_slice = slice(self.starts[0])
        for group in map(slice, self.starts, self.starts[1:]):
            unset_cost, set_cost = (
                np.square(values[group] - bound[group, None])
                for bound in (self.low, self.high)
            )
            # Shrink the sum slightly so that rounding error in the subtraction never overestimates a distance.
            all_unset_cost = unset_cost.sum(axis=0) * (1 - 1e-12)
            sq_distances.append(
                np.vstack(
                    [
                        all_unset_cost,
                        np.maximum(all_unset_cost - unset_cost, 0) + set_cost,
                    ]
                )
            )
        sq_norms = [
            np.einsum("ij,ij->j", group, group)
            for group in np.split(values, self.starts)[:0:-1]
        ]
        constant_sq_distances = np.square(
            values[constant_slice] - self.low[constant_slice, None]
        ).sum(axis=0)
        return PreparedQueries(
            rounded,
            np.cumsum(sq_norms, axis=0)[::-1],
            constant_sq_distances,
            sq_distances,
        )

    def within(
        self,
        prepared: PreparedQueries,
        query_ids: np.ndarray,
        budget: np.ndarray,
        reserved: np.ndarray | None = None,
    ) -> Iterator[tuple[CategoryNode, np.ndarray, np.ndarray]]:
        """Yield each leaf with the queries whose squared-distance ``budget`` covers it, and their remaining budget.

        ``reserved`` is the part of each query's budget that the first half of the columns may not consume.
        """
        reserved = np.zeros(len(budget)) if reserved is None else reserved
        stack = [
            (self.root, query_ids, (budget - reserved - prepared.constant)[query_ids])
        ]
        while stack:
            node, query_ids, budget = stack.pop()
            if node.depth == self.half or node.depth < self.half and not node.parts:
                budget = budget + reserved.take(query_ids)
            if not node.parts:
                yield node, query_ids, budget
            for code, child in node.parts.items():
                remaining_budget = budget - prepared.gaps[node.depth][code].take(
                    query_ids
                )
                if len(in_range := (remaining_budget >= 0).nonzero()[0]):
                    stack.append(
                        (
                            child,
                            query_ids.take(in_range),
                            remaining_budget.take(in_range),
                        )
                    )


def _find_one_hot_columns(
    is_set: np.ndarray, indicators: np.ndarray
) -> list[OneHotColumn]:
    """Return each one-hot column's feature indices and per-row category codes (1-based, or 0 if none is set)."""
    columns = []
    for feature, row_mask in zip(
        indicators, np.ascontiguousarray(is_set.T[indicators])
    ):
        row_indices = np.flatnonzero(row_mask)
        if (
            not columns
            or len(columns[-1][0]) == np.iinfo(np.uint8).max
            or columns[-1][1][row_indices].any()
        ):
            columns.append(([], np.zeros(len(is_set), np.uint8)))
        group, codes = columns[-1]
        group.append(feature)
        codes[row_indices] = len(group)
    return columns


def _category_balance(column: OneHotColumn) -> float:
    """Measure category evenness. Columns with rare categories score low and sort first, creating few small nodes."""
    frequencies = np.bincount(column[1]) / len(column[1])
    return 1 / (frequencies @ frequencies * np.count_nonzero(frequencies))
