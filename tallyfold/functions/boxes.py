"""Partition vectors into bounding boxes, so a nearest-neighbour search can prune those outside its radius.

Bounding boxes suit one-hot encoded tables: rows that differ in a category are far apart along its indicators,
regardless of their other features. Poor splits slow the search but never change its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SPLIT_SAMPLE_ROWS = 256
# Below this row count, a separate box is rarely worth the overhead.
_MIN_SPLIT_ROWS = 48


def find_best_split(
    vectors: np.ndarray, indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that best separate a sample of the given rows, or None if no split exists."""
    sample = vectors[indices[:: max(len(indices) // _SPLIT_SAMPLE_ROWS, 1)]]
    is_right = sample > sample.mean(axis=0)
    right_fraction, signs = is_right.mean(axis=0), np.where(
        is_right, np.float32(1), np.float32(-1)
    )
    candidates = np.flatnonzero((right_fraction > 0) & (right_fraction < 1))
    if not len(candidates):
        return None
    sample, is_right, right_fraction, signs = (
        values[..., candidates] for values in (sample, is_right, right_fraction, signs)
    )
    left_max = np.where(is_right, -np.inf, sample).max(axis=0)
    right_min = np.where(is_right, sample, np.inf).min(axis=0)
    scores = np.square(sample - np.where(is_right, left_max, right_min)).mean(
        axis=0
    ) * np.sqrt(right_fraction * (1 - right_fraction))
    scores *= (
        np.minimum(
            np.minimum(right_fraction, 1 - right_fraction)
            * len(indices)
            / _MIN_SPLIT_ROWS,
            1,
        )
        ** 2
    )
    # Sum the scores of features that produce the same split, such as the two indicators of a binary column.
    top_candidates = np.argsort(-scores)[:64]
    best = top_candidates[
        ((np.abs(signs[:, top_candidates].T @ signs) == len(sample)) @ scores).argmax()
    ]
    midpoint = left_max[best] / 2 + right_min[best] / 2
    return int(candidates[best]), float(
        midpoint if midpoint < right_min[best] else left_max[best]
    )


class BoundingBoxes(NamedTuple):
    """Lower and upper bounds of each feature, with one row per box."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def tiling(cls, sample: np.ndarray, target_count: int) -> BoundingBoxes:
        """Partition the whole space into boxes holding at most ``1 / target_count`` of the sample, where possible."""
        stack = [
            (
                np.arange(len(sample)),
                np.outer([-np.inf, np.inf], np.ones(sample.shape[1])),
            )
        ]
        leaf_bounds = []
        while stack:
            indices, bounds = stack.pop()
            if len(indices) * target_count <= len(sample) or not (
                split := find_best_split(sample, indices)
            ):
                leaf_bounds.append(bounds)
                continue
            (feature, threshold), left_bounds, right_bounds = (
                split,
                bounds.copy(),
                bounds.copy(),
            )
            left_bounds[1, feature] = right_bounds[0, feature] = threshold
            is_right = sample[indices, feature] > threshold
            stack += [
                (indices[is_right], right_bounds),
                (indices[~is_right], left_bounds),
            ]
        return cls(*np.stack(leaf_bounds, axis=1))

    def gaps(self, vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance from each vector to any point in each box."""
        sq_distances = np.zeros((len(vectors), len(self.low)))
        for feature in np.flatnonzero(self.low.max(axis=0) >= self.high.min(axis=0)):
            sq_distances += _squared_interval_distance(
                vectors[:, feature, None], self.low[:, feature], self.high[:, feature]
            )
        return sq_distances


class KDTree(NamedTuple):
    """Array-backed k-d tree. Node 0 is the root, and node n holds the vectors at ``order[first[n]:end[n]]``.

    Its left child (``feature`` <= ``value``) is ``half[n]`` and its right child is ``half[n] + 1``; 0 marks a leaf.
    """

    order: np.ndarray
    first: np.ndarray
    end: np.ndarray
    half: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, leaf_size: int) -> KDTree:
        order = np.arange(len(vectors))
        spans = [(0, len(vectors))]
        splits = []
        while len(splits) < len(spans):
            start, end = spans[len(splits)]
            indices = order[start:end]
            split = (
                find_best_split(vectors, indices) if len(indices) > leaf_size else None
            )
            splits.append((len(spans), *split) if split else (0, 0, 0.0))
            if split:
                is_right = vectors[indices, split[0]] > split[1]
                indices[:], mid = np.append(
                    indices[~is_right], indices[is_right]
                ), end - np.count_nonzero(is_right)
                spans += [(start, mid), (mid, end)]
        low, high = np.empty((2, len(spans), vectors.shape[1]))
        for node in reversed(range(len(spans))):
            if left := splits[node][0]:
                low[node], high[node] = np.minimum(
                    low[left], low[left + 1]
                ), np.maximum(high[left], high[left + 1])
            else:
                leaf_vectors = vectors[order[slice(*spans[node])]]
                low[node], high[node] = leaf_vectors.min(axis=0), leaf_vectors.max(
                    axis=0
                )
        return cls(order, *map(np.array, (*zip(*spans), *zip(*splits))), low, high)

    def rows(self, node: int) -> np.ndarray:
        return self.order[self.first[node] : self.end[node]]

    def homes(
        self, columns: np.ndarray, query_ids: np.ndarray, max_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route queries down to a leaf or a node of at most ``max_rows`` vectors; yield each node with its queries."""
        stack = [(0, query_ids)] if len(query_ids) else []
        while stack:
            node, query_ids = stack.pop()
            if not self.half[node] or len(self.rows(node)) <= max_rows:
                yield node, query_ids
                continue
            is_right = columns[self.feature[node]][query_ids] > self.value[node]
            stack += [
                (self.half[node] + side, query_ids[mask])
                for side, mask in enumerate((~is_right, is_right))
                if mask.any()
            ]

    def within(
        self, columns: np.ndarray, sq_radii: np.ndarray, visited: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries not pruned by ``sq_radii``, skipping each query's ``visited`` subtree.

        ``columns`` has one row per feature. The caller may shrink ``sq_radii`` in place between leaves.
        """
        low, high = np.outer([-np.inf, np.inf], np.ones(len(columns)))
        stack = [(0, np.flatnonzero(visited != 0), low, high, 0.0)]
        visited_nodes = set(np.unique(visited).tolist())
        while stack:
            node, query_ids, low, high, sq_distances = stack.pop()
            if not self.half[node]:
                yield node, query_ids
                continue
            for child in (self.half[node], self.half[node] + 1):
                # Only the split feature and features that the split made constant are worth recomputing.
                update_mask = (self.low[child] == self.high[child]) & (low < high)
                update_mask[self.feature[node]] = True
                child_sq_distances = sq_distances
                for feature in np.flatnonzero(update_mask):
                    values = columns[feature].take(query_ids)
                    child_sq_distances = (
                        child_sq_distances
                        + _squared_interval_distance(
                            values, self.low[child, feature], self.high[child, feature]
                        )
                    )
                    if low[feature] > -np.inf:
                        child_sq_distances -= _squared_interval_distance(
                            values, low[feature], high[feature]
                        )
                in_range = ~(child_sq_distances > sq_radii.take(query_ids))
                if child in visited_nodes:
                    in_range &= visited.take(query_ids) != child
                if len(in_range := np.flatnonzero(in_range)):
                    bounds = np.where(update_mask, self.low[child], low), np.where(
                        update_mask, self.high[child], high
                    )
                    stack.append(
                        (
                            child,
                            query_ids.take(in_range),
                            *bounds,
                            child_sq_distances.take(in_range),
                        )
                    )


def _squared_interval_distance(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.square(values - np.minimum(np.maximum(values, low), high))
