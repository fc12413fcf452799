"""Distance computations and exact k-nearest-neighbour search over the vectors in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyfold.functions.arrays import row_slices
from tallyfold.functions.boxes import KDTree
from tallyfold.functions.categories import PreparedQueries, CategoryTree

_TILE_CELLS = 4_000_000
_ROWS_PER_GROUP = 32
# An unbounded query gets its initial search radius from up to this many nearby points.
_HOME_ROWS = 4_096
_BOX_TILE_CELLS = 200_000
_PAIRS_AT_ONCE = 200_000
# Category search estimates its initial radius from the points within this many category steps.
_INITIAL_SEARCH_STEPS = 1.5
_FAR_STEPS = 4
# Float32 products cannot overflow below this squared norm.
_MAX_SAFE_SQUARED_NORM = 1e36


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, exact up to rounding."""
    squared = left @ (-2 * right.T)
    squared += np.einsum("ij,ij->i", left, left)[:, None]
    squared += np.einsum("ij,ij->i", right, right)
    return np.maximum(squared, 0, out=squared)


def k_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the k nearest points to each query.

    Returns query indices, point indices and squared distances, sorted by query and then by distance.

    A float32 product with a margin for rounding error filters out nearly all points. The remaining distances are
    computed by subtraction in float64, so equal vectors are at distance exactly 0. Points outside a query's squared
    search radius ``reach`` may be omitted.
    """
    n_features = points.shape[1]
    error = _rounding_error(points)
    group_size = int(np.clip(len(points) // (8 * k), 1, _ROWS_PER_GROUP))
    n_groups = -(-len(points) // group_size)
    extended = np.zeros((group_size * n_groups, n_features + 1), np.float32)
    extended[: len(points)] = _extended(points)
    extended[len(points) :, n_features] = np.finfo(np.float32).max
    max_sq_norm = extended[: len(points), n_features].max(initial=0)
    tile_rows = max(min(_TILE_CELLS // len(extended), len(queries)), 32)
    buffer = np.empty((tile_rows, len(extended)), np.float32)

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch in row_slices(len(queries), tile_rows):
        tile = queries[batch]
        sq_norms = np.einsum("ij,ij->i", tile, tile)
        sq_norms[~(sq_norms + max_sq_norm < _MAX_SAFE_SQUARED_NORM)] = np.nan
        approx = np.matmul(
            np.c_[tile, np.ones(len(tile))].astype(np.float32),
            extended.T,
            out=buffer[: len(tile)],
        )
        approx = approx.reshape(len(tile), group_size, n_groups)
        # The k-th smallest group minimum bounds the k-th distance and is much cheaper than selecting it exactly.
        minima = approx.min(axis=1)
        bound = np.full(len(tile), np.inf) if reach is None else reach[batch]
        if n_groups >= k:
            kth = np.partition(minima, k - 1, axis=1)[:, k - 1] + (1 + error) * sq_norms
            bound = np.where(np.isfinite(kth), np.minimum(bound, kth), bound)
        threshold = _float32_upper_bound(bound, sq_norms, error)
        query_idx, group_idx = np.nonzero(~(minima > threshold[:, None]))
        pair_idx, member_idx = np.nonzero(
            ~(approx[query_idx, :, group_idx] > threshold[query_idx, None])
        )
        query_idx = query_idx[pair_idx]
        point_idx = member_idx * n_groups + group_idx[pair_idx]
        query_idx = query_idx[point_idx < len(points)]
        point_idx = point_idx[point_idx < len(points)]

        squared = _exact_squared_distances(tile, query_idx, points, point_idx)
        top_idx, _ = _rank_top_k(query_idx, squared, ids[point_idx], k)
        results.append(
            (query_idx[top_idx] + batch.start, point_idx[top_idx], squared[top_idx])
        )
    return tuple(map(np.concatenate, zip(*results)))


def k_nearest_kd_tree(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    nest: KDTree,
    k: int,
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`k_nearest`, but prune k-d tree nodes that lie beyond a query's current k-th neighbour."""
    top_k = _TopKNeighbours(
        queries,
        points,
        ids,
        k,
        np.full(len(queries), np.inf) if reach is None else reach,
    )
    columns = np.ascontiguousarray(queries.T)
    visited_node = np.full(len(queries), -1)
    for node, node_queries in nest.homes(
        columns, np.flatnonzero(np.isinf(top_k.reach)), _HOME_ROWS
    ):
        rows, visited_node[node_queries] = nest.rows(node), node
        query_idx, point_idx, _ = k_nearest(
            queries[node_queries], points[rows], ids[rows], k
        )
        top_k.offer(node_queries[query_idx], rows[point_idx])
    top_k.settle()

    error = _rounding_error(points)
    sq_norms = np.einsum("ij,ij->i", queries, queries)
    # Where float32 could overflow, a NaN threshold disables the filter so every distance is computed exactly.
    sq_norms[~(sq_norms + np.square([nest.low[0], nest.high[0]]).sum() < 1e37)] = np.nan
    queries_f32 = np.ones((len(queries), queries.shape[1] + 1), np.float32)
    queries_f32[:, :-1] = queries
    for node, node_queries in nest.within(columns, top_k.reach, visited_node):
        rows = nest.rows(node)
        # Features that are constant within a node contribute equally to all its points, so omit them from the product.
        extended = _extended(points[rows])
        varying = np.flatnonzero(np.append(nest.low[node] != nest.high[node], True))
        constant = extended[0].copy()
        extended = extended.take(varying, axis=1)
        constant[varying] = 0
        for batch in row_slices(
            len(node_queries), max(_BOX_TILE_CELLS // len(rows), 16)
        ):
            tile = node_queries[batch]
            tile_queries = queries_f32.take(tile, axis=0)
            approx = extended @ tile_queries.T[varying]
            threshold = (
                _float32_upper_bound(top_k.reach[tile], sq_norms[tile], error)
                - tile_queries @ constant
            )
            candidates = np.flatnonzero(~(approx.min(axis=0) > threshold))
            point_idx, query_idx = np.divmod(
                np.flatnonzero(
                    ~(approx.take(candidates, axis=1) > threshold[candidates])
                ),
                len(candidates),
            )
            top_k.offer(tile[candidates[query_idx]], rows[point_idx])
    return top_k.found()


class CategorySearch:
    """Nearest-neighbour search that prunes branches whose category mismatches alone exceed the search radius.

    A point within the squared radius cannot exceed half of it in both halves of the columns (Norouzi et al., 2012).
    The points are therefore indexed once by each half: two narrow searches visit far fewer branches than one wide one.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, tree: CategoryTree):
        self._points = points
        self._ids = ids
        self._tree = tree
        self._error = _rounding_error(points)
        self._first = _LeafPoints(points, tree)
        self._second = _LeafPoints(points, tree.swapped())
        # A category step is the minimum squared distance between two categories of a column.
        squared_ranges = np.split(np.square(tree.high - tree.low), tree.starts)[1:-1]
        self._step = min(
            (np.sort(column_ranges)[:2].sum() for column_ranges in squared_ranges),
            default=np.inf,
        )

    def k_nearest(
        self, queries: np.ndarray, k: int, reach: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same result as :func:`k_nearest`, falling back to it for queries that stay unbounded or could overflow."""
        # Similar queries visit the same branches, so sort them together for better memory locality.
        order = self._tree.order_of(queries)
        queries, reach = queries.take(order, axis=0), (
            np.full(len(queries), np.inf) if reach is None else reach[order]
        )
        prepared = self._tree.arrange(queries)
        sq_norms = np.einsum("ij,ij->i", queries, queries)
        is_safe = (
            sq_norms + np.square([self._tree.low, self._tree.high]).sum()
            < _MAX_SAFE_SQUARED_NORM
        )
        if (unbounded := np.isinf(reach) & is_safe).any():
            kth = self._first.rough_kth(prepared, unbounded, k, self._step)
            # A large radius is expensive to search, so it is worth checking the second index for a tighter bound.
            far_idx = np.flatnonzero(
                unbounded & (kth > prepared.constant + _FAR_STEPS * self._step)
            )
            swapped = self._second.tree.arrange(queries.take(far_idx, axis=0))
            kth[far_idx] = np.minimum(
                kth[far_idx],
                self._second.rough_kth(swapped, unbounded[far_idx], k, self._step),
            )
            reach = np.minimum(reach, kth + 3 * self._error * (sq_norms + kth))

        top_k = _TopKNeighbours(queries, self._points, self._ids, k, reach)
        bounded = is_safe & (reach < _MAX_SAFE_SQUARED_NORM)
        if len(fallback_idx := np.flatnonzero(~bounded)):
            query_idx, point_idx, _ = k_nearest(
                queries[fallback_idx], self._points, self._ids, k, reach[fallback_idx]
            )
            top_k.offer(fallback_idx[query_idx], point_idx)
        margin = (
            _float32_upper_bound(top_k.reach, sq_norms, self._error)
            + sq_norms
            - top_k.reach
        )
        budget = top_k.reach - prepared.constant
        second_budget = self._share_of_second_half(budget)
        self._first.offer(
            top_k, np.arange(len(queries)), prepared, bounded, second_budget, margin
        )
        top_k.settle()
        # Every unvisited point exceeds this squared distance in the first half of the columns.
        first_budget = budget - second_budget
        if len(
            pending := np.flatnonzero(
                bounded
                & (second_budget > 0)
                & (top_k.reach - prepared.constant >= first_budget)
            )
        ):
            prepared = self._second.tree.arrange(queries.take(pending, axis=0))
            self._second.offer(
                top_k,
                pending,
                prepared,
                bounded[pending],
                first_budget[pending],
                margin[pending],
            )
        return top_k.found(order.argsort())

    def _share_of_second_half(self, budget: np.ndarray) -> np.ndarray:
        """Allocate about half of the squared-distance ``budget`` to the second search.

        Any split gives exact results, but one just below a whole number of steps saves each search a step.
        """
        steps = (
            (budget // self._step + 1) // 2
            if 1e-9 < self._step < np.inf
            else np.zeros(len(budget))
        )
        return np.where(steps > 0, (steps - 1e-6) * self._step, 0)


class _LeafPoints:
    """The points in the leaves of ``tree``, prepared for float32 products with queries."""

    def __init__(self, points: np.ndarray, tree: CategoryTree):
        self.tree = tree
        self._points = points
        self._extended = {}

    def offer(
        self,
        top_k: _TopKNeighbours,
        top_k_rows: np.ndarray,
        prepared: PreparedQueries,
        is_active: np.ndarray,
        reserve: np.ndarray,
        margin: np.ndarray,
    ) -> None:
        """Add candidate neighbours of the ``prepared`` queries to ``top_k``, where ``top_k_rows`` gives each query's row."""
        for leaf_start, tile, approx, offsets in self._products(
            prepared, is_active, top_k.reach[top_k_rows], reserve, margin
        ):
            tile = top_k_rows.take(tile)
            threshold = (top_k.reach.take(tile) - offsets).astype(np.float32)
            if len(candidates := np.flatnonzero(approx <= threshold)):
                point_idx, query_idx = np.divmod(candidates, len(tile))
                top_k.offer(
                    tile.take(query_idx), self.tree.order.take(leaf_start + point_idx)
                )

    def rough_kth(
        self, prepared: PreparedQueries, is_active: np.ndarray, k: int, step: float
    ) -> np.ndarray:
        """Estimate each query's k-th squared distance from groups of points with similar categories.

        Returns the k-th smallest group minimum, or infinity if there are too few groups.
        """
        radius = (
            prepared.constant
            + sum(column.min(axis=0) for column in prepared.gaps)
            + _INITIAL_SEARCH_STEPS * step
        )
        n_groups = 3 * k
        minima = np.full((len(is_active), n_groups), np.inf, np.float32)
        for _, tile, approx, offsets in self._products(
            prepared, is_active, _add_tolerance(radius)
        ):
            count = min(n_groups, len(approx))
            leaf_minima = (
                approx[: len(approx) // count * count]
                .reshape(-1, count, len(tile))
                .min(axis=0)
            )
            leaf_minima += offsets.astype(np.float32)
            minima[tile, :count] = np.minimum(
                minima.take(tile, axis=0)[:, :count], leaf_minima.T
            )
        return np.abs(np.partition(minima, k - 1, axis=1)[:, k - 1])

    def _products(
        self,
        prepared: PreparedQueries,
        is_active: np.ndarray,
        radius: np.ndarray,
        reserve: np.ndarray | None = None,
        margin: np.ndarray | float = 0,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each leaf's start row, a tile of queries within ``radius`` of it, their float32 products and offsets.

        Adding the per-query offsets to the products gives the squared distances minus ``margin``.
        """
        tree = self.tree
        starts = self.tree.starts
        sizes = np.bincount(self.tree.depths)
        # Gathering whole rows is faster than gathering partial rows, so a copy pays off at depths with many points.
        copies = {
            depth: prepared.rounded[:, starts[depth] :].copy()
            for depth in np.flatnonzero(8 * sizes > sizes.sum())
        }
        offsets = prepared.open_lengths + (radius - margin)
        query_idx = np.flatnonzero(is_active & (radius >= prepared.constant))
        for (depth, rows, _), leaf_queries, remaining_budget in tree.within(
            prepared, query_idx, radius, reserve
        ):
            if rows.start not in self._extended:
                # Traversal already accounts for the columns on the path to a leaf, so omit them from the product.
                leaf_points = self._points.take(tree.order[rows], axis=0)
                self._extended[rows.start] = _extended(
                    leaf_points.take(tree.features[starts[depth] :], axis=1)
                )
            extended = self._extended[rows.start]
            copy = copies.get(depth)
            for batch in row_slices(
                len(leaf_queries), max(_BOX_TILE_CELLS // len(extended), 16)
            ):
                tile = leaf_queries[batch]
                tile_queries = (
                    prepared.rounded[tile, starts[depth] :]
                    if copy is None
                    else copy.take(tile, axis=0)
                )
                yield rows.start, tile, extended @ tile_queries.T, offsets[depth].take(
                    tile
                ) - remaining_budget[batch]


def _add_tolerance(reach: np.ndarray) -> np.ndarray:
    """Widen a squared radius to include distances that tie with it after rounding."""
    return reach * (1 + 1e-9) + 2e-9


class _TopKNeighbours:
    """Track each query's current k nearest points and its squared search radius, ``reach``."""

    def __init__(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
        reach: np.ndarray,
    ):
        self._queries = queries
        self._points = points
        self._ids = ids
        self._k = k
        self.point = np.full((len(queries), k), -1)
        self.squared = np.full((len(queries), k), np.inf)
        self.reach = _add_tolerance(reach)
        self._offers = []
        self._pair_count = 0

    def offer(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        self._offers.append((query_idx, point_idx))
        self._pair_count += len(query_idx)
        # Merging re-ranks the current neighbours, so buffer at least as many new candidates first.
        if self._pair_count > max(_PAIRS_AT_ONCE, self.point.size):
            self.settle()

    def found(
        self, order: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.settle()
        point_idx = self.point[order]
        squared = self.squared[order]
        query_idx, rank = np.nonzero(point_idx >= 0)
        return query_idx, point_idx[query_idx, rank], squared[query_idx, rank]

    def settle(self) -> None:
        """Merge the buffered candidates into the top k. Pairs added again after a merge are deduplicated."""
        if not self._pair_count:
            return
        query_idx, point_idx = map(np.concatenate, zip(*self._offers))
        self._offers, self._pair_count = [], 0
        is_new = (self.point.take(query_idx, axis=0) != point_idx[:, None]).all(axis=1)
        if not is_new.any():
            return
        query_idx = query_idx[is_new]
        point_idx = point_idx[is_new]
        squared = _exact_squared_distances(
            self._queries, query_idx, self._points, point_idx
        )
        affected = np.flatnonzero(np.bincount(query_idx))
        row_idx, rank = np.nonzero(self.point[affected] >= 0)
        existing = affected[row_idx], rank
        query_idx, point_idx, squared = map(
            np.append,
            (query_idx, point_idx, squared),
            (existing[0], self.point[existing], self.squared[existing]),
        )
        top_idx, rank = _rank_top_k(query_idx, squared, self._ids[point_idx], self._k)
        self.point[query_idx[top_idx], rank], self.squared[query_idx[top_idx], rank] = (
            point_idx[top_idx],
            squared[top_idx],
        )
        self.reach[affected] = np.fmin(
            self.reach[affected], _add_tolerance(self.squared[affected, -1])
        )


def _rounding_error(points: np.ndarray) -> float:
    return (points.shape[1] + 4) * float(np.finfo(np.float32).eps)


def _extended(points: np.ndarray) -> np.ndarray:
    """Augment the points so that a product with ``[query, 1]`` gives squared distances minus the query's squared norm."""
    extended = np.empty((len(points), points.shape[1] + 1), np.float32)
    np.multiply(points, -2, out=extended[:, :-1])
    extended[:, -1] = (1 + _rounding_error(points)) * np.einsum(
        "ij,ij->i", points, points
    )
    return extended


def _float32_upper_bound(
    bound: np.ndarray, length: np.ndarray, error: float
) -> np.ndarray:
    """Return an upper bound on the float32 product for a point within the squared distance ``bound``.

    ``length`` is the squared norm of each query.
    """
    return (
        bound
        - length
        + 3 * error * (np.sqrt(length) + np.sqrt(np.abs(bound))) ** 2
        + 1e-8
    )


def _exact_squared_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    squared = np.empty(len(query_idx))
    for batch in row_slices(len(query_idx), 512):
        diffs = queries[query_idx[batch]] - points[point_idx[batch]]
        squared[batch] = (diffs * diffs).sum(axis=1)
    return squared


def _rank_top_k(
    query_idx: np.ndarray, squared: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's k nearest pairs, sorted by query and then by distance."""
    distances = np.abs(squared.round(9))
    counts = np.bincount(query_idx)
    # sort is much faster than argsort, so pack the query, leading distance bits and pair index into one key.
    query_bits = len(counts).bit_length()
    index_bits = len(query_idx).bit_length()
    prefix = (
        query_idx.astype(np.uint64) << 64 - query_bits
        | distances.view(np.uint64) >> query_bits
    ) >> index_bits
    keys = np.sort(prefix << index_bits | np.arange(len(query_idx), dtype=np.uint64))
    order = (keys & 2**index_bits - 1).view(np.int64)
    is_tied = np.zeros(len(keys), bool)
    tied_with_next = np.flatnonzero(np.diff(keys >> index_bits) == 0)
    is_tied[tied_with_next] = is_tied[tied_with_next + 1] = True
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((ids[tied], distances[tied], query_idx[tied]))]
    rank = np.arange(len(order)) - (counts.cumsum() - counts).repeat(counts)
    return order[rank < k], rank[rank < k]
