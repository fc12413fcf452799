"""Nearest-neighbour search over standardised feature vectors.

Stored rows have ``row_id``, ``label`` and ``features``; queries have a unique ``row_id`` and ``features``. A search
adds ``neighbours``, sorted by ``nearness`` (squared Euclidean distance rounded to nine decimals), then by ``row_id``.

Stored rows within the size limit are broadcast, and the search is a single map over the queries. Larger tables are
partitioned into cells and packed into a compact binary format, and query vectors are deduplicated. A small query batch
is then broadcast to avoid shuffling the stored rows; a large one is shuffled to the cells that may contain its
neighbours. Each task further indexes its rows in a category tree or k-d tree and prunes nodes outside a query's squared
search radius (``reach``). Tasks emit at most k neighbours per query, never the full set of compared pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    sort_array,
    xxhash64,
)

from tallyfold.functions.arrays import (
    map_vectors,
    pack_vectors,
    row_slices,
    to_arrow,
    to_list_array,
    unpack_vectors,
)
from tallyfold.functions.boxes import BoundingBoxes, KDTree
from tallyfold.functions.categories import CategoryTree
from tallyfold.functions.distances import (
    CategorySearch,
    k_nearest,
    k_nearest_kd_tree,
    squared_distances,
)
from tallyfold.functions.sql import value_at
from tallyfold.operators import bounded
from tallyfold.operators.scaling import Scaler, moments_by
from tallyfold.operators.splitting import SEED
from tallyfold.session import checkpoint, free_unused, task_slots

NEIGHBOURS_TYPE = (
    "array<struct<nearness: double, row_id: bigint, label: int, distance: double>>"
)

# Exact search uses large cells so that the cost of searching a cell outweighs the cost of shuffling a query to it.
CELL_ROWS = 250_000
MAX_CELLS = 4_096
# Skewed cells are salted by id hash, capping both stored rows and queries at roughly this many per task.
GROUP_ROWS = 300_000
# Query batches up to this unpacked size are broadcast. This scans all stored rows but avoids shuffling them.
SMALL_BATCH_BYTES = 2**20
BOX_ROWS = 384
BRANCH_ROWS = 384
# Building a k-d tree costs about as much as a brute-force search for this many queries.
MIN_QUERIES_FOR_BOXES = 2_000
_GROUP_BYTES = 160 * 2**20
_SLICE_BYTES = 32 * 2**20
_TASKS_PER_SLOT = 4
_TASK_ROWS = 250_000
_SAMPLE_ROWS_PER_CELL = 40
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 500
_PACKED = "_packed_features"


class Points(NamedTuple):
    """Task-local stored rows as NumPy arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, scaler: Scaler) -> Points:
        return cls(
            table["row_id"].to_numpy(),
            table["label"].to_numpy(),
            _scaled_vectors(table, scaler),
        )

    def nest_for(self, query_count: int) -> CategorySearch | KDTree | None:
        """Build a category index, or a k-d tree if its leaves are too large. Return None if brute force is cheaper."""
        if query_count < MIN_QUERIES_FOR_BOXES or len(self.ids) <= 16 * BOX_ROWS:
            return None
        with np.errstate(over="ignore", invalid="ignore"):
            tree = CategoryTree.of(self.vectors, BRANCH_ROWS)
            if tree.leaf_rows <= 2 * BRANCH_ROWS:
                return CategorySearch(self.vectors, self.ids, tree)
            return KDTree.of(self.vectors, BOX_ROWS)

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        reach: np.ndarray | None = None,
        nest: CategorySearch | KDTree | None = None,
    ) -> pa.ListArray:
        with np.errstate(over="ignore", invalid="ignore"):
            if nest is None:
                query_indices, point_indices, sq_distances = k_nearest(
                    queries, self.vectors, self.ids, k, reach
                )
            elif isinstance(nest, CategorySearch):
                query_indices, point_indices, sq_distances = nest.k_nearest(
                    queries, k, reach
                )
            else:
                query_indices, point_indices, sq_distances = k_nearest_kd_tree(
                    queries, self.vectors, self.ids, nest, k, reach
                )
            fields = [
                sq_distances.round(9),
                self.ids[point_indices],
                self.labels[point_indices],
                np.sqrt(sq_distances),
            ]
        neighbours = pa.StructArray.from_arrays(
            fields, ["nearness", "row_id", "label", "distance"]
        )
        return to_list_array(
            neighbours, np.bincount(query_indices, minlength=len(queries))
        )


def build_exact_index(
    stored: DataFrame, row_count: int, scaler: Scaler, k: int
) -> BroadcastIndex | CellIndex:
    """Build an exact k-NN index over ``row_count`` stored rows, broadcasting them if they are small enough."""
    if row_count * (len(scaler.mean) + 2) * 8 <= bounded.BROADCAST_BYTES:
        return BroadcastIndex(stored, scaler, k)
    return CellIndex(stored, row_count, scaler, k, math.ceil(row_count / CELL_ROWS))


def approximate_search(
    stored: DataFrame,
    row_count: int,
    scaler: Scaler,
    k: int,
    queries: DataFrame,
    recall: float = 0.95,
) -> DataFrame:
    """Run an approximate k-NN search, probing enough of each query's nearest cells to achieve roughly ``recall``."""
    index = CellIndex(
        stored,
        row_count,
        scaler,
        k,
        math.ceil(math.sqrt(row_count) / 4),
        around_centres=True,
    )
    return index.search_nearby(queries, recall)


class BroadcastIndex:
    """Index that broadcasts the packed stored rows. Create it via :func:`build_exact_index`, which checks their size."""

    def __init__(self, stored: DataFrame, scaler: Scaler, k: int):
        packed = (
            _with_packed_features(stored).select("row_id", "label", _PACKED).toArrow()
        )
        self._points = stored.sparkSession.sparkContext.broadcast(
            self._first_copies(packed, k)
        )
        self._scaler, self._k = scaler, k

    def search(self, queries: DataFrame) -> DataFrame:
        broadcast_points = self._points
        scaler = self._scaler
        k = self._k

        def find_neighbours(vectors: np.ndarray) -> pa.ListArray:
            points = Points.from_arrow(broadcast_points.value, scaler)
            return points.nearest(
                scaler.apply(vectors), k, nest=points.nest_for(len(vectors))
            )

        return queries.withColumn(
            "neighbours", map_vectors(find_neighbours, NEIGHBOURS_TYPE, "features")
        )

    @staticmethod
    def _first_copies(packed: pa.Table, k: int) -> pa.Table:
        """Keep the k lowest ids per distinct feature vector, since further duplicates can never be in the top k."""
        group_ids = (
            packed[_PACKED].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        order = np.lexsort((packed["row_id"].to_numpy(), group_ids))
        top_k_indices = order[
            np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
            < k
        ]
        return packed.take(top_k_indices)


class CellIndex:
    """Index that partitions stored rows into cells and checkpoints them to shared storage.

    Cells are bounding boxes for exact search to prune or, with ``around_centres``, k-means clusters for approximate
    search to rank.
    """

    def __init__(
        self,
        stored: DataFrame,
        row_count: int,
        scaler: Scaler,
        k: int,
        cell_count: int,
        around_centres: bool = False,
    ):
        self._scaler = scaler
        self._k = k
        cell_count = min(cell_count, MAX_CELLS)
        # Poor cell boundaries hurt performance but never change the result of an exact search.
        sample_size = max(cell_count * _SAMPLE_ROWS_PER_CELL, 4_096)
        sample = scaler.apply(
            bounded.sample_vectors(stored, row_count, sample_size, SEED)
        )
        if around_centres:
            centroids = _fit_centroids(sample, cell_count)
            self._cell_count = len(centroids)
            self._to_cells = partial(squared_distances, right=centroids)
        else:
            boxes = BoundingBoxes.tiling(sample, cell_count)
            self._cell_count = len(boxes.low)
            self._to_cells = boxes.gaps
        # Only the k lowest ids per distinct feature vector can be in the top k. Spark also applies this limit before
        # the shuffle, so a large group of duplicates cannot skew one task. The hash speeds up the sort.
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64(_PACKED), _PACKED).orderBy("row_id")
        )
        packed_df = _with_packed_features(stored).select("row_id", "label", _PACKED)
        eligible_df = (
            packed_df.withColumn("copy_no", duplicate_rank)
            .where(f"copy_no <= {k}")
            .drop("copy_no")
        )
        nearest_cell = self._by_distances(
            self._to_cells,
            lambda to_cells: to_cells.argmin(axis=1).astype(np.int32),
            "int",
        )
        self._rows = checkpoint(eligible_df.withColumn("cell", nearest_cell))
        self._sizes = self._count_by_cell(self._rows)

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the exact k nearest neighbours of each query."""
        queries = checkpoint(_with_packed_features(queries))
        distinct_df = checkpoint(
            queries.groupBy(_PACKED).agg(F.min("row_id").alias("row_id"))
        )
        if distinct_df.count() * len(self._scaler.mean) * 8 <= SMALL_BATCH_BYTES:
            batch = distinct_df.toArrow()
            candidates_df = self._scan(
                self._rows,
                batch["row_id"].to_numpy(),
                _scaled_vectors(batch, self._scaler),
            )
        else:
            candidates_df = self._visit_cells_in_reach(distinct_df)
        neighbours_df = bounded.shuffled_join(
            distinct_df, self._merge(candidates_df), "row_id"
        ).drop("row_id")
        return bounded.shuffled_join(queries, neighbours_df, _PACKED).drop(_PACKED)

    def search_nearby(self, queries: DataFrame, recall: float) -> DataFrame:
        """Find approximate nearest neighbours. The reported distances are exact."""
        queries = checkpoint(queries)
        probe_plan = self._nearest_cells(
            _with_packed_features(queries).select("row_id", _PACKED),
            self._probes_for(queries, recall),
        )
        return bounded.shuffled_join(
            queries, self._merge(self._visit(probe_plan)), "row_id"
        )

    def _scan(
        self, stored: DataFrame, ids: np.ndarray, vectors: np.ndarray
    ) -> DataFrame:
        """Broadcast a small query batch and scan all stored rows without shuffling them.

        Each record batch tightens the search radius for the next, so a task emits little more than k rows per query.
        """
        scaler = self._scaler
        k = self._k
        broadcast_queries = stored.sparkSession.sparkContext.broadcast(vectors)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            best_distances = np.full((len(ids), 2 * k), np.inf)
            for batch in batches:
                neighbours = Points.from_arrow(batch, scaler).nearest(
                    broadcast_queries.value, k, best_distances[:, k - 1] + 1e-9
                )
                lengths = neighbours.value_lengths().to_numpy()
                best_distances[:, k:][np.arange(k) < lengths[:, None]] = (
                    neighbours.flatten().field("nearness").to_numpy()
                )
                best_distances.sort(axis=1)
                yield pa.record_batch({"row_id": ids, "neighbours": neighbours}).filter(
                    lengths > 0
                )

        return stored.mapInArrow(
            scan_partition, f"row_id bigint, neighbours {NEIGHBOURS_TYPE}"
        )

    def _visit_cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Probe the nearest cell to bound the k-th distance, then probe only the other cells within that radius."""
        sizes = self._sizes

        def find_cells_in_radius(
            min_distances: np.ndarray, reach: np.ndarray
        ) -> pa.ListArray:
            return _mask_to_index_lists(
                ~(min_distances * (1 - 1e-9) > reach[:, None]) & (sizes > 0)
            )

        cells_in_radius = self._by_distances(
            self._extents.gaps, find_cells_in_radius, "array<int>", "reach"
        )
        first_plan = self._nearest_cells(queries, 1)
        second_plan = checkpoint(
            bounded.shuffled_join(
                first_plan, self._merge(self._visit(first_plan)), "row_id"
            )
            .withColumn(
                "reach",
                expr(
                    f"coalesce(get(neighbours, {self._k - 1}).nearness + 1e-9, double('inf'))"
                ),
            )
            .withColumn("cells", array_except(cells_in_radius, "cells"))
        )
        if sizes.sum() > CELL_ROWS:
            # Free the first pass's shuffle files before the second pass shuffles the stored rows again.
            free_unused(queries.sparkSession)
        return second_plan.select("row_id", "neighbours").union(
            self._visit(second_plan)
        )

    @cached_property
    def _extents(self) -> BoundingBoxes:
        """The minimum bounding box of each cell's rows."""
        feature_count = len(self._scaler.mean)

        def compute_bounds(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors, cells = (
                    unpack_vectors(batch[_PACKED], feature_count),
                    batch["cell"].to_numpy(),
                )
                vectors_by_cell = (vectors[cells == cell] for cell in np.unique(cells))
                batch_bounds = np.concatenate(
                    [(rows.min(axis=0), rows.max(axis=0)) for rows in vectors_by_cell]
                )
                yield pa.record_batch(
                    {
                        "cell": np.unique(cells).repeat(2),
                        "features": to_arrow(batch_bounds),
                    }
                )

        bounds_df = self._rows.select("cell", _PACKED).mapInArrow(
            compute_bounds, "cell int, features array<double>"
        )
        bounds = np.zeros((2, self._cell_count, feature_count))
        for (cell,), moments in moments_by(bounds_df, "cell").items():
            bounds[:, cell] = moments.lowest, moments.highest
        return BoundingBoxes(*self._scaler.apply(bounds))

    def _by_distances(
        self,
        to_cells: Callable,
        function: Callable,
        result_type: str,
        *extra_columns: str,
    ) -> Column:
        """Apply ``function`` to the squared distances from ``to_cells``, in small batches to bound memory use."""
        scaler = self._scaler

        def process_batch(
            vectors: np.ndarray, *extra_arrays: np.ndarray
        ) -> np.ndarray | pa.Array:
            return function(to_cells(scaler.apply(vectors)), *extra_arrays)

        unpack = partial(unpack_vectors, width=len(scaler.mean))
        return map_vectors(
            process_batch,
            result_type,
            _PACKED,
            *extra_columns,
            rows_at_once=1_000,
            read=unpack,
        )

    def _probes_for(self, queries: DataFrame, recall: float) -> int:
        """Estimate how many cells to probe to achieve ``recall``, using an exact scan for a sample of queries."""
        sample = bounded.sample_vectors(
            queries, queries.count(), _CALIBRATION_QUERIES, SEED
        )
        if not len(sample):
            return 1
        sample = self._scaler.apply(sample)
        labelled_by_cell = self._rows.withColumn("label", col("cell"))
        ground_truth_df = self._merge(
            self._scan(labelled_by_cell, np.arange(len(sample)), sample)
        )
        cell_rank = self._to_cells(sample).argsort(axis=1).argsort(axis=1)
        ranks = [
            cell_rank[query_id, cells]
            for query_id, cells in ground_truth_df.select(
                "row_id", "neighbours.label"
            ).collect()
        ]
        return int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1

    def _nearest_cells(self, queries: DataFrame, probes: int) -> DataFrame:
        select_cells = partial(
            _select_probe_cells, sizes=self._sizes, probes=probes, k=self._k
        )
        cells = self._by_distances(
            self._to_cells,
            lambda to_cells: _mask_to_index_lists(select_cells(to_cells)),
            "array<int>",
        )
        return checkpoint(queries.withColumns({"cells": cells, "reach": lit(math.inf)}))

    def _count_by_cell(self, rows: DataFrame) -> np.ndarray:
        counts = dict(rows.groupBy("cell").count().collect())
        return np.array([counts.get(cell, 0) for cell in range(self._cell_count)])

    def _visit(self, probe_plan: DataFrame) -> DataFrame:
        """Find each query's nearest neighbours within ``reach`` in each of its ``cells``.

        Within a cell, stored rows are salted by ``shard`` and queries by ``lane``, and every pair of buckets is cogrouped.
        """
        scaler, k = self._scaler, self._k
        probes_df = probe_plan.select(
            "row_id", _PACKED, "reach", explode("cells").alias("cell")
        )
        query_counts = self._count_by_cell(probes_df)
        # Larger groups reduce row replication, but there must be enough groups to keep the cluster busy.
        max_bucket_rows = min(GROUP_ROWS, _GROUP_BYTES / (8 * len(scaler.mean)))
        shard_counts = np.ceil(self._sizes / max_bucket_rows).astype(int)
        queries_per_slot = max(
            query_counts @ shard_counts / task_slots(probe_plan.sparkSession),
            4 * MIN_QUERIES_FOR_BOXES,
        )
        query_bucket_counts = np.ceil(
            query_counts / min(max_bucket_rows, queries_per_slot)
        ).astype(int)
        shards_expr, query_buckets_expr = (
            value_at(counts.tolist(), "cell")
            for counts in (shard_counts, query_bucket_counts)
        )
        stored = self._rows.where(f"{query_buckets_expr} > 0").selectExpr(
            "*",
            f"int(pmod(xxhash64(row_id), {shards_expr})) AS shard",
            f"explode(sequence(0, {query_buckets_expr} - 1)) AS lane",
        )
        queries = probes_df.selectExpr(
            "*",
            f"explode(sequence(0, {shards_expr} - 1)) AS shard",
            f"int(pmod(xxhash64(row_id), {query_buckets_expr})) AS lane",
        )

        def search_shard(query_bucket: pa.Table, shard: pa.Table) -> pa.Table:
            if not query_bucket.num_rows or not shard.num_rows:
                return pa.table({})
            points = Points.from_arrow(shard, scaler)
            chunks = _slice_table(query_bucket, scaler)
            local_index = points.nest_for(query_bucket.num_rows)
            neighbours = pa.concat_arrays(
                [
                    points.nearest(
                        _scaled_vectors(chunk, scaler),
                        k,
                        chunk["reach"].to_numpy(),
                        local_index,
                    )
                    for chunk in chunks
                ]
            )
            has_neighbours = neighbours.value_lengths().to_numpy() > 0
            return pa.table(
                {"row_id": query_bucket["row_id"], "neighbours": neighbours}
            ).filter(has_neighbours)

        # Assign groups to partitions round-robin; hash partitioning would distribute them unevenly.
        *group_offsets, group_count = accumulate(
            (shard_counts * query_bucket_counts).tolist(), initial=0
        )
        group_no = expr(
            f"{value_at(group_offsets, 'cell')} + bigint(shard) * {query_buckets_expr} + lane"
        )
        shuffled_rows = int(
            self._sizes @ query_bucket_counts + query_counts @ shard_counts
        )
        max_tasks = max(
            _TASKS_PER_SLOT * task_slots(probe_plan.sparkSession),
            shuffled_rows // _TASK_ROWS,
        )
        task_count = int(np.clip(group_count, 1, max_tasks))
        task_no = (col("group_no") % task_count).cast("int")
        queries, stored = (
            df.withColumn("group_no", group_no)
            .withColumn("task_no", task_no)
            .drop("cell", "shard", "lane")
            .repartitionById(task_count, "task_no")
            .groupBy("task_no", "group_no")
            for df in (queries, stored)
        )
        return queries.cogroup(stored).applyInArrow(
            search_shard, f"row_id bigint, neighbours {NEIGHBOURS_TYPE}"
        )

    def _merge(self, candidates_df: DataFrame) -> DataFrame:
        """Merge each query's candidates (at most one short list per group searched) into its global top k."""
        top_k = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, self._k)
        # A partition rarely has two lists for the same query, so map-side aggregation would only add a sort.
        repartitioned_df = candidates_df.where("size(neighbours) > 0").repartition(
            "row_id"
        )
        return repartitioned_df.groupBy("row_id").agg(top_k.alias("neighbours"))


def _with_packed_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_PACKED, map_vectors(pack_vectors, "binary", "features"))


def _slice_table(
    table: pa.Table | pa.RecordBatch, scaler: Scaler
) -> list[pa.Table | pa.RecordBatch]:
    """Split the table into chunks of bounded unpacked size."""
    return [
        table[row_slice]
        for row_slice in row_slices(
            table.num_rows, _SLICE_BYTES // (8 * len(scaler.mean))
        )
    ]


def _scaled_vectors(table: pa.Table | pa.RecordBatch, scaler: Scaler) -> np.ndarray:
    vectors = unpack_vectors(table[_PACKED], len(scaler.mean))
    for row_slice in row_slices(len(vectors), 4_096):
        vectors[row_slice] = scaler.apply(vectors[row_slice])
    return vectors


def _fit_centroids(sample: np.ndarray, cell_count: int) -> np.ndarray:
    """Fit up to ``cell_count`` centroids with a fixed number of k-means iterations."""
    centroids = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:cell_count]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        slices = row_slices(len(sample), 4_096)
        assignments = np.concatenate(
            [
                squared_distances(sample[row_slice], centroids).argmin(axis=1)
                for row_slice in slices
            ]
        )
        centroids = np.array(
            [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return centroids


def _select_probe_cells(
    to_cells: np.ndarray, sizes: np.ndarray, probes: int, k: int
) -> np.ndarray:
    """Return a mask of the non-empty cells among each query's ``probes`` nearest, extended until they hold k rows."""
    order = to_cells.argsort(axis=1, kind="stable")
    rows_before = sizes[order].cumsum(axis=1) - sizes[order]
    mask = np.zeros(order.shape, bool)
    np.put_along_axis(
        mask, order, (np.arange(order.shape[1]) < probes) | (rows_before < k), axis=1
    )
    return mask & (sizes > 0)


def _mask_to_index_lists(marks: np.ndarray) -> pa.ListArray:
    return to_list_array(np.nonzero(marks)[1].astype(np.int32), marks.sum(axis=1))
