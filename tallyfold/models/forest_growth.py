"""Two-phase distributed forest training, based on PLANET (Panda, Herbach, Basu and Bayardo, 2009).

1. *Top trees*: nodes with too many rows for one task are split using histograms that Spark aggregates.
2. *Subtree groups*: the leaves of the top trees are packed into groups of bounded size, rows are shuffled to their
   groups, and each task finishes its subtrees locally.

Trees are grown in batches, so that neither the top trees nor the shuffle has to cover the whole forest. The result is
two tables: the top trees (``crowns``), with one row per tree batch, and the subtree groups (``groves``), with one row
per group. The ``stand`` column is the tree batch ID and ``grove`` is the subtree group ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tallyfold.functions.arrays import (
    map_vectors,
    to_arrow,
    to_binary,
    to_list_array,
    to_matrix,
)
from tallyfold.models import forest_trees as trees
from tallyfold.models.binning import MAX_BINS, BinEncoding, to_bins
from tallyfold.models.forest_trees import NodeAssignments, TreeParams, Splits
from tallyfold.operators.bounded import create_small_dataframe
from tallyfold.session import checkpoint, task_slots

TOP_TREES_SCHEMA = "stand int, nodes binary, grove_of binary"
SUBTREE_GROUPS_SCHEMA = "grove int, nodes binary, stand int"

# Nodes with more rows than this are split in the top trees, and a subtree group gets at most twice as many rows.
GROVE_ROWS = 131_072
# Every task receives a batch's top trees, so the batch size is capped to keep them at about this many bytes.
CROWN_BYTES = 64 * 2**20
# A row is shuffled at most once per tree in a batch. Cap the total copies, but allow at least eight trees per batch.
ROW_COPIES_PER_TREE_BATCH = 2**27
_MIN_TREE_BATCH_SIZE = 8
# Estimated number of nodes in a top tree for every GROVE_ROWS rows, allowing for unbalanced splits.
_NODES_PER_SUBTREE_GROUP = 4
_TREES_PER_TRAVERSAL = 16
_NODES_PER_GROUP = 64


class TopTrees(NamedTuple):
    """The upper levels of a batch's trees. ``grove_of`` holds each leaf's subtree group, and -1 for internal nodes."""

    edges: np.ndarray
    nodes: np.ndarray
    grove_of: np.ndarray

    @classmethod
    def from_row(cls, edges: np.ndarray, class_count: int, row: dict) -> TopTrees:
        nodes = np.frombuffer(row["nodes"], trees.node_dtype(class_count, stored=True))
        return cls(edges, nodes, np.frombuffer(row["grove_of"], np.int32))

    def visits(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per subtree group (``grove``) it reaches, replacing ``features`` with ``bins``."""

        def route(vectors: np.ndarray, ids: np.ndarray) -> dict[str, pa.Array]:
            bins = to_bins(vectors, self.edges)
            group_ids, row_idx = self._arrivals(ids, bins, None)
            groups = to_list_array(
                group_ids[row_idx.argsort(kind="stable")],
                np.bincount(row_idx, minlength=len(ids)),
            )
            return {"bins": to_binary(bins), "groves": groups}

        routed_df = rows.withColumn(
            "route",
            map_vectors(route, "bins binary, groves array<int>", "features", "row_id"),
        )
        return routed_df.select(
            "*", "route.bins", explode("route.groves").alias("grove")
        ).drop("features", "route")

    def parcels(self, rows: DataFrame, encoding: BinEncoding, seed: int) -> DataFrame:
        """Serialize the bootstrap-sampled rows into one ``rows`` payload per Arrow batch and subtree group reached.

        A row is shuffled up to once per tree. Packing the copies into payloads takes less disk space and saves Spark
        from sorting them individually.
        """

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            for records in _iter_records(batches, self.edges, encoding):
                ids, _, bins = _fields(records, encoding)
                group_ids, row_idx = self._arrivals(ids, bins, seed)
                group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
                payloads = [
                    records.take(indices).tobytes()
                    for indices in np.split(row_idx, group_starts)[1:]
                ]
                yield pa.record_batch(
                    {
                        "grove": group_ids[group_starts],
                        "rows": pa.array(payloads, pa.binary()),
                    }
                )

        return rows.mapInArrow(pack_batches, "grove int, rows binary")

    def _arrivals(
        self, ids: np.ndarray, bins: np.ndarray, seed: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows to subtree groups and return the sorted, distinct (group ID, row index) pairs as two arrays."""
        pairs = []
        for assignments in _route_to_leaves(
            self.nodes, trees.find_roots(self.nodes), ids, bins, seed
        ):
            group_ids = self.grove_of.take(assignments.node).astype(int)
            pairs.append((group_ids << 32 | assignments.row)[group_ids >= 0])
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return (pairs >> 32).astype(np.int32), pairs & (2**32 - 1)


def _record_dtype(encoding: BinEncoding) -> np.dtype:
    return np.dtype(
        [("id", "<i8"), ("label", "<i4"), ("bins", "u1", (encoding.byte_count,))]
    )


def _iter_records(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray, encoding: BinEncoding
) -> Iterable[np.ndarray]:
    """Yield records (ID, label, packed bins) from rows with ``features`` or from :func:`_checkpoint_binned_rows`."""
    for batch in batches:
        if "records" in batch.column_names:
            yield from (
                np.frombuffer(payload.as_buffer(), _record_dtype(encoding))
                for payload in batch["records"]
            )
            continue
        records = np.empty(batch.num_rows, _record_dtype(encoding))
        records["id"], records["label"] = (
            batch["row_id"].to_numpy(),
            batch["label"].to_numpy(),
        )
        records["bins"] = encoding.pack(to_bins(to_matrix(batch["features"]), edges)).T
        yield records


def _fields(records: np.ndarray, encoding: BinEncoding) -> list[np.ndarray]:
    """Return the records' IDs, labels and unpacked bins (row x feature)."""
    return list(
        map(
            np.ascontiguousarray,
            (records["id"], records["label"], encoding.unpack(records["bins"].T).T),
        )
    )


def _checkpoint_binned_rows(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """Checkpoint rows as binned ``records``, which are far cheaper to read at every level than vectors of doubles."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for records in _iter_records(batches, edges, BinEncoding.of(edges)):
            yield pa.record_batch({"records": [records.tobytes()]})

    return checkpoint(rows.mapInArrow(serialize_batches, "records binary"))


def grow_forest(
    rows: DataFrame,
    row_count: int,
    edges: np.ndarray,
    tree_count: int,
    rules: TreeParams,
) -> tuple[DataFrame, DataFrame]:
    """Train on ``row_id``, ``label`` and ``features``, and return the checkpointed top trees and subtree groups."""
    spark = rows.sparkSession
    batch_size = _tree_batch_size(row_count, rules)
    top_tree_dfs = []
    group_dfs = []
    if row_count > GROVE_ROWS:
        rows = _checkpoint_binned_rows(rows, edges)
    for batch_id, first_tree in enumerate(range(0, tree_count, batch_size)):
        nodes = roots = trees.create_roots(
            range(tree_count)[first_tree : first_tree + batch_size], rules
        )
        if row_count > GROVE_ROWS:
            find_splits = partial(_find_splits_distributed, rows, edges, rules)
            nodes = trees.grow_trees(
                roots,
                trees.find_roots(roots),
                find_splits,
                rules,
                above_rows=GROVE_ROWS,
            )
        top_trees = TopTrees(
            edges,
            nodes,
            _assign_subtree_groups(
                nodes, rules, row_count, min(task_slots(spark), len(roots))
            ),
        )
        group_dfs.append(
            _grow_subtree_groups(rows, top_trees, rules).withColumn(
                "stand", lit(batch_id)
            )
        )
        top_trees_row = (
            batch_id,
            trees.to_storage_format(nodes).tobytes(),
            top_trees.grove_of.tobytes(),
        )
        top_tree_dfs.append(
            checkpoint(create_small_dataframe(spark, [top_trees_row], TOP_TREES_SCHEMA))
        )
    return reduce(DataFrame.union, top_tree_dfs), reduce(DataFrame.union, group_dfs)


def _tree_batch_size(row_count: int, rules: TreeParams) -> int:
    top_nodes_per_tree = min(
        _NODES_PER_SUBTREE_GROUP * row_count / GROVE_ROWS + 1,
        2 ** (min(rules.max_depth, 60) + 1),
    )
    max_trees_by_memory = int(
        CROWN_BYTES
        / top_nodes_per_tree
        / trees.node_dtype(len(rules.class_weights)).itemsize
    )
    return max(
        min(
            max_trees_by_memory,
            max(ROW_COPIES_PER_TREE_BATCH // row_count, _MIN_TREE_BATCH_SIZE),
        ),
        1,
    )


def _route_to_leaves(
    nodes: np.ndarray,
    all_roots: np.ndarray,
    ids: np.ndarray,
    bins: np.ndarray,
    seed: int | None,
) -> Iterable[NodeAssignments]:
    """Yield the rows' leaf assignments for the given roots, a few trees at a time."""
    for roots in np.array_split(
        all_roots, math.ceil(len(all_roots) / _TREES_PER_TRAVERSAL)
    ):
        assignments = (
            NodeAssignments.everywhere(roots, len(ids))
            if seed is None
            else NodeAssignments.bootstrap(nodes, roots, ids, seed)
        )
        yield assignments.at_leaves(nodes, bins)


def _find_splits_distributed(
    rows: DataFrame,
    edges: np.ndarray,
    rules: TreeParams,
    nodes: np.ndarray,
    places: np.ndarray,
    features: np.ndarray,
) -> Splits:
    """Find one level of top-tree splits: build histograms per batch, sum them by cell, and pick each node's best."""
    count_columns = [f"count_{i}" for i in range(len(rules.class_weights) + 1)]
    encoding = BinEncoding.of(edges)
    roots = trees.find_roots(nodes)
    active_roots = roots[np.isin(nodes["tree"][roots], nodes["tree"][places >= 0])]

    def count_bins(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for records in _iter_records(batches, edges, encoding):
            ids, labels, bins = _fields(records, encoding)
            for assignments in _route_to_leaves(
                nodes, active_roots, ids, bins, rules.seed
            ):
                open_assignments = assignments.where(places[assignments.node] >= 0)
                cells, counts = trees.build_histograms(
                    open_assignments, places, features, labels, bins, rules
                )
                yield pa.record_batch([cells, *counts.T], ["cell", *count_columns])

    def select_splits(histograms: pa.Table) -> pa.Table:
        histograms = histograms.sort_by("cell")
        counts = np.column_stack(
            [histograms[name].to_numpy() for name in count_columns]
        )
        splits = trees.find_best_splits(histograms["cell"].to_numpy(), counts, rules)
        return pa.table(list(map(to_arrow, splits)), list(Splits._fields))

    position, slot, threshold, total, left = (
        rows.mapInArrow(
            count_bins,
            ", ".join(["cell bigint", *(f"{name} double" for name in count_columns)]),
        )
        .groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .groupBy(expr(f"cell div {_NODES_PER_GROUP * rules.slot_count * MAX_BINS}"))
        .applyInArrow(
            select_splits,
            "place bigint, slot bigint, cut bigint, total array<double>, left array<double>",
        )
        .toArrow()
        .sort_by("place")
    )
    return Splits(
        position.to_numpy(),
        slot.to_numpy(),
        threshold.to_numpy(),
        to_matrix(total),
        to_matrix(left),
    )


def _assign_subtree_groups(
    nodes: np.ndarray, rules: TreeParams, row_count: int, min_groups: int
) -> np.ndarray:
    """Assign top-tree leaves to subtree groups in tree order, balancing the number of rows left to split."""
    leaves = np.flatnonzero(nodes["left"] == 0)
    leaves = leaves[np.argsort(nodes["tree"][leaves], kind="stable")]
    leaf_sizes = trees.row_counts(nodes[leaves])
    expected_sample_size = row_count * (1 - math.exp(-1))
    costs = 1 + np.where(
        leaf_sizes > 0, leaf_sizes, expected_sample_size
    ) * trees.can_split(nodes[leaves], rules)
    capacity = min(GROVE_ROWS, costs.sum() / min_groups)
    group_ids = np.full(len(nodes), -1, np.int32)
    group_ids[leaves] = np.unique(
        (costs.cumsum() - costs) // capacity, return_inverse=True
    )[1]
    return group_ids


def _grow_subtree_groups(
    rows: DataFrame, top_trees: TopTrees, rules: TreeParams
) -> DataFrame:
    """Shuffle rows to the top-tree leaves that can still split, and grow each subtree group in one task.

    A leaf that is still too large has no valid split (e.g. a huge set of duplicates), so its rows are not shuffled.
    """
    spark = rows.sparkSession
    group_count = int(top_trees.grove_of.max()) + 1
    encoding = BinEncoding.of(top_trees.edges)
    is_open = trees.can_split(top_trees.nodes, rules) & (
        trees.row_counts(top_trees.nodes) <= GROVE_ROWS
    )

    def grow_group(key: tuple[pa.Scalar], _: pa.Table, payloads: pa.Table) -> pa.Table:
        leaves = np.flatnonzero(top_trees.grove_of == key[0].as_py())
        nodes = trees.extract_paths(top_trees.nodes, leaves)
        if payloads.num_rows:
            records = np.frombuffer(
                b"".join(payloads["rows"].to_pylist()), _record_dtype(encoding)
            )
            open_nodes = np.flatnonzero(nodes["owned"])[is_open[leaves]]
            nodes = trees.grow_subtrees(
                nodes, open_nodes, *_fields(records, encoding), rules
            )
        return pa.table(
            {
                "grove": pa.array(key, pa.int32()),
                "nodes": [trees.to_storage_format(nodes).tobytes()],
            }
        )

    routed = top_trees._replace(
        grove_of=np.where(is_open, top_trees.grove_of, -1)
    ).parcels(rows, encoding, rules.seed)
    all_groups = spark.range(group_count, numPartitions=1).selectExpr(
        "int(id) AS grove"
    )
    partition_count = min(group_count, max(4 * task_slots(spark), group_count // 8))
    all_groups, routed = (
        df.repartitionById(partition_count, "grove").groupBy("grove")
        for df in (all_groups, routed)
    )
    return checkpoint(
        all_groups.cogroup(routed).applyInArrow(grow_group, "grove int, nodes binary")
    )
