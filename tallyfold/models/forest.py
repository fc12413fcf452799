"""A class-balanced random forest whose trees are stored in DataFrames.

Spark ML's forest is limited to depth 30, has no minimum split size and must fit in one process, while trees of
unlimited depth grow with the data. Here a small forest is broadcast for scoring, and for a large one rows are shuffled
to the subtrees that they reach, one tree batch at a time. See :mod:`forest_growth` for training and terminology.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, length

from tallyfold.functions.arrays import from_binary, map_vectors, to_binary
from tallyfold.functions.probabilities import (
    PREDICTION_SCHEMA,
    predict_from_probabilities,
)
from tallyfold.functions.sql import value_at
from tallyfold.models import forest_trees as trees
from tallyfold.models.binning import fit_edges, to_bins
from tallyfold.models.forest_growth import (
    TOP_TREES_SCHEMA,
    SUBTREE_GROUPS_SCHEMA,
    TopTrees,
    grow_forest,
)
from tallyfold.models.forest_trees import (
    PruningLimits,
    TreeParams,
    TreeEnsemblePredictor,
)
from tallyfold.models.settings import require
from tallyfold.models.training import TrainingSet
from tallyfold.operators import bounded
from tallyfold.operators.metrics import confusion_counts
from tallyfold.session import checkpoint, map_concurrently, task_slots
from tallyfold.sources import files

# Hyperparameter values for a full grid search.
GRID = {
    "max_depth": [None, 10, 20],
    "min_leaf": [1, 2],
    "min_split": [2, 5],
    "tree_count": [50, 100, 200],
}

# Approximate number of rows a task processes at a time when a large forest is scored by shuffle.
LANE_ROWS = 32_768
# Subtree groups are scored in bundles up to this size and count, to avoid shuffling a row and its votes once per group.
BUNDLE_BYTES = 64 * 2**20
BUNDLE_GROVES = 16


@dataclass(frozen=True)
class Settings:
    """Random forest hyperparameters.

    A node needs ``min_split`` distinct rows to split, and a leaf needs ``min_leaf``. ``max_depth=None`` is unlimited.
    """

    tree_count: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    balanced: bool = True

    def __post_init__(self) -> None:
        require(
            self.tree_count >= 1 and self.depth_limit >= 1,
            "tree_count and max_depth must be at least 1",
        )
        require(
            self.min_split >= 2 and self.min_leaf >= 1,
            "min_split must be at least 2 and min_leaf at least 1",
        )

    @property
    def depth_limit(self) -> float:
        return math.inf if self.max_depth is None else self.max_depth


@dataclass
class Model:
    settings: Settings
    class_weights: np.ndarray
    edges: np.ndarray
    crowns: DataFrame
    groves: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        def predict_from_votes(votes: np.ndarray) -> dict[str, np.ndarray]:
            class_votes = votes[:, 0].T
            return predict_from_probabilities(
                class_votes / np.maximum(class_votes.sum(axis=0), 1)
            )

        return self.consult(
            rows, [self.settings], predict_from_votes, f"struct<{PREDICTION_SCHEMA}>"
        )

    def consult(
        self,
        rows: DataFrame,
        variants: Sequence[Settings],
        predict_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Add an ``answer`` column by applying ``predict_fn`` to the votes (row x variant x class).

        Each variant is evaluated as a pruned version of this forest.
        """
        limits = [
            PruningLimits(variant.tree_count, variant.depth_limit, variant.min_split)
            for variant in variants
        ]
        edges = self.edges
        weights = self.class_weights
        node_dtype = self._node_type
        broadcast_trees = self._whole_trees
        predictors = []
        if broadcast_trees is None:
            return self._consult_by_shuffle(
                checkpoint(rows), limits, predict_fn, schema
            )

        def predict_batch(vectors: np.ndarray) -> np.ndarray | dict:
            # Each task has its own copy of the predictor list and populates it on its first batch of rows.
            tree_batches = (
                np.frombuffer(zlib.decompress(payload), node_dtype)
                for payload in broadcast_trees.value
            )
            predictors[:] = predictors or [
                TreeEnsemblePredictor(nodes, weights, limits) for nodes in tree_batches
            ]
            bins = to_bins(vectors, edges)
            return predict_fn(sum(predictor.votes(bins) for predictor in predictors))

        return rows.withColumn("answer", map_vectors(predict_batch, schema, "features"))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.materialize_parquet(self.crowns, f"{folder}/crowns")
        files.materialize_parquet(self.groves, f"{folder}/groves")
        files.write_arrays(
            spark,
            f"{folder}/arrays.npz",
            class_weights=self.class_weights,
            edges=self.edges,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings) -> Model:
        top_trees_df = spark.read.schema(TOP_TREES_SCHEMA).parquet(
            files.escape_glob(f"{folder}/crowns")
        )
        groups_df = spark.read.schema(SUBTREE_GROUPS_SCHEMA).parquet(
            files.escape_glob(f"{folder}/groves")
        )
        return cls(
            settings,
            **files.read_arrays(spark, f"{folder}/arrays.npz"),
            crowns=top_trees_df,
            groves=groups_df,
        )

    @property
    def _node_type(self) -> np.dtype:
        return trees.node_dtype(len(self.class_weights), stored=True)

    @cached_property
    def _whole_trees(self) -> Broadcast | None:
        """A broadcast of the fully assembled tree batches, or None if the forest exceeds the broadcast threshold.

        Batches are assembled and compressed on the executors. A grid search holds several forests at once, so only
        the compressed bytes are collected to the driver.
        """
        (size_bytes,) = self.groves.agg(F.sum(length("nodes"))).first()
        if size_bytes > bounded.BROADCAST_BYTES:
            return None
        edges = self.edges
        class_count = len(self.class_weights)
        node_dtype = self._node_type

        def assemble(top_trees_table: pa.Table, groups_table: pa.Table) -> pa.Table:
            top_trees = TopTrees.from_row(
                edges, class_count, *top_trees_table.to_pylist()
            )
            groups = [
                np.frombuffer(nodes.as_py(), node_dtype)
                for nodes in groups_table.sort_by("grove")["nodes"]
            ]
            return pa.table(
                {
                    "nodes": [
                        zlib.compress(
                            trees.attach_subtrees(
                                top_trees.nodes, top_trees.grove_of, groups
                            ).view(np.uint8),
                            1,
                        )
                    ]
                }
            )

        trees_df = (
            self.crowns.groupBy("stand")
            .cogroup(self.groves.groupBy("stand"))
            .applyInArrow(assemble, "nodes binary")
        )
        return self.groves.sparkSession.sparkContext.broadcast(
            [bytes(nodes) for (nodes,) in trees_df.collect()]
        )

    def _consult_by_shuffle(
        self,
        rows: DataFrame,
        limits: Sequence[PruningLimits],
        predict_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Sum each row's votes one tree batch at a time, so that rows are replicated for only one batch at once."""

        def sum_votes(partials: pa.Table) -> pa.Table:
            partials = partials.sort_by("row_id")
            ids, starts = np.unique(partials["row_id"].to_numpy(), return_index=True)
            totals = np.add.reduceat(from_binary(partials["votes"], np.float64), starts)
            return pa.table({"row_id": ids, "votes": to_binary(totals)})

        def decode_votes(votes: pa.Array) -> np.ndarray:
            return from_binary(pa.chunked_array(votes), np.float64).reshape(
                len(votes), len(limits), -1
            )

        totals, bucket_count = [], math.ceil(
            rows.count() * self.settings.tree_count / LANE_ROWS
        )
        bucket = expr(
            f"pmod(xxhash64(row_id), {max(bucket_count, task_slots(rows.sparkSession))})"
        )
        for batch_id in range(self.crowns.count()):
            partials_df = reduce(
                DataFrame.union, totals, self._partial_votes(rows, batch_id, limits)
            )
            totals = [
                checkpoint(
                    partials_df.groupBy(bucket).applyInArrow(
                        sum_votes, "row_id bigint, votes binary"
                    )
                )
            ]
        prediction = map_vectors(predict_fn, schema, "votes", read=decode_votes)
        return bounded.shuffled_join(
            rows, totals[0].select("row_id", prediction.alias("answer")), "row_id"
        )

    def _partial_votes(
        self, rows: DataFrame, batch_id: int, limits: Sequence[PruningLimits]
    ) -> DataFrame:
        """Compute one tree batch's votes by cogrouping rows with the subtree bundles that they reach.

        To handle skew, rows are salted (the ``lane`` column) and each bundle is replicated once per salt value.
        """
        weights = self.class_weights
        node_dtype = self._node_type
        in_batch = col("stand") == batch_id

        def score_bundle(routed_rows: pa.Table, bundle: pa.Table) -> pa.Table:
            if not routed_rows.num_rows:
                return pa.table({})
            nodes = trees.concat_subtree_groups(
                [
                    np.frombuffer(group.as_buffer(), node_dtype)
                    for group in bundle["nodes"]
                ]
            )
            votes = TreeEnsemblePredictor(nodes, weights, limits).votes(
                from_binary(routed_rows["bins"], np.uint8)
            )
            return pa.table(
                {"row_id": routed_rows["row_id"], "votes": to_binary(votes)}
            )

        top_trees = TopTrees.from_row(
            self.edges, len(weights), *self.crowns.where(in_batch).toArrow().to_pylist()
        )
        (max_group_bytes,) = (
            self.groves.where(in_batch).agg(F.max(length("nodes"))).first()
        )
        bundle_size = int(np.clip(BUNDLE_BYTES // max_group_bytes, 1, BUNDLE_GROVES))
        top_trees = top_trees._replace(grove_of=top_trees.grove_of // bundle_size)
        routed_df = checkpoint(top_trees.visits(rows.select("row_id", "features")))
        salt_counts = routed_df.groupBy("grove").agg(
            ceil(count("*") / LANE_ROWS).alias("lane_count")
        )
        salt_counts = bounded.broadcast_if_small(salt_counts)
        salted = routed_df.join(salt_counts, "grove").withColumn(
            "lane", expr("pmod(xxhash64(row_id), lane_count)")
        )
        bundles = self.groves.where(in_batch).selectExpr(
            f"int(grove div {bundle_size}) AS grove", "nodes"
        )
        replicated = bundles.join(salt_counts, "grove").selectExpr(
            "*", "explode(sequence(0L, lane_count - 1)) AS lane"
        )
        salted, replicated = (
            df.drop("lane_count").groupBy("grove", "lane")
            for df in (salted, replicated)
        )
        return salted.cogroup(replicated).applyInArrow(
            score_bundle, "row_id bigint, votes binary"
        )


def fit(
    training: TrainingSet, settings: Settings, held_out: int | None = None
) -> Model:
    stats = training.part(held_out)
    edges = training.shared(fit_edges, held_out)
    weights = stats.class_weights(settings.balanced)
    params = TreeParams(
        weights,
        training.width,
        settings.depth_limit,
        settings.min_split,
        settings.min_leaf,
        training.seed,
    )
    train_df = training.without(held_out).select("row_id", "label", "features")
    return Model(
        settings,
        weights,
        edges,
        *grow_forest(train_df, stats.row_count, edges, settings.tree_count, params),
    )


def cross_validate(training: TrainingSet, candidates: Sequence[Settings]) -> DataFrame:
    """Return confusion counts for each candidate and fold.

    Fewer trees, a lower depth limit and a higher ``min_split`` only prune a forest, so candidates that differ only in
    those settings share one fit per fold.
    """
    candidate_groups: dict[tuple[int, bool], list[int]] = {}
    for candidate_id, candidate in enumerate(candidates):
        candidate_groups.setdefault(
            (candidate.min_leaf, candidate.balanced), []
        ).append(candidate_id)

    def predict_labels(votes: np.ndarray) -> np.ndarray:
        return votes.argmax(axis=2).astype(np.int32)

    def evaluate_fold(ids_and_fold: tuple[list[int], int]) -> DataFrame:
        candidate_ids, fold = ids_and_fold
        variants = [candidates[candidate_id] for candidate_id in candidate_ids]
        largest = replace(
            max(variants, key=lambda variant: variant.depth_limit),
            tree_count=max(variant.tree_count for variant in variants),
            min_split=min(variant.min_split for variant in variants),
        )
        scored_df = fit(training, largest, fold).consult(
            training.only(fold), variants, predict_labels, "array<int>"
        )
        exploded_df = scored_df.selectExpr(
            "fold", "label AS actual", "posexplode(answer) AS (place, predicted)"
        )
        predictions_df = exploded_df.withColumn(
            "candidate_no", expr(value_at(candidate_ids, "place"))
        )
        return checkpoint(confusion_counts(predictions_df, ["candidate_no", "fold"]))

    counts = map_concurrently(
        training.spark,
        evaluate_fold,
        product(candidate_groups.values(), training.folds),
        width=3,
    )
    return reduce(DataFrame.unionByName, counts)
