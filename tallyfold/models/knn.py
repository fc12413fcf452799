"""Nearest-neighbour classification. The model stores its training data as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfold.functions.sql import array_of
from tallyfold.models.settings import require
from tallyfold.models.training import TrainingSet
from tallyfold.operators.metrics import confusion_counts
from tallyfold.operators.neighbours import BroadcastIndex, CellIndex, build_exact_index
from tallyfold.operators.scaling import Scaler
from tallyfold.session import checkpoint, map_concurrently, free_unused
from tallyfold.sources import files

# Hyperparameter values for a full grid search.
GRID = {"k": [3, 5, 7, 9, 11], "weighting": ["uniform", "distance"]}

# From this row count, one fold's search saturates the cluster, so more concurrency only adds memory and disk usage.
FOLD_BY_FOLD_ROWS = 1_000_000


@dataclass(frozen=True)
class Settings:
    """k-NN hyperparameters: the number of neighbours and the vote weighting (uniform or inverse distance)."""

    k: int = 5
    weighting: str = "uniform"

    def __post_init__(self) -> None:
        require(self.k >= 1, "k must be at least 1")
        require(
            self.weighting in ("uniform", "distance"),
            "weighting must be 'uniform' or 'distance'",
        )


def vote(settings: Settings) -> str:
    """Build SQL for the vote among ``neighbours``: the winning ``code``, its ``weight`` and its ``share`` of the total.

    With distance weighting, if any neighbours are at distance zero, only those vote, with equal weight. Ties go to the
    lowest code.
    """
    top_k = f"slice(neighbours, 1, {settings.k})"

    def argmax_sql(labels: str, class_weight: str, total_weight: str) -> str:
        best = f"array_min(transform(array_distinct({labels}), code -> struct(-{class_weight} AS lead, code AS code)))"
        prediction = f"struct(best.code AS code, -best.lead AS weight, try_divide(-best.lead, {total_weight}) AS share)"
        return f"transform(array({best}), best -> {prediction})[0]"

    def uniform_vote_sql(labels: str) -> str:
        return argmax_sql(
            labels,
            f"double(size({labels}) - size(array_remove({labels}, code)))",
            f"size({labels})",
        )

    if settings.weighting == "uniform":
        return uniform_vote_sql(f"{top_k}.label")
    sum_expr = "total + try_divide(1d, voter.distance)"
    class_weight = f"aggregate({top_k}, 0d, (total, voter) -> if(voter.label = code, {sum_expr}, total))"
    weighted_vote = argmax_sql(
        f"{top_k}.label",
        class_weight,
        f"aggregate({top_k}, 0d, (total, voter) -> {sum_expr})",
    )
    has_exact_match = f"neighbours[0].nearness = 0 AND array_min({top_k}.distance) = 0"
    return f"if({has_exact_match}, {uniform_vote_sql(f'filter({top_k}, voter -> voter.distance = 0).label')}, {weighted_vote})"


def winner(settings: Settings) -> str:
    """Build SQL for only the ``code`` from :func:`vote`, skipping the weights when all neighbours share a label."""
    labels = f"slice(neighbours.label, 1, {settings.k})"
    return f"if(size(array_remove({labels}, neighbours[0].label)) = 0, neighbours[0].label, {vote(settings)}.code)"


@dataclass
class Model:
    settings: Settings
    stored: DataFrame
    row_count: int
    scaler: Scaler

    @cached_property
    def index(self) -> BroadcastIndex | CellIndex:
        return build_exact_index(
            self.stored, self.row_count, self.scaler, self.settings.k
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        return (
            self.index.search(rows)
            .withColumn("answer", expr(vote(self.settings)))
            .drop("neighbours")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.materialize_parquet(self.stored, f"{folder}/rows")
        files.write_arrays(
            spark,
            f"{folder}/arrays.npz",
            row_count=self.row_count,
            **self.scaler._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings) -> Model:
        arrays = files.read_arrays(spark, f"{folder}/arrays.npz")
        reader = spark.read.schema("row_id bigint, label int, features array<double>")
        train_df = reader.parquet(files.escape_glob(f"{folder}/rows"))
        return cls(
            settings,
            train_df,
            int(arrays["row_count"]),
            Scaler(arrays["mean"], arrays["scale"]),
        )


def fit(
    training: TrainingSet, settings: Settings, held_out: int | None = None
) -> Model:
    stats = training.part(held_out)
    return Model(
        settings, training.without(held_out).drop("fold"), stats.row_count, stats.scaler
    )


def cross_validate(training: TrainingSet, candidates: Sequence[Settings]) -> DataFrame:
    """Return confusion counts for each candidate and fold, using one neighbour search per fold at the largest k."""
    max_k_settings = Settings(k=max(candidate.k for candidate in candidates))
    codes = array_of(map(winner, candidates))

    def find_neighbours(fold: int) -> DataFrame:
        return fit(training, max_k_settings, fold).index.search(training.only(fold))

    def evaluate(df: DataFrame) -> DataFrame:
        predictions_df = df.selectExpr(
            "fold",
            "label AS actual",
            f"posexplode({codes}) AS (candidate_no, predicted)",
        )
        return confusion_counts(predictions_df, ["candidate_no", "fold"])

    def evaluate_fold(fold: int) -> DataFrame:
        counts_df = checkpoint(evaluate(find_neighbours(fold)))
        free_unused(training.spark)
        return counts_df

    if training.row_count < FOLD_BY_FOLD_ROWS:
        return evaluate(
            reduce(
                DataFrame.unionByName,
                map_concurrently(training.spark, find_neighbours, training.folds),
            )
        )
    # Run two folds concurrently, so that one keeps the cluster busy while the other is idle.
    return reduce(
        DataFrame.unionByName,
        map_concurrently(training.spark, evaluate_fold, training.folds, width=2),
    )
