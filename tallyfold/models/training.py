"""Build the encoded training data and statistics shared by all model families."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfold.functions.arrays import steadied
from tallyfold.functions.numbers import is_finite
from tallyfold.functions.sql import quoted
from tallyfold.layout import Layout
from tallyfold.models.blocks import Block, BlockDataset
from tallyfold.operators.bounded import (
    SizeLimitError,
    sample_vectors,
    create_small_dataframe,
)
from tallyfold.operators.encoding import Encoder, split_valid_rows
from tallyfold.operators.labels import Classes
from tallyfold.operators.scaling import Moments, Scaler, moments_by, merge_moments
from tallyfold.operators.splitting import (
    SEED,
    TEST_FRACTION,
    build_holdout_condition,
    with_folds,
)
from tallyfold.session import (
    Result,
    checkpoint,
    ensure_min_partitions,
    run_concurrently,
)

CONFUSION_SCHEMA = (
    "candidate_no int, fold int, actual int, predicted int, case_count bigint"
)
# Statistics and coefficients are collected and sent to tasks. They scale with classes and features, not row count.
MAX_MODEL_CELLS = 500_000


@dataclass(frozen=True)
class Examples:
    """Encoded rows (``row_id``, ``label``, ``is_test``, ``features``) and their fitted feature and label encoders."""

    rows: DataFrame
    encoder: Encoder
    classes: Classes
    seed: int = SEED

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        layout: Layout,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Examples:
        """Encode labelled rows with valid numeric values and hold out ``test_fraction`` of them for testing."""
        valid_df, _ = split_valid_rows(df, layout.numerics, layout.target)
        is_test, encoder, label_encoder = run_concurrently(
            df.sparkSession,
            lambda: build_holdout_condition(valid_df, layout.id, test_fraction, seed),
            lambda: Encoder.fit(valid_df, layout),
            lambda: Classes.fit(valid_df, layout.target),
        )
        return cls.from_split(
            valid_df.withColumn("is_test", is_test),
            layout,
            encoder,
            label_encoder,
            seed,
        )

    @classmethod
    def from_split(
        cls,
        valid_df: DataFrame,
        layout: Layout,
        encoder: Encoder,
        label_encoder: Classes,
        seed: int = SEED,
    ) -> Examples:
        """Encode validated rows that already have an ``is_test`` column."""
        row_id = col(quoted(layout.id)).cast("bigint").alias("row_id")
        label = label_encoder.code(quoted(layout.target)).alias("label")
        return cls(
            encoder.encode(ensure_min_partitions(valid_df)).select(
                row_id, label, "is_test", "features"
            ),
            encoder,
            label_encoder,
            seed,
        )

    @classmethod
    def from_vectors(
        cls,
        df: DataFrame,
        id_column: str,
        target: str,
        vector_column: str,
        feature_count: int,
        seed: int = SEED,
    ) -> Examples:
        """Build a dataset from an array column, keeping labelled rows with ``feature_count`` finite elements."""
        valid_df = df.selectExpr(
            f"bigint({quoted(id_column)}) AS row_id",
            f"{quoted(target)} AS label",
            f"cast({quoted(vector_column)} AS array<double>) AS features",
        ).where(
            f"label IS NOT NULL AND size(features) = {feature_count} AND forall(features, x -> {is_finite('x')})"
        )
        is_test, label_encoder = run_concurrently(
            df.sparkSession,
            lambda: build_holdout_condition(valid_df, "row_id", seed=seed),
            lambda: Classes.fit(valid_df, "label"),
        )
        rows = ensure_min_partitions(valid_df).withColumns(
            {"is_test": is_test, "label": label_encoder.code("label")}
        )
        return cls(
            rows,
            Encoder([f"{vector_column}_{i}" for i in range(feature_count)], {}),
            label_encoder,
            seed,
        )

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test")

    def training(self, fold_count: int = 1) -> TrainingSet:
        """Return the checkpointed training split with folds assigned."""
        class_count = len(self.classes)
        feature_count = len(self.encoder.features)
        if class_count * max(feature_count, class_count) > MAX_MODEL_CELLS:
            raise SizeLimitError(
                f"{class_count:,} classes and {feature_count:,} features are too many to train on"
            )
        rows = self.rows.where("NOT is_test").drop("is_test")
        if fold_count > 1:
            rows = with_folds(rows, "row_id", "label", fold_count, self.seed)
        else:
            rows = checkpoint(rows.withColumn("fold", lit(0)))
        return TrainingSet(rows, class_count, self.seed)


class FitStatistics(NamedTuple):
    """Feature and class statistics of the training rows for a single fit."""

    moments: Moments
    class_sizes: np.ndarray
    class_means: np.ndarray

    @property
    def scaler(self) -> Scaler:
        return self.moments.scaler

    @property
    def steady_scaler(self) -> Scaler:
        """The scaler for iterative fits; see :func:`steadied`."""
        return Scaler(*map(steadied, self.scaler))

    @property
    def row_count(self) -> int:
        return self.moments.row_count

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return per-class weights: rows / (classes present * class size) if ``balanced``, otherwise 1."""
        if not balanced:
            return np.ones(len(self.class_sizes))
        return self.row_count / (
            np.count_nonzero(self.class_sizes) * np.maximum(self.class_sizes, 1)
        )


class TrainingSet:
    """Unscaled training rows (``row_id``, ``label``, ``fold``, ``features``) with per-fold statistics.

    Each fit specifies a holdout fold, or None, and derives scaling and class weights from the remaining folds only.
    Use as a context manager to release the cached blocks on exit.
    """

    def __init__(self, rows: DataFrame, class_count: int, seed: int = SEED):
        self.spark = rows.sparkSession
        self.rows = rows
        self.class_count = class_count
        self.seed = seed
        self._moments = moments_by(rows, "fold", "label")
        if not self._moments:
            raise ValueError("there are no rows to train on")
        self.folds = sorted({fold for fold, _ in self._moments})
        self.row_count, self.width = self.part().row_count, len(
            self.part().moments.mean
        )
        self._blocks: BlockDataset | None = None
        self._lock = threading.Lock()
        self._shared: dict[tuple, object] = {}
        self._shared_locks: dict[tuple, threading.Lock] = {}

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._blocks is not None:
            self._blocks.release()

    @property
    def blocks(self) -> BlockDataset:
        """The rows as cached blocks, built lazily and shared by model families that train concurrently."""
        with self._lock:
            if self._blocks is None:
                self._blocks = BlockDataset.of(self.rows, self.row_count, self.width)
            return self._blocks

    def shared(
        self,
        statistic: Callable[[TrainingSet, int | None], Result],
        holdout_fold: int | None,
    ) -> Result:
        """Return the cached ``statistic(self, holdout_fold)``, computing it only once even with concurrent callers."""
        key = statistic, holdout_fold
        with self._shared_locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = statistic(self, holdout_fold)
            return self._shared[key]

    def part(self, holdout_fold: int | None = None) -> FitStatistics:
        train_moments = [
            (label, moments)
            for (fold, label), moments in self._moments.items()
            if fold != holdout_fold
        ]
        if not train_moments:
            raise ValueError("cross-validation needs rows in at least two folds")
        sizes = np.zeros(self.class_count, np.int64)
        sums = np.zeros((self.class_count, len(train_moments[0][1].mean)))
        for label, moments in train_moments:
            sizes[label] += moments.row_count
            sums[label] += moments.row_count * moments.mean
        return FitStatistics(
            merge_moments(moments for _, moments in train_moments),
            sizes,
            sums / np.maximum(sizes, 1)[:, None],
        )

    def without(self, holdout_fold: int | None) -> DataFrame:
        return (
            self.rows
            if holdout_fold is None
            else self.rows.where(col("fold") != holdout_fold)
        )

    def only(self, fold: int) -> DataFrame:
        return self.rows.where(col("fold") == fold)

    def sample(self, size: int, holdout_fold: int | None = None) -> np.ndarray:
        return sample_vectors(
            self.without(holdout_fold),
            self.part(holdout_fold).row_count,
            size,
            self.seed,
        )

    def confusion(
        self, candidate_count: int, predict: Callable[[int, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Compute confusion counts for all candidates and folds in a single pass.

        ``predict(fold, vectors)`` returns one row of class indices per candidate, from models fitted without that fold.
        """
        zero_counts = self.no_counts(candidate_count)

        def count_predictions(block: Block) -> list[np.ndarray]:
            counts = zero_counts.copy()
            candidate_indices = np.arange(candidate_count)[:, None]
            for fold in np.unique(block.folds).tolist():
                fold_block = block.only(fold)
                np.add.at(
                    counts,
                    (
                        candidate_indices,
                        fold,
                        fold_block.labels,
                        predict(fold, fold_block.values),
                    ),
                    1,
                )
            return [counts]

        return self.confusion_table(*self.blocks.total(count_predictions))

    def no_counts(self, candidate_count: int) -> np.ndarray:
        """Return a zero array indexed by candidate, fold, actual class and predicted class."""
        return np.zeros(
            (candidate_count, self.folds[-1] + 1, self.class_count, self.class_count),
            np.int64,
        )

    def confusion_table(self, counts: np.ndarray) -> DataFrame:
        rows = np.column_stack([np.argwhere(counts), counts[counts > 0]])
        return create_small_dataframe(self.spark, rows.tolist(), CONFUSION_SCHEMA)
