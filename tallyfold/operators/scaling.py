"""Feature standardisation using mergeable moments, so one scan fits the scalers for all cross-validation folds."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

from tallyfold.functions.sql import value_at


class Scaler(NamedTuple):
    """Subtracts the mean and divides by the population standard deviation, or by 1 for a constant feature.

    Spark's StandardScaler uses the sample standard deviation and maps a constant feature to 0 even for unseen values.
    """

    mean: np.ndarray
    scale: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.mean
        return np.divide(centred, self.scale, out=centred)

    def scaled(self, value_sql: str, index_sql: str) -> str:
        """Return a SQL expression that standardises one feature value."""
        return f"({value_sql} - {value_at(self.mean.tolist(), index_sql)}) / {value_at(self.scale.tolist(), index_sql)}"


class Moments(NamedTuple):
    """Per-feature summary statistics for a set of rows."""

    row_count: int
    mean: np.ndarray
    variance: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant features. Checks the range, as rounding can give a constant feature a tiny variance."""
        return (self.lowest < self.highest) & (self.variance > 0)

    @property
    def scaler(self) -> Scaler:
        return Scaler(
            np.clip(self.mean, self.lowest, self.highest),
            np.where(self.varies, np.sqrt(self.variance), 1),
        )


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Combine the moments of disjoint sets of rows."""
    counts, means, variances, mins, maxs = map(np.array, zip(*partial_moments))
    mean = counts @ means / counts.sum()
    variance = counts @ (variances + (means - mean) ** 2) / counts.sum()
    return Moments(
        int(counts.sum()), mean, variance, mins.min(axis=0), maxs.max(axis=0)
    )


def moments_by(rows: DataFrame, *keys: str) -> dict[tuple, Moments]:
    """Compute the moments of ``features`` by low-cardinality ``keys``, collecting one row per group and feature.

    Encoded data is sparse, so zeros are excluded from the aggregation. The last feature is aggregated in full to
    give the row count, from which each other feature's zero count is derived.
    """
    agg_functions = (count, avg, var_pop, F.min, F.max)
    statistics = (
        rows.selectExpr(
            *keys,
            "size(features) AS width",
            "posexplode(features) AS (feature_no, value)",
        )
        .where("value != 0 OR feature_no = width - 1")
        .groupBy(*keys, "feature_no")
        .agg(
            *(
                agg_function("value").alias(name)
                for agg_function, name in zip(agg_functions, Moments._fields)
            )
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in (*keys, "feature_no")])
    )
    moments = {}
    for group_key, feature_rows in groupby(
        statistics.to_pylist(), lambda row: tuple(row[key] for key in keys)
    ):
        stats_by_feature = {
            row["feature_no"]: [row[name] for name in Moments._fields]
            for row in feature_rows
        }
        stats_matrix = np.zeros((max(stats_by_feature) + 1, len(Moments._fields)))
        stats_matrix[list(stats_by_feature)] = list(stats_by_feature.values())
        moments[group_key] = _zero_padded_moments(
            int(stats_matrix[-1, 0]), *stats_matrix.T
        )
    return moments


def _zero_padded_moments(
    row_count: int,
    counts: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
) -> Moments:
    """Return the moments after zero-padding each feature from ``counts`` values to ``row_count``."""
    observed_fraction = counts / row_count
    zero_fraction = (row_count - counts) / row_count
    mins = np.where(zero_fraction > 0, np.minimum(mins, 0), mins)
    maxs = np.where(zero_fraction > 0, np.maximum(maxs, 0), maxs)
    return Moments(
        row_count,
        observed_fraction * mean,
        observed_fraction * (variance + zero_fraction * mean * mean),
        mins,
        maxs,
    )
