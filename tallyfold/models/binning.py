"""Candidate split thresholds for tree models. Trees only compare values, so features need no standardisation.

Each feature is summarised over all rows as a histogram of *intervals*, each with a minimum, a maximum and an exact
count. Intervals that are too coarse are split into equal-width subintervals and recounted, usually once or twice.
Unlike a quantile sketch, this gives deterministic bin edges, and unlike sampling, it never misses a rare value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import to_matrix
from tallyfold.models.training import TrainingSet

MAX_BINS = 32
_SUBINTERVAL_COUNT = 256
# An interval needs no further refinement once it holds at most a quarter of a bin's weight.
_MAX_INTERVAL_FRACTION = 1 / (4 * MAX_BINS)


class _ValueIntervals(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    @property
    def is_coarse(self) -> np.ndarray:
        needs_refinement = (len(self.low) < MAX_BINS) | (
            self.count > _MAX_INTERVAL_FRACTION * self.weights.sum()
        )
        return (self.low < self.high) & needs_refinement

    @property
    def weights(self) -> np.ndarray:
        """Interval counts, with any single value capped at one bin's weight so it cannot use up the other bins."""
        weights = self.count
        for _ in range(MAX_BINS if len(weights) > MAX_BINS else 0):
            weights = np.where(
                self.low < self.high,
                weights,
                np.minimum(weights, weights.sum() / MAX_BINS),
            )
        return weights

    def edges(self) -> np.ndarray:
        midpoints = self.high[:-1] / 2 + self.low[1:] / 2
        if len(midpoints) < MAX_BINS:
            return midpoints
        cumulative_weights = self.weights.cumsum()
        quantile_indices = np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, MAX_BINS) / MAX_BINS,
        )
        return np.unique(midpoints[np.minimum(quantile_indices, len(midpoints) - 1)])


def fit_edges(training: TrainingSet, held_out: int | None = None) -> np.ndarray:
    """Compute ascending bin edges for each feature, padded with infinity.

    Low-cardinality features get an edge between each pair of adjacent values. Other features get edges at quantiles.
    """
    moments = training.part(held_out).moments
    intervals_by_feature = [
        _ValueIntervals(*np.c_[[low, high, moments.row_count]])
        for low, high in zip(moments.lowest, moments.highest)
    ]
    while to_refine := {
        feature: intervals
        for feature, intervals in enumerate(intervals_by_feature)
        if intervals.is_coarse.any()
    }:
        for feature, refined in zip(
            to_refine, _refine_intervals(training.without(held_out), to_refine)
        ):
            intervals_by_feature[feature] = refined
    edges = np.full((training.width, MAX_BINS - 1), np.inf)
    for feature, feature_edges in enumerate(
        map(_ValueIntervals.edges, intervals_by_feature)
    ):
        edges[feature, : len(feature_edges)] = feature_edges
    return edges


def to_bins(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to a one-byte bin index: the number of that feature's edges below the value."""
    bins = (vectors > edges[:, 0]).astype(np.uint8)
    for feature in np.flatnonzero(np.isfinite(edges[:, 1])):
        bins[:, feature] = np.searchsorted(edges[feature], vectors[:, feature])
    return bins


class BinEncoding(NamedTuple):
    """Bit-packing layout of a row's bin indices: each feature's ``byte`` index, bit ``shift`` and width in ``bits``."""

    byte: np.ndarray
    shift: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, edges: np.ndarray) -> BinEncoding:
        """Assign features to bytes using first-fit decreasing on their bit widths."""
        bits = np.array(
            [
                max(count.bit_length(), 1)
                for count in np.isfinite(edges).sum(axis=1).tolist()
            ],
            np.uint8,
        )
        byte = np.zeros(len(bits), int)
        shift = np.zeros_like(bits)
        used_bits = np.zeros_like(bits)
        for feature in np.argsort(8 - bits, kind="stable"):
            byte[feature] = (used_bits + bits[feature] <= 8).argmax()
            shift[feature] = used_bits[byte[feature]]
            used_bits[byte[feature]] += bits[feature]
        return cls(byte, shift, bits)

    @property
    def byte_count(self) -> int:
        return int(self.byte.max()) + 1

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Bit-pack bin indices into an array of shape (bytes, rows)."""
        packed = np.zeros((self.byte_count, len(bins)), np.uint8)
        for column, byte, shift in zip(bins.T, self.byte, self.shift):
            packed[byte] |= column << shift
        return packed

    def unpack(
        self, packed: np.ndarray, features: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        """Unpack the bin indices of the given features (all by default) into an array of shape (features, rows)."""
        return (
            packed[self.byte[features]] >> self.shift[features, None]
            & (1 << self.bits[features, None]) - 1
        )


def _refine_intervals(
    rows: DataFrame, intervals_by_feature: dict[int, _ValueIntervals]
) -> Sequence[_ValueIntervals]:
    """Return the given features' intervals, with each coarse interval replaced by its non-empty subintervals."""
    widths = {
        feature: np.where(intervals.is_coarse, intervals.high - intervals.low, np.inf)
        for feature, intervals in intervals_by_feature.items()
    }
    lower_bounds = {
        feature: intervals.low for feature, intervals in intervals_by_feature.items()
    }

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            histograms = []
            for feature, low in lower_bounds.items():
                values = np.sort(vectors[:, feature])
                interval_ids = low.searchsorted(values, side="right") - 1
                subinterval_ids = interval_ids * (_SUBINTERVAL_COUNT + 1) + (
                    (values - low[interval_ids])
                    / widths[feature][interval_ids]
                    * _SUBINTERVAL_COUNT
                ).astype(int)
                subinterval_ids, starts, counts = np.unique(
                    subinterval_ids, return_index=True, return_counts=True
                )
                histograms.append(
                    [
                        np.full(len(subinterval_ids), feature),
                        subinterval_ids,
                        values[starts],
                        values[starts + counts - 1],
                        counts,
                    ]
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*histograms))),
                ["feature", "part", *_ValueIntervals._fields],
            )

    interval_stats = (
        rows.select("features")
        .mapInArrow(
            compute_histograms,
            "feature bigint, part bigint, low double, high double, count bigint",
        )
        .groupBy("feature", "part")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("count").alias("count"),
        )
        .toArrow()
        .sort_by([("feature", "ascending"), ("part", "ascending")])
    )
    feature_starts = np.flatnonzero(np.diff(interval_stats["feature"].to_numpy())) + 1
    return list(
        map(
            _ValueIntervals,
            *(
                np.split(interval_stats[name].to_numpy(), feature_starts)
                for name in _ValueIntervals._fields
            ),
        )
    )
