"""Helpers for collecting, broadcasting and sampling data within size limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.functions.arrays import to_matrix

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 128 * 2**20


class SizeLimitError(ValueError):
    """Raised when data that must stay small, such as a category vocabulary, exceeds its size limit."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small aggregate, raising instead of truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return collected


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Collect ``df`` and mark it for broadcast if it has at most ``limit`` rows; otherwise return it unchanged."""
    head = df.take(limit + 1)
    if len(head) > limit:
        return df
    return broadcast(create_small_dataframe(df.sparkSession, head, df.schema))


def shuffled_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join between two DataFrames that grow with the input.

    Spark estimates size from the compressed source files and assumes one element per array, so it could otherwise
    mistake gigabytes of vectors for a few megabytes and broadcast them.
    """
    return left.join(right.hint("merge"), on, how)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small local collection, using Arrow to avoid starting Python workers to read it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def sample_vectors(rows: DataFrame, row_count: int, size: int, seed: int) -> np.ndarray:
    """Return the ``features`` of the ``size`` rows with the lowest ``row_id`` hashes, in hash order.

    Samples are only used to choose bin edges, kernel landmarks and search cells; models still train on every row.
    """
    unit_hash = xxhash64("row_id", lit(seed)) / 2.0**64 + 0.5
    candidates_df = rows.where(unit_hash <= (2 * size + 100) / max(row_count, 1))
    return to_matrix(
        candidates_df.orderBy(unit_hash, "row_id")
        .limit(size)
        .select("features")
        .toArrow()["features"]
    )
