"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from tallyfold.session import checkpoint, task_slots
from tallyfold.sources import files

# Maximum number of join keys to broadcast. Each key takes 16 bytes, so this bounds the broadcast size.
BROADCAST_KEYS = 1_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitise_text().alias("text"),
        *extra_columns,
    )


def text_hash() -> Column:
    """Hash the text as a secondary join key, so results match the right row when ``doc_id`` is null or duplicated."""
    return xxhash64(sanitise_text()).alias("text_hash")


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all task slots if too few partitions hold data, as with a single Parquet row group."""
    slots = task_slots(rows.sparkSession)
    non_empty_partitions = rows.select(spark_partition_id()).distinct().count()
    return rows.repartition(slots) if 2 * non_empty_partitions <= slots else rows


def filter_by_document_keys(
    documents: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against ``document_keys`` on ``doc_id`` and ``text_hash``.

    Small key sets are broadcast to avoid shuffling the text. Larger ones use a shuffle join.
    """
    keys = checkpoint(document_keys.select("doc_id", "text_hash"))
    keys = keys.toDF(*(f"{name}_{uuid.uuid4().hex}" for name in keys.columns))
    join_condition = col("doc_id").eqNullSafe(keys[0]) & (text_hash() == keys[1])
    return documents.join(
        broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, join_condition, how
    )


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` and join the results back onto each row.

    Unlike a window function, this never needs a whole group in one task: rows are partially aggregated before the
    shuffle, and checkpointing the aggregates lets Spark split the join's skewed partitions.
    """
    return rows.join(checkpoint(rows.groupBy(key).agg(*aggregates)), key)


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to the shared folder and returns a scan, valid until the context exits.

    Unlike a checkpoint, the Parquet table supports column pruning. Upstream shuffle files are cleaned up immediately.
    """
    with files.temporary_folder(spark, label) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            try:
                return files.materialize_parquet(rows, f"{folder}/{uuid.uuid4().hex}")
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)

        yield materialize
