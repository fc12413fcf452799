"""Deterministic holdout splits and folds, based on ids and a seed and independent of row order and partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, substring

from tallyfold.functions.hashing import shuffle_key
from tallyfold.functions.sql import quoted
from tallyfold.operators.tables import with_row_index

SEED = 42
TEST_FRACTION = 0.2
FOLD_COUNT = 5

# Each counting pass resolves this many more hex digits of the cutoff key, until its bucket is small enough to sort.
_DIGITS_PER_PASS = 3
_SORTABLE_ROWS = 100_000


def build_holdout_condition(
    rows: DataFrame, id_column: str, share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Build a predicate matching exactly ``share`` of the rows (rounded up), taking the lowest hash keys.

    The cutoff key is found by counting ids per key prefix, which avoids sorting or shuffling the table. Two
    counting passes are enough for a trillion rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    hash_key = expr(shuffle_key(id_column, seed, "split"))
    row_id = col(quoted(id_column))
    keyed_df = rows.select(hash_key.alias("key"), row_id.alias("id"))

    def get_bucket_counts(prefix: str) -> list:
        extended_prefix = substring("key", 1, len(prefix) + _DIGITS_PER_PASS)
        return sorted(
            keyed_df.where(col("key").startswith(prefix))
            .groupBy(extended_prefix)
            .count()
            .collect()
        )

    bucket_counts = get_bucket_counts("")
    cutoff_rank = math.ceil(
        sum(count for _, count in bucket_counts) * Fraction(str(share))
    )
    if cutoff_rank == 0:
        return lit(False)
    prefix, bucket_size, cutoff_rank = _find_bucket_by_rank(bucket_counts, cutoff_rank)
    while bucket_size > _SORTABLE_ROWS:
        if len(prefix) == 32:
            raise ValueError(f"{id_column} must be unique")
        prefix, bucket_size, cutoff_rank = _find_bucket_by_rank(
            get_bucket_counts(prefix), cutoff_rank
        )
    cutoff_key, cutoff_id = sorted(
        keyed_df.where(col("key").startswith(prefix)).collect()
    )[cutoff_rank - 1]
    return struct(hash_key, row_id.cast("bigint")) <= struct(
        lit(cutoff_key), lit(cutoff_id).cast("bigint")
    )


def _find_bucket_by_rank(bucket_counts: list, rank: int) -> tuple[str, int, int]:
    """Return the prefix and size of the bucket containing row ``rank`` (1-based), and the row's rank within it."""
    for prefix, bucket_size in bucket_counts:
        if rank <= bucket_size:
            return prefix, bucket_size, rank
        rank -= bucket_size
    raise ValueError("the table changed while it was being split")


def with_holdout(
    rows: DataFrame, id_column: str, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that marks an exact fraction of the rows."""
    return rows.withColumn(
        "is_test", build_holdout_condition(rows, id_column, share, seed)
    )


def with_stable_holdout(
    rows: DataFrame, id_column: str, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag about ``share`` of the rows as ``is_test``. Assignment is stable, as it depends only on the id and seed."""
    uniform_hash = (
        expr(
            f"bigint(conv(substr({shuffle_key(id_column, seed, 'split')}, 1, 13), 16, 10))"
        )
        / 16**13
    )
    return rows.withColumn("is_test", uniform_hash < share)


def with_folds(
    rows: DataFrame,
    id_column: str,
    target: str,
    fold_count: int = FOLD_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``fold`` column, assigned round-robin in order of class and hash key.

    Fold sizes differ by at most one, both overall and per class.
    """
    keyed_df = rows.withColumn("_key", expr(shuffle_key(id_column, seed, "fold")))
    indexed_df = with_row_index(keyed_df, [target, "_key", id_column], "fold").drop(
        "_key"
    )
    return indexed_df.withColumn("fold", (col("fold") % fold_count).cast("int"))
