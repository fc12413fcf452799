"""Utilities for indexing, appending and joining keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    trunc,
)
from pyspark.sql.types import DoubleType, FloatType

from tallyfold.functions.numbers import nan_to_null
from tallyfold.functions.sql import array_of, quoted
from tallyfold.operators.bounded import collect_at_most
from tallyfold.session import checkpoint

# monotonically_increasing_id stores the row's offset in its partition in the low 33 bits, and the partition id above.
ROW_OFFSET_BITS = 33
_MAX_MONTHS = 12_000


class Month(NamedTuple):
    """A calendar month ("YYYY-MM") with bounds on the time column that support Parquet predicate pushdown."""

    name: str
    begun: Column
    not_over: Column


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str = "row_no"
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, whose last column must be unique.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding partitions.
    A skewed leading key is still spread over many partitions. The checkpoint pins the sampled range boundaries,
    so losing an executor cannot change the indices.
    """
    sort_keys = [quoted(column) for column in order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = checkpoint(
        sorted_df.withColumn(index_column, monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({quoted(index_column)}, {ROW_OFFSET_BITS}))"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset_sql = f"{array_of(f'{offset}L' for offset in offsets)}[{partition_id_sql}]"
    return indexed_df.withColumn(
        index_column,
        expr(f"{offset_sql} + ({quoted(index_column)} & {2**ROW_OFFSET_BITS - 1})"),
    )


def first_rows(df: DataFrame, id_column: str, count: int = 10) -> DataFrame:
    """Return the rows with the lowest ids as a preview."""
    return df.orderBy(quoted(id_column)).limit(count)


def last_rows(df: DataFrame, id_column: str, count: int = 1) -> DataFrame:
    """Return the rows with the highest ids, which are the most recently appended."""
    return df.orderBy(desc(quoted(id_column))).limit(count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus any SQL aggregates in ``extra_aggs``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns_sql = ", ".join(
        quoted(column) for column in df.columns if column not in keys
    )
    latest_sql = f"max_by(struct({value_columns_sql}), struct({', '.join(map(quoted, order_by))})) AS _latest"
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        *map(expr, (latest_sql, *extra_aggs))
    )
    return latest_df.select(
        *(
            "_latest.*" if column == "_latest" else quoted(column)
            for column in latest_df.columns
        )
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, assuming rows with the same id are exact duplicates.

    Spark also applies the rank limit before the shuffle, and this outperforms ``dropDuplicates`` on wide string rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(quoted(id_column)).orderBy(quoted(id_column))
    )
    return df.withColumn("_copy_no", row_number).where("_copy_no = 1").drop("_copy_no")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    return df.selectExpr(
        *(
            (
                f"{nan_to_null(quoted(field.name))} AS {quoted(field.name)}"
                if isinstance(field.dataType, (DoubleType, FloatType))
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def append_by_name(
    base_df: DataFrame, base_id_column: str, batch_df: DataFrame, batch_id_column: str
) -> DataFrame:
    """Append ``batch_df`` to ``base_df``, each ordered by id, and add a zero-based ``row_no``.

    Columns are matched by name and widened to a common type. Columns missing from either side are filled with null.
    """
    tagged_base_df, tagged_batch_df = (
        df.selectExpr(f"{source_index} AS _part", f"{quoted(id_column)} AS _id", "*")
        for source_index, (df, id_column) in enumerate(
            [(base_df, base_id_column), (batch_df, batch_id_column)]
        )
    )
    combined_df = replace_nan_with_null(
        tagged_base_df.unionByName(tagged_batch_df, allowMissingColumns=True)
    )
    return with_row_index(combined_df, ["_part", "_id"]).drop("_part", "_id")


def attach_labels(
    features_df: DataFrame, labels_df: DataFrame, id_column: str
) -> DataFrame:
    """Full outer join features with labels and flag unmatched rows. Ids must be unique on both sides."""
    joined_df = features_df.withColumn("has_features", lit(True)).join(
        labels_df.withColumn("has_label", lit(True)), id_column, "full"
    )
    return joined_df.fillna(False, ["has_features", "has_label"])


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent content hash, used to check that a checkpoint matches its input."""
    count, digest = df.selectExpr(
        "count(*)", f"pmod(sum(cast(xxhash64(*) AS decimal(28))), {2**63})"
    ).first()
    return f"{count}-{int(digest or 0):x}"


def calendar_months(df: DataFrame, time_column: str) -> list[Month]:
    """Return the distinct months in ``time_column`` in chronological order."""
    timestamp = col(quoted(time_column))
    time_type = df.schema[time_column].dataType
    month_starts_df = (
        df.select(trunc(timestamp.cast("date"), "month")).dropna().distinct()
    )
    return [
        Month(
            month_start.isoformat()[:7],
            timestamp >= lit(month_start).cast(time_type),
            timestamp < add_months(lit(month_start), 1).cast(time_type),
        )
        for (month_start,) in sorted(
            collect_at_most(month_starts_df, _MAX_MONTHS, "months")
        )
    ]
