"""Profiling of string columns for numeric, null and non-numeric values. Each report scans its input once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyfold.functions.numbers import is_bigint, is_boolean, is_number
from tallyfold.functions.sql import array_of, quoted, value_at

# An HLL sketch with 2**14 registers has a relative error of about 0.8%.
_SKETCH_BITS = 14
_INFERENCE_SAMPLE_ROWS = 1_000


class NonNumericError(ValueError):
    """Raised when numeric feature columns contain non-numeric values."""


def cells(rows: DataFrame, columns: Sequence[str], *carried: str) -> DataFrame:
    """Unpivot to one row per cell, with the ``carried`` SQL expressions, ``column_no`` and a string ``value``."""
    values_sql = array_of(f"string({quoted(column)})" for column in columns)
    return rows.selectExpr(*carried, f"posexplode({values_sql}) AS (column_no, value)")


def column_name(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps the ``column_no`` from :func:`cells` to ``column_name``."""
    return f"{value_at(columns, 'column_no')} AS column_name"


def _aggregate_per_column(
    cells_df: DataFrame, *agg_exprs: str, also_by: Sequence[str] = ()
) -> DataFrame:
    return cells_df.groupBy(*also_by, "column_no").agg(*map(expr, agg_exprs))


def _fill_missing_columns(profile_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from the profile."""
    indices_df = profile_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    return indices_df.join(profile_df, "column_no", "left")


def numeric_ratios(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's numeric value count and its ratio to the row count (null for an empty table)."""
    counts_sql = array_of(
        f"count_if({is_number(quoted(column))})" for column in columns
    )
    totals_df = rows.selectExpr("count(*) AS row_count", f"{counts_sql} AS counts")
    return totals_df.selectExpr(
        "row_count", "posexplode(counts) AS (column_no, number_count)"
    ).selectExpr(
        column_name(columns),
        "row_count",
        "number_count",
        "try_divide(number_count, row_count) AS number_ratio",
    )


def infer_types(
    records: DataFrame, columns: Sequence[str], booleans: bool = False
) -> DataFrame:
    """Infer each column's narrowest type: bigint, double or string. Integer columns with nulls become double.

    With ``booleans``, a column containing only true and false (case-insensitive) is boolean rather than string.
    """
    profile_df = _aggregate_per_column(
        cells(records, columns).groupBy("column_no", "value").count(),
        f"every({is_bigint('value')}) AS whole",
        f"every(value IS NULL OR {is_number('value')}) AS numeric",
        f"every(value IS NULL OR {booleans} AND {is_boolean('value')}) AS flags",
        "sum(count) AS record_count",
        "sum(if(value IS NULL, count, 0)) AS missing_count",
    )
    profile_df = _fill_missing_columns(profile_df, columns).fillna(
        {"whole": True, "record_count": 0, "missing_count": 0}
    )
    type_sql = "CASE WHEN whole THEN 'bigint' WHEN numeric THEN 'double' WHEN flags THEN 'boolean' ELSE 'string' END"
    count_columns = "record_count", "missing_count"
    return profile_df.selectExpr(
        "column_no",
        column_name(columns),
        f"{type_sql} AS inferred_type",
        *count_columns,
    )


def with_inferred_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the types from :func:`infer_types`, including booleans.

    More rows cannot narrow a column inferred as string from a sample, so only the other columns get a full scan.
    """
    types = dict.fromkeys(columns)
    for df in (records.limit(_INFERENCE_SAMPLE_ROWS), records):
        if types:
            non_string_df = infer_types(df, list(types), booleans=True).where(
                "inferred_type != 'string'"
            )
            types = dict(non_string_df.select("column_name", "inferred_type").collect())
    return records.withColumns(
        {name: col(quoted(name)).cast(data_type) for name, data_type in types.items()}
    )


def infer_roles(
    records: DataFrame, columns: Sequence[str], threshold: float = 1.0
) -> DataFrame:
    """Classify each column as numeric or categorical and report its width after encoding.

    A column is numeric if the fraction of numeric values is at least ``threshold``, so by default a single null or
    non-numeric value makes it categorical. Nulls count as one category.
    """
    profile_df = _aggregate_per_column(
        cells(records, columns).groupBy("column_no", "value").count(),
        f"sum(if({is_number('value')}, count, 0)) / sum(count) AS number_ratio",
        "count(*) AS value_count",
    )
    return profile_df.withColumn(
        "numeric", col("number_ratio") >= threshold
    ).selectExpr(
        column_name(columns),
        "number_ratio",
        "if(numeric, 'numeric', 'categorical') AS column_role",
        "if(numeric, 1, value_count) AS prepared_width",
    )


def find_non_numeric_values(records: DataFrame, numerics: Sequence[str]) -> DataFrame:
    """Report the null and non-numeric values in ``numerics``, per ``file_name`` and column."""
    cells_df = cells(records, numerics, "file_name", "line_no").withColumn(
        "number", expr(is_number("value"))
    )
    profile_df = _aggregate_per_column(
        cells_df,
        "count(*) AS record_count",
        "count_if(value IS NULL) AS missing_count",
        "count_if(value IS NOT NULL AND NOT number) AS word_count",
        "min(if(number, NULL, line_no)) AS first_line_no",
        also_by=["file_name"],
    )
    return profile_df.where("first_line_no IS NOT NULL").selectExpr(
        "file_name",
        column_name(numerics),
        "record_count",
        "missing_count",
        "word_count",
        "first_line_no",
    )


def check_numeric(
    rows: DataFrame, id_column: str, numerics: Sequence[str], strict: bool = False
) -> DataFrame:
    """Report, per column, the ids whose values cannot be parsed as floats. Null and ``NaN`` are valid.

    With ``strict``, any invalid value raises :class:`NonNumericError`, which lists the failing columns.
    """
    cells_df = cells(rows, numerics, f"{quoted(id_column)} AS id")
    violations_df = _aggregate_per_column(
        cells_df.where(f"value != 'NaN' AND NOT {is_number('value')}"),
        "count(DISTINCT id) AS bad_count",
        "min(id) AS first_bad_id",
        "min_by(value, id) AS first_bad_value",
    )
    report_df = _fill_missing_columns(violations_df, numerics).selectExpr(
        column_name(numerics),
        "bad_count IS NULL AS passed",
        "coalesce(bad_count, 0) AS bad_count",
        "first_bad_id",
        "first_bad_value",
    )
    if strict and (failures := report_df.where("NOT passed").collect()):
        examples = sorted(
            f"{row.column_name} ({row.first_bad_value!r} at id {row.first_bad_id})"
            for row in failures
        )
        raise NonNumericError(
            f"these columns hold values that are no numbers: {', '.join(examples)}"
        )
    return report_df


def estimate_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count. Only one fixed-size HLL sketch per column and task is shuffled."""
    # Prefix every value because the sketch ignores empty strings.
    profiles_sql = array_of(
        f"struct(hll_sketch_estimate(hll_sketch_agg(concat('=', {column}), {_SKETCH_BITS})) AS category_count,"
        f" count({column}) < count(*) AS has_null)"
        for column in map(quoted, columns)
    )
    exploded_df = rows.selectExpr(f"{profiles_sql} AS profiles").selectExpr(
        "posexplode(profiles) AS (column_no, profile)"
    )
    return exploded_df.selectExpr(column_name(columns), "profile.*")
