"""Incrementally maintain category dictionaries and scaling statistics over a stream of labelled rows.

Both are streaming aggregations with one state row per category, and each micro-batch commits a full snapshot.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.sql import array_of, quoted
from tallyfold.layout import Layout
from tallyfold.operators.bounded import collect_at_most, create_small_dataframe
from tallyfold.operators.encoding import MAX_CATEGORIES, split_valid_rows
from tallyfold.operators.profiling import cells
from tallyfold.sources.commits import CommitFolder
from tallyfold.streaming.runner import Run


def records_schema(layout: Layout, numeric_type: str = "int") -> str:
    features = (
        f"{quoted(name)} {numeric_type if name in layout.numerics else 'string'}"
        for name in layout.features
    )
    return ", ".join(
        [f"{quoted(layout.id)} bigint", f"{quoted(layout.target)} string", *features]
    )


def track_categories(
    records: DataFrame, layout: Layout, output: str, config: Run
) -> StreamingQuery:
    """Maintain the index, row count and minimum id of each class and category. Null is a category but not a class.

    Like the batch encoder, the query fails when the dictionary exceeds ``MAX_CATEGORIES``.
    """
    spark = records.sparkSession
    sink = CommitFolder(spark, output)
    columns = (layout.target, *layout.categoricals)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        rows = [
            (columns[column_no], category_no, *row[1:])
            for column_no, group in groupby(
                _collect_sorted_features(df, "categories"),
                key=lambda row: row.column_no,
            )
            for category_no, row in enumerate(group)
        ]
        schema = "column_name string, category_no int, category string, row_count bigint, first_record_id bigint"
        sink.write(create_small_dataframe(spark, rows, schema).coalesce(1), batch_id)

    category_counts_df = (
        cells(records, columns, f"{quoted(layout.id)} AS id")
        .where("column_no > 0 OR value IS NOT NULL")
        .groupBy("column_no", col("value").alias("category"))
        .agg(count("*").alias("row_count"), F.min("id").alias("first_record_id"))
    )
    return config.start(category_counts_df, process_batch, "complete")


def track_scaling(
    records: DataFrame, layout: Layout, output: str, config: Run
) -> StreamingQuery:
    """Maintain the mean and scale of each feature over the valid rows.

    One-hot feature statistics are derived from counts alone, so a new category requires no backfill.
    """
    spark = records.sparkSession
    sink = CommitFolder(spark, output)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        features = _collect_sorted_features(df, "features")
        row_count = sum(row.size for row in features if row.column_no == 0)
        rows = [
            (feature_no, row_count, *_mean_and_scale(row, row_count))
            for feature_no, row in enumerate(features)
        ]
        schema = "feature_no int, row_count bigint, feature_mean double, feature_scale double"
        sink.write(create_small_dataframe(spark, rows, schema).coalesce(1), batch_id)

    num_exprs = (
        f"struct(string(NULL) AS category, double({quoted(name)}) AS number)"
        for name in layout.numerics
    )
    cat_exprs = (
        f"struct(string({quoted(name)}) AS category, double(NULL) AS number)"
        for name in layout.categoricals
    )
    stats_df = (
        split_valid_rows(records, layout.numerics, layout.target)[0]
        .selectExpr(
            f"posexplode({array_of([*num_exprs, *cat_exprs])}) AS (column_no, cell)"
        )
        .select("column_no", "cell.*")
        .groupBy("column_no", "category")
        .agg(
            count("*").alias("size"),
            avg("number").alias("mean"),
            expr("if(min(number) < max(number), stddev_pop(number), 1d) AS scale"),
        )
    )
    return config.start(stats_df, process_batch, "complete")


def _collect_sorted_features(df: DataFrame, description: str) -> list[Row]:
    rows = collect_at_most(df, MAX_CATEGORIES, description)
    return sorted(
        rows, key=lambda row: (row.column_no, row.category is None, row.category or "")
    )


def _mean_and_scale(feature: Row, row_count: int) -> tuple[float, float]:
    if feature.mean is not None:
        return feature.mean, feature.scale
    frequency = feature.size / row_count
    return frequency, math.sqrt(frequency * (1 - frequency)) or 1.0


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot of the category dictionary or scaling statistics."""
    return CommitFolder(spark, output).snapshot()
