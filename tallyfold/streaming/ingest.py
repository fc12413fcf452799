"""Streaming ingestion of CSV lines into a typed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.sql import quoted
from tallyfold.session import ensure_min_partitions, run_concurrently
from tallyfold.sources import csv_lines
from tallyfold.sources.commits import CommitFolder
from tallyfold.streaming.runner import Run

_OUTPUTS = ("stored", "rejected", "skipped")


def ingest_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    numeric_cols: Sequence[str],
    output: str,
    config: Run,
) -> StreamingQuery:
    """Route every line to ``stored`` (typed records), ``rejected`` (malformed) or ``skipped`` (headers, empty lines).

    Lines are processed independently, so a file's lines may arrive in different micro-batches and in any order.
    """
    spark = lines_df.sparkSession
    stored, rejected, skipped = (
        CommitFolder(spark, f"{output}/{name}") for name in _OUTPUTS
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        skipped_df = df.where(f"({csv_lines.HOLDS_DATA}) IS NOT TRUE").drop("line_text")
        run_concurrently(
            spark,
            lambda: stored.write(
                csv_lines.parse_records(
                    ensure_min_partitions(df), columns, numeric_cols
                ),
                batch_id,
            ),
            lambda: rejected.write(
                csv_lines.malformed_lines(df, len(columns)), batch_id
            ),
            lambda: skipped.write(skipped_df, batch_id),
        )
        run_concurrently(
            spark,
            stored.compact_if_due,
            rejected.compact_if_due,
            skipped.compact_if_due,
        )

    return config.start(lines_df, process_batch)


def ingest_summary(spark: SparkSession, output: str, target_col: str) -> DataFrame:
    """Return per-file counts of the lines in each output and of stored records with a null ``target_col``."""
    unlabelled_predicates = {"stored": f"{quoted(target_col)} IS NULL"}
    output_dfs = (
        CommitFolder(spark, f"{output}/{name}")
        .read()
        .selectExpr(
            "file_name",
            f"'{name}' AS fate",
            f"{unlabelled_predicates.get(name, 'false')} AS unlabelled",
        )
        for name in _OUTPUTS
    )
    count_exprs = (
        count_if(col("fate") == name).alias(f"{name}_count") for name in _OUTPUTS
    )
    lines_df = reduce(DataFrame.unionByName, output_dfs)
    return lines_df.groupBy("file_name").agg(
        *count_exprs, count_if("unlabelled").alias("unlabelled_count")
    )
