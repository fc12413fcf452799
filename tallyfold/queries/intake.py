"""Queries that parse, profile and preprocess the raw CSV exports in ``intake_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import profiling
from tallyfold.operators.tables import with_row_index
from tallyfold.patients import INTAKE_COLUMNS, PATIENTS
from tallyfold.plans.prepare import prepare_csv
from tallyfold.queries.inputs import read_table
from tallyfold.session import scratch_folder, ensure_min_partitions
from tallyfold.sources import csv_lines, files


def _read_intake_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_records(
        ensure_min_partitions(read_table(spark, folder, "intake_lines")), INTAKE_COLUMNS
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse data lines into typed rows. Malformed lines are flagged and quarantined with their file and line number."""
    lines = read_table(spark, folder, "intake_lines")
    files.materialize_parquet(
        csv_lines.malformed_lines(lines, len(INTAKE_COLUMNS)),
        scratch_folder(spark, "malformed"),
    )
    return csv_lines.parse_lines(
        ensure_min_partitions(lines), INTAKE_COLUMNS, PATIENTS.numerics
    ).drop("line_no")


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type from all of its values."""
    return profiling.infer_types(_read_intake_records(spark, folder), INTAKE_COLUMNS)


def csv_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a global row index across all files, since the records have no ID, and write the indexed records."""
    records = csv_lines.record_lines(
        read_table(spark, folder, "intake_lines"), len(INTAKE_COLUMNS)
    )
    indexed_df = files.materialize_parquet(
        with_row_index(records, csv_lines.FILE_ORDER), scratch_folder(spark, "numbered")
    )
    return indexed_df.select("line_id", "file_name", "line_no", "row_no")


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each raw column as numeric or categorical and report its encoded width."""
    return profiling.infer_roles(_read_intake_records(spark, folder), PATIENTS.features)


def numeric_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the files and lines whose missing or non-numeric values would make a numeric column categorical."""
    return profiling.find_non_numeric_values(
        _read_intake_records(spark, folder), PATIENTS.numerics
    )


def prepare_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared table as CSV and return the written data in sparse format."""
    lines = read_table(spark, folder, "intake_lines")
    output_path = scratch_folder(spark, "prepared")
    prepared = prepare_csv(lines, output_path, PATIENTS.target, INTAKE_COLUMNS)
    return (
        prepared.sparse()
        .drop("column_name")
        .withColumnsRenamed({"row_id": "line_id", "target": PATIENTS.target})
    )
