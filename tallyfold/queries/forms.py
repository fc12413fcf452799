"""Queries that validate and profile form submissions and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.numbers import to_number
from tallyfold.operators import profiling, validation
from tallyfold.operators.tables import latest_per_key, deduplicate_by_id
from tallyfold.patients import PATIENTS
from tallyfold.plans.score import validate_forms
from tallyfold.queries.inputs import read_patient_form, read_table
from tallyfold.session import scratch_folder, ensure_min_partitions
from tallyfold.sources.json_requests import parse_requests

_TEXT_COLUMNS = ("full_name", *PATIENTS.features)


def _read_deduplicated_forms(
    spark: SparkSession, folder: str, columns: tuple[str, ...] = PATIENTS.features
) -> DataFrame:
    """Read the submissions, deduplicating redelivered rows by ``submission_id``."""
    return deduplicate_by_id(
        read_table(spark, folder, "submissions").select("submission_id", *columns),
        "submission_id",
    )


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse JSON requests into deduplicated rows with the training table's column types."""
    messages = ensure_min_partitions(
        read_table(spark, folder, "request_messages").select("message_id", "payload")
    )
    return deduplicate_by_id(
        parse_requests(messages, read_patient_form(spark, folder)).drop("payload"),
        "message_id",
    )


def last_row_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest form and the form count for each name. Null names are treated as empty strings."""
    submissions = read_table(spark, folder, "submissions").fillna({"full_name": ""})
    form_count_expr = "count(DISTINCT submission_id) AS form_count"
    latest_df = latest_per_key(
        submissions, ["full_name"], ["submitted_at", "submission_id"], form_count_expr
    )
    return latest_df.select(
        "full_name", "submission_id", "form_count", *PATIENTS.features
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing form fields with the template's default values."""
    return validation.apply_defaults(
        _read_deduplicated_forms(spark, folder), read_patient_form(spark, folder)
    )


def check_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Check each form for completeness and list its empty fields."""
    return validation.completeness(
        read_table(spark, folder, "submissions"), "submission_id", PATIENTS
    ).distinct()


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that violate their field's allowed-value, integer or range constraints."""
    submissions = ensure_min_partitions(read_table(spark, folder, "submissions"))
    return validation.violations(
        submissions, "submission_id", read_patient_form(spark, folder)
    ).distinct()


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected forms separately, and return each form's status and invalid fields."""
    submissions = read_table(spark, folder, "submissions")
    output_path = scratch_folder(spark, "validated")
    return validate_forms(
        submissions, read_patient_form(spark, folder), output_path
    ).selectExpr(
        "submission_id",
        "status",
        "size(faults) AS bad_count",
        "array_join(faults.field_name, ',') AS bad_fields",
    )


def assert_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each numeric field parses as a number in every form, with the first invalid value if not."""
    return profiling.check_numeric(
        read_table(spark, folder, "submissions"), "submission_id", PATIENTS.numerics
    )


def to_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each submitted numeric field as a number, returning null for unparseable values."""
    values = profiling.cells(
        _read_deduplicated_forms(spark, folder, PATIENTS.numerics),
        PATIENTS.numerics,
        "submission_id",
    )
    parse_expr = f"{to_number('value')} AS parsed"
    return values.selectExpr(
        "submission_id", profiling.column_name(PATIENTS.numerics), parse_expr
    )


def numeric_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of rows with a numeric value for each text column."""
    return profiling.numeric_ratios(
        read_table(spark, folder, "submissions"), _TEXT_COLUMNS
    )


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each text column's cardinality, which determines its one-hot encoded width."""
    return profiling.estimate_cardinality(
        read_table(spark, folder, "submissions"), _TEXT_COLUMNS
    )
