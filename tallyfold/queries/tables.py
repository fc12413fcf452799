"""Queries that preview, export and combine the labelled table and partner referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import tables
from tallyfold.patients import PATIENTS
from tallyfold.plans.merge import LABEL_ORDER, LabelledStore
from tallyfold.queries.inputs import patient_records, read_table
from tallyfold.session import scratch_folder, ensure_min_partitions
from tallyfold.sources import csv_export

_RECORD_COLUMNS = (PATIENTS.id, PATIENTS.target, *PATIENTS.features)


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten labelled records."""
    return tables.first_rows(
        patient_records(spark, folder).select(*_RECORD_COLUMNS), PATIENTS.id
    )


def last_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently appended labelled record."""
    return tables.last_rows(
        patient_records(spark, folder).select(*_RECORD_COLUMNS), PATIENTS.id
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the record ID and model features, numeric columns first, excluding the target."""
    return patient_records(spark, folder).select(
        PATIENTS.id, *PATIENTS.numerics, *PATIENTS.categoricals
    )


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the referrals as CSV and read the export back."""
    referrals = read_table(spark, folder, "referrals").select(
        "referral_id", "referral_note", *PATIENTS.features
    )
    export_path = scratch_folder(spark, "export")
    csv_export.write_csv(ensure_min_partitions(referrals), export_path)
    return csv_export.read_csv(spark, export_path, referrals.schema)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the referrals to the labelled table by column name and assign a global row index."""
    referrals = read_table(spark, folder, "referrals")
    combined_df = tables.append_by_name(
        patient_records(spark, folder), PATIENTS.id, referrals, "referral_id"
    )
    return combined_df.select(
        "row_no",
        PATIENTS.id,
        "referral_id",
        PATIENTS.target,
        "referral_note",
        *PATIENTS.features,
    )


def attach_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the referrals to their latest labels, keeping unmatched IDs from both sides."""
    labels = tables.latest_per_key(
        read_table(spark, folder, "referral_labels"), ["referral_id"], LABEL_ORDER
    )
    joined_df = tables.attach_labels(
        tables.replace_nan_with_null(read_table(spark, folder, "referrals")),
        labels,
        "referral_id",
    )
    return joined_df.select(
        "referral_id", "has_features", "has_label", *PATIENTS.features, "class_code"
    )


def merge_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert labelled partner referrals into the stored table in monthly batches and return the result."""
    referrals = read_table(spark, folder, "referrals")
    labels = read_table(spark, folder, "referral_labels")
    store = LabelledStore(spark, scratch_folder(spark, "labelled"), PATIENTS)
    store.start_from(patient_records(spark, folder), "patient_records")
    for month in tables.calendar_months(labels, "labelled_at"):
        store.merge(referrals, labels.where(month.begun & month.not_over))
    return store.read()
