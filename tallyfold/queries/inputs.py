"""Readers for the input tables shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.models.training import Examples
from tallyfold.operators.encoding import Encoder, split_valid_rows
from tallyfold.operators.labels import get_first_occurrences
from tallyfold.operators.validation import Form
from tallyfold.patients import PATIENTS


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def patient_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_records")


def read_patient_form(spark: SparkSession, folder: str) -> Form:
    return Form.from_table(read_table(spark, folder, "form_fields"))


def fit_patient_encoder(spark: SparkSession, folder: str) -> Encoder:
    """Fit a feature encoder on the patient records that are valid for training."""
    valid_df, _ = split_valid_rows(
        patient_records(spark, folder), PATIENTS.numerics, PATIENTS.target
    )
    return Encoder.fit(valid_df, PATIENTS)


def load_patient_dataset(spark: SparkSession, folder: str) -> Examples:
    return Examples.from_table(patient_records(spark, folder), PATIENTS)


def get_tie_break_order(spark: SparkSession, folder: str) -> list[str]:
    return list(
        get_first_occurrences(
            patient_records(spark, folder), PATIENTS.target, PATIENTS.id
        )
    )
