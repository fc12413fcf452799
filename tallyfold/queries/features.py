"""Queries that encode, scale and split the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyfold.functions.numbers import is_finite
from tallyfold.operators import labels, splitting
from tallyfold.operators.bounded import create_small_dataframe
from tallyfold.operators.encoding import Encoder
from tallyfold.operators.labels import Classes
from tallyfold.operators.scaling import moments_by
from tallyfold.patients import PATIENTS
from tallyfold.plans.prepare import prepare_compact
from tallyfold.queries.inputs import (
    fit_patient_encoder,
    load_patient_dataset,
    patient_records,
    read_table,
)
from tallyfold.session import scratch_folder, ensure_min_partitions


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's feature names in order."""
    return fit_patient_encoder(spark, folder).feature_table(spark)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each record's categorical columns as a bit string with one character per category."""
    records_df = patient_records(spark, folder)
    return records_df.selectExpr(
        PATIENTS.id,
        f"{Encoder.fit(records_df, PATIENTS).indicator_text()} AS indicators",
    )


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """Align referrals to the training features, one row per feature value. Unseen categories encode as all zeros."""
    encoded_df = fit_patient_encoder(spark, folder).encode(
        ensure_min_partitions(read_table(spark, folder, "referrals"))
    )
    exploded_df = encoded_df.selectExpr(
        "referral_id", "posexplode(features) AS (feature_no, value)"
    )
    return exploded_df.selectExpr(
        "referral_id",
        "feature_no",
        f"if({is_finite('value')}, value, NULL) AS feature_value",
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Report referral categories absent from the training data, which would be silently encoded as zeros."""
    referrals_df = read_table(spark, folder, "referrals")
    unseen_df = fit_patient_encoder(spark, folder).unseen(referrals_df, "referral_id")
    row_share = (col("row_count") / referrals_df.agg(count("*")).scalar()).alias(
        "row_share"
    )
    return unseen_df.select(
        "column_name",
        "category",
        "row_count",
        row_share,
        col("first_id").alias("first_referral_id"),
    )


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's class name and class code."""
    records_df = patient_records(spark, folder).select(PATIENTS.id, PATIENTS.target)
    return records_df.withColumn(
        "class_code", Classes.fit(records_df, PATIENTS.target).code(PATIENTS.target)
    )


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the partner's class codes to class names. Unknown codes map to null."""
    label_encoder = Classes.fit(patient_records(spark, folder), PATIENTS.target)
    codes_df = read_table(spark, folder, "referral_labels").select(
        "referral_id", "class_code"
    )
    return codes_df.withColumn("class_name", label_encoder.name("class_code"))


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classes in order of first occurrence, which is the ensemble's tie-break order."""
    first_ids = labels.get_first_occurrences(
        patient_records(spark, folder), PATIENTS.target, PATIENTS.id
    )
    rows = [
        (name, first_id, index)
        for index, (name, first_id) in enumerate(first_ids.items())
    ]
    return create_small_dataframe(
        spark, rows, "target_class string, first_record_id bigint, seen_no int"
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled record with its balanced class weight."""
    records_df = patient_records(spark, folder).select(PATIENTS.id, PATIENTS.target)
    return labels.with_balanced_weights(records_df, PATIENTS.target).select(
        *records_df.columns, "class_size", "row_weight"
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise every encoded feature value using statistics from the training set only."""
    dataset = load_patient_dataset(spark, folder)
    moments = moments_by(dataset.rows.where("NOT is_test")).get(())
    scaled_sql = (
        moments.scaler.scaled("value", "feature_no") if moments else "double(NULL)"
    )
    exploded_df = dataset.rows.selectExpr(
        "row_id", "is_test", "posexplode(features) AS (feature_no, value)"
    )
    return exploded_df.selectExpr(
        "row_id AS record_id", "feature_no", "is_test", f"{scaled_sql} AS scaled_value"
    )


def fold_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's scaler parameters, fitted on the other four folds."""
    with load_patient_dataset(spark, folder).training(
        splitting.FOLD_COUNT
    ) as training_set:
        train_splits = [training_set.part(fold) for fold in range(splitting.FOLD_COUNT)]
    rows = [
        (fold, feature_index, train_split.row_count, mean, scale)
        for fold, train_split in enumerate(train_splits)
        for feature_index, (mean, scale) in enumerate(zip(*train_split.scaler))
    ]
    schema = "fold int, feature_no int, fit_rows bigint, feature_mean double, feature_scale double"
    return create_small_dataframe(spark, rows, schema)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically assign exactly 20% of the records to the test set."""
    return splitting.with_holdout(
        patient_records(spark, folder).select(PATIENTS.id), PATIENTS.id
    )


def approx_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign about 20% of the records to the test set. Assignments stay stable as the table grows."""
    return splitting.with_stable_holdout(
        patient_records(spark, folder).select(PATIENTS.id), PATIENTS.id
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled records to five shuffled folds, stratified by class."""
    labelled_df = (
        patient_records(spark, folder).select(PATIENTS.id, PATIENTS.target).dropna()
    )
    return splitting.with_folds(labelled_df, PATIENTS.id, PATIENTS.target)


def prepare_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same feature preparation on a different schema: orders joined with customers."""
    orders_df = read_table(spark, folder, "orders").join(
        read_table(spark, folder, "customer"), expr("o_custkey = c_custkey")
    )
    feature_columns = ["o_orderpriority", "o_totalprice", "c_mktsegment", "c_acctbal"]
    return prepare_compact(
        orders_df,
        "o_orderkey",
        "o_orderstatus",
        feature_columns,
        scratch_folder(spark, "orders"),
    )
