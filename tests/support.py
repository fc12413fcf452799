"""Shared test helpers."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tallyfold.models.training import TrainingSet
from tallyfold.operators.bounded import create_small_dataframe


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, left, right in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            differences = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differences[:5], name


def make_df(spark, schema: str, *rows):
    return create_small_dataframe(spark, rows, schema)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def make_vector_df(spark, vectors: np.ndarray, labels: np.ndarray, fold_count: int = 1):
    """Build a model input DataFrame with zero-based row IDs and round-robin fold assignment."""
    examples = enumerate(zip(labels, np.asarray(vectors, float).tolist()))
    rows = [
        (row_id, label, row_id % fold_count, vector)
        for row_id, (label, vector) in examples
    ]
    return make_df(
        spark, "row_id bigint, label int, fold int, features array<double>", *rows
    )


def make_training_set(
    spark,
    vectors: np.ndarray,
    labels: np.ndarray,
    fold_count: int = 1,
    class_count: int = 0,
):
    return TrainingSet(
        make_vector_df(spark, vectors, labels, fold_count),
        class_count or int(max(labels)) + 1,
    )


def make_blobs(row_count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate three overlapping, imbalanced classes with a constant feature and two collinear indicators."""
    rng = np.random.default_rng(seed)
    labels = rng.choice(3, row_count, p=[0.6, 0.3, 0.1])
    numeric_features = rng.normal(size=(row_count, 3)) + 2 * np.eye(3)[labels]
    flag = rng.random(row_count) < 0.2 + 0.25 * labels
    return (
        np.c_[numeric_features * [1, 10, 100], np.full(row_count, 7), flag, ~flag],
        labels,
    )


def collect_predictions(
    model, spark, vectors: np.ndarray, field: str = "code"
) -> np.ndarray:
    """Return one field of the model's predictions, in input order."""
    df = make_vector_df(spark, vectors, np.zeros(len(vectors), int))
    return np.array(
        [
            value
            for _, value in collect_sorted_rows(
                model.predict(df), "row_id", f"answer.{field}"
            )
        ]
    )
