import pytest
from tallyfold.operators import profiling
from tests.support import make_df, collect_sorted_rows


def make_forms_df(spark, *rows):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return make_df(
        spark, "id bigint, age string, gain string, smoker string", *rows_with_ids
    )


def test_single_null_makes_column_categorical(spark):
    df = make_df(
        spark,
        "a string, b string, c string",
        *zip("1234", ["1", "2", None, "4"], "x1yx")
    )
    assert collect_sorted_rows(profiling.infer_roles(df, "abc")) == [
        ("a", 1.0, "numeric", 1),
        ("b", 0.75, "categorical", 4),
        ("c", 0.25, "categorical", 3),
    ]
    assert collect_sorted_rows(
        profiling.infer_roles(df, "b", threshold=0.7), "column_role"
    ) == [("numeric",)]
    assert [
        row[2] for row in collect_sorted_rows(profiling.infer_types(df, "abc"))
    ] == ["bigint", "double", "string"]


def test_profiling_handles_empty_dataframe(spark):
    assert collect_sorted_rows(
        profiling.numeric_ratios(make_forms_df(spark), ["age"])
    ) == [("age", 0, 0, None)]
    assert collect_sorted_rows(
        profiling.check_numeric(make_forms_df(spark), "id", ["age"])
    ) == [("age", True, 0, None, None)]
    assert collect_sorted_rows(
        profiling.estimate_cardinality(make_forms_df(spark), ["age"])
    ) == [("age", 0, False)]
    assert collect_sorted_rows(
        profiling.infer_types(make_forms_df(spark), ["age"])
    ) == [(0, "age", "bigint", 0, 0)]
    assert (
        collect_sorted_rows(profiling.infer_roles(make_forms_df(spark), ["age"])) == []
    )
