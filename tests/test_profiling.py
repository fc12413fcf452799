from tallyfold.operators import profiling


def test_type_inference_skips_known_string_columns_and_includes_last_record(
    spark, monkeypatch
):
    records_df = spark.range(3_000, numPartitions=1).selectExpr(
        "'note ' || id AS note",
        "string(id) AS whole",
        "if(id = 2999, '0.5', '1') AS fraction",
        "if(id = 2999, 'many', '1') AS word",
        "if(id = 2999, 'TRUE', NULL) AS flag",
    )
    profiled_columns = []
    original_cells = profiling.cells
    monkeypatch.setattr(
        profiling,
        "cells",
        lambda df, columns: profiled_columns.append(columns)
        or original_cells(df, columns),
    )
    typed_df = profiling.with_inferred_types(records_df, records_df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert "note" not in profiled_columns[-1]
