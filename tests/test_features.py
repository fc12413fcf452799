import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyfold.layout import Layout
from tallyfold.models.training import Examples
from tallyfold.operators import bounded, encoding, splitting, tables
from tallyfold.operators.encoding import Encoder, split_valid_rows
from tallyfold.operators.labels import (
    Classes,
    get_first_occurrences,
    with_balanced_weights,
)
from tallyfold.operators.scaling import moments_by, merge_moments
from tests.support import make_df, collect_sorted_rows

SINGLE_CATEGORICAL_LAYOUT = Layout("id", "target", ("c",), ())


def test_null_is_last_category_and_unseen_values_encode_as_zeros(spark):
    encoder = Encoder.fit(
        make_df(spark, "c string", ("b",), (None,), ("a",), ("B",), ("",)),
        SINGLE_CATEGORICAL_LAYOUT,
    )
    assert [feature.name for feature in encoder.features] == [
        "c_",
        "c_B",
        "c_a",
        "c_b",
        "c_nan",
    ]
    batch_df = make_df(spark, "id int, c string", (1, "a"), (2, None), (3, "z"))
    assert collect_sorted_rows(
        encoder.encode(batch_df), "id", "features", encoder.indicator_text()
    ) == [
        (1, [0, 0, 1, 0, 0], "00100"),
        (2, [0, 0, 0, 0, 1], "00001"),
        (3, [0, 0, 0, 0, 0], "00000"),
    ]
    assert collect_sorted_rows(encoder.unseen(batch_df, "id")) == [("c", "z", 1, 3)]


def test_encodes_high_cardinality_column(spark):
    df = spark.range(3_000).selectExpr("id", "lpad(string(id), 4, '0') AS c")
    encoded_df = Encoder.fit(df, SINGLE_CATEGORICAL_LAYOUT).encode(df)
    assert (
        encoded_df.where(
            "array_position(features, 1d) = id + 1 AND size(features) = 3000"
        ).count()
        == 3_000
    )


def test_rejects_column_exceeding_max_categories(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 10)
    with pytest.raises(bounded.SizeLimitError, match="categories"):
        Encoder.fit(
            spark.range(11).selectExpr("string(id) AS c"), SINGLE_CATEGORICAL_LAYOUT
        )


def test_encode_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="n, d"):
        Encoder(["n"], {"c": ["a"], "d": ["a"]}).encode(make_df(spark, "c string"))


def test_rejects_reserved_column_names():
    with pytest.raises(ValueError, match="Features"):
        Layout("id", "target", ("Features",), ())


def test_invalid_rows_include_rejection_reason(spark):
    rows = [
        (1, "a", 0.0),
        (2, None, 1.0),
        (3, "a", math.nan),
        (4, None, None),
        (5, "a", -math.inf),
    ]
    valid_df, invalid_df = split_valid_rows(
        make_df(spark, "id int, t string, n double", *rows), ["n"], "t"
    )
    assert collect_sorted_rows(valid_df, "id") == [(1,)]
    assert collect_sorted_rows(invalid_df, "id", "reason") == [
        (2, "lacks t"),
        (3, "lacks n"),
        (4, "lacks t, n"),
        (5, "lacks n"),
    ]


def test_integer_classes_sort_numerically(spark):
    df = make_df(spark, "id int, t int", (1, 10), (2, 2), (3, 1), (4, None), (5, 10))
    assert Classes.fit(df, "t").names == [1, 2, 10]
    assert list(get_first_occurrences(df, "t", "id")) == [10, 2, 1]


def test_balanced_weights(spark):
    weighted_df = with_balanced_weights(
        make_df(spark, "t string", *zip(["a", "a", "a", "b", None])), "t"
    )
    assert collect_sorted_rows(weighted_df.distinct()) == [
        ("a", 3, pytest.approx(2 / 3)),
        ("b", 1, 2.0),
    ]


def test_dataframe_over_limit_is_not_broadcast(spark):
    df = spark.range(20)
    assert bounded.broadcast_if_small(df, limit=19) is df
    assert collect_sorted_rows(
        bounded.broadcast_if_small(df, limit=20)
    ) == collect_sorted_rows(df)


def test_pooled_scaler_uses_population_std_and_leaves_constant_features_unscaled(spark):
    df = make_df(
        spark,
        "fold int, features array<double>",
        (0, [1, 0.1]),
        (1, [2, 0.1]),
        (1, [3, 0.1]),
    )
    scaler = merge_moments(moments_by(df, "fold").values()).scaler
    assert scaler.apply(np.array([[1, 0.1], [3, 4.1]])) == pytest.approx(
        np.array([[-1.224745, 0], [1.224745, 4]])
    )


def test_holdout_rows_do_not_leak_into_scaler(spark):
    df = spark.range(50).selectExpr("id", "id % 2 AS t", "double(id) AS `x.y`")
    dataset = Examples.from_table(df, Layout.from_schema(df.schema, "id", "t"))
    with dataset.training(5) as training_set:
        folds = dict(collect_sorted_rows(training_set.rows, "row_id", "fold"))
        assert len(folds) == 40 and not set(folds) & {
            row_id for (row_id,) in collect_sorted_rows(dataset.test, "row_id")
        }
        assert training_set.part(3).scaler.mean == pytest.approx(
            np.mean([i for i, fold in folds.items() if fold != 3])
        )


@pytest.mark.parametrize("row_count", [0, 1, 11, 15, 30_000])
def test_holdout_selects_rows_with_lowest_hashes(spark, monkeypatch, row_count):
    monkeypatch.setattr(splitting, "_SORTABLE_ROWS", 2)
    split_df = splitting.with_holdout(spark.range(row_count, numPartitions=3), "id")
    ranked_ids = sorted(
        range(row_count),
        key=lambda row_id: hashlib.md5(f"42:split:{row_id}".encode()).hexdigest(),
    )
    assert collect_sorted_rows(split_df.where("is_test"), "id") == sorted(
        zip(ranked_ids[: -(-row_count // 5)])
    )


def test_stable_holdout_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        collect_sorted_rows(splitting.with_stable_holdout(spark.range(count), "id"))
        for count in (5_000, 10_000)
    )
    assert after[:5_000] == before
    assert sum(is_test for _, is_test in after) == pytest.approx(2_000, abs=200)


def test_folds_are_round_robin_across_classes_regardless_of_partitioning(spark):
    df = spark.range(15).selectExpr("id", "if(id < 7, 'a', 'b') AS t")
    assignments = collect_sorted_rows(splitting.with_folds(df, "id", "t"))
    sizes = Counter((label, fold) for _, label, fold in assignments)
    assert [[sizes[label, fold] for fold in range(5)] for label in "ab"] == [
        [2, 2, 1, 1, 1],
        [1, 1, 2, 2, 2],
    ]
    assert (
        collect_sorted_rows(splitting.with_folds(df.repartition(4), "id", "t"))
        == assignments
    )


def test_row_index_spreads_skewed_leading_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(9_000)
        .selectExpr("id", "if(id < 8000, 'hot', 'rare') AS key")
        .repartition(5)
    )
    indexed_df = tables.with_row_index(df, ["key", "id"])
    assert indexed_df.where("row_no = id").count() == 9_000
    assert (
        indexed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_000
    )
    assert tables.with_row_index(df.where("id < 0"), ["key", "id"]).count() == 0


def test_latest_per_key_ranks_null_lowest(spark):
    df = make_df(
        spark,
        "key int, at int, code int",
        (1, 1, 9),
        (1, 2, None),
        (1, 2, -1),
        (2, 5, None),
    )
    assert collect_sorted_rows(tables.latest_per_key(df, ["key"], ["at", "code"])) == [
        (1, 2, -1),
        (2, 5, None),
    ]


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.range(100)
    assert tables.fingerprint(df) == tables.fingerprint(df.repartition(3))
    assert tables.fingerprint(df) != tables.fingerprint(spark.range(1, 101))
