import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.functions.arrays import from_binary, to_arrow, to_binary, to_matrix
from tallyfold.functions.distances import k_nearest
from tallyfold.functions.hashing import uniform
from tallyfold.functions.numbers import is_bigint, to_number, to_exact_int
from tallyfold.functions.sql import array_of, literal, index_of, quoted, value_at
from tests.support import make_df


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, f"v {data_type}", *zip(values))
        .selectExpr(expression)
        .collect()
    ]


def test_to_number_parses_numeric_strings(spark):
    cases = {
        " 1 ": 1,
        "+1": 1,
        "01": 1,
        "1.": 1,
        "1e0": 1,
        ".5": 0.5,
        "1E-3": 0.001,
        "-2.5e+2": -250,
    }
    cases |= {
        "inf": math.inf,
        "-Infinity": -math.inf,
        " +INF": math.inf,
        "1e999": math.inf,
        "9" * 400: math.inf,
    }
    assert evaluate(spark, to_number("v"), cases) == list(cases.values())


def test_to_number_returns_null_for_invalid_strings(spark):
    invalid_values = [None, "", " ", "NaN", "1d", "1f", "1_000", "0x1F", "12,5"]
    invalid_values += ["١٢", "1\n", "\t1", ".", "e3", "1e", "- 1", "ınf"]
    assert evaluate(spark, to_number("v"), invalid_values) == [None] * len(
        invalid_values
    )


def test_integer_checks_reject_fractional_and_out_of_range_values(spark):
    doubles = [45.0, -0.0, 30.5, 2.0**31 - 1, 2.0**31, -(2.0**31), math.inf, math.nan]
    assert evaluate(spark, to_exact_int("v"), doubles, "double") == [
        45,
        0,
        None,
        2**31 - 1,
        None,
        -(2**31),
        None,
        None,
    ]
    strings = [str(2**63 - 1), str(2**63), " +7 ", "7.0", None]
    assert evaluate(spark, is_bigint("v"), strings) == [True, False, True, False, False]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text()))
def test_strings_round_trip_as_sql_literals(spark, texts):
    texts = [*texts, "it's", "a\\", "\\u0041", "${spark.master}", "50\\%", "\x00", "😀"]
    assert spark.range(1).selectExpr(array_of(map(literal, texts))).first()[0] == texts


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0] == 0


def test_constant_lookups_return_null_when_not_found(spark):
    assert evaluate(spark, index_of(["a", "b"], "v"), ["b", "B", None]) == [
        1,
        None,
        None,
    ]
    assert evaluate(spark, value_at(["a", "b"], "v"), [1, 2, -1, None], "int") == [
        "b",
        None,
        None,
        None,
    ]
    assert evaluate(spark, index_of([], "v"), ["a"]) == [None]


def test_bucketed_lookup_handles_large_dictionaries(spark):
    names = [f"é'{i}" for i in range(500)]
    numbers = list(range(-300, 300, 3))
    assert evaluate(spark, index_of(names, "v"), [*names, "other", None]) == [
        *range(500),
        None,
        None,
    ]
    assert evaluate(spark, index_of(numbers, "v"), [*numbers, 1], "bigint") == [
        *range(200),
        None,
    ]


def test_matrices_round_trip_through_sliced_arrow_arrays():
    matrix = np.arange(12.0).reshape(4, 3)
    assert (to_matrix(to_arrow(matrix)[1:3]) == matrix[1:3]).all()
    assert (
        from_binary(pa.chunked_array([to_binary(matrix)[1:3]]), np.float64)
        == matrix[1:3]
    ).all()


def test_hash_samples_are_uniform_and_uncorrelated_across_salts():
    first, second = uniform(np.arange(-50_000, 50_000), np.array([[0], [1]]))
    assert np.histogram(first, 10, (0, 1))[0] == pytest.approx(10_000, rel=0.05)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    point_count=st.integers(1, 600),
    k=st.integers(1, 12),
    offset=st.sampled_from([0, 1e3, 1e7]),
    outlier=st.sampled_from([0, 1e9, 1e25, 1e200]),
)
def test_k_nearest_matches_brute_force(seed, point_count, k, offset, outlier):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(0, 4, (count, 5)) / 3 + offset for count in (point_count, 40)
    )
    queries[0, 0] += outlier
    points[0, 1] += outlier
    ids = rng.permutation(point_count)
    with np.errstate(over="ignore", invalid="ignore"):
        _, actual, _ = k_nearest(queries, points, ids, k)
        expected = [
            np.lexsort((ids, ((query - points) ** 2).sum(axis=1).round(9)))[:k]
            for query in queries
        ]
    assert actual.tolist() == np.concatenate(expected).tolist()
