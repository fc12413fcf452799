import csv
import io
import json
import math
import random

import pytest
from tallyfold.sources import files
from tests.support import make_df, collect_sorted_rows


def make_csv_edge_case_strings(count, alphabet):
    """Generate short random strings from `alphabet` to exercise CSV special characters."""
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(count)]


def make_messages_df(spark, payloads):
    return make_df(spark, "message_id bigint, payload string", *enumerate(payloads))


def test_materialize_parquet_can_overwrite_its_source(spark, tmp_path):
    source_df = files.materialize_parquet(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(
        files.materialize_parquet(source_df.where("id > 0"), str(tmp_path))
    ) == [(1,), (2,)]


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "marker.json").write_text('{"inputs": "ab')
    assert files.read_marker(spark, str(tmp_path / "marker.json")) is None
    assert files.read_marker(spark, str(tmp_path / "other.json")) is None
