"""Streaming results must match a single batch run despite out-of-order input and restarts."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyfold.patients import PATIENTS
from tallyfold.plans.train import fit_ensemble
from tallyfold.queries import inputs
from tallyfold.streaming import statistics, votes
from tallyfold.streaming.runner import Run, read_stream


def test_category_stream_fails_when_max_categories_is_exceeded(
    spark, small_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(statistics, "MAX_CATEGORIES", 10)
    path = inputs.table_path(small_folder, "patient_records")
    config = Run(f"{tmp_path}/progress")
    records_df = read_stream(spark, path, statistics.records_schema(PATIENTS))
    with pytest.raises(StreamingQueryException, match="more than 10 categories"):
        statistics.track_categories(
            records_df, PATIENTS, f"{tmp_path}/out", config
        ).awaitTermination()
