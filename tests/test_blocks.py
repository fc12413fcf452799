import pickle

import numpy as np

from tallyfold.models import blocks, svm
from tests.support import make_training_set, make_vector_df

INTEGER_VECTORS = np.random.default_rng(0).integers(0, 50, (1_000, 20))
LABELS = (INTEGER_VECTORS[:, 0] > 25).astype(int)


def test_linear_svm_caches_rows_in_compact_dtype(spark, monkeypatch):
    cache_sizes = []
    original_release = blocks.BlockDataset.release

    def measure_and_release(dataset):
        cache_sizes.extend(dataset.total(lambda block: [len(pickle.dumps(block))]))
        original_release(dataset)

    monkeypatch.setattr(blocks.BlockDataset, "release", measure_and_release)
    with make_training_set(spark, INTEGER_VECTORS, LABELS) as training_set:
        model = svm.fit(training_set, svm.Settings(c_value=0.1))
    assert (
        model.answer(model.basis.design(INTEGER_VECTORS))["code"] == LABELS
    ).mean() > 0.95
    assert max(cache_sizes) < 3 * INTEGER_VECTORS.size


def test_partition_count_for_wide_rows_is_small_multiple_of_task_slots(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "task_slots", lambda _: 12)
    with blocks.BlockDataset.of(
        make_vector_df(spark, INTEGER_VECTORS, LABELS), 4_000_000, 769
    ) as dataset:
        assert dataset.partition_count == 96
