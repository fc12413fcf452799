import numpy as np
import pytest

from tallyfold.operators.scaling import moments_by
from tests.support import make_vector_df


def test_moments_account_for_zeros_without_aggregating_them(spark, monkeypatch):
    vectors = np.random.default_rng(0).integers(0, 3, (200, 6)) * [
        0,
        1,
        -1.5,
        1,
        0,
        0,
    ] + [0, 0, 0, 4, 7, 0]
    labels, collected = np.arange(200) % 2, []
    df = make_vector_df(spark, vectors, labels)
    original_to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(original_to_arrow(self)) or collected[-1],
    )
    moments = moments_by(df, "label")
    for label in (0, 1):
        group = vectors[labels == label]
        actual = moments[label,]
        assert actual.row_count == len(group)
        assert np.array(actual[1:]) == pytest.approx(
            np.array([group.mean(0), group.var(0), group.min(0), group.max(0)])
        )
    assert sum(collected[0]["row_count"].to_pylist()) == np.count_nonzero(
        vectors
    ) + len(vectors)
