import pickle

import numpy as np
import pytest

from tallyfold.functions.arrays import pack_vectors, to_matrix, unpack_vectors
from tallyfold.models import knn
from tallyfold.operators import bounded, neighbours
from tallyfold.operators.scaling import Scaler
from tallyfold.queries.inputs import load_patient_dataset
from tests.support import (
    collect_predictions,
    collect_sorted_rows,
    make_training_set,
    make_vector_df,
)

IDENTITY_SCALER = Scaler(np.zeros(4), np.ones(4))


@pytest.fixture(scope="module")
def crowd():
    """Return training and query vectors on a coarse grid to force distance ties; a third of each set duplicates one point."""
    rng = np.random.default_rng(1)
    train, queries = (rng.integers(0, 9, (count, 4)) / 3 for count in (1_500, 300))
    train[::3], queries[::3], queries[1] = 1, 1, 1e6
    return train, queries


def brute_force_neighbours(train, queries, k):
    squared_distances = ((queries[:, None] - train) ** 2).sum(axis=2).round(9)
    return squared_distances.argsort(axis=1, kind="stable")[:, :k].tolist()


def collect_neighbour_ids(result_df):
    return [
        ids
        for _, ids in collect_sorted_rows(
            result_df, "row_id", "neighbours.row_id AS ids"
        )
    ]


def make_unlabelled_df(spark, vectors):
    return make_vector_df(spark, vectors, np.zeros(len(vectors), int))


@pytest.mark.parametrize(
    "broadcast_bytes, batch_bytes, kind",
    [
        (2**20, 0, neighbours.BroadcastIndex),
        (0, 0, neighbours.CellIndex),
        (0, 2**20, neighbours.CellIndex),
    ],
)
def test_exact_search_matches_brute_force(
    spark, monkeypatch, crowd, broadcast_bytes, batch_bytes, kind
):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 40)
    train, queries = crowd
    index = neighbours.build_exact_index(
        make_unlabelled_df(spark, train), len(train), IDENTITY_SCALER, 7
    )
    assert isinstance(index, kind)
    assert collect_neighbour_ids(
        index.search(make_unlabelled_df(spark, queries))
    ) == brute_force_neighbours(train, queries, 7)
    assert index.search(make_unlabelled_df(spark, queries[:0])).collect() == []


def test_cell_index_finds_exact_neighbours_on_patient_data(
    spark, medium_folder, monkeypatch
):
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", 0)
    examples = (
        load_patient_dataset(spark, medium_folder).rows.orderBy("row_id").toArrow()
    )
    vectors = to_matrix(examples["features"])
    is_test = examples["is_test"].to_numpy()
    train = vectors[~is_test]
    queries = vectors[is_test]
    scaler = Scaler(
        train.mean(axis=0), np.where(train.std(axis=0) > 0, train.std(axis=0), 1)
    )
    result_df = neighbours.CellIndex(
        make_unlabelled_df(spark, train), len(train), scaler, 11, 12
    ).search(make_unlabelled_df(spark, queries))
    scaled = scaler.apply(train)
    assert collect_neighbour_ids(result_df) == [
        brute_force_neighbours(scaled, query[None], 11)[0]
        for query in scaler.apply(queries)
    ]


def test_small_query_batch_does_not_shuffle_indexed_rows(spark, crowd):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    train_df, query_df = (
        make_unlabelled_df(small_batch_session, vectors) for vectors in crowd
    )
    result_df = neighbours.CellIndex(
        train_df, len(crowd[0]), IDENTITY_SCALER, 3, cell_count=8
    ).search(query_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan.split("MapInArrow")[1].split("Scan ExistingRDD")[0]
        and "CoGroups" not in plan
    )
    assert collect_neighbour_ids(result_df) == brute_force_neighbours(*crowd, 3)


def test_vector_packing_is_lossless_and_compact():
    vectors = np.array([[0.1, 1], [1, 0], [0.5, 1e5], [300, -1], [1, -0.0], [1e300, 0]])
    packed = pack_vectors(vectors)
    assert (unpack_vectors(packed, 2) == vectors).all() and packed[1] == packed[4]
    assert list(map(len, packed.to_pylist())) == [16, 2, 8, 4, 2, 16]


@pytest.mark.parametrize("batch_bytes", [0, 2**20])
def test_cell_index_handles_cells_and_dataset_smaller_than_k(
    spark, monkeypatch, crowd, batch_bytes
):
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", batch_bytes)
    train, queries = crowd[0][:9], crowd[1][:20]
    index = neighbours.CellIndex(
        make_unlabelled_df(spark, train), len(train), IDENTITY_SCALER, 11, cell_count=4
    )
    assert collect_neighbour_ids(
        index.search(make_unlabelled_df(spark, queries))
    ) == brute_force_neighbours(train, queries, 11)


def test_approximate_search_meets_recall_target_with_exact_distances(spark):
    train, queries = (
        np.random.default_rng(seed).normal(size=(count, 4))
        for seed, count in ((1, 3_000), (2, 800))
    )
    result_df = neighbours.approximate_search(
        make_unlabelled_df(spark, train),
        len(train),
        IDENTITY_SCALER,
        5,
        make_unlabelled_df(spark, queries),
        0.9,
    )
    _, ids, distances = map(
        np.array,
        zip(
            *collect_sorted_rows(
                result_df, "row_id", "neighbours.row_id AS ids", "neighbours.distance"
            )
        ),
    )
    assert distances == pytest.approx(
        np.linalg.norm(queries[:, None] - train[ids], axis=2)
    )
    recall = np.mean(
        [
            len(set(actual) & set(expected)) / 5
            for actual, expected in zip(ids, brute_force_neighbours(train, queries, 5))
        ]
    )
    assert 0.88 < recall < 1


@pytest.mark.parametrize(
    "k, weighting, expected",
    [
        (3, "uniform", [1, 1, 1]),
        (3, "distance", [0, 0, 1]),
        (2, "uniform", [0, 0, 0]),
        (2, "distance", [0, 0, 0]),
    ],
)
def test_voting_handles_zero_distance_and_ties(spark, k, weighting, expected):
    train_df = make_vector_df(spark, [[0], [3], [4], [10]], [0, 1, 1, 2])
    model = knn.Model(
        knn.Settings(k, weighting), train_df, 4, Scaler(np.zeros(1), np.ones(1))
    )
    assert collect_predictions(model, spark, [[1], [0], [1.5]]).tolist() == expected


@pytest.mark.parametrize("batch_bytes", [0, 2**20])
def test_queries_are_not_broadcast_despite_small_size_estimate(
    spark, monkeypatch, crowd, batch_bytes
):
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", batch_bytes)
    train_df, query_df = (make_unlabelled_df(spark, vectors) for vectors in crowd)
    result_df = neighbours.CellIndex(
        train_df, len(crowd[0]), IDENTITY_SCALER, 3, cell_count=2
    ).search(query_df)
    assert len(result_df.collect()) == len(crowd[1])
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_large_cross_validation_keeps_only_counts_of_completed_folds(
    spark, monkeypatch, crowd
):
    candidates = [knn.Settings(3), knn.Settings(5, "distance")]
    with make_training_set(
        spark, crowd[0], np.arange(len(crowd[0])) % 4, fold_count=3
    ) as training_set:
        expected = collect_sorted_rows(knn.cross_validate(training_set, candidates))
        monkeypatch.setattr(knn, "FOLD_BY_FOLD_ROWS", 0)
        counts_df = knn.cross_validate(training_set, candidates)
    assert "neighbours" not in counts_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_rows(counts_df) == expected


def test_neighbour_lists_are_merged_without_explode_or_window(spark, crowd):
    train_df, query_df = (make_unlabelled_df(spark, vectors) for vectors in crowd)
    result_df = neighbours.CellIndex(
        train_df, len(crowd[0]), IDENTITY_SCALER, 11, cell_count=2
    ).search(query_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
    assert collect_neighbour_ids(result_df) == brute_force_neighbours(*crowd, 11)


def test_large_search_cleans_up_shuffles_between_passes(spark, monkeypatch, crowd):
    cleanup_calls = []
    original_free_unused = neighbours.free_unused
    monkeypatch.setattr(
        neighbours,
        "free_unused",
        lambda session: cleanup_calls.append(original_free_unused(session)),
    )
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    train_df, query_df = (make_unlabelled_df(spark, vectors) for vectors in crowd)
    result_df = neighbours.CellIndex(
        train_df, len(crowd[0]), IDENTITY_SCALER, 3, cell_count=3
    ).search(query_df)
    assert len(cleanup_calls) == 1 and collect_neighbour_ids(
        result_df
    ) == brute_force_neighbours(*crowd, 3)


def test_cell_bounding_boxes_are_computed_from_per_batch_bounds(spark, monkeypatch):
    row_counts = []
    original_moments_by = neighbours.moments_by
    monkeypatch.setattr(
        neighbours,
        "moments_by",
        lambda df, key: row_counts.append(df.count()) or original_moments_by(df, key),
    )
    train = np.random.default_rng(0).normal(size=(2_000, 4))
    index = neighbours.CellIndex(
        make_unlabelled_df(spark, train), len(train), IDENTITY_SCALER, 3, cell_count=3
    )
    cell_ids = index._to_cells(train).argmin(axis=1)
    for cell_id, (low, high) in enumerate(zip(*index._extents)):
        assert (low == train[cell_ids == cell_id].min(axis=0)).all() and (
            high == train[cell_ids == cell_id].max(axis=0)
        ).all()
    assert row_counts[0] < len(train) / 10


@pytest.mark.parametrize("weighting", ["uniform", "distance"])
def test_winner_expression_matches_full_vote(spark, crowd, weighting):
    train, queries = crowd
    labels = (train[:, 0] + np.arange(len(train)) % 3 / 6).astype(int)
    settings = knn.Settings(5, weighting)
    expected = []
    for query, ids in zip(queries, brute_force_neighbours(train, queries, 5)):
        distances = np.linalg.norm(train[ids] - query, axis=1)
        weights = (
            np.ones(5)
            if weighting == "uniform"
            else 1 / distances if distances.all() else distances == 0
        )
        expected.append((np.bincount(labels[ids], weights).argmax(),) * 2)
    result_df = neighbours.BroadcastIndex(
        make_vector_df(spark, train, labels), IDENTITY_SCALER, 7
    ).search(make_unlabelled_df(spark, queries))
    predictions = collect_sorted_rows(
        result_df,
        "row_id",
        f"{knn.winner(settings)} AS alone",
        f"{knn.vote(settings)}.code AS code",
    )
    assert [row[1:] for row in predictions] == expected


def test_broadcast_index_serialises_vectors_in_packed_form(spark):
    train, queries = np.split(
        np.random.default_rng(0).integers(0, 300, (1_020, 40)).astype(float), [1_000]
    )
    index = neighbours.BroadcastIndex(
        make_unlabelled_df(spark, train), Scaler(np.zeros(40), np.ones(40)), 3
    )
    assert len(pickle.dumps(index._points.value)) < train.nbytes / 3
    assert collect_neighbour_ids(
        index.search(make_unlabelled_df(spark, queries))
    ) == brute_force_neighbours(train, queries, 3)
