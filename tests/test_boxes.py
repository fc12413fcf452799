import numpy as np
import pytest

from tallyfold.functions import distances
from tallyfold.functions.boxes import BoundingBoxes, KDTree
from tallyfold.operators import neighbours
from tallyfold.operators.scaling import Scaler
from tests.support import collect_sorted_rows, make_vector_df


def make_encoded_vectors(count, seed):
    """Generate two discrete numeric features, twelve one-hot encoded binary columns and a rare-category indicator."""
    rng = np.random.default_rng(seed)
    flags = rng.integers(0, 2, (count, 12))
    return np.c_[
        rng.integers(0, 6, (count, 2)) / 3,
        2 * flags,
        2 - 2 * flags,
        7 * (rng.random(count) < 0.02),
    ]


def brute_force_neighbours(vectors, queries, k):
    return np.array(
        [
            ((vectors - query) ** 2).sum(axis=1).round(9).argsort(kind="stable")[:k]
            for query in queries
        ]
    )


@pytest.mark.parametrize("scale", [1, 1e-5, 1e19])
@pytest.mark.parametrize("k", [1, 11, 300])
def test_kd_tree_search_matches_brute_force(monkeypatch, scale, k):
    monkeypatch.setattr(distances, "_HOME_ROWS", 200)
    monkeypatch.setattr(distances, "_PAIRS_AT_ONCE", 5_000)
    vectors = make_encoded_vectors(3_000, 0) * scale
    queries = make_encoded_vectors(100, 1) * scale
    vectors[::5], queries[1], queries[2:20] = (
        queries[0],
        1e6,
        queries[2:20] + 0.7 * scale,
    )
    ids = np.arange(len(vectors))
    tree = KDTree.of(vectors, 32)
    expected = brute_force_neighbours(vectors, queries, k)
    with np.errstate(over="ignore", invalid="ignore"):
        _, indices, sq_distances = distances.k_nearest_kd_tree(
            queries, vectors, ids, tree, k
        )
        _, bounded_indices, _ = distances.k_nearest_kd_tree(
            queries, vectors, ids, tree, k, sq_distances[k - 1 :: k]
        )
    assert indices.tolist() == bounded_indices.tolist() == expected.ravel().tolist()


def test_kd_tree_prunes_most_candidate_pairs():
    vectors = make_encoded_vectors(40_000, 0)
    queries = make_encoded_vectors(100, 1)
    tree = KDTree.of(vectors, 128)
    sq_radii = distances.k_nearest(queries, vectors, np.arange(len(vectors)), 5)[2][
        4::5
    ]
    visits = tree.within(queries.T, sq_radii, np.full(len(queries), -1))
    assert sum(
        len(tree.rows(box)) * len(query_ids) for box, query_ids in visits
    ) < 0.05 * len(vectors) * len(queries)


def test_tiling_covers_all_vectors():
    tiles = BoundingBoxes.tiling(make_encoded_vectors(1_000, 0), 8)
    assert (
        len(tiles.low) >= 8
        and not tiles.gaps(make_encoded_vectors(200, 1) * 50 - 20).min(axis=1).any()
    )


def test_cell_index_with_bounding_boxes_finds_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL_BATCH_BYTES", 0)
    indexed_vectors = make_encoded_vectors(24_000, 0)
    queries = make_encoded_vectors(8_000, 1)
    indexed_df, query_df = (
        make_vector_df(spark, vectors, np.zeros(len(vectors), int))
        for vectors in (indexed_vectors, queries)
    )
    index = neighbours.CellIndex(
        indexed_df,
        len(indexed_vectors),
        Scaler(np.zeros(27), np.ones(27)),
        11,
        cell_count=2,
    )
    actual = collect_sorted_rows(
        index.search(query_df), "row_id", "neighbours.row_id AS ids"
    )
    assert [ids for _, ids in actual[::20]] == brute_force_neighbours(
        indexed_vectors, queries[::20], 11
    ).tolist()
