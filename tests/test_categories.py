import numpy as np
import pytest

from tallyfold.functions import distances
from tallyfold.functions.boxes import KDTree
from tallyfold.functions.categories import CategoryTree
from tallyfold.operators.neighbours import Points
from tests.test_boxes import brute_force_neighbours


def make_encoded_vectors(count, seed):
    """Generate two discrete numeric features, a constant and nine one-hot columns, each with a rare fourth category."""
    rng = np.random.default_rng(seed)
    indicators = np.diag([2, 2.1, 2.2, 9])[
        rng.choice(4, (count, 9), p=[0.4, 0.3, 0.29, 0.01])
    ]
    return np.c_[
        rng.integers(0, 6, (count, 2)) / 3,
        np.ones(count),
        indicators.reshape(count, -1) - 0.7,
    ]


@pytest.mark.parametrize("scale", [1, 1e-5, 1e6, 1e19])
@pytest.mark.parametrize("k", [1, 11, 300])
def test_category_search_matches_brute_force(monkeypatch, scale, k):
    monkeypatch.setattr(distances, "_PAIRS_AT_ONCE", 0)
    vectors = make_encoded_vectors(6_000, 0) * scale
    queries = make_encoded_vectors(100, 1) * scale
    vectors[::5], queries[1], queries[2:20] = (
        queries[0],
        1e6,
        queries[2:20] + 0.7 * scale,
    )
    queries[20:30, 3:7] = -0.7 * scale
    with np.errstate(over="ignore", invalid="ignore"):
        search = distances.CategorySearch(
            vectors, np.arange(len(vectors)), CategoryTree.of(vectors, 32)
        )
        _, indices, sq_distances = search.k_nearest(queries, k)
        _, bounded_indices, _ = search.k_nearest(queries, k, sq_distances[k - 1 :: k])
    assert (
        indices.tolist()
        == bounded_indices.tolist()
        == brute_force_neighbours(vectors, queries, k).ravel().tolist()
    )


def test_category_tree_prunes_most_candidate_pairs():
    vectors = make_encoded_vectors(30_000, 0)
    queries = make_encoded_vectors(100, 1)
    sq_radii = distances.k_nearest(queries, vectors, np.arange(len(vectors)), 5)[2][
        4::5
    ]
    tree = CategoryTree.of(vectors, 128)
    visits = tree.within(tree.arrange(queries), np.arange(len(queries)), sq_radii)
    pair_count = sum(
        len(vectors[branch.rows]) * len(query_ids) for branch, query_ids, _ in visits
    )
    assert pair_count < 0.05 * len(vectors) * len(queries)


def test_two_small_radius_searches_visit_fewer_branches_than_full_radius_search(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    visit_counts = []
    original_within = CategoryTree.within
    indicators = 2 * np.eye(3)[rng.integers(0, 3, (30_100, 18))].reshape(30_100, -1)
    vectors, queries = np.split(
        np.c_[rng.normal(size=(30_100, 3)), indicators], [30_000]
    )
    ids = np.arange(len(vectors))
    tree = CategoryTree.of(vectors, 32)
    _, expected, sq_distances = distances.k_nearest(queries, vectors, ids, 5)
    baseline_visits = sum(
        len(query_ids)
        for _, query_ids, _ in tree.within(
            tree.arrange(queries), ids[:100], sq_distances[4::5]
        )
    )
    monkeypatch.setattr(
        CategoryTree,
        "within",
        lambda *args: (
            visit_counts.append(len(v[1])) or v for v in original_within(*args)
        ),
    )
    _, indices, _ = distances.CategorySearch(vectors, ids, tree).k_nearest(
        queries, 5, sq_distances[4::5]
    )
    assert (
        indices.tolist() == expected.tolist()
        and sum(visit_counts) < baseline_visits / 2
    )


@pytest.mark.parametrize("sizes", [[3], [2, 2], [2, 3, 5] * 4, [2] * 17])
def test_search_is_exact_for_any_number_of_standardised_columns(sizes):
    rng = np.random.default_rng(0)
    columns = [
        np.eye(size)[rng.choice(size, 4_200, p=rng.dirichlet([3] * size))]
        for size in sizes
    ]
    features = np.hstack([rng.integers(0, 5, (4_200, 6)), *columns])
    vectors, queries = np.split(
        (features - features.mean(axis=0)) / features.std(axis=0), [4_000]
    )
    search = distances.CategorySearch(
        vectors, np.arange(len(vectors)), CategoryTree.of(vectors, 16)
    )
    assert (
        search.k_nearest(queries, 7)[1].tolist()
        == brute_force_neighbours(vectors, queries, 7).ravel().tolist()
    )


@pytest.mark.parametrize("noise, kind", [(0, distances.CategorySearch), (0.1, KDTree)])
def test_falls_back_to_kd_tree_without_categorical_features(noise, kind):
    vectors = make_encoded_vectors(7_000, 0) + np.random.default_rng(2).normal(
        0, noise, (7_000, 39)
    )
    queries = make_encoded_vectors(50, 1)
    points = Points(np.arange(len(vectors)), np.zeros(len(vectors), np.int32), vectors)
    index = points.nest_for(10_000)
    neighbour_ids = (
        points.nearest(queries, 5, nest=index).flatten().field("row_id").to_pylist()
    )
    assert (
        isinstance(index, kind)
        and neighbour_ids
        == brute_force_neighbours(vectors, queries, 5).ravel().tolist()
    )
