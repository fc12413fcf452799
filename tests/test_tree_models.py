import math
import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from tallyfold.functions.hashing import mix_hash, uniform
from tallyfold.models import blocks, boosting, forest, forest_growth, forest_trees
from tallyfold.models.binning import BinEncoding, fit_edges, to_bins
from tallyfold.operators import bounded
from tallyfold.queries.inputs import load_patient_dataset
from tallyfold.session import map_concurrently
from tests.support import (
    collect_predictions,
    make_blobs,
    count_spark_jobs,
    collect_sorted_rows,
    make_training_set,
    make_vector_df,
)

VECTORS, LABELS = make_blobs(600)
# Make a third of the rows duplicates of one vector, with labels from all three classes.
VECTORS[::3] = VECTORS[0]
QUERIES, _ = make_blobs(200, seed=1)


@pytest.fixture(scope="module")
def training(spark):
    with make_training_set(spark, VECTORS, LABELS) as training_set:
        yield training_set


def test_rare_indicator_feature_gets_a_bin_edge(spark):
    vectors = np.c_[np.arange(9_000), np.arange(9_000) == 17]
    with make_training_set(spark, vectors, np.zeros(9_000, int)) as training_set:
        bins = to_bins(vectors, fit_edges(training_set))
    assert np.flatnonzero(bins[:, 1]).tolist() == [17]
    assert np.bincount(bins[:, 0]) == pytest.approx(9_000 / 32, rel=0.3)


def test_binning_handles_rare_values_and_long_tails_in_large_table(spark):
    rng, row_count = np.random.default_rng(0), 60_000
    rare = np.arange(row_count) % 2 * 1e6
    sparse = np.zeros(row_count)
    rare[:9], sparse[:320] = 1 + np.arange(9) / 1e9, 1 + np.arange(320)
    vectors = np.c_[
        rare, sparse, np.exp(rng.normal(0, 6, row_count)), 1.7e9 + rng.random(row_count)
    ]
    with make_training_set(spark, vectors, np.zeros(row_count, int)) as training_set:
        edges = fit_edges(training_set)
        training_set.rows = training_set.rows.repartition(3)
        assert (fit_edges(training_set) == edges).all()
    bin_sizes = list(map(np.bincount, to_bins(vectors, edges).T))
    assert len(bin_sizes[0]) == 11 and bin_sizes[0].all() and len(bin_sizes[1]) > 28
    assert np.concatenate(bin_sizes[2:]) == pytest.approx(
        [row_count / 32] * 64, rel=0.3
    )


def test_single_boosting_round_matches_hand_computed_margins(spark):
    vectors = np.arange(12.0)[:, None]
    with make_training_set(spark, vectors, np.arange(12) // 4) as training_set:
        model = boosting.fit(
            training_set, boosting.Settings(round_count=1, max_depth=2)
        )
    # Each row has Hessian 4/9, and gradient -2/3 for its own class or 1/3 for another.
    positive_margin = 0.1 * (8 / 3) / (16 / 9 + 1)
    negative_margin = -0.1 * (8 / 3) / (32 / 9 + 1)
    assert model.margins(vectors)[0] == pytest.approx(
        [positive_margin] * 4 + [negative_margin] * 8, abs=1e-4
    )


def brute_force_leaf_values(bins, gradients, hessians, depth):
    """Return each row's leaf value by evaluating every candidate split directly on the rows."""

    def node_score(mask):
        return (
            gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
            if hessians[mask].sum() >= 1
            else -math.inf
        )

    values = np.full(len(bins), -gradients.sum() / (hessians.sum() + 1))
    splits = (
        [
            column >= threshold
            for column in bins.T
            for threshold in np.unique(column)[1:]
        ]
        if depth
        else []
    )
    right_mask = max(
        splits, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    if (
        right_mask is not None
        and node_score(right_mask) + node_score(~right_mask)
        > node_score(right_mask | ~right_mask) + 1e-6
    ):
        for child_mask in (right_mask, ~right_mask):
            values[child_mask] = brute_force_leaf_values(
                bins[child_mask], gradients[child_mask], hessians[child_mask], depth - 1
            )
    return values


def test_boosting_matches_recursive_reference_implementation(training):
    model = boosting.fit(
        training, boosting.Settings(round_count=3, max_depth=4, learning_rate=0.5)
    )
    bins = to_bins(VECTORS, model.edges)
    margins = np.zeros((3, len(LABELS)))
    for _ in range(3):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
        margins += [
            0.5 * brute_force_leaf_values(bins, p - (LABELS == k), 2 * p * (1 - p), 4)
            for k, p in enumerate(probabilities)
        ]
    assert model.margins(VECTORS) == pytest.approx(margins, abs=1e-3)


@pytest.mark.parametrize(
    "collect_bytes", [0, blocks.COLLECT_BYTES], ids=["shuffled", "collected"]
)
def test_boosting_is_independent_of_partitioning(
    spark, training, monkeypatch, collect_bytes
):
    settings = boosting.Settings(
        round_count=4, max_depth=3, row_share=0.8, feature_share=0.8
    )
    expected = boosting.fit(training, settings).margins(QUERIES)
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 200)
    monkeypatch.setattr(blocks, "COLLECT_BYTES", collect_bytes)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    with make_training_set(spark, VECTORS, LABELS) as repartitioned:
        assert (
            boosting.fit(repartitioned, settings).margins(QUERIES) == expected
        ).all()
    assert (
        boosting.fit(training, replace(settings, row_share=1)).margins(QUERIES)
        != expected
    ).any()


def test_boosting_recovers_from_cache_eviction(training, monkeypatch):
    settings = boosting.Settings(round_count=5, max_depth=2, row_share=0.8)
    expected = boosting.fit(training, settings)
    original_total_by_key = blocks.BlockDataset.total_by_key

    def unpersist_then_aggregate(self, *args):
        for rdd in training.spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_total_by_key(self, *args)

    monkeypatch.setattr(blocks.BlockDataset, "total_by_key", unpersist_then_aggregate)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    assert (
        boosting.fit(training, settings).margins(QUERIES) == expected.margins(QUERIES)
    ).all()


def test_boosting_cross_validation_is_independent_of_partitioning_and_run_grouping(
    spark, monkeypatch
):
    candidates = [
        boosting.Settings(round_count, max_depth)
        for round_count, max_depth in [(1, 2), (3, 2), (2, 1)]
    ]
    with make_training_set(spark, VECTORS, LABELS, fold_count=2) as training_set:
        expected = collect_sorted_rows(
            boosting.cross_validate(training_set, candidates)
        )
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 200)
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
    monkeypatch.setattr(boosting, "LANE_BYTES", 1)
    with make_training_set(spark, VECTORS, LABELS, fold_count=2) as training_set:
        assert (
            collect_sorted_rows(boosting.cross_validate(training_set, candidates))
            == expected
        )


def test_batched_boosting_needs_no_more_training_jobs_than_deepest_fit(
    spark, monkeypatch
):
    deepest_settings = boosting.Settings(round_count=2, max_depth=4)
    candidates = [
        replace(deepest_settings, learning_rate=rate, row_share=subsample)
        for rate in (0.1, 0.2, 0.5)
        for subsample in (0.5, 1)
    ]
    with make_training_set(spark, VECTORS, LABELS, fold_count=3) as training_set:
        initial_model = boosting.untrained(training_set)
        monkeypatch.setattr(boosting, "untrained", lambda *_: initial_model)
        boosting.fit(training_set, deepest_settings)
        single_fit_jobs = count_spark_jobs(
            spark, lambda: boosting.fit(training_set, deepest_settings)
        )
        # Counting the held-out rows takes one extra job.
        assert (
            count_spark_jobs(
                spark, lambda: boosting.cross_validate(training_set, candidates)
            )
            == single_fit_jobs + 1
            == 9
        )


def test_serialised_function_is_pickled_once_and_unpickles_as_plain_function(
    monkeypatch,
):
    double = blocks.SerialisedFunction(lambda x: 2 * x)
    monkeypatch.delattr(blocks.cloudpickle, "dumps")
    unpickled = pickle.loads(pickle.dumps(double))
    assert unpickled(4) == double(4) == 8 and not isinstance(
        unpickled, blocks.SerialisedFunction
    )


def test_boosting_resumed_from_checkpoint_matches_uninterrupted_fit(
    training, tmp_path, monkeypatch
):
    settings = boosting.Settings(round_count=9, row_share=0.8)
    original_fit = boosting.fit
    start_rounds = []

    def fit_with_one_interrupt(training_set, segment_settings, initial_model):
        start_rounds.append(len(initial_model.rounds))
        if start_rounds == [0, 3, 6]:
            raise KeyboardInterrupt
        return original_fit(training_set, segment_settings, initial_model)

    monkeypatch.setattr(boosting, "fit", fit_with_one_interrupt)
    with pytest.raises(KeyboardInterrupt):
        boosting.fit_with_checkpoints(training, settings, str(tmp_path), save_every=3)
    resumed_model = boosting.fit_with_checkpoints(
        training, settings, str(tmp_path), save_every=3
    )
    assert start_rounds == [0, 3, 6, 6]
    assert (
        resumed_model.margins(QUERIES)
        == original_fit(training, settings).margins(QUERIES)
    ).all()
    boosting.fit_with_checkpoints(
        training,
        replace(settings, round_count=3, max_depth=2),
        str(tmp_path),
        save_every=3,
    )
    assert start_rounds[-1] == 0


def collect_tree_nodes(model):
    dtype = forest_trees.node_dtype(len(model.class_weights), stored=True)
    return [
        np.frombuffer(subtree_group.nodes, dtype)
        for subtree_group in model.groves.collect()
    ]


def test_forest_nodes_respect_depth_and_size_limits(training):
    for nodes in collect_tree_nodes(
        forest.fit(
            training,
            forest.Settings(tree_count=8, max_depth=6, min_split=12, min_leaf=3),
        )
    ):
        internal_nodes = nodes[nodes["left"] > 0]
        assert (
            nodes["depth"].max() == 6
            and nodes["counts"][:, -1].min() >= 3
            and internal_nodes["counts"][:, -1].min() >= 12
        )
        assert (
            nodes["counts"][internal_nodes["left"]]
            + nodes["counts"][internal_nodes["left"] + 1]
            == internal_nodes["counts"]
        ).all()


def test_stump_selects_split_with_lowest_weighted_impurity(spark):
    with make_training_set(spark, VECTORS[:, :1], LABELS) as training_set:
        model = forest.fit(training_set, forest.Settings(tree_count=1, max_depth=1))
    (nodes,), bins = (
        collect_tree_nodes(model),
        to_bins(VECTORS[:, :1], model.edges)[:, 0],
    )
    sample = forest_trees.NodeAssignments.bootstrap(
        nodes, np.array([0]), np.arange(len(LABELS)), training_set.seed
    )
    weighted_counts = (
        np.eye(3)[LABELS[sample.row]] * model.class_weights * sample.draws[:, None]
    )

    def gini_impurity(threshold):
        child_counts = (
            weighted_counts[mask].sum(axis=0)
            for mask in (bins[sample.row] < threshold, bins[sample.row] >= threshold)
        )
        return sum(
            counts.sum() * (1 - ((counts / counts.sum()) ** 2).sum())
            for counts in child_counts
        )

    assert gini_impurity(nodes["cut"][0]) == pytest.approx(
        min(map(gini_impurity, np.unique(bins[sample.row])[1:]))
    )


@pytest.mark.parametrize("max_depth", [None, 2])
def test_forest_predictions_are_unchanged_with_top_trees_and_without_broadcast(
    spark, training, monkeypatch, max_depth
):
    settings = forest.Settings(tree_count=5, max_depth=max_depth)
    expected = collect_predictions(
        forest.fit(training, settings), spark, QUERIES, "probabilities"
    )
    monkeypatch.setattr(forest_growth, "GROVE_ROWS", 100)
    monkeypatch.setattr(forest, "LANE_ROWS", 64)
    top_trees_model = forest.fit(training, settings)
    assert len(top_trees_model.crowns.first().grove_of) > 5 * 4
    assert (
        collect_predictions(top_trees_model, spark, QUERIES, "probabilities")
        == expected
    ).all()
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    assert (
        collect_predictions(replace(top_trees_model), spark, QUERIES, "probabilities")
        == expected
    ).all()
    assert expected.sum(axis=1) == pytest.approx(1)


def test_small_top_tree_memory_budget_gives_same_full_depth_forest_on_patient_data(
    spark, small_folder, monkeypatch, tmp_path
):
    dataset = load_patient_dataset(spark, small_folder)
    settings = forest.Settings(tree_count=3)

    def collect_probabilities(model):
        return collect_sorted_rows(
            model.predict(dataset.test), "row_id", "answer.probabilities"
        )

    with dataset.training() as training_set:
        expected = collect_probabilities(forest.fit(training_set, settings))
        monkeypatch.setattr(forest_growth, "GROVE_ROWS", 150)
        monkeypatch.setattr(forest_growth, "CROWN_BYTES", 1)
        forest.fit(training_set, settings).save(spark, str(tmp_path))
    loaded_model = forest.Model.load(spark, str(tmp_path), settings)
    assert (
        loaded_model.crowns.count() == 3
        and collect_probabilities(loaded_model) == expected
    )
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    assert collect_probabilities(replace(loaded_model)) == expected


def test_forest_broadcast_is_compressed(training):
    model = forest.fit(training, forest.Settings(tree_count=16))
    assert (
        len(pickle.dumps(model._whole_trees.value))
        < sum(nodes.nbytes for nodes in collect_tree_nodes(model)) / 2
    )


def test_bootstrap_draws_match_inverse_poisson_cdf():
    params = forest_trees.TreeParams(np.ones(2), 4, 1, 2, 1, 7)
    ids = np.arange(20_000)
    sample = forest_trees.NodeAssignments.bootstrap(
        forest_trees.create_roots(range(3), params), np.array([0, 2]), ids, params.seed
    )
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    draws = np.zeros((3, len(ids)), int)
    draws[sample.node, sample.row] = sample.draws
    assert (
        draws[::2]
        == poisson_cdf.searchsorted(
            uniform(mix_hash(ids, params.seed), np.array([[0], [2]]))
        )
    ).all()


def test_build_histograms_does_not_allocate_rows_by_slots_array():
    rng = np.random.default_rng(0)
    params = forest_trees.TreeParams(np.ones(2), 400, 1, 2, 1, 7)
    bins = rng.integers(0, 32, (20_000, 400), np.uint8)
    labels = rng.integers(0, 2, 20_000)
    assignments = forest_trees.NodeAssignments.everywhere(np.array([0]), len(bins))
    features = np.arange(params.slot_count)[None]
    tracemalloc.start()
    cells, counts = forest_trees.build_histograms(
        assignments, np.array([0]), features, labels, bins, params
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cells.tolist() == list(range(params.slot_count * 32))
    assert (
        counts[:, 1]
        == np.concatenate(
            [np.bincount(bins[:, feature], labels) for feature in features[0]]
        )
    ).all()
    assert peak_bytes < 8 * len(bins) * params.slot_count


def test_bin_encoding_round_trips_and_uses_one_bit_per_indicator():
    edge_counts = np.array([1] * 9 + [31, 0, 16, 2, 15, 4])
    edges = np.where(np.arange(31) < edge_counts[:, None], np.arange(31) + 0.5, np.inf)
    bins = to_bins(
        np.random.default_rng(0).integers(0, edge_counts + 1, (500, 15)), edges
    )
    encoding = BinEncoding.of(edges)
    assert (
        encoding.pack(bins).shape == (4, 500)
        and (encoding.unpack(encoding.pack(bins)).T == bins).all()
    )


def test_rows_are_routed_to_subtree_groups_in_packed_batches(training):
    edges = fit_edges(training)
    params = forest_trees.TreeParams(np.ones(3), training.width, 5, 2, 1, training.seed)
    roots = forest_trees.create_roots(range(4), params)
    encoding = BinEncoding.of(edges)
    top_trees = forest_growth.TopTrees(edges, roots, np.arange(4, dtype=np.int32))
    batch_sizes = collect_sorted_rows(
        top_trees.parcels(training.rows.coalesce(1), encoding, params.seed),
        "grove",
        "length(rows)",
    )
    sample = forest_trees.NodeAssignments.bootstrap(
        roots, np.arange(4), np.arange(len(LABELS)), params.seed
    )
    assert batch_sizes == list(
        enumerate(np.bincount(sample.node) * (12 + encoding.byte_count))
    )


def test_boosting_cache_has_low_per_row_overhead_beyond_margins():
    values = np.random.default_rng(0).integers(0, 2, (10_000, 64))
    edges = np.full((64, 31), np.inf)
    edges[:, 0] = 0.5
    block = blocks.Block(
        np.arange(10_000),
        np.zeros(10_000, np.int32),
        np.zeros(10_000, np.int32),
        values,
    )
    binned_block = boosting._BinnedBlock.of(
        block,
        boosting.Model(edges, np.zeros(2)),
        boosting._TrainingRun(boosting.Settings(), None, 1),
        [],
    )
    assert len(pickle.dumps(binned_block)) < 25 * len(values)


def test_boosting_round_does_not_cache_gradients_or_code():
    rng = np.random.default_rng(0)
    edges = np.full((8, 31), np.inf)
    edges[:, 0] = 0.5
    labels = rng.integers(0, 12, 2_000)
    values = rng.integers(0, 2, (2_000, 8))
    runs = {0: boosting._TrainingRun(boosting.Settings(), None, 1)}
    block = blocks.Block(np.arange(2_000), labels, np.zeros(2_000, np.int32), values)
    run_group = boosting._init_run_group(
        runs, {None: boosting.Model(edges, np.zeros(12))}, block
    )
    pickled_state = cloudpickle.dumps(boosting._start_round(0, runs, {}, run_group))
    assert (
        len(pickled_state) < 8 * 12 * len(labels) and b"tallyfold" not in pickled_state
    )


def test_growing_top_trees_scans_feature_vectors_once(spark, training, monkeypatch):
    monkeypatch.setattr(forest_growth, "GROVE_ROWS", 100)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = training.rows.mapInArrow(count_rows, training.rows.schema)
    params = forest_trees.TreeParams(np.ones(3), training.width, 3, 2, 1, training.seed)
    forest_growth.grow_forest(df, len(LABELS), fit_edges(training), 2, params)
    assert rows_read.value == len(LABELS)


def test_concurrently_trained_model_families_share_bin_edges(spark):
    settings_by_family = {
        forest: forest.Settings(1, 1),
        boosting: boosting.Settings(1, 1),
    }
    with make_training_set(spark, VECTORS, LABELS) as training_set:
        forest_model, boosting_model = map_concurrently(
            spark,
            lambda family: family.fit(training_set, settings_by_family[family]),
            settings_by_family,
        )
    assert forest_model.edges is boosting_model.edges


def test_boosting_sums_stay_exact_with_very_large_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 10**6)
    large_batch_session = spark.newSession()
    labels = (np.arange(80_000) >= 70_000).astype(int)
    large_batch_session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", "100000"
    )
    with make_training_set(
        large_batch_session, labels[:, None], labels
    ) as training_set:
        model = boosting.fit(
            training_set,
            boosting.Settings(round_count=1, max_depth=1, learning_rate=1.0),
        )
    assert model.margins(np.array([[0], [1]]))[0] == pytest.approx(
        [35_000 / 35_001, -5_000 / 5_001]
    )


@pytest.mark.parametrize("max_depth", [3, 9])
def test_boosting_margins_match_recursive_traversal_for_small_and_large_trees(
    spark, max_depth
):
    vectors, labels = make_blobs(4_000)
    with make_training_set(spark, vectors, labels) as training_set:
        model = boosting.fit(
            training_set, boosting.Settings(round_count=1, max_depth=max_depth)
        )
    (trees,) = model.rounds

    def get_leaf_value(node, bins):
        child = trees.left[node] + (bins[trees.feature[node]] >= trees.cut[node])
        return trees.value[node] if child == node else get_leaf_value(child, bins)

    expected = [
        [get_leaf_value(root, bins) for bins in to_bins(QUERIES, model.edges)]
        for root in range(3)
    ]
    assert (len(trees.left) > 256) == (max_depth > 3) and (
        model.margins(QUERIES) == expected
    ).all()


def test_large_boosting_run_cleans_up_old_checkpoints(training, monkeypatch):
    settings = boosting.Settings(round_count=5, max_depth=1)
    cleanup_calls = []
    original_free_unused = boosting.free_unused
    expected = boosting.fit(training, settings).margins(QUERIES)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    monkeypatch.setattr(boosting, "FREEING_ROWS", 0)
    monkeypatch.setattr(
        boosting,
        "free_unused",
        lambda spark: cleanup_calls.append(original_free_unused(spark)),
    )
    assert (
        boosting.fit(training, settings).margins(QUERIES) == expected
    ).all() and len(cleanup_calls) == 2


def test_batched_subtree_group_votes_match_each_pruned_forest_variant(
    spark, training, monkeypatch
):
    model = forest.fit(training, forest.Settings(tree_count=8))
    query_df = make_vector_df(spark, QUERIES, LABELS[:200])
    variants = [
        forest.Settings(8),
        forest.Settings(3, 2),
        forest.Settings(3),
        forest.Settings(8, 2),
    ]

    def collect_votes(fitted_model, candidates):
        votes_df = fitted_model.consult(
            query_df,
            candidates,
            lambda votes: votes.reshape(len(votes), -1),
            "array<double>",
        )
        return np.array(
            [votes for _, votes in collect_sorted_rows(votes_df, "row_id", "answer")]
        )

    expected = np.hstack([collect_votes(model, [variant]) for variant in variants])
    assert model._partial_votes(
        query_df, 0, [forest_trees.PruningLimits(8, math.inf, 2)]
    ).count() == len(QUERIES)
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(forest, "BUNDLE_GROVES", 3)
    assert (collect_votes(replace(model), variants) == expected).all()
