import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tallyfold.functions.arrays import to_matrix
from tallyfold.models import blocks, logistic, optimize, svm
from tallyfold.queries.inputs import load_patient_dataset
from tests import exact_solvers
from tests.exact_solvers import standardise
from tests.support import (
    collect_predictions,
    make_blobs,
    make_training_set,
    make_vector_df,
)

VECTORS, LABELS = make_blobs(400)
SCALED_VECTORS = standardise(VECTORS, VECTORS)
BALANCED_SAMPLE_WEIGHTS = (len(LABELS) / (3 * np.bincount(LABELS)))[LABELS]


@pytest.fixture(scope="module")
def training(spark):
    with make_training_set(spark, VECTORS, LABELS, fold_count=2) as training_set:
        yield training_set


def test_minimise_solves_in_batches_and_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(optimize, "BATCH_CELLS", 8)
    targets = np.random.default_rng(0).normal(0, 2, (5, 4))
    batch_sizes = []

    def squared_error(problem_ids, points):
        batch_sizes.append(points.size)
        residuals = points - targets[problem_ids]
        return optimize.Loss(
            (residuals**2).sum(axis=1) / 2, residuals, np.ones_like(residuals)
        )

    ones = np.ones_like(targets)
    criteria = optimize.StoppingCriteria(1e-14, 20)
    solutions = optimize.minimise(squared_error, ones, ones, ones, criteria)
    assert solutions == pytest.approx(
        np.sign(targets) * np.maximum(np.abs(targets) - 1, 0) / 2, abs=1e-6
    )
    assert max(batch_sizes) == 8 and not caplog.records
    optimize.minimise(squared_error, ones, ones, ones, criteria._replace(max_passes=0))
    assert "not converged" in caplog.text


def test_logistic_fits_satisfy_optimality_conditions(training):
    candidates = [
        logistic.Settings("l2", 0.1, balanced=True),
        logistic.Settings("l1", 0.05),
        logistic.Settings("l1", 0.1, one_vs_rest=True),
        logistic.Settings("elasticnet", 0.1, l1_ratio=0.25),
        logistic.Settings("none", None),
    ]
    models = logistic.FitBatch(
        training, [(settings, None) for settings in candidates]
    ).solve(logistic.HIGH_PRECISION)
    for settings, model in zip(candidates, models):
        weights = settings.loss_weight * (
            BALANCED_SAMPLE_WEIGHTS if settings.balanced else np.ones(len(LABELS))
        )
        gradient = exact_solvers.logistic_gradient(
            SCALED_VECTORS, LABELS, weights, model.coefficients, settings.one_vs_rest
        )
        slopes = model.coefficients[:, :-1]
        smooth_gradient = gradient[:, :-1] + settings.l2 * slopes
        assert np.abs(gradient[:, -1]).max() < 1e-4
        assert (
            np.abs(smooth_gradient + settings.l1 * np.sign(slopes))[slopes != 0].max()
            < 1e-4
        )
        assert np.abs(smooth_gradient[slopes == 0]).max(initial=0) <= settings.l1 + 1e-4
    assert (models[1].coefficients == 0).sum() > 6


def test_logistic_fit_matches_spark_ml(spark, training):
    df = (
        make_vector_df(spark, SCALED_VECTORS, LABELS)
        .select("label", array_to_vector("features").alias("features"))
        .coalesce(1)
    )
    spark_ml_model = LogisticRegression(
        regParam=1 / (0.1 * len(LABELS)), standardization=False, tol=1e-10
    ).fit(df)
    model = logistic.fit(
        training, logistic.Settings("l2", 0.1), logistic.HIGH_PRECISION
    )
    assert model.coefficients[:, :-1] == pytest.approx(
        spark_ml_model.coefficientMatrix.toArray(), abs=1e-4
    )


def test_fit_with_held_out_fold_matches_fit_on_remaining_rows(spark, training):
    settings = logistic.Settings(balanced=True)
    (fold_model,) = logistic.FitBatch(training, [(settings, 0)]).solve(
        logistic.HIGH_PRECISION
    )
    with make_training_set(spark, VECTORS[1::2], LABELS[1::2]) as training_subset:
        subset_model = logistic.fit(training_subset, settings, logistic.HIGH_PRECISION)
    assert fold_model.probabilities(VECTORS) == pytest.approx(
        subset_model.probabilities(VECTORS), abs=1e-5
    )


def test_tree_aggregation_handles_many_and_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_BYTES", 48)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    with make_training_set(spark, VECTORS[:9], LABELS[:9]) as training_set:
        assert training_set.blocks.partition_count == 9
        count, sums = training_set.blocks.total(
            lambda block: [len(block.ids), block.values.sum(axis=0)]
        )
    assert count == 9 and sums == pytest.approx(VECTORS[:9].sum(axis=0))


@pytest.mark.parametrize("c_value", [0.1, 10])
@pytest.mark.parametrize(
    "newton_width", [0, svm.NEWTON_WIDTH], ids=["quasi-newton", "newton"]
)
def test_svm_objectives_are_within_one_percent_of_dual_bound(
    training, monkeypatch, c_value, newton_width
):
    monkeypatch.setattr(svm, "NEWTON_WIDTH", newton_width)
    model, objectives = svm.fit_with_objectives(
        training, svm.Settings("linear", c_value, balanced=True)
    )
    for pair, coefficients, objective in zip(
        model.pairs, model.coefficients, objectives
    ):
        mask = np.isin(LABELS, pair)
        signs = np.where(LABELS[mask] == pair[1], 1, -1)
        costs = c_value * BALANCED_SAMPLE_WEIGHTS[mask]
        hinge = np.maximum(
            1 - signs * (SCALED_VECTORS[mask] @ coefficients[:-1] + coefficients[-1]), 0
        )
        assert objective == pytest.approx(
            costs @ hinge + (coefficients[:-1] ** 2).sum() / 2
        )
        assert (
            objective
            < 1.01
            * exact_solvers.svm_dual(
                SCALED_VECTORS[mask] @ SCALED_VECTORS[mask].T, signs, costs
            )[2]
        )


def test_high_c_svm_converges_to_dual_bounds_on_patient_data(
    spark, medium_folder, caplog
):
    with load_patient_dataset(spark, medium_folder).training() as training_set:
        model, objectives = svm.fit_with_objectives(
            training_set, svm.Settings("linear", 10)
        )
    train_table = training_set.rows.toArrow()
    scaled = model.basis.design(to_matrix(train_table["features"]))[:, :-1]
    labels = train_table["label"].to_numpy()
    assert len(objectives) == 78 and "not converged" not in caplog.text
    for pair, objective in zip(model.pairs[::6], objectives[::6]):
        mask = np.isin(labels, pair)
        signs = np.where(labels[mask] == pair[1], 1, -1)
        dual_bound = exact_solvers.svm_dual(
            scaled[mask] @ scaled[mask].T, signs, np.full(len(signs), 10.0)
        )[2]
        assert dual_bound <= objective < 1.02 * dual_bound


def test_svm_logs_non_convergence(training, monkeypatch, caplog):
    monkeypatch.setattr(svm, "MAX_NARROWINGS", 1)
    svm.fit(training, svm.Settings("linear", 10))
    assert "3 pair machines had not converged" in caplog.text


def test_two_point_svm_matches_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(svm, "GAP", 1e-6)
    with make_training_set(spark, [[-1], [1]], [0, 1]) as training_set:
        linear_model = svm.fit(training_set, svm.Settings("linear", 0.1))
        rbf_model = svm.fit(training_set, svm.Settings("rbf", 10, gamma=1.0))
    assert linear_model.coefficients[0, 0] == pytest.approx(0.2, abs=1e-3)
    assert (
        rbf_model.basis.design(np.array([[0.5]])) @ rbf_model.coefficients.T
    ).item() == pytest.approx(0.686, abs=0.01)


def test_rbf_kernel_separates_concentric_rings(spark):
    points = np.random.default_rng(3).normal(size=(900, 2))
    labels = np.digitize(np.linalg.norm(points, axis=1), [0.8, 1.5])
    with make_training_set(spark, points[:600], labels[:600]) as training_set:
        model = svm.fit(training_set, svm.Settings("rbf", 10, "scale"))
    assert (
        collect_predictions(model, spark, points[600:]) == labels[600:]
    ).mean() > 0.95


def test_kernel_approximation_fits_nonlinear_boundary_with_68_features(spark):
    points = np.random.default_rng(4).normal(size=(2_800, 68))
    points[:, 2:8] = np.tile(points[:, :2], 3) + points[:, 2:8] / 4
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    train = slice(800)
    test = slice(800, None)
    scaled = standardise(points, points[train])
    kernel = exact_solvers.rbf_kernel(1 / 68)
    exact_predictions = exact_solvers.svm_predictions(
        kernel, scaled[train], labels[train], 10.0, scaled[test]
    )
    with make_training_set(spark, points[train], labels[train]) as training_set:
        model = svm.fit(
            training_set, svm.Settings("rbf", 10, "auto", landmark_count=1_200)
        )
    accuracy = (collect_predictions(model, spark, points[test]) == labels[test]).mean()
    assert accuracy > (exact_predictions == labels[test]).mean() - 0.03 > 0.7


def test_gamma_scale_and_auto_differ_with_constant_features(training):
    assert svm.Settings("rbf", gamma="auto").gamma_value(training.part()) == 1 / 6
    assert svm.Settings("rbf", gamma="scale").gamma_value(
        training.part()
    ) == pytest.approx(1 / (6 * SCALED_VECTORS.var()))


def test_reducing_large_aggregates_on_executors_gives_same_svm(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 100)
    collected, original_collect = [], RDD.collect
    with make_training_set(spark, VECTORS, LABELS) as training_set:
        expected = svm.fit(training_set, svm.Settings("linear", 0.1))
        monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
        monkeypatch.setattr(
            RDD,
            "collect",
            lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
        )
        model = svm.fit(training_set, svm.Settings("linear", 0.1))
    assert (
        set(map(len, collected)) == {1}
        and (model.coefficients == expected.coefficients).all()
    )
