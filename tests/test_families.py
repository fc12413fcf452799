"""Contract tests shared by all five model families."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tallyfold.layout import Layout
from tallyfold.models import boosting, forest, knn, logistic, svm
from tallyfold.models.classifier import MODEL_FAMILIES, Classifier, ModelNotFoundError
from tallyfold.models.training import TrainingSet
from tallyfold.plans.train import get_candidates, fit_model
from tests.support import (
    collect_predictions,
    make_blobs,
    collect_sorted_rows,
    make_training_set,
    make_vector_df,
)

CANDIDATES = {
    "knn": [knn.Settings(3), knn.Settings(7, "distance")],
    "logistic": [
        logistic.Settings("l2", 0.01),
        logistic.Settings("l1", 0.1, one_vs_rest=True, balanced=True),
    ],
    "forest": [
        forest.Settings(6),
        forest.Settings(3, max_depth=3),
        forest.Settings(6, min_split=20),
    ],
    "svm": [
        svm.Settings("linear", 0.1),
        svm.Settings("rbf", 1.0, "scale", balanced=True),
    ],
    "boosting": [
        boosting.Settings(8, learning_rate=0.5),
        boosting.Settings(2, learning_rate=0.5),
    ],
}


def test_full_grid_sizes_and_order():
    sizes = {family: len(get_candidates(family)) for family in MODEL_FAMILIES}
    assert sizes == {"knn": 10, "logistic": 44, "forest": 36, "svm": 18, "boosting": 48}
    assert get_candidates("knn")[:3] == [
        knn.Settings(3),
        knn.Settings(3, "distance"),
        knn.Settings(5),
    ]


@pytest.mark.parametrize(
    "family, grid",
    [
        ("knn", {"k": [3, 0]}),
        ("logistic", {"penalty": ["elasticnet"]}),
        ("svm", {"kernel": ["rbf"]}),
        ("forest", []),
    ],
)
def test_invalid_grids_fail_before_fitting(family, grid):
    with pytest.raises(ValueError):
        get_candidates(family, grid)


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_shared_cross_validation_matches_separate_fits(spark, family):
    vectors, labels = make_blobs(400)
    with make_training_set(spark, vectors, labels, fold_count=2) as training_set:
        counts = (
            MODEL_FAMILIES[family]
            .cross_validate(training_set, CANDIDATES[family])
            .where("fold = 1")
            .collect()
        )
        with TrainingSet(training_set.without(1), 3) as training_folds:
            models = [
                MODEL_FAMILIES[family].fit(training_folds, settings)
                for settings in CANDIDATES[family]
            ]
    for i, model in enumerate(models):
        cv_confusion = Counter(
            {
                (row.actual, row.predicted): row.case_count
                for row in counts
                if row.candidate_no == i
            }
        )
        expected_confusion = Counter(
            zip(labels[1::2], collect_predictions(model, spark, vectors[1::2]))
        )
        assert cv_confusion.total() == 200 and cv_confusion == expected_confusion


@pytest.mark.parametrize("family", MODEL_FAMILIES)
@pytest.mark.parametrize("codes", [[1, 3, 3], [2, 2, 2]], ids=["gaps", "single"])
def test_only_classes_seen_in_training_are_predicted(spark, family, codes):
    vectors, labels = make_blobs(60)
    with make_training_set(
        spark, vectors, np.array(codes)[labels], class_count=5
    ) as training_set:
        model = MODEL_FAMILIES[family].fit(training_set, CANDIDATES[family][1])
    assert set(
        collect_predictions(model, spark, np.vstack([vectors, -1e9 * vectors]))
    ) == set(codes)


@pytest.mark.parametrize("family", ["logistic", "svm"])
def test_iterative_fits_are_deterministic_regardless_of_row_order(spark, family):
    df = make_vector_df(spark, *make_blobs(900))
    coefficients = []
    for input_df in (df, df.repartition(3)):
        with TrainingSet(input_df, 3) as training_set:
            coefficients.append(
                MODEL_FAMILIES[family]
                .fit(training_set, CANDIDATES[family][1])
                .coefficients
            )
    assert np.array_equal(*coefficients)


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_fit_handles_constant_features(spark, family):
    with make_training_set(
        spark, np.ones((7, 2)), [0, 1, 1, 1, 1, 1, 1]
    ) as training_set:
        model = MODEL_FAMILIES[family].fit(training_set, CANDIDATES[family][1])
    assert set(collect_predictions(model, spark, [[1, 1], [5, 0]])) <= {0, 1}


def test_save_overwrites_previous_model_and_round_trips(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id AS `row no`", "int(id % 3) * 5 AS grade", "id % 3 + id % 7 / 9 AS `a.b`"
    )
    df = df.selectExpr("*", "if(`row no` % 5 = 0, NULL, string(`row no` % 4)) AS kind")
    layout = Layout.from_schema(df.schema, "row no", "grade")
    for candidates in CANDIDATES.values():
        fitted, _ = fit_model(df, layout, candidates[1])
        fitted.save(spark, str(tmp_path))
        loaded = Classifier.load(spark, str(tmp_path))
        assert (loaded.settings, loaded.encoder, loaded.classes.names) == (
            fitted.settings,
            fitted.encoder,
            [0, 5, 10],
        )
        assert collect_sorted_rows(loaded.predict(df, "row no")) == collect_sorted_rows(
            fitted.predict(df, "row no")
        )


def test_failed_save_preserves_existing_model(spark, tmp_path):
    df = spark.range(20).selectExpr("id", "id % 2 AS grade", "id % 2 AS size")
    original, _ = fit_model(
        df, Layout.from_schema(df.schema, "id", "grade"), knn.Settings(1)
    )
    original.save(spark, str(tmp_path))
    failing_model = replace(
        original.model,
        stored=original.model.stored.where("raise_error('lost') IS NULL"),
    )
    with pytest.raises(Exception, match="lost"):
        replace(original, settings=knn.Settings(3), model=failing_model).save(
            spark, str(tmp_path)
        )
    loaded = Classifier.load(spark, str(tmp_path))
    assert (
        loaded.settings.k == 1
        and loaded.predict(df, "id").where("predicted = grade").count() == 20
    )


def test_missing_model_error_includes_path(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match=tmp_path.name):
        Classifier.load(spark, str(tmp_path))
