"""Queries for nearest-neighbour search and k-NN classification on the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.sql import array_of, literal
from tallyfold.models import knn, search
from tallyfold.models.training import Examples
from tallyfold.operators import metrics
from tallyfold.operators.neighbours import approximate_search
from tallyfold.operators.splitting import FOLD_COUNT
from tallyfold.patients import PATIENTS
from tallyfold.plans.train import get_candidates, fit_model
from tallyfold.queries.inputs import load_patient_dataset, patient_records, read_table
from tallyfold.session import checkpoint

_MAX_K = max(knn.GRID["k"])
_EMBEDDING_LENGTH = 64


def _find_test_neighbours(dataset: Examples, k: int = _MAX_K) -> DataFrame:
    with dataset.training() as training:
        return knn.fit(training, knn.Settings(k)).index.search(dataset.test)


def _explode_neighbours(
    neighbours: DataFrame, distance_expr: str = "neighbour.distance"
) -> DataFrame:
    return neighbours.selectExpr(
        "row_id", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "row_id AS record_id",
        "place + 1 AS neighbour_no",
        "neighbour.row_id AS neighbour_id",
        "neighbour.label",
        f"{distance_expr} AS distance",
    )


def _predict_for_each_k(
    spark: SparkSession, folder: str, weighting: str, vote_stat_expr: str
) -> DataFrame:
    dataset = load_patient_dataset(spark, folder)
    votes_expr = array_of(
        f"struct({k} AS k, {knn.vote(knn.Settings(k, weighting))} AS vote)"
        for k in knn.GRID["k"]
    )
    label_columns = {
        "actual": dataset.classes.name("label"),
        "predicted": dataset.classes.name("vote.code"),
    }
    predictions = (
        _find_test_neighbours(dataset)
        .selectExpr("row_id", "label", f"inline({votes_expr})")
        .withColumns(label_columns)
    )
    return predictions.selectExpr(
        "row_id AS record_id", "k", "actual", "predicted", vote_stat_expr
    )


def knn_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 11 nearest training records for each test record using exact search."""
    dataset = load_patient_dataset(spark, folder)
    neighbours = _explode_neighbours(_find_test_neighbours(dataset)).withColumn(
        "label", dataset.classes.name("label")
    )
    return neighbours.withColumnRenamed("label", "neighbour_class")


def knn_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate nearest neighbours by searching only the index cells closest to each test record."""
    dataset = load_patient_dataset(spark, folder)
    with dataset.training() as training:
        neighbours = approximate_search(
            training.rows,
            training.row_count,
            training.part().scaler,
            _MAX_K,
            dataset.test,
        )
    # Use the square root of the rounded squared distance so that tied neighbours get equal distances.
    return _explode_neighbours(neighbours, "sqrt(neighbour.nearness)").drop("label")


def knn_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test rows by majority vote of their k nearest neighbours, for each k in the grid."""
    return _predict_for_each_k(
        spark, folder, "uniform", "int(vote.weight) AS vote_count"
    )


def knn_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test rows using k-NN with inverse-distance weighting, for each k in the grid."""
    return _predict_for_each_k(spark, folder, "distance", "vote.share AS vote_share")


def knn_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class test metrics for a k-NN classifier with k=5."""
    classifier, dataset = fit_model(
        patient_records(spark, folder), PATIENTS, knn.Settings(k=5)
    )
    return metrics.class_scores(
        metrics.confusion_counts(classifier.evaluate(dataset.test))
    )


def knn_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify precomputed feature vectors with integer labels using k-NN with k=5."""
    embeddings = read_table(spark, folder, "embeddings")
    settings = knn.Settings(k=5)
    dataset = Examples.from_vectors(
        embeddings, "vec_id", "label", "embedding", _EMBEDDING_LENGTH
    )
    label_columns = {
        "actual": dataset.classes.name("label"),
        "predicted": dataset.classes.name(f"{knn.vote(settings)}.code"),
    }
    predictions = _find_test_neighbours(dataset, settings.k).withColumns(label_columns)
    return predictions.selectExpr(
        "row_id AS vec_id", "actual", "predicted", "neighbours[0].row_id AS nearest_id"
    )


def knn_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Score every k-NN candidate on every cross-validation fold."""
    with load_patient_dataset(spark, folder).training(FOLD_COUNT) as training:
        scores = search.fold_scores(training, get_candidates("knn"))
    return search.with_settings(scores, "k int, weighting string").select(
        "candidate_no",
        "fold",
        "k",
        "weighting",
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )


def best_model_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best k-NN candidate for each macro metric, with its test score after refitting."""
    dataset = load_patient_dataset(spark, folder)
    candidates = get_candidates("knn")
    with dataset.training(FOLD_COUNT) as training:
        scores = checkpoint(search.fold_scores(training, candidates))
        neighbours = knn.fit(training, knn.Settings(_MAX_K)).index.search(dataset.test)

    def build_best_model_expr(metric: str) -> str:
        best_index, cv_score = search.best_candidate(scores, metric)
        best = candidates[best_index]
        return (
            f"struct({literal(metric)} AS metric, {best.k} AS k, {literal(best.weighting)} AS weighting,"
            f" {literal(cv_score)} AS cv_score, {knn.vote(best)}.code AS predicted)"
        )

    group_keys = ["metric", "k", "weighting", "cv_score"]
    predictions = neighbours.selectExpr(
        "label AS actual",
        f"inline({array_of(map(build_best_model_expr, metrics.METRICS))})",
    )
    when_clauses = " ".join(
        f"WHEN {literal(metric)} THEN macro_{metric}" for metric in metrics.METRICS
    )
    summary = metrics.summary_scores(
        metrics.confusion_counts(predictions, group_keys), group_keys
    )
    return summary.selectExpr(
        *group_keys, f"CASE metric {when_clauses} END AS test_score"
    )
