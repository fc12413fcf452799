"""Queries that compute ensemble votes and metrics from the deployed models' prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import metrics, voting
from tallyfold.queries.inputs import read_table, get_tie_break_order

_MODEL_GROUP_KEYS = ["model_name"]


def _read_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return voting.build_ballots(read_table(spark, folder, "model_votes"))


def _read_labelled_ballots(spark: SparkSession, folder: str) -> DataFrame:
    labels = (
        read_table(spark, folder, "case_outcomes")
        .selectExpr("case_id", "confirmed_class AS actual")
        .dropna()
    )
    return _read_ballots(spark, folder).join(labels, "case_id")


def _confusion_counts_per_model(spark: SparkSession, folder: str) -> DataFrame:
    votes = _read_labelled_ballots(spark, folder).withColumnsRenamed(
        {voting.vote_column(m): m for m in voting.WEIGHTS}
    )
    predictions = votes.unpivot(
        "actual", list(voting.WEIGHTS), "model_name", "predicted"
    ).dropna()
    return metrics.confusion_counts(predictions, _MODEL_GROUP_KEYS)


def vote_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the model weights for each case and predicted class."""
    return voting.tally_votes(_read_ballots(spark, folder), "case_id")


def vote_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Select each case's class by weighted vote, breaking ties by first occurrence in the labelled table."""
    predictions = voting.with_winner(
        _read_ballots(spark, folder), get_tie_break_order(spark, folder)
    )
    return predictions.select(
        "case_id", "winner", "weight_total", "model_count", "tied"
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix of confirmed versus predicted classes, including zero counts."""
    return metrics.dense_confusion_matrix(
        _confusion_counts_per_model(spark, folder), _MODEL_GROUP_KEYS
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.report(_confusion_counts_per_model(spark, folder), _MODEL_GROUP_KEYS)


def macro_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's macro-averaged precision, recall and F1."""
    scores = metrics.summary_scores(
        _confusion_counts_per_model(spark, folder), _MODEL_GROUP_KEYS
    )
    return scores.select(
        "model_name", "class_count", "macro_precision", "macro_recall", "macro_f1"
    )


def ensemble_versus_members(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weighted ensemble with each base model on confirmed cases that all five models scored."""
    complete_cases = _read_labelled_ballots(spark, folder).dropna()
    return voting.compare_scorers(
        voting.with_winner(complete_cases, get_tie_break_order(spark, folder))
    )
