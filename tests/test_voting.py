from itertools import product

import pytest

from tallyfold.operators import metrics, voting
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    "weights", [voting.WEIGHTS, {"heavy": 10, "b": 3, "c": 3, "d": 4}]
)
def test_weighted_vote_matches_python_reference_for_all_ballots(spark, weights):
    tie_break_order = ["e", "d", "c"]
    ballots = [
        ballot
        for ballot in product([*"abcde", None], repeat=len(weights))
        if any(ballot)
    ]
    ballots_df = make_df(
        spark, ", ".join(f"{model}_vote string" for model in weights), *ballots
    )
    for *ballot, winner, weight_total, model_count, is_tied in voting.with_winner(
        ballots_df, tie_break_order, weights
    ).collect():
        totals = {
            label: sum(w for vote, w in zip(ballot, weights.values()) if vote == label)
            for label in "edcab"
        }
        assert (winner, weight_total) == max(totals.items(), key=lambda item: item[1])
        assert is_tied == (list(totals.values()).count(weight_total) > 1)
        assert model_count == sum(vote is not None for vote in ballot)


def test_counts_only_latest_valid_vote_per_model(spark):
    votes_df = make_df(
        spark,
        "vote_id bigint, case_id bigint, model_name string, voted_class string, voted_at int",
        *[
            (9, 1, "knn", "old", 1),
            (2, 1, "knn", "b", 2),
            (3, 1, "knn", "a", 2),
            (3, 1, "knn", "a", 2),
        ],
        *[
            (4, 1, "knn", None, 3),
            (5, 1, "KNN", "x", 3),
            (6, 1, None, "x", 3),
            (7, 1, "svm", "a", 0),
        ],
    )
    assert collect_sorted_rows(
        voting.tally_votes(voting.build_ballots(votes_df), "case_id")
    ) == [(1, "a", 125, 2)]


def test_averages_include_classes_without_true_positives(spark):
    predictions_df = make_df(
        spark, "actual string, predicted string", "aa", "aa", "ab", "bb", "bd", "ca"
    )
    counts_df = metrics.confusion_counts(predictions_df)
    assert collect_sorted_rows(
        metrics.report(counts_df),
        "row_kind",
        "class_name",
        "round(f1_score, 6)",
        "support",
    ) == [
        ("accuracy", "", 0.5, 6),
        ("class", "a", 0.666667, 3),
        ("class", "b", 0.5, 2),
        ("class", "c", 0, 1),
        ("class", "d", 0, 0),
        ("macro", "", 0.291667, 6),
        ("weighted", "", 0.5, 6),
    ]
    assert collect_sorted_rows(
        metrics.pivot_confusion_matrix(metrics.dense_confusion_matrix(counts_df))
    ) == [
        ("a", 2, 1, 0, 0),
        ("b", 0, 1, 0, 1),
        ("c", 1, 0, 0, 0),
        ("d", 0, 0, 0, 0),
    ]


def test_macro_f1_is_the_mean_of_class_f1(spark):
    counts_df = metrics.confusion_counts(
        make_df(spark, "actual string, predicted string", "aa", "ab", "ab", "bb")
    )
    scores = metrics.summary_scores(counts_df).first()
    assert (
        scores.macro_precision,
        scores.macro_recall,
        scores.macro_f1,
    ) == pytest.approx((2 / 3, 2 / 3, 0.5))


def test_empty_predictions_produce_empty_report(spark):
    counts_df = metrics.confusion_counts(
        make_df(spark, "actual string, predicted string")
    )
    assert (
        metrics.report(counts_df).count()
        == metrics.dense_confusion_matrix(counts_df).count()
        == 0
    )
