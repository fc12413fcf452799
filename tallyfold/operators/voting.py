"""Weighted voting for model ensembles.

A ballot is a single row with one ``<model>_vote`` column per model, so votes can be tallied without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyfold.functions.sql import array_of, count_where, literal, index_of, quoted
from tallyfold.operators import metrics

# Vote weight of each model family.
WEIGHTS = {"knn": 50, "logistic": 75, "forest": 90, "svm": 75, "boosting": 90}
WINNER_COLUMNS = ("winner", "weight_total", "model_count", "tied")


def vote_column(model: str) -> str:
    return f"{model}_vote"


def filter_valid_votes(
    votes_df: DataFrame, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Filter a vote log to rows with a known model and a non-null class."""
    return votes_df.where(
        col("model_name").isin(*weights) & col("voted_class").isNotNull()
    )


def latest_vote_aggregates(weights: Mapping[str, int] = WEIGHTS) -> list[Column]:
    """Build one aggregate per model, aliased to the model name, that selects its latest vote as a struct.

    Partial aggregation reduces a frequently scored case to one row per task before the shuffle.
    """
    vote_sql = "struct(voted_at, vote_id, voted_class)"
    return [
        expr(
            f"max(if(model_name = {literal(model)}, {vote_sql}, NULL)) AS {quoted(model)}"
        )
        for model in weights
    ]


def extract_voted_classes(
    latest_votes_df: DataFrame, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Replace the structs from :func:`latest_vote_aggregates` with their ``voted_class`` fields."""
    class_exprs = (
        f"{quoted(model)}.voted_class AS {quoted(vote_column(model))}"
        for model in weights
    )
    return latest_votes_df.selectExpr("*", *class_exprs).drop(*weights)


def build_ballots(
    votes_df: DataFrame, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Pivot a vote log to one ballot per ``case_id``, with null for models that have not voted."""
    return extract_voted_classes(
        filter_valid_votes(votes_df, weights)
        .groupBy("case_id")
        .agg(*latest_vote_aggregates(weights)),
        weights,
    )


def _vote_weight_sql(vote: str, weights: Mapping[str, int]) -> str:
    """Return a SQL expression for the total weight of the models that agree with ``vote``."""
    return " + ".join(
        f"if({quoted(vote_column(model))} = {vote}, {weight}, 0)"
        for model, weight in weights.items()
    )


def tally_votes(
    ballots_df: DataFrame, key_column: str, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Return one row per ballot and voted class, with its ``weight_total`` and ``model_count``."""
    vote_columns = [quoted(vote_column(model)) for model in weights]
    exploded_df = ballots_df.selectExpr(
        "*", f"explode(array_distinct({array_of(vote_columns)})) AS voted_class"
    )
    return exploded_df.where("voted_class IS NOT NULL").selectExpr(
        quoted(key_column),
        "voted_class",
        f"{_vote_weight_sql('voted_class', weights)} AS weight_total",
        count_where(f"{vote} = voted_class" for vote in vote_columns)
        + " AS model_count",
    )


def with_winner(
    ballots_df: DataFrame,
    tie_break_order: Sequence,
    weights: Mapping[str, int] = WEIGHTS,
) -> DataFrame:
    """Add ``winner``, its ``weight_total``, the ballot's ``model_count`` and a ``tied`` flag.

    Ties go to the class listed first in ``tie_break_order``. Unlisted classes rank last, in natural sort order.
    """
    vote_columns = [quoted(vote_column(model)) for model in weights]
    ranking_exprs = (
        f"if({vote} IS NULL, NULL, struct(-({_vote_weight_sql(vote, weights)}) AS lead,"
        f" coalesce({index_of(tie_break_order, vote)}, {len(tie_break_order)}) AS precedence, {vote} AS name))"
        for vote in vote_columns
    )
    tie_count_sql = count_where(
        f"{vote} != _best.name AND {_vote_weight_sql(vote, weights)} = -_best.lead"
        for vote in vote_columns
    )
    return (
        ballots_df.selectExpr("*", f"array_min({array_of(ranking_exprs)}) AS _best")
        .selectExpr(
            "*",
            "_best.name AS winner",
            "-_best.lead AS weight_total",
            count_where(f"{vote} IS NOT NULL" for vote in vote_columns)
            + " AS model_count",
            f"{tie_count_sql} > 0 AS tied",
        )
        .drop("_best")
    )


def unpivot_predictions(
    predictions_df: DataFrame, *passthrough: str, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Unpivot to one ``predicted`` class per ballot and ``scorer`` (each model, plus "ensemble" for the winner)."""
    stack_rows = [
        f"{literal(model)}, {quoted(vote_column(model))}" for model in weights
    ] + ["'ensemble', winner"]
    return predictions_df.selectExpr(
        *passthrough,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (scorer, predicted)",
    )


def compare_scorers(
    predictions_df: DataFrame, weights: Mapping[str, int] = WEIGHTS
) -> DataFrame:
    """Score the ensemble and each model against ``actual``, and measure how often each agrees with the winner."""
    counts_df = (
        unpivot_predictions(predictions_df, "actual", "winner", weights=weights)
        .selectExpr(
            "scorer",
            "predicted",
            "stack(2, false, actual, true, winner) AS (against_winner, actual)",
        )
        .transform(metrics.confusion_counts, ["scorer", "against_winner"])
    )
    return (
        metrics.summary_scores(counts_df, ["scorer", "against_winner"])
        .groupBy("scorer")
        .agg(
            F.max("case_count").alias("case_count"),
            expr("max(accuracy) FILTER (WHERE NOT against_winner) AS accuracy"),
            expr("max(accuracy) FILTER (WHERE against_winner) AS winner_agreement"),
            expr(
                "max(macro_precision) FILTER (WHERE NOT against_winner) AS macro_precision"
            ),
        )
    )
