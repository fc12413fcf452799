"""Classification metrics, all derived from predictions aggregated into confusion counts.

A group's classes are the union of its actual and predicted labels. 0/0 is treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

METRICS = ("precision", "recall", "f1")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``case_count`` for each observed (``actual``, ``predicted``) pair."""
    return predictions.groupBy(*by, "actual", "predicted").agg(
        count("*").alias("case_count")
    )


def dense_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts with missing class pairs filled with zero."""
    labels_df = counts_df.selectExpr(
        *by, "explode(array(actual, predicted)) AS class_name"
    )
    classes_df = labels_df.groupBy(*by).agg(collect_set("class_name").alias("classes"))
    zeros_df = classes_df.selectExpr(
        *by, "explode(classes) AS actual", "classes"
    ).selectExpr(*by, "actual", "explode(classes) AS predicted", "0L AS case_count")
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("case_count").alias("case_count"))
    )


def pivot_confusion_matrix(matrix_df: DataFrame) -> DataFrame:
    """Pivot one group's :func:`dense_confusion_matrix` for display: actual classes as rows, predicted as columns."""
    return (
        matrix_df.groupBy("actual")
        .pivot("predicted")
        .sum("case_count")
        .orderBy("actual")
    )


def class_scores(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class ``support``, ``predicted_count``, ``hit_count`` (true positives), precision, recall and F1."""
    stacked_df = counts_df.selectExpr(
        *by,
        """stack(2, actual, case_count, 0L, if(actual = predicted, case_count, 0L), predicted, 0L, case_count, 0L)
           AS (class_name, support, predicted_count, hit_count)""",
    )
    totals = (
        F.sum(name).alias(name) for name in ("support", "predicted_count", "hit_count")
    )
    return (
        stacked_df.groupBy(*by, "class_name")
        .agg(*totals)
        .selectExpr(
            "*",
            "coalesce(try_divide(hit_count, predicted_count), 0) AS precision_score",
            "coalesce(try_divide(hit_count, support), 0) AS recall_score",
            "coalesce(try_divide(2 * hit_count, support + predicted_count), 0) AS f1_score",
        )
    )


def summary_scores(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group ``class_count``, ``case_count``, ``accuracy``, and macro and weighted metric averages."""
    # Sum in sorted order so identical predictions get bit-identical scores, preserving ties between candidates.
    macro_exprs = (
        f"aggregate(sort_array(collect_list({metric}_score)), 0d, (total, score) -> total + score)"
        f" / nullif(count(*), 0) AS macro_{metric}"
        for metric in METRICS
    )
    weighted_exprs = (
        f"sum({metric}_score * support) / sum(support) AS weighted_{metric}"
        for metric in METRICS
    )
    overall_exprs = (
        "int(count(*)) AS class_count",
        "sum(support) AS case_count",
        "sum(hit_count) / sum(support) AS accuracy",
    )
    return (
        class_scores(counts_df, by)
        .groupBy(*by)
        .agg(*map(expr, (*overall_exprs, *macro_exprs, *weighted_exprs)))
    )


def report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a standard classification report; ``row_kind`` is class, macro, weighted or accuracy."""
    score_columns = [f"{metric}_score" for metric in METRICS]
    per_class_df = class_scores(counts_df, by).selectExpr(
        *by,
        "'class' AS row_kind",
        "string(class_name) AS class_name",
        *score_columns,
        "support",
    )
    averages_df = (
        summary_scores(counts_df, by)
        .where("class_count > 0")
        .selectExpr(
            *by,
            f"""stack(3, 'macro', macro_precision, macro_recall, macro_f1,
                     'weighted', weighted_precision, weighted_recall, weighted_f1,
                     'accuracy', accuracy, accuracy, accuracy) AS (row_kind, {", ".join(score_columns)})""",
            "'' AS class_name",
            "case_count AS support",
        )
    )
    return per_class_df.unionByName(averages_df)
