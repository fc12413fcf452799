"""Tests for physical plan properties that only affect performance on large tables."""

import re

import pytest
from tallyfold.plans import train
from tallyfold.queries import features, forms, intake, neighbours, tables, votes


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(query):
        query(spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        intake.csv_scan,
        forms.records_to_table,
        forms.check_domains,
        features.align_features,
        tables.attach_columns,
        votes.confusion_matrix,
        votes.ensemble_versus_members,
    ],
)
def test_table_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, query
):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.holdout_split,
        features.one_hot,
        features.label_encode,
        features.class_weights,
    ],
)
def test_fitted_transforms_do_not_shuffle(plan_of, query):
    assert "Exchange" not in get_plan_operators(plan_of(query))


def test_holdout_split_reads_only_id_column(plan_of):
    assert "ReadSchema: struct<record_id:bigint>" in plan_of(features.holdout_split)


def test_vote_winner_uses_filter_pushdown_and_partial_aggregation_before_single_shuffle(
    plan_of,
):
    plan = plan_of(votes.vote_winner)
    operators = get_plan_operators(plan)
    assert re.search(r"PushedFilters: .*In\(model_name", plan)
    assert operators.count("Exchange") == 1 and operators[
        operators.index("Exchange") - 1
    ].endswith("Aggregate")


def test_neighbour_search_udf_is_evaluated_once(plan_of):
    assert (
        get_plan_operators(plan_of(neighbours.knn_neighbours)).count("ArrowEvalPython")
        == 1
    )
