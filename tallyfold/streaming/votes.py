"""Incrementally maintain winners and confusion matrix counts from streams of votes and confirmed diagnoses.

State holds each model's latest vote per case, so arrival order does not matter. Votes are combined before the
shuffle to limit skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tallyfold.functions.sql import index_of, quoted
from tallyfold.operators import voting
from tallyfold.operators.voting import WEIGHTS, vote_column
from tallyfold.sources.commits import CommitFolder
from tallyfold.streaming.runner import Run

VOTES_SCHEMA = "vote_id bigint, case_id bigint, model_name string, voted_class string, voted_at timestamp_ntz"
OUTCOMES_SCHEMA = "case_id bigint, confirmed_class string, confirmed_at timestamp_ntz"
# Bucket consecutive case ids into one state row to amortise the per-group Python call overhead.
_CASES_PER_STATE = 64
# The speaker column identifies the event source: 0 is the confirmed diagnosis, and models are numbered from 1.
_EVENT_SCHEMA = (
    "case_id bigint, speaker int, micros bigint, vote_id bigint, class_name string"
)


def track_winners(
    votes: DataFrame,
    tie_order: Sequence[str],
    output: str,
    config: Run,
    weights: Mapping[str, int] = WEIGHTS,
) -> StreamingQuery:
    """Upsert a case's winner once all models have voted, and again on each subsequent vote."""
    sink = CommitFolder(votes.sparkSession, output)
    last_vote_id = array_max(array(*(f"{quoted(model)}.vote_id" for model in weights)))

    def process_batch(df: DataFrame, batch_id: int) -> None:
        ballots_df = voting.extract_voted_classes(
            df.withColumn("last_vote_id", last_vote_id), weights
        )
        winners_df = voting.with_winner(ballots_df, tie_order, weights).where(
            col("model_count") == len(weights)
        )
        sink.write(
            winners_df.select("case_id", "winner", "weight_total", "last_vote_id"),
            batch_id,
        )
        sink.compact_if_due(["case_id"])

    latest_df = (
        voting.filter_valid_votes(votes, weights)
        .groupBy("case_id")
        .agg(*voting.latest_vote_aggregates(weights))
    )
    return config.start(latest_df, process_batch, "update")


def read_winners(spark: SparkSession, output: str) -> DataFrame:
    return CommitFolder(spark, output).current(["case_id"])


def track_confusion(
    votes: DataFrame,
    outcomes: DataFrame,
    tie_order: Sequence[str],
    output: str,
    config: Run,
    weights: Mapping[str, int] = WEIGHTS,
) -> StreamingQuery:
    """Maintain a confusion matrix of confirmed class versus winner, counting each case under its current winner only.

    The stateful operator emits a retraction and an insertion for each changed case. Each micro-batch applies these
    deltas to the previous batch's snapshot, so its cost does not grow with history and replays are idempotent.
    """
    sink = CommitFolder(votes.sparkSession, output)
    class_exprs = [
        f"said[{i}] AS {quoted(name)}"
        for i, name in enumerate(["actual", *map(vote_column, weights)])
    ]

    def process_batch(df: DataFrame, batch_id: int) -> None:
        winners_df = voting.with_winner(
            df.selectExpr("case_count", *class_exprs), tie_order, weights
        )
        counts_df = winners_df.selectExpr("actual", "winner AS predicted", "case_count")
        if sink.has(batch_id - 1):
            counts_df = counts_df.union(sink.snapshot(batch_id - 1))
        totals_df = counts_df.groupBy("actual", "predicted").agg(
            F.sum("case_count").alias("case_count")
        )
        # Using coalesce(1) would make a single task build the hash table for every shuffle partition.
        sink.write(totals_df.dropna().where("case_count > 0").repartition(1), batch_id)

    def to_micros_sql(timestamp_col: str) -> str:
        return f"coalesce(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', {timestamp_col}), -1) AS micros"

    vote_events_df = voting.filter_valid_votes(votes, weights).selectExpr(
        "case_id",
        f"{index_of(list(weights), 'model_name')} + 1 AS speaker",
        to_micros_sql("voted_at"),
        "coalesce(vote_id, -1) AS vote_id",
        "voted_class AS class_name",
    )
    outcome_events_df = outcomes.selectExpr(
        "case_id", "0", to_micros_sql("confirmed_at"), "0L", "confirmed_class"
    )
    deltas_df = (
        vote_events_df.union(outcome_events_df)
        .dropna()
        .mapInPandas(_deduplicate_events, _EVENT_SCHEMA)
        .withColumn("neighbourhood", expr(f"case_id div {_CASES_PER_STATE}"))
        .groupBy("neighbourhood")
        .applyInPandasWithState(
            partial(_update_case_state, len(weights) + 1),
            "case_count bigint, said array<string>",
            f"statements array<struct<{_EVENT_SCHEMA}>>",
            "update",
            "NoTimeout",
        )
    )
    return config.start(deltas_df, process_batch, "update")


def read_confusion(spark: SparkSession, output: str) -> DataFrame:
    return CommitFolder(spark, output).snapshot()


def _deduplicate_events(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.sort_values(list(batch.columns)).drop_duplicates(
            ["case_id", "speaker"], keep="last"
        )


def _update_case_state(
    speaker_count: int, _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge events into state and emit each changed case's old classes with count -1 and new classes with count 1."""
    previous = {
        tuple(event[:2]): tuple(event)
        for event in (state.get[0] if state.exists else ())
    }
    latest = dict(previous)
    for batch in batches:
        for event in zip(*(batch[name].tolist() for name in batch.columns[:-1])):
            latest[event[:2]] = max(event, latest.get(event[:2], event))
    state.update((list(latest.values()),))
    changed_ids = {
        case_id
        for case_id, source in latest
        if latest[case_id, source] != previous.get((case_id, source))
    }
    rows = [
        (
            delta,
            [
                events.get((case_id, source), [None])[-1]
                for source in range(speaker_count)
            ],
        )
        for case_id in changed_ids
        for delta, events in ((-1, previous), (1, latest))
    ]
    if rows:
        yield pd.DataFrame(rows, columns=["case_count", "said"])
