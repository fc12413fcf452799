"""Render conversations for training after a minimum-cost repair of their role sequences.

Valid conversations are paths through an automaton whose state is the role of the current turn. Dynamic programming
finds the cheapest way to align the input turns with such a path by merging, relabelling and inserting empty turns.

A conversation too long for one task is split into parts, and the repair is still globally optimal: each part computes
its cost between every pair of states, and only those small matrices are combined to choose the boundary states.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    trim,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.tables import sanitise_text
from tallyfold.operators.bounded import broadcast_if_small
from tallyfold.operators.tables import with_row_index
from tallyfold.session import checkpoint

START, FINAL = "start", "assistant"
# The roles that may follow each state.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Other names that chat exports use for these roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}
TURNS_PER_PART = 1_024
_RENDERED_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>, "
    "n_merged long, n_relabelled long, n_inserted long, repair_cost long"
)


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation.

    ``label`` applies to turns with an unknown role. ``relabel`` costs the most, as it attributes text to another speaker.
    """

    label: int = 1
    merge: int = 2
    insert: int = 3
    relabel: int = 6


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, its role, a newline, its texts joined by ``joint``, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    joint: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape turn markers by inserting a space, so the text cannot open or close a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


class RepairStep(NamedTuple):
    """The repair of one input turn: empty turns inserted before it, its role, and whether it merges into the previous turn."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    merged: bool


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation part of up to ``part_turns`` input turns: ``conv_id``, ``part`` (zero-based),
    ``text``, the ``roles`` of the turns opened in that part, ``assistant_spans`` (code point ranges to train on, end
    exclusive), ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``repair_cost``. Concatenating the parts' texts in
    order gives the full conversation.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are dropped. Null text is treated
    as empty, a null or unknown role is assigned the cheapest role, and rows with a null ``conv_id`` form one
    conversation. Ties between repairs are broken deterministically.
    """
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        lower(trim(make_valid_utf8("role"))).alias("role"),
        sanitise_text().alias("text"),
    )
    keyed_df = turns_df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        turn_struct.alias("turn"),
    )
    long_keys_df = checkpoint(
        keyed_df.groupBy("key").count().where(col("count") > part_turns).select("key")
    )
    parts_df = (
        keyed_df.join(broadcast_if_small(long_keys_df), "key", "anti")
        .groupBy("key")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .selectExpr(
            "key.conv_id",
            "0L AS part",
            "turns",
            f"'{START}' AS entry",
            "string(NULL) AS exit",
        )
    )
    automaton = RepairAutomaton(costs)
    if not long_keys_df.isEmpty():
        parts_df = parts_df.union(
            _split_long_conversations(
                keyed_df.join(broadcast_if_small(long_keys_df), "key", "semi"),
                automaton,
                part_turns,
            )
        )
    schema = to_arrow_schema(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_render_part(part, automaton, template) for part in batch.to_pylist()],
                schema,
            )

    return parts_df.mapInArrow(render_batches, _RENDERED_SCHEMA)


class RepairAutomaton:
    """Find minimum-cost repairs using the cheapest step between each pair of states, precomputed for every input role."""

    def __init__(self, costs: RepairCosts):
        self.costs = costs
        self._bridges = {state: _bridges(state) for state in ALLOWED_TRANSITIONS}
        self._steps = {
            (state, input_role): [
                self._cheapest(state, input_role, role)
                for role in ALLOWED_TRANSITIONS
                if self._reaches(state, role)
            ]
            for state in ALLOWED_TRANSITIONS
            for input_role in (None, *ALLOWED_TRANSITIONS)
        }

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty turns needed to complete a conversation that stops in ``state``."""
        return () if state == FINAL else (*self._bridges[state][FINAL], FINAL)

    def cheapest_end(self, totals: dict[str, float]) -> str:
        return min(
            totals,
            key=lambda state: totals[state]
            + self.costs.insert * len(self.ending(state)),
        )

    def sweep(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, int], list[dict]]:
        """Run the Viterbi forward pass, returning each end state's minimum cost and per-turn (state, step) backpointers."""
        totals, backpointers = {entry_state: 0}, []
        for input_role in roles:
            next_totals, predecessors = {}, {}
            for state, total in totals.items():
                for step in self._steps[state, input_role]:
                    if total + step.cost < next_totals.get(step.role, math.inf):
                        next_totals[step.role], predecessors[step.role] = (
                            total + step.cost,
                            (state, step),
                        )
            totals = next_totals
            backpointers.append(predecessors)
        return totals, backpointers

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: str = START,
        exit_state: str | None = None,
    ) -> list[RepairStep]:
        """Return the cheapest steps from ``entry_state`` to ``exit_state``, or to the end of the conversation if it is None."""
        totals, backpointers = self.sweep(roles, entry_state)
        state = exit_state or self.cheapest_end(totals)
        steps = []
        for predecessors in reversed(backpointers):
            state, step = predecessors[state]
            steps.append(step)
        return steps[::-1]

    def _reaches(self, state: str, role: str) -> bool:
        return role in self._bridges[state] or role == state != START

    def _cheapest(self, state: str, input_role: str | None, role: str) -> RepairStep:
        label_cost = (
            0
            if input_role == role
            else self.costs.label if input_role is None else self.costs.relabel
        )
        steps = (
            [RepairStep(label_cost + self.costs.merge, (), role, True)]
            if role == state
            else []
        )
        if role in self._bridges[state]:
            inserted = self._bridges[state][role]
            steps.append(
                RepairStep(
                    label_cost + self.costs.insert * len(inserted),
                    inserted,
                    role,
                    False,
                )
            )
        return min(steps)


def _bridges(state: str) -> dict[str, tuple[str, ...]]:
    """Return the shortest sequence of intermediate roles from ``state`` to each reachable role."""
    shortest_paths, queue = {}, [(state, ())]
    for current_state, path in queue:
        for role in ALLOWED_TRANSITIONS[current_state]:
            if role not in shortest_paths:
                shortest_paths[role] = path
                queue.append((role, (*path, role)))
    return shortest_paths


def _normalise_role(name: str | None) -> str | None:
    return (
        name
        if name in ALLOWED_TRANSITIONS and name != START
        else ROLE_ALIASES.get(name)
    )


def _split_long_conversations(
    keyed_df: DataFrame, automaton: RepairAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states in the globally optimal repair."""

    @udf("map<string, map<string, long>>", useArrow=True)
    def compute_cost_matrix(roles):
        return {
            entry_state: automaton.sweep(
                list(map(_normalise_role, roles)), entry_state
            )[0]
            for entry_state in ALLOWED_TRANSITIONS
        }

    def choose_boundary_states(conversation):
        conversation = conversation.sort_by("part")
        totals, backpointers = {START: 0}, []
        for costs in conversation["costs"].to_pylist(maps_as_pydicts="strict"):
            transitions = sorted(
                (totals[src] + cost, src, dst)
                for src in totals
                for dst, cost in costs[src].items()
            )[::-1]
            totals = {dst: total for total, _, dst in transitions}
            backpointers.append({dst: src for _, src, dst in transitions})
        states = [automaton.cheapest_end(totals)]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        entry_states = states[:0:-1]
        state_columns = {
            "entry": entry_states,
            "exit": pa.array([*entry_states[1:], None], pa.string()),
        }
        return pa.table(
            {"key": conversation["key"], "part": conversation["part"], **state_columns}
        )

    indexed_df = with_row_index(keyed_df.distinct(), ["key", "turn"])
    offsets_df = indexed_df.groupBy("key").agg(F.min("row_no").alias("first"))
    parts_df = (
        indexed_df.join(broadcast_if_small(offsets_df), "key")
        .groupBy("key", expr(f"(row_no - first) div {part_turns} AS part"))
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    states_df = (
        parts_df.select("key", "part", compute_cost_matrix("turns.role").alias("costs"))
        .groupBy("key")
        .applyInArrow(
            choose_boundary_states,
            "key struct<conv_id: long>, part long, entry string, exit string",
        )
    )
    return parts_df.join(checkpoint(states_df), ["key", "part"]).select(
        "key.conv_id", "part", "turns", "entry", "exit"
    )


class _Transcript:
    """Accumulate rendered text and track the assistant's spans."""

    def __init__(self, template: ChatTemplate, state: str):
        self.pieces, self.roles, self.spans = [], [], []
        self._template = template
        self._state = state
        self._length = 0

    def write(self, text: str) -> None:
        """Append text to the current turn."""
        if self._state == FINAL:
            start = (
                self.spans.pop()[0]
                if self.spans and self.spans[-1][1] == self._length
                else self._length
            )
            self.spans.append((start, self._length + len(text)))
        self._append(text)

    def open(self, *roles: str) -> None:
        for role in roles:
            self.close()
            self._append(f"{self._template.opening}{role}\n")
            self._state = role
            self.roles.append(role)

    def close(self) -> None:
        if self._state != START:
            self.write(self._template.closing)
            self._append("\n")

    def _append(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)


def _render_part(
    part: dict, automaton: RepairAutomaton, template: ChatTemplate
) -> dict:
    input_roles = [_normalise_role(turn["role"]) for turn in part["turns"]]
    steps = automaton.repair(input_roles, part["entry"], part["exit"])
    transcript = _Transcript(template, part["entry"])
    for step, turn in zip(steps, part["turns"]):
        if step.merged:
            transcript.write(template.joint)
        else:
            transcript.open(*step.inserted, step.role)
        transcript.write(template.defused(turn["text"]))
    trailing_roles = () if part["exit"] else automaton.ending(steps[-1].role)
    transcript.open(*trailing_roles)
    if not part["exit"]:
        transcript.close()
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "assistant_spans": transcript.spans,
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(trailing_roles),
        "repair_cost": sum(step.cost for step in steps)
        + automaton.costs.insert * len(trailing_roles),
    }
