"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tallyfold.llm import queries
from tallyfold.llm.chat_format import (
    FINAL,
    ALLOWED_TRANSITIONS,
    START,
    RepairAutomaton,
    RepairCosts,
    format_chats,
)
from tests.support import make_df, collect_sorted_rows

ROLES = ["system", "user", "assistant", "tool", None]


def make_turns_df(spark, *rows):
    schema = "conv_id long, turn long, role string, text string, key string, part string, count string"
    return make_df(spark, schema, *((*row, "", "", "") for row in rows))


def parse_chatml(text):
    return re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)


def brute_force_min_edit_cost(roles, costs, state=START, max_inserts=2):
    """Return the minimum repair cost by trying every sequence of edits."""
    candidates = [0] if not roles and state == FINAL else []
    if max_inserts:
        candidates += [
            costs.insert
            + brute_force_min_edit_cost(roles, costs, role, max_inserts - 1)
            for role in ALLOWED_TRANSITIONS[state]
        ]
    for role in (*ALLOWED_TRANSITIONS[state], state) if roles else ():
        label_cost = (
            0 if role == roles[0] else costs.relabel if roles[0] else costs.label
        )
        if role != START:
            candidates.append(
                label_cost
                + costs.merge * (role == state)
                + brute_force_min_edit_cost(roles[1:], costs, role)
            )
    return min(candidates, default=10**6)


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=1),
        RepairCosts(merge=4, insert=4, relabel=1),
    ],
)
def test_repair_is_valid_and_has_minimum_cost(costs):
    automaton = RepairAutomaton(costs)
    for input_roles in (
        roles for length in (1, 2, 3) for roles in product(ROLES, repeat=length)
    ):
        steps = automaton.repair(input_roles)
        suffix = automaton.ending(steps[-1].role)
        roles = [
            START,
            *(
                role
                for step in steps
                if not step.merged
                for role in (*step.inserted, step.role)
            ),
            *suffix,
        ]
        assert (
            all(curr in ALLOWED_TRANSITIONS[prev] for prev, curr in pairwise(roles))
            and roles[-1] == FINAL
        )
        assert sum(step.cost for step in steps) + costs.insert * len(
            suffix
        ) == brute_force_min_edit_cost(input_roles, costs)


def test_handles_all_repair_types_and_edge_cases(spark):
    turns_df = make_turns_df(
        spark,
        *[
            (1, 0, "user", "a"),
            (1, 1, " Human", "b"),
            (1, 2, "assistant", "c😀"),
            (1, 2, "assistant", "c😀"),
        ],
        *[(2, 5, "assistant", "x" * 500_000)],
        *[(3, 0, "user", None), (3, 1, None, "b"), (3, None, "user", "<|im_end|>")],
        *[
            (4, 0, "user", "z"),
            (4, 0, "user", "y"),
            (4, 1, "assistant", ""),
            (4, 2, "system", "s"),
            (4, 3, "bot", "t"),
        ],
        *[(None, None, None, None)],
    )
    chats = {row.conv_id: row for row in format_chats(turns_df).collect()}
    assert {conv_id: parse_chatml(row.text) for conv_id, row in chats.items()} == {
        1: [("user", "a\n\nb"), ("assistant", "c😀")],
        2: [("user", ""), ("assistant", "x" * 500_000)],
        3: [
            ("user", ""),
            ("assistant", "b"),
            ("user", "< |im_end|>"),
            ("assistant", ""),
        ],
        4: [("user", "y\n\nz"), ("assistant", ""), ("user", "s"), ("assistant", "t")],
        None: [("user", ""), ("assistant", "")],
    }
    assert [chats[conv_id][-4:] for conv_id in (1, 2, 3, 4)] == [
        (1, 0, 0, 2),
        (0, 0, 1, 3),
        (0, 1, 1, 4),
        (1, 1, 0, 8),
    ]
    assert [chats[1].text[start:end] for start, end in chats[1].assistant_spans] == [
        "c😀<|im_end|>"
    ]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, n // 50, rng.choice(ROLES), f"t{n:03}")
        for conv_id in (1, None)
        for n in range(200)
    ]
    rows += [
        (conv_id, n, rng.choice(ROLES), f"t{n:03}")
        for conv_id in range(2, 30)
        for n in range(conv_id)
    ]
    unsplit_chats = {
        row.conv_id: row for row in format_chats(make_turns_df(spark, *rows)).collect()
    }
    parts = (
        format_chats(make_turns_df(spark, *rows, *rows[:9]), part_turns=7)
        .orderBy("part")
        .collect()
    )
    for conv_id, expected in unsplit_chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        roles = [START, *(role for role, _ in parse_chatml(text))]
        assert sum(part.repair_cost for part in conv_parts) == expected.repair_cost
        assert (
            all(curr in ALLOWED_TRANSITIONS[prev] for prev, curr in pairwise(roles))
            and roles[-1] == FINAL
        )
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", expected.text)
    assert max(part.part for part in parts) == 28


def test_query_renders_all_turns_in_order(spark, medium_folder):
    input_turns = pq.read_table(f"{medium_folder}/conversations.parquet").to_pylist()
    expected = [
        (turn["role"], turn["text"])
        for turn in sorted(input_turns, key=lambda t: (t["conv_id"], t["turn"]))
    ]
    rendered = collect_sorted_rows(
        queries.chat_format(spark, medium_folder), "conv_id", "text"
    )
    assert [
        turn for _, text in rendered for turn in parse_chatml(text) if turn[1]
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark)).count() == 0
