"""Tests that repairs have minimum cost, even when a conversation is split into parts. All chats are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from millrace.llm.conversation_repair import EditCosts, repair_conversations
from millrace.llm.lattice import find_shortest_path
from tests.llm import plain_chats

pytestmark = pytest.mark.concurrent

SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def make_random_rows(rng: Random, conv_id: int | None, length: int) -> list[tuple]:
    roles = ["user", "assistant"] * 3 + ["system", "tool", "admin", "", None]
    texts = [
        "Same.",
        "same",
        " \n",
        None,
        *(f"Text {n}{rng.choice(['.', '? ', '!', ''])}" for n in range(length)),
    ]
    turns = [None, *range(2 * length)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(length)
    ]


def run_repair(turns_df, **options) -> dict[int | None, tuple]:
    """Repair the conversations and return the results by conversation ID, with their parts merged."""
    merged = {}
    for row in sorted(
        repair_conversations(turns_df, **options).collect(), key=lambda row: row.part
    ):
        part = (
            *(row[name] for name in METRIC_COLUMNS),
            row.audit,
            list(map(tuple, row.turns)),
        )
        merged[row.conv_id] = (
            tuple(a + b for a, b in zip(merged[row.conv_id], part))
            if row.part
            else part
        )
    return merged


def test_shortest_path_breaks_ties_lexicographically_on_random_graphs():
    def enumerate_paths(node):
        if node in goals:
            yield 0, ""
        for distance, cost, label in out_edges[node]:
            yield from (
                (cost + suffix_cost, label + suffix)
                for suffix_cost, suffix in enumerate_paths(node + distance)
            )

    rng = Random(0)
    for _ in range(2000):
        out_edges = [
            [
                (rng.randint(1, min(3, 8 - node)), rng.randrange(3), label)
                for label in rng.sample("abc", k)
            ]
            for node, k in enumerate([*rng.choices(range(4), k=8), 0])
        ]
        in_edges = [
            [
                edge
                for node in range(9)
                for edge in out_edges[node]
                if node + edge[0] == dst
            ]
            for dst in range(9)
        ]
        goals = rng.sample(range(9), 2)
        assert find_shortest_path(
            0, goals, out_edges.__getitem__, in_edges.__getitem__
        ) == min(enumerate_paths(0), default=None)


def test_short_conversation_repairs_match_exhaustive_search(spark):
    rng = Random(1)
    chats = {n: make_random_rows(rng, n, 1 + n % 4) for n in range(300)}
    actual = run_repair(
        spark.createDataFrame([row for rows in chats.values() for row in rows], SCHEMA)
    )
    assert actual == {
        n: plain_chats.repair([row[1:] for row in rows], exhaustive=True)
        for n, rows in chats.items()
    }


@pytest.mark.parametrize("max_turns", [512, 7, 4])
def test_parts_are_repaired_as_one_conversation(spark, max_turns):
    rng = Random(2)
    chats = {
        n: make_random_rows(rng, n, rng.randint(1, 60)) for n in (None, *range(60))
    }
    chats[-1] = [(-1, 5, "user", "Again.")] * 30
    turns_df = spark.createDataFrame(
        [row for rows in chats.values() for row in rows], SCHEMA
    )
    actual = run_repair(turns_df, max_turns=max_turns)
    assert actual == {
        n: plain_chats.repair(row[1:] for row in rows) for n, rows in chats.items()
    }


def test_repairs_known_examples_with_long_text_and_conflicting_columns(spark):
    long_text = "word " * 1_000_000 + "end."
    rows = [
        *(
            (1, 0, "system", "Be brief."),
            (1, 1, "user", long_text),
            (1, 2, "assistant", "Yes!"),
        ),
        *((2, 0, "user", "Hello?"), (2, 3, "user", "Fine.")),
        *((3, -(2**63), "user", "cut of"), (3, 2**63 - 1, "assistant", "")),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("x") for name in ("cost", "audit", "part")}
    )
    assert run_repair(turns_df) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [row[1:] for row in rows[:3]]),
        2: (2, 0, 0, 0, 1, 3, "KR", [(0, "user", "Hello?"), (3, "assistant", "Fine.")]),
        3: (2**63 - 1, 1, 0, 1, 0, 8, "DD", []),
    }
    assert run_repair(turns_df.where("conv_id = 2"), costs=EditCosts(insert=1))[2][
        5:7
    ] == (2, "KIKI")


def test_empty_input_returns_no_rows(spark):
    assert run_repair(spark.createDataFrame([], SCHEMA)) == {}
