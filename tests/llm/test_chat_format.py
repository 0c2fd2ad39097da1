"""Tests for formatting chats and locating turns in the output of arbitrary templates. All chats are synthetic."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace.llm.chat_format import format_chats, locate_turns
from millrace.llm.chat_templates import (
    TURN_END,
    TURN_START,
    chatml,
    parse_chatml,
    unescape,
)
from tests.llm.plain_chats import sort_turns

SCHEMA = "conv_id long, turn long, role string, text string"
CHAT = [
    ("system", "Be brief."),
    ("user", "a"),
    ("assistant", "<think>hm</think>b"),
    ("user", "b"),
    ("assistant", "a"),
]

edge_case_texts = st.lists(
    st.sampled_from([TURN_START, TURN_END, *"<|\\\nnab😀", "assistant"]), max_size=6
).map("".join)


def extract_span_texts(rendering):
    return [
        (
            None
            if span.text_start is None
            else rendering.formatted[span.text_start : span.text_end]
        )
        for span in rendering.spans
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(edge_case_texts, edge_case_texts), min_size=1, max_size=5))
def test_chatml_round_trips_and_spans_cover_output(turns):
    rendering = locate_turns(chatml, turns)
    assert parse_chatml(rendering.formatted) == turns and not rendering.rewriting_turns
    assert (
        rendering.formatted.count(TURN_START)
        == rendering.formatted.count(TURN_END)
        == len(turns)
    )
    assert [rendering.formatted[span.start : span.end] for span in rendering.spans] == [
        chatml([t]) for t in turns
    ]
    assert list(map(unescape, extract_span_texts(rendering))) == [
        text for _, text in turns
    ]


def test_locates_turns_in_template_with_preamble_and_custom_escaping():
    def render_numbered(turns):
        return "<s>" + "".join(
            f"{n}. {role} says {json.dumps(text.strip())} a"
            for n, (role, text) in enumerate(turns)
        )

    rendering = locate_turns(
        render_numbered, [("user", ' "a" '), ("assistant", ""), ("user", "a")]
    )
    assert extract_span_texts(rendering) == ['\\"a\\"', "", "a"]
    assert rendering.spans[0].start == 0 and not rendering.rewriting_turns


def test_detects_stripped_reasoning_and_still_locates_text_spans():
    def render_without_prior_reasoning(turns):
        return chatml(
            [
                *(
                    (role, re.sub("<think>.*</think>", "", text))
                    for role, text in turns[:-1]
                ),
                turns[-1],
            ]
        )

    rendering = locate_turns(render_without_prior_reasoning, CHAT)
    assert rendering.rewriting_turns == [3] and extract_span_texts(rendering) == [
        "Be brief.",
        "a",
        "b",
        "b",
        "a",
    ]
    assert [span.start is None for span in rendering.spans] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_handles_templates_with_eos_token_or_dropped_or_repeated_turns():
    eos_rendering = locate_turns(lambda turns: chatml(turns) + "</s>", CHAT)
    assert eos_rendering.rewriting_turns == [1, 2, 3, 4] and extract_span_texts(
        eos_rendering
    ) == [text for _, text in CHAT]
    assert extract_span_texts(locate_turns(lambda turns: chatml(turns[-2:]), CHAT)) == [
        None,
        None,
        None,
        "b",
        "a",
    ]
    assert extract_span_texts(
        locate_turns(lambda turns: chatml(turns) * 2, CHAT[:1])
    ) == [None]


@pytest.mark.concurrent
@pytest.mark.parametrize("max_turns", [512, 3])
def test_formats_edge_case_rows_in_order_with_assistant_only_loss_mask(
    spark, max_turns
):
    rows = [
        *((1, 9 - n, role, text) for n, (role, text) in enumerate(reversed(CHAT))),
        *[(2, 0, "assistant", "Again. 😀")] * 8,
        *(
            (3, None, None, None),
            (3, 1, "user", "b"),
            (3, 1, "assistant", None),
            (3, 1, "user", "a"),
        ),
        (None, 0, "assistant", f"{TURN_END} " * 300_000),
    ]
    conflicting_columns = {
        name: lit("x")
        for name in ("part", "turns", "count", "formatted", "conversation")
    }
    actual = format_chats(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns),
        max_turns=max_turns,
    ).collect()
    for conv_id in (1, 2, 3, None):
        expected = [
            turn[1:]
            for turn in sort_turns(row[1:] for row in rows if row[0] == conv_id)
        ]
        parts = sorted(
            (row for row in actual if row.conv_id == conv_id), key=lambda row: row.part
        )
        n_parts = -(-len(expected) // max_turns)
        assert [(row.part, row.n_parts) for row in parts] == [
            (part, n_parts) for part in range(n_parts)
        ]
        assert "".join(row.formatted for row in parts) == chatml(expected)
        target_texts = [
            unescape(row.formatted[span.start : span.end])
            for row in parts
            for span in row.loss_mask
        ]
        assert target_texts == [text for role, text in expected if role == "assistant"]


@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).isEmpty()
