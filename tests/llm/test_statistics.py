"""Tests that the text statistics used by quality rules match a pure Python reference implementation."""

from __future__ import annotations

import string
from itertools import pairwise

import pytest

from millrace.llm.statistics import STATISTICS, text_statistics
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, junk, prose


def reference_statistics(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n_words, word_chars, _, n_dup_lines, n_repeat_words = plain.compute_base_counts(
        text
    )
    word_denominator = max(n_words, 1)
    line_denominator = max(len(lines), 1)
    word_counts = [
        sum(len(word) <= 3 for word in words),
        len(set(words)),
        sum(a == b for a, b in pairwise(words)),
    ]
    char_classes = (string.ascii_uppercase, string.digits, "#*$%&|<>", ".", ",;:", "!?")
    char_counts = [sum(map(text.count, char_class)) for char_class in char_classes]
    return [
        *(n_words, word_chars / word_denominator, n_words / line_denominator),
        *(count / word_denominator for count in (*word_counts, n_repeat_words)),
        n_dup_lines / line_denominator,
        *(count / word_denominator for count in char_counts),
    ]


def test_all_statistics_match_reference(spark):
    mixed_texts = (
        "\n".join(
            [prose(n, n), junk(n, n % 17), " ", f"No. {n}; yes, {n}?"] * (1 + n % 3)
        )
        for n in range(80)
    )
    texts = [None, "", "same", "same", *mixed_texts]
    rows = collect_sorted_by_id(
        make_documents(spark, texts)
        .coalesce(1)
        .select("doc_id", text_statistics().alias("statistics"))
    )
    for text, row in zip(texts, rows):
        assert row["statistics"] == pytest.approx(
            dict(zip(STATISTICS, reference_statistics(text or ""), strict=True))
        )
