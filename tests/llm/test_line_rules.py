"""Tests for line-level cleaning and for filtering documents by the fraction of text removed."""

from __future__ import annotations

import re
from random import Random

from millrace.llm.line_rules import BOILERPLATE_PHRASES, MENU_LABELS, clean_lines
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, junk, prose


def test_counts_match_reference(spark):
    rng = Random(2)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x00",
    ]
    texts = [
        None,
        "",
        "a b a b a",
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)),
    ]
    rows = collect_sorted_by_id(clean_lines(make_documents(spark, texts)))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [tuple(row[name] for name in count_columns) for row in rows] == [
        plain.compute_base_counts(text) for text in texts
    ]


def test_drops_failing_lines_and_rejects_heavily_filtered_documents(spark):
    body = prose(1, 80)
    boilerplate = [
        "Home > News > Sport > Rowing",
        "Sign in",
        "A heading without a stop",
        "© 2020. All rights reserved.",
    ]
    texts = [
        "\n".join([*boilerplate[:2], body, "", *boilerplate[2:]]),
        f"{body}\n{junk(2, 200)}",
        f"{body} We discuss the privacy policy at length.",
        prose(3, 49),
        prose(3, 50),
        *(junk(kind, 90) for kind in range(4)),
    ]
    rows = collect_sorted_by_id(clean_lines(make_documents(spark, texts)))
    assert [row["clean_text"] for row in rows[:3]] == [f"{body}\n", body, texts[2]]
    assert [
        rows[0][f"n_{rule}_lines"]
        for rule in ("punctuation", "navigation", "boilerplate")
    ] == [3, 2, 1]
    assert [row["kept"] for row in rows] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [3, 8]


def test_clean_text_and_kept_flag_match_reference(spark):
    def violates_rules(line: str) -> bool:
        n_words = len(line.split())
        n_separators = len(re.findall(r"\||\s[>»›·•/]\s", line))
        ends_sentence = line.rstrip().rstrip("\"'”’»)]").endswith(tuple(".!?…"))
        has_boilerplate = any(
            re.search(rf"\b{phrase}\b", line.lower()) for phrase in BOILERPLATE_PHRASES
        )
        return (
            (not ends_sentence and sum(map(line.count, ".!?")) < 0.01 * n_words)
            or sum(map(line.count, "#*$%&!{}")) - 1 > 0.5 * n_words
            or (n_separators >= 2 and n_separators > 0.2 * n_words)
            or any(
                re.fullmatch(rf"\W*{label}\W*", line.lower()) for label in MENU_LABELS
            )
            or (n_words <= 40 and (has_boilerplate or line.lstrip().startswith("©")))
        )

    def make_random_line() -> str:
        fragments = [
            prose(rng.random(), rng.randrange(45)),
            "Home",
            "log in",
            "|",
            ">",
            "###",
            "privacy policy",
        ]
        return " ".join(
            rng.choices([*fragments, "©", "word", 'end."', "!"], k=rng.randrange(5))
        )

    def compute_expected(text: str) -> tuple[str, bool]:
        valid_lines = [line for line in text.split("\n") if not violates_rules(line)]
        n_words, *_, n_repeat_words = plain.compute_base_counts(text)
        passes_base_rules = n_words >= 50 and 2 * n_repeat_words <= n_words
        return "\n".join(valid_lines), passes_base_rules and 2 * sum(
            map(len, valid_lines)
        ) >= len(text.replace("\n", ""))

    rng = Random(3)
    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 25)))
        for _ in range(300)
    ]
    actual = [
        (row["clean_text"], row["kept"])
        for row in collect_sorted_by_id(clean_lines(make_documents(spark, texts)))
    ]
    assert (
        actual == list(map(compute_expected, texts))
        and 50 < sum(is_kept for _, is_kept in actual) < 250
    )
