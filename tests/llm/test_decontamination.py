"""Tests that decontamination finds every window within the Hamming radius and verifies it by exact similarity."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from millrace.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from millrace.llm.window_search import HammingIndex, simhash, window_fingerprints
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose
from tests.tables import collect_rows

pytestmark = pytest.mark.concurrent


def test_window_fingerprints_match_brute_force():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, dtype=np.uint64)
    hashes[100:] |= np.uint64(0xFF)
    hashes[100:] &= ~np.uint64(0xFF00)
    for sizes in ({1}, {2, 3}, {7, 30, 31}, {62, 63, 64, 130}):
        for size, actual in window_fingerprints(hashes, 150, sizes):
            expected = [
                plain.bitwise_majority(hashes[start : start + size].tolist())
                for start in range(0, 150, 7)
            ]
            assert (
                actual[::7].tolist() == expected
                and simhash(hashes[:size]) == expected[0]
            )


def test_weighted_window_fingerprints_match_brute_force():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 400, dtype=np.uint64)
    weights = rng.integers(1, 17, 400)
    hashes[100:], weights[200:] = hashes[100:] >> np.uint64(1) | np.uint64(1), 16
    for size, actual in window_fingerprints(hashes, 250, {1, 2, 16, 33, 128}, weights):
        windows = [slice(start, start + size) for start in range(0, 250, 20)]
        expected = [
            plain.bitwise_majority(np.repeat(hashes[window], weights[window]).tolist())
            for window in windows
        ]
        assert (
            actual[::20].tolist() == expected
            and simhash(hashes[:size], weights[:size]) == expected[0]
        )


def test_finds_single_word_and_very_long_items(spark):
    items = ["Capital of Burkina Faso?", "Ouagadougou", "?!", prose("essay", 5000)]
    texts = [
        items[0],
        "The CAPITAL of Burkina-Faso: Ouagadougou.",
        "Capital of Burkina",
        "Faso",
        f"So {items[3]}",
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame(enumerate(items), "item_id long, text string"),
    )
    assert collect_rows(
        leaks_df, "doc_id", "item_id", "first_word", "n_words", "distance"
    ) == [(0, 0, 0, 4, 0), (1, 0, 1, 4, 0), (1, 1, 5, 1, 0), (4, 3, 1, 5000, 0)]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 40, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = set(zip(*np.nonzero(distances <= radius)))
    assert (
        set(zip(*HammingIndex(fingerprints, radius).search(queries)))
        == expected
        != set()
    )
    with_margin = set(
        zip(*HammingIndex(fingerprints, radius, margin=1).search(queries))
    )
    assert with_margin > expected and {
        distances[pair] for pair in with_margin - expected
    } == {radius + 1}


@pytest.mark.parametrize("block_shingles", [10_000, 100])
def test_finds_exact_and_near_duplicates_but_not_fragments(spark, block_shingles):
    short_item = prose("short", 15)
    long_item = prose("long", 120)
    words = long_item.split()
    texts = [
        f"{prose(1, 100)} {short_item} {prose(2, 50)}",
        f"{prose(3, 16_380)}\n“{short_item.upper().replace(' ', ',  ')}”",
        f"{prose(4, 10)} {' '.join([*words[:60], 'changed', *words[61:]])} {prose(5, 10)}",
        " ".join(words[:-4]),
        f"{' '.join(words[:50])} {prose(6, 200)}",
        f"{prose(7, 30)} {' '.join(short_item.split()[:8])}",
        f"{' '.join(short_item.split()[8:])} {prose(8, 30)} Too few words.",
    ]
    benchmark_df = spark.createDataFrame(
        [
            (1, short_item),
            (2, long_item),
            (2, long_item),
            (3, "Too few words."),
            (4, None),
        ],
        "item_id long, text string",
    )
    docs_df = make_documents(spark, texts)
    leaks_df = find_leaks(docs_df, benchmark_df, block_shingles=block_shingles)
    assert collect_rows(
        leaks_df, "doc_id", "item_id", "first_word", "n_words", "similarity"
    ) == [
        (0, 1, 100, 15, 1.0),
        (1, 1, 16_380, 15, 1.0),
        (2, 2, 10, 120, pytest.approx(111 / 121)),
        (3, 2, 0, 116, pytest.approx(112 / 116)),
        (6, 3, 37, 3, 1.0),
    ]
    assert [
        row["item_ids"]
        for row in collect_sorted_by_id(flag_contaminated(docs_df, leaks_df))
    ] == [[1], [1], [2], [2], [], [], [3]]
    assert (
        collect_rows(drop_contaminated(docs_df, leaks_df))
        == list(enumerate(texts))[4:6]
    )


def test_finds_near_duplicates_at_threshold_but_not_below(spark):
    items = [(n, prose(n, 49 if n < 400 else 48)) for n in range(500)]
    edited = (
        " ".join([*text.split()[:20], "changed", *text.split()[21:]])
        for _, text in items
    )
    texts = [
        f"{prose(('before', n), 30)} {text} {prose(('after', n), 30)}"
        for n, text in enumerate(edited)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    actual = collect_rows(leaks_df, "doc_id", "item_id", "first_word", "similarity")
    assert (
        set(actual) <= {(n, n, 30, 0.8) for n in range(400)}
        and len(actual) >= 0.97 * 400
    )


def test_best_window_in_repetitive_text_matches_brute_force(spark):
    rng = Random(0)
    phrase = "one two three four five six seven".split()
    item = " ".join(phrase * 12)
    texts = [
        " ".join(
            "other" if rng.random() < 0.025 else word
            for word in phrase * rng.randint(10, 40)
        )
        for _ in range(60)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    )
    windows = [(n, *plain.find_best_window(text, item)) for n, text in enumerate(texts)]
    expected = [window for window in windows if window[1] >= 0.8]
    assert (
        collect_rows(leaks_df, "doc_id", "similarity", "first_word") == expected
        and 20 < len(expected) < 60
    )


def test_downweights_instruction_shared_by_all_items(spark):
    instruction = prose("instruction", 104)
    items = [(n, f"{instruction} question{n} {prose(n, 7)}") for n in range(30)]
    texts = [
        f"{instruction} other {prose('other', 7)}",
        items[4][1].rsplit(" ", 1)[0] + " changed",
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    shared_weight = 100 / (1 + math.log(30))
    assert collect_rows(leaks_df, "doc_id", "item_id", "similarity") == [
        (1, 4, pytest.approx((shared_weight + 7) / (shared_weight + 9)))
    ]


def test_finds_questions_without_their_shared_instruction(spark):
    questions = [
        f"Here is the question: q{n} {prose(('question', n), 99)}" for n in range(30)
    ]
    items = [
        (n, f"{prose('instruction', 100)} {question}")
        for n, question in enumerate(questions)
    ]
    leaks_df = find_leaks(
        make_documents(spark, questions),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert collect_rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(30)]


def test_leaks_of_items_with_shared_shingles_match_brute_force(spark):
    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    def make_noisy_copy(item: str) -> str:
        words = [
            word if rng.random() > 0.02 else "changed"
            for word in item.split()[rng.randrange(25) :]
        ]
        return " ".join(
            [
                *["before"] * rng.choice([0, 0, 30]),
                *words,
                *["after"] * rng.choice([0, 0, 30]),
            ]
        )

    rng = Random(3)
    instructions = [
        " ".join(f"i{kind}w{n}" for n in range(20 + 10 * kind)) for kind in range(2)
    ]
    items = [
        " ".join([instructions[n % 2], *(f"q{n}w{word}" for word in range(1 + 4 * n))])
        for n in range(12)
    ]
    texts = [
        " ".join(make_noisy_copy(rng.choice(items)) for _ in range(rng.randrange(3)))
        for _ in range(150)
    ]
    items_per_shingle = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    expected = []
    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item_shingles in enumerate(
            Counter(get_shingles(item)) for item in items
        ):
            weights = {
                shingle: 1 / (1 + math.log(items_per_shingle[shingle]))
                for shingle in item_shingles
            }
            scores = []
            for start in range(max(len(doc_shingles) - item_shingles.total(), 0) + 1):
                window = Counter(doc_shingles[start : start + item_shingles.total()])
                intersection_weight, union_weight = (
                    math.fsum(
                        weights.get(shingle, 1) for shingle in multiset.elements()
                    )
                    for multiset in (window & item_shingles, window | item_shingles)
                )
                scores.append(intersection_weight / union_weight)
            if max(scores) >= 0.8:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        scores.index(max(scores)),
                        pytest.approx(max(scores)),
                    )
                )

    unrelated_item = prose("alone", 40)
    benchmark_df = spark.createDataFrame(
        list(enumerate([*items, unrelated_item])), "item_id long, text string"
    )
    leaks_df = find_leaks(make_documents(spark, [*texts, unrelated_item]), benchmark_df)
    assert collect_rows(leaks_df, "doc_id", "item_id", "first_word", "similarity") == [
        *expected,
        (150, 12, 0, 1.0),
    ]
    assert len(expected) > 20


def test_handles_long_document_with_every_window_similar_to_every_item(spark):
    items = [(n, f"{'0 1 2 ' * 10}end{n}") for n in range(10)]
    texts = ["0 1 2 " * 70_000 + "end3", "", "0 1 2 " * 11, "0 1 2 " * 4]
    leaks_df = find_leaks(
        make_documents(spark, texts).coalesce(1),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    shared_weight = 26 / (1 + math.log(len(items)))
    expected = [
        (doc_id, n, 0, pytest.approx(shared_weight / (shared_weight * 27 / 26 + 1)))
        for doc_id in (0, 2)
        for n, _ in items
    ]
    expected[3] = (0, 3, 209_970, 1.0)
    assert (
        collect_rows(leaks_df, "doc_id", "item_id", "first_word", "similarity")
        == expected
    )
