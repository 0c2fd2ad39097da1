"""Tests that license detection generalizes to wordings not seen in training. All notices are synthetic."""

from __future__ import annotations

import math
import re
import textwrap
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import licenses
from millrace.llm.license_templates import (
    NEGATION_WORDS,
    STOP_WORDS,
    KEY_WORDS,
    NOTICES,
    get_templates,
)
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose

REWORDED_LICENSES = {
    "THE CODE IS RELEASED UNDER THE MIT LICENSE, see the file for details.": "MIT",
    "Copyright 2031 Nobody Ltd. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache",
    "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General\n"
    "# Public License as published by the Free Software Foundation.": "GPL",
    "Our library is distributed under the GNU Lesser General Public License v2.1.": "LGPL",
    "All photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0; further terms may apply.": "CC-BY-SA",
    "These maps are licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© Nobody Ltd, all rights reserved": "proprietary",
    "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND",
    "It is licensed under a Creative Commons Attribution Non-Commercial 4.0 International License.": "CC-BY-NC",
    "MIT License": "MIT",
    "Name: something\nLicense: MIT\nAuthor: Nobody": "MIT",
    "This text is not available under CC BY 4.0.": "unknown",
    "This work is not licensed under the MIT License.": "unknown",
    "The data isn't released under the Apache License.": "unknown",
    "Licensed under CC BY 4.0 for non-commercial use.": "unknown",
    "The MIT License is short.": "unknown",
    "She lost her license after the general public complained about the noise.": "unknown",
    "The rights of all tenants are protected under the law.": "unknown",
    "Apache helicopters were released from service under the last government.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        f"{prose(n, 40)} It is the end of this line.\nReleased under the MIT License."
        for n in range(200)
    ]
    return licenses.fit_license_model(make_documents(spark, corpus))


def test_finds_reworded_notices_between_paragraphs(spark, model):
    texts = [
        f"{prose(n, 60)}\n\n{notice}\n\n{prose(-n, 30)}"
        for n, notice in enumerate(REWORDED_LICENSES)
    ]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, texts), model)
    )
    assert [row["license"] for row in actual] == list(REWORDED_LICENSES.values())
    assert {notice["paragraph"] for row in actual for notice in row["notices"]} == {1}


def test_finds_every_template_at_end_of_long_paragraph(spark, model):
    texts = [f"{prose(n, 3000)} {text}" for n, (_, text) in enumerate(get_templates())]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, texts), model)
    )
    assert [row["license"] for row in actual] == [
        family for family, _ in get_templates()
    ]


def test_selects_most_restrictive_confirmed_license(spark, model):
    texts = [
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.",
        "Under MIT, the license.",
    ]
    multi_license, unconfirmed = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, texts), model, min_probability=0)
    )
    assert (
        multi_license["families"],
        multi_license["license"],
        multi_license["terms"],
    ) == (["MIT", "CC-BY-NC", "proprietary"], "CC-BY-NC", "restricted")
    assert [notice["confirmed"] for notice in unconfirmed["notices"]] == [
        False
    ] and unconfirmed["license"] == "unknown"


def test_plain_text_is_unknown_with_high_but_unsaturated_probability(model):
    probabilities = model.probabilities(
        model.grams.find(pa.array([prose(n + 0.5, 50) for n in range(100)]))
    )
    assert probabilities.sum(axis=1) == pytest.approx(np.ones(100))
    assert (probabilities[:, 0] > 0.95).all() and (probabilities[:, 0] < 1).all()


def test_handles_line_wrapping_and_references_to_other_licenses(spark, model):
    wrapped = [
        textwrap.fill(NOTICES[family][0], width)
        for family in ("MIT", "BSD")
        for width in (20, 120, 132, 150)
    ]
    citation = "You may combine it with a work licensed under the GNU Affero General Public License."
    titled = [
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{citation}",
        f"MIT License\n\n{citation}",
        citation,
    ]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, [*wrapped, *titled]), model)
    )
    assert [row["license"] for row in actual] == [
        *["MIT"] * 4,
        *["BSD"] * 4,
        "GPL",
        "AGPL",
        "AGPL",
    ]


def test_training_sample_includes_very_long_lines(spark, model):
    [ngram_ids] = licenses._sample_lines(
        make_documents(spark, [f"{'word ' * 50_000} software"]), model.grams, 10
    )
    assert model.grams.words.take(list(ngram_ids)).to_pylist() == ["software"]


def test_ties_resolve_to_most_restrictive_family(spark, model):
    uniform_model = licenses.LicenseModel(
        model.grams, 0 * model.weights, 0 * model.bias, model.wordings
    )
    [row] = collect_sorted_by_id(
        licenses.scan_licenses(
            make_documents(spark, ["Anything."]), uniform_model, min_probability=0
        )
    )
    assert [notice["family"] for notice in row["notices"]] == ["proprietary"] and row[
        "license"
    ] == "unknown"


def reference_similarity(text: str, template) -> float:
    """Compute the similarity to a license template by brute-force search over the text's word spans."""

    def edit_distance(span_words):
        row = list(range(len(span_words) + 1))
        for word in template.words:
            prev_row, row = row, [row[0] + 1]
            for n, span_word in enumerate(span_words):
                row.append(
                    min(
                        prev_row[n] + (word != span_word),
                        prev_row[n + 1] + 1,
                        row[n] + 1,
                    )
                )
        return row[-1]

    clauses = enumerate(re.split(r"[.!?;]\s", text.lower()))
    tokens = [
        (word, n)
        for n, clause in clauses
        for word in re.findall(r"license:|\w+", clause)
    ]
    words, clause_ids = zip(
        *(
            (word, n)
            for word, n in tokens
            if not word.isdigit() and word not in STOP_WORDS
        )
    )
    spans = (
        [(0, len(words))]
        if template.is_title
        else [(a, b) for b in range(len(words) + 1) for a in range(b)]
    )
    distance, start, _, end = min(
        (edit_distance(words[a:b]), a, -b, b) for a, b in spans
    )
    left_context = {
        words[n]
        for n in range(max(start - 6, 0), start)
        if clause_ids[n] == clause_ids[start]
    }
    right_context = {
        words[n]
        for n in range(end, min(end + 3, len(words)))
        if clause_ids[n] == clause_ids[end - 1]
    }
    template_words = set(template.words)
    span_words = set(words[start:end])
    is_valid = (
        not NEGATION_WORDS & (left_context | span_words - template_words)
        and KEY_WORDS & (span_words | right_context) == KEY_WORDS & template_words
    )
    return is_valid * (1 - distance / max(len(template.words), end - start))


def test_scores_and_confirmations_match_reference(spark, model):
    rng = Random(0)
    vocabulary = model.grams.words.to_pylist()
    feature_index = {word: n for n, word in enumerate(vocabulary)}
    for n, bigram_code in enumerate(model.grams.pairs.tolist(), len(vocabulary)):
        feature_index[
            tuple(
                vocabulary[word_id] for word_id in divmod(bigram_code, len(vocabulary))
            )
        ] = n

    def insert_random_word(text: str) -> str:
        words = text.split()
        words.insert(
            rng.randrange(len(words) + 1),
            rng.choice(["not", "2024", "hereby", "NC", "it;", "the"]),
        )
        return " ".join(words)

    def compute_expected_notice(text: str) -> tuple:
        words = [
            word
            for word in re.findall(r"\w+", text.lower())
            if not word.isdigit() and word not in STOP_WORDS
        ]
        logits = model.bias + sum(
            model.weights[feature_index[ngram]]
            for ngram in {*words, *pairwise(words)} & feature_index.keys()
        )
        family = licenses.CLASSES[1 + logits[1:].argmax()]
        similarity = max(
            reference_similarity(text, template) for template in model.wordings[family]
        )
        probability = math.exp(max(logits[1:])) / sum(map(math.exp, logits))
        return 0, family, pytest.approx(probability), similarity, similarity >= 0.8

    texts = [insert_random_word(text) for _, text in rng.sample(get_templates(), 80)]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(make_documents(spark, texts), model, min_probability=0)
    )
    assert [tuple(row["notices"][0].values()) for row in actual] == list(
        map(compute_expected_notice, texts)
    )
    assert 20 < sum(row["license"] == "unknown" for row in actual) < 60
