"""Tests that the hidden Markov model sums over all paths, outperforms the unigram baseline and is normalized."""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.emissions import SHARE_SCALE, tokenize_texts
from millrace.llm.language_model import fit_language_model, score_texts
from millrace.llm.markov import HmmParams, expected_counts, log10_likelihoods
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose
from tests.tables import collect_rows

LANGUAGES = (("ka", "lo", "mi", "É"), ("zu", "wy", "xe", "qo"))
RARE_TOKENS = ("a" * 100, "b" * 100)
TRAINING_TEXTS = [
    None,
    "",
    " \n",
    *(prose(n, 40 + n, LANGUAGES[n % 2]) for n in range(80)),
]
TRAINING_TEXTS += [
    f"{prose(0, 20, language)} {token} {prose(1, 20, language)}"
    for language, token in zip(LANGUAGES, RARE_TOKENS)
]


def to_reference_chain(model) -> tuple[tuple[str, ...], HmmParams]:
    """Return the vocabulary and dense HMM parameters, with a final emission row for unknown tokens."""
    tokens, counts, shares = zip(
        *collect_rows(model.emissions.table, "token", "n", "shares")
    )
    weights = (
        np.array([*shares, [0] * 3]) / SHARE_SCALE
        + (0.1 + 0.01 * np.array([*counts, 0])[:, None]) / 3
    )
    return tokens, HmmParams(model.initial, model.transition, weights).normalized()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(spark, TRAINING_TEXTS), states=3, warm_up=5, lookup_tokens=250
    )


@pytest.mark.parametrize("segment", [1, 2, 100])
def test_forward_backward_matches_path_enumeration(segment):
    rng = np.random.default_rng(1)
    hmm = HmmParams(rng.random(3), rng.random((3, 3)), rng.random((4, 3))).normalized()
    sequences = [rng.integers(0, 4, length) for length in (2, 5, 1, 5, 3)]
    likelihoods = []
    counts = HmmParams(np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)))
    for symbols in sequences:
        path_probs = {
            path: hmm.initial[path[0]]
            * hmm.transition[path[:-1], path[1:]].prod()
            * hmm.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            counts.initial[path[0]] += probability / likelihoods[-1]
            np.add.at(
                counts.transition,
                (list(path[:-1]), list(path[1:])),
                probability / likelihoods[-1],
            )
            np.add.at(
                counts.emission, (symbols, list(path)), probability / likelihoods[-1]
            )

    args = (
        hmm,
        np.concatenate(sequences),
        np.array([len(symbols) for symbols in sequences]),
        segment,
    )
    assert log10_likelihoods(*args) == pytest.approx(np.log10(likelihoods))
    for name, expected in vars(counts).items():
        assert getattr(expected_counts(*args)[0], name) == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    hmm = HmmParams(np.ones(2), np.ones((2, 2)), np.ones((10, 2))).normalized()
    args = (hmm, np.zeros(500_003, int), np.array([1, 500_000, 2]))
    assert log10_likelihoods(*args) == pytest.approx([-1, -500_000, -2])
    assert [
        counts.sum() for counts in vars(expected_counts(*args)[0]).values()
    ] == pytest.approx([3, 500_000, 500_003])


def test_each_iteration_increases_likelihood(model):
    assert all(earlier < later for earlier, later in pairwise(model.warm_up_curve))


def test_unseen_texts_have_exact_counts_and_score_above_unigram_baseline(spark, model):
    texts = [
        None,
        "Unknown words\x0bonly ",
        *(prose(-n, 150, LANGUAGES[n % 2]) for n in range(1, 20)),
    ]
    counts = plain.count_tokens(TRAINING_TEXTS)
    actual = collect_sorted_by_id(score_texts(make_documents(spark, texts), model))
    assert (model.n_tokens, model.emissions.n_distinct) == (
        counts.total(),
        len(counts),
    ) and len(counts) > 250
    for text, row in zip(texts, actual):
        expected = plain.unigram_score(text, counts, counts.total())
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected
        )
    # Inferring a text's language improves the score by up to log10(2) per token.
    assert all(
        row["score"] - row["base_score"] > 0.2 * row["n_tokens"] for row in actual[2:]
    )


def test_single_word_probabilities_sum_to_probability_of_length_one(spark, model):
    words = [
        *(token for token in plain.count_tokens(TRAINING_TEXTS) if token),
        "never-seen",
    ]
    total = math.fsum(
        10 ** row["score"]
        for row in collect_sorted_by_id(
            score_texts(make_documents(spark, words), model)
        )
    )
    tokens, hmm = to_reference_chain(model)
    eos_probs = hmm.emission[tokens.index("")]
    assert total == pytest.approx(
        hmm.initial * (1 - eos_probs) @ hmm.transition @ eos_probs
    )


def test_additional_iteration_matches_dense_baum_welch(spark, model):
    updated_model = fit_language_model(
        make_documents(spark, TRAINING_TEXTS),
        states=3,
        iterations=2,
        warm_up=5,
        lookup_tokens=0,
    )
    tokens, hmm = to_reference_chain(model)
    texts = (
        tokenize_texts(pa.array([text or "" for text in TRAINING_TEXTS]))
        .lists()
        .to_pylist()
    )
    sequences = [list(map(tokens.index, text)) for text in texts]
    corpus = np.concatenate(sequences), np.array(list(map(len, sequences)))
    counts, log_likelihood = expected_counts(hmm, *corpus, shares=SHARE_SCALE)
    assert collect_rows(updated_model.emissions.table, "token", "shares") == list(
        zip(tokens, counts.emission.tolist())
    )

    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_texts(make_documents(spark, TRAINING_TEXTS), updated_model)
        )
    ]
    assert (
        scores
        == pytest.approx(
            log10_likelihoods(to_reference_chain(updated_model)[1], *corpus)
        )
        and sum(scores) > log_likelihood
    )


def test_long_tokens_seen_once_have_their_own_emissions(spark, model):
    texts = [
        f"{prose(-1, 30, language)} {token}"
        for language in LANGUAGES
        for token in RARE_TOKENS
    ]
    scores = (
        row["score"]
        for row in collect_sorted_by_id(
            score_texts(make_documents(spark, texts), model)
        )
    )
    lang_a_match, lang_a_mismatch, lang_b_mismatch, lang_b_match = scores
    assert lang_a_match > lang_a_mismatch + 0.5 and lang_b_match > lang_b_mismatch + 0.5
