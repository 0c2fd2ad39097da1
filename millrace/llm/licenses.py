"""Detect licence notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Licence families are
trained on augmented templates and titles. The *unknown* class is trained on negated notices, passing mentions of
licences and paragraphs sampled from the corpus.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, pmod, size, split, xxhash64

from millrace.llm import batches, license_templates
from millrace.llm.frames import sample_by_hash, text_or_empty, with_struct_fields
from millrace.llm.license_matching import Paragraph, LicenseTemplate
from millrace.llm.license_templates import (
    CITED_LICENSES,
    STOP_WORDS,
    PREAMBLES,
    LICENSE_CATEGORIES,
)

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *LICENSE_CATEGORIES)

_VARIANTS_PER_CLASS = 120
_HOLDOUT_FRACTION = 0.2
# Number of empty examples added so that paragraphs with no known n-grams classify as unknown, even on a small corpus.
_BLANK_EXAMPLES = 3000
_SCHEMA = (
    "license string, terms string, families array<string>, "
    "notices array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"
)


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse binary matrix in coordinate format: paragraph ``rows[i]`` contains n-gram ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, ngram_sets: Sequence[Collection[int]]) -> SparseFeatures:
        """Build a matrix with one row per set of n-gram ids."""
        rows = np.repeat(np.arange(len(ngram_sets)), list(map(len, ngram_sets)))
        return cls(
            rows,
            np.fromiter(chain.from_iterable(ngram_sets), np.int64),
            len(ngram_sets),
        )

    def lists(self) -> pa.ListArray:
        """Return the n-gram ids of each paragraph."""
        return batches.TokenBatch(
            pa.array(self.columns), self.rows, self.n_rows
        ).lists()

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per n-gram."""
        return np.column_stack(
            [
                np.bincount(self.rows, col[self.columns], self.n_rows)
                for col in weights.T.copy()
            ]
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """The n-grams of all labelled texts: unigrams (``words``), followed by integer-encoded bigrams (``pairs``)."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramVocabulary:
        """Build a unigram and bigram vocabulary. Numbers and stop words are skipped when extracting n-grams."""
        words = batches.tokenize_alphanumeric(texts)
        vocabulary = pc.unique(
            pa.concat_arrays([pa.array(STOP_WORDS, words.values.type), words.values])
        )
        return cls(vocabulary, np.unique(_encode_bigrams(words, vocabulary)[-1]))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def find(self, paragraphs: pa.Array) -> SparseFeatures:
        """Extract binary n-gram features from the full text of each paragraph, ordered by paragraph."""
        row_ids, word_ids, starts, bigrams = _encode_bigrams(
            batches.tokenize_alphanumeric(paragraphs), self.words
        )
        bigram_ids = np.searchsorted(self.pairs, bigrams) % len(self.pairs)
        is_known_word = word_ids < len(self.words)
        is_known_bigram = self.pairs[bigram_ids] == bigrams
        rows = np.concatenate(
            [row_ids[is_known_word], row_ids[starts[is_known_bigram]]]
        )
        columns = np.concatenate(
            [word_ids[is_known_word], len(self.words) + bigram_ids[is_known_bigram]]
        )
        flat_idx = np.sort(rows * len(self) + columns)
        return SparseFeatures(
            *np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(self)),
            len(paragraphs),
        )


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier weights per n-gram and class, plus the templates of each licence family."""

    grams: NgramVocabulary
    weights: np.ndarray
    bias: np.ndarray
    wordings: dict[str, list[LicenseTemplate]]

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the class probabilities of each paragraph, in ``CLASSES`` order."""
        return _softmax(features.times(self.weights) + self.bias)


def fit_license_model(
    docs: DataFrame,
    max_paragraphs: int = 4000,
    examples: Sequence[tuple[str, str]] = (),
) -> LicenseModel:
    """Train the licence classifier. ``examples`` adds optional labelled paragraphs as (class, text) pairs.

    Up to ``max_paragraphs`` lines of any length are sampled from ``docs`` by hash and labelled unknown, unless they
    resemble a template. The temperature and the unknown-class bias are calibrated on a 20% holdout, split so that the
    initial model sees no variant of a held-out text. If ``docs`` is empty, training uses no corpus samples.
    """
    notices = [
        *license_templates.get_templates(),
        *(example for example in examples if example[0] != UNKNOWN),
    ]
    titles = license_templates.get_titles()
    templates: dict[str, list[LicenseTemplate]] = {}
    for index, (family, text) in enumerate([*notices, *titles]):
        if words := Paragraph(text).words:
            templates.setdefault(family, []).append(
                LicenseTemplate(words, is_title=index >= len(notices))
            )

    negatives = [
        *license_templates.get_negative_examples(),
        *(text for name, text in examples if name == UNKNOWN),
    ]
    class_names, texts = zip(
        *notices, *titles, *((UNKNOWN, text) for text in negatives)
    )
    vocab = NgramVocabulary.of(pa.array(texts))
    ngrams, preambles = (
        list(map(set, vocab.find(pa.array(batch)).lists().to_pylist()))
        for batch in (texts, PREAMBLES)
    )
    bigram_sets = [
        {ngram for ngram in notice if ngram >= len(vocab.words)}
        for notice in ngrams[: len(notices)]
    ]

    def resembles_notice(line: set[int]) -> bool:
        return max(line, default=0) >= len(vocab.words) and any(
            len(ids & line) > 0.4 * len(ids) for ids in bigram_sets
        )

    corpus_lines = [
        line
        for line in _sample_lines(docs, vocab, max_paragraphs)
        if not resembles_notice(line)
    ]
    groups = _build_training_groups(
        list(zip(map(CLASSES.index, class_names), ngrams)),
        preambles,
        corpus_lines,
        len(vocab.words),
    )

    def encode_groups(
        subset: list[tuple[int, list[set[int]]]],
    ) -> tuple[SparseFeatures, np.ndarray]:
        labels = np.array([label for label, variants in subset for _ in variants])
        return (
            SparseFeatures.of(
                [variant for _, variants in subset for variant in variants]
            ),
            labels,
        )

    n_holdout = int(len(groups) * _HOLDOUT_FRACTION)
    holdout_features, holdout_labels = encode_groups(
        [(label, variants[:2]) for label, variants in groups[:n_holdout]]
    )
    weights, bias = _fit_softmax_regression(
        *encode_groups(groups[n_holdout:]), len(vocab)
    )
    scale, shift = _fit_calibration(
        holdout_features.times(weights) + bias, holdout_labels
    )
    weights, bias = _fit_softmax_regression(*encode_groups(groups), len(vocab))
    return LicenseModel(vocab, weights * scale, bias * scale + shift, templates)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Classify every paragraph of each document and add the detected licences as columns.

    ``notices`` lists the paragraphs (zero-indexed) whose most likely family reaches ``min_probability``, with ties
    going to the more restrictive family. A notice is ``confirmed`` if it has a span that matches a template of that
    family with at least ``min_similarity``, is not negated and adds no extra conditions. ``families`` lists the
    confirmed families, excluding those only cited by a licence whose title is present. ``license`` is the most
    restrictive of them, or ``unknown``, and ``terms`` is its category. Any licence granted in the document takes
    precedence over a proprietary notice.

    Null or empty texts have no notices. Texts and lines are never truncated. Rows are processed independently
    without a shuffle, so duplicate rows get identical results. Existing columns with an output column's name are
    overwritten. Empty input produces empty output.
    """
    scan_batch = partial(
        _scan,
        model=model,
        min_probability=min_probability,
        min_similarity=min_similarity,
    )
    return with_struct_fields(docs, batches.apply_text_udf(scan_batch, _SCHEMA))


def split_paragraphs(texts: pa.Array) -> batches.TokenBatch:
    """Split texts into paragraphs, joining lines until one ends a sentence or has no alphanumeric characters."""
    lines = batches.split_lines(texts)
    has_content = batches.matches(lines.values, r"[\pL\pN]")
    is_wrapped = has_content & ~batches.matches(lines.values, r"[.!?]\s*$")
    is_continuation = np.append(False, is_wrapped[:-1] & (np.diff(lines.owner) == 0))
    lines = lines.where(has_content)
    starts = np.flatnonzero(~is_continuation[has_content])
    grouped = pa.ListArray.from_arrays(
        np.append(starts, len(lines.values)).astype(np.int32), lines.values
    )
    return batches.TokenBatch(
        pc.binary_join(grouped, pa.scalar(" ", texts.type)),
        lines.owner[starts],
        len(texts),
    )


def _scan(
    texts: pa.Array, model: LicenseModel, min_probability: float, min_similarity: float
) -> dict[str, list]:
    paragraphs = split_paragraphs(texts)
    probabilities = model.probabilities(model.grams.find(paragraphs.values))
    notices: list[list[tuple]] = [[] for _ in range(len(texts))]
    cited: dict[int, set[str]] = {}
    for idx in np.flatnonzero(
        probabilities[:, 1:].max(axis=1) >= min_probability
    ).tolist():
        label = len(CLASSES) - 1 - probabilities[idx, :0:-1].argmax()
        doc_idx = paragraphs.owner[idx]
        family = CLASSES[label]
        position = idx - int(np.searchsorted(paragraphs.owner, doc_idx))
        similarity, is_title = Paragraph(paragraphs.values[idx].as_py()).best_match(
            model.wordings[family]
        )
        notices[doc_idx].append(
            (
                position,
                family,
                probabilities[idx, label],
                similarity,
                similarity >= min_similarity,
            )
        )
        if is_title and similarity >= min_similarity:
            cited[doc_idx] = cited.get(doc_idx, set(CITED_LICENSES.get(family, ()))) - {
                family
            }

    confirmed = (
        {notice[1] for notice in row if notice[-1]} - cited.get(i, set())
        for i, row in enumerate(notices)
    )
    families = [sorted(names, key=CLASSES.index) for names in confirmed]
    strictest = [
        ([name for name in names if name != "proprietary"] or names or [UNKNOWN])[-1]
        for names in families
    ]
    terms = [LICENSE_CATEGORIES.get(name, UNKNOWN) for name in strictest]
    return {
        "license": strictest,
        "terms": terms,
        "families": families,
        "notices": notices,
    }


def _encode_bigrams(
    words: batches.TokenBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each word's row index and vocabulary id, and the start index and code of each bigram of known words."""
    ids = batches.vocabulary_indices(words.values, vocabulary)
    is_content_word = (ids >= len(STOP_WORDS)) & ~batches.to_numpy(
        pc.ascii_is_decimal(words.values)
    )
    row_ids = words.owner[is_content_word]
    ids = ids[is_content_word]
    in_vocab = ids < len(vocabulary)
    starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:] & (np.diff(row_ids) == 0))
    return row_ids, ids, starts, ids[starts] * len(vocabulary) + ids[starts + 1]


def _sample_lines(
    docs: DataFrame, vocab: NgramVocabulary, limit: int
) -> list[set[int]]:
    """Collect the n-gram ids of one line from each of up to ``limit`` documents. The text stays on the executors."""
    lines = docs.select(
        xxhash64("text").alias("draw"), split(text_or_empty(), "\n").alias("lines")
    )
    candidates = lines.select(
        "draw", get("lines", pmod("draw", size("lines")).cast("int")).alias("text")
    )
    ngrams = batches.apply_text_udf(
        lambda texts: {"grams": vocab.find(texts).lists()}, "grams array<int>"
    )["grams"]
    sample = (
        sample_by_hash(candidates, F.col("draw"), limit)
        .select("draw", ngrams.alias("grams"))
        .toArrow()
    )
    return list(map(set, sample.sort_by("draw")["grams"].to_pylist()))


def _build_training_groups(
    examples: list[tuple[int, set[int]]],
    preambles: list[set[int]],
    corpus_lines: list[set[int]],
    n_words: int,
) -> list[tuple[int, list[set[int]]]]:
    """Build shuffled (label, variants) groups, one per source text.

    Each example is included unchanged and augmented by dropping an n-gram, adding a preamble or mixing in a corpus
    line. Corpus lines and single words are labelled unknown.
    """
    rng = random.Random(0)

    def augment(label: int, ngrams: set[int]) -> set[int]:
        sampled = set(rng.sample(sorted(ngrams), len(ngrams) - (len(ngrams) > 12)))
        preamble = (
            rng.choice(preambles)
            if CLASSES[label] != UNKNOWN and rng.random() < 0.4
            else set()
        )
        return (
            sampled
            | preamble
            | (
                rng.choice(corpus_lines)
                if corpus_lines and rng.random() < 0.4
                else set()
            )
        )

    # Oversample families with few examples to balance the classes.
    class_counts = Counter(label for label, _ in examples)
    groups = [
        (
            label,
            [
                ngrams,
                *(
                    augment(label, ngrams)
                    for _ in range(max(1, _VARIANTS_PER_CLASS // class_counts[label]))
                ),
            ],
        )
        for label, ngrams in examples
    ]
    unigrams = [
        {word}
        for word in range(n_words)
        if all(ngrams != {word} for _, ngrams in examples)
    ]
    groups += [
        (CLASSES.index(UNKNOWN), [ngrams])
        for ngrams in (*corpus_lines, *unigrams, *[set()] * _BLANK_EXAMPLES)
    ]
    rng.shuffle(groups)
    return groups


def _fit_softmax_regression(
    features: SparseFeatures,
    labels: np.ndarray,
    n_features: int,
    n_iterations: int = 120,
    l2_reg: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the mean log loss with AdaGrad, whose adaptive step sizes suit n-grams of very different frequency."""
    transposed = SparseFeatures(features.columns, features.rows, n_features)
    parameters, grad_sq_sum = np.zeros((2, n_features + 1, len(CLASSES)))
    for _ in range(n_iterations):
        error = _softmax(features.times(parameters[1:]) + parameters[0])
        error[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            [
                error.mean(axis=0),
                transposed.times(error) / len(labels) + l2_reg * parameters[1:],
            ]
        )
        grad_sq_sum += gradient**2
        parameters -= 0.5 * gradient / (np.sqrt(grad_sq_sum) + 1e-6)
    return parameters[1:], parameters[0]


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class bias shift that minimise log loss on held-out examples.

    Labels are smoothed as in Platt scaling to prevent overconfidence when the classifier makes no errors.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(CLASSES))[labels] * (1 - smoothing) + smoothing / len(CLASSES)
    shifts = np.linspace(-3, 3, 13)[:, None] * (np.array(CLASSES) == UNKNOWN)
    return min(
        product(np.geomspace(0.25, 4, 17), shifts),
        key=lambda params: -(
            targets * np.log(_softmax(logits * params[0] + params[1]) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
