"""Language-agnostic repetition and composition statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from millrace.llm import batches
from millrace.llm.batches import TokenBatch

SYMBOLS = "#*$%&|<>"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Maps each per-word frequency statistic to the characters it counts.
_CHAR_CLASSES = {
    "capitals_per_word": string.ascii_uppercase,
    "digits_per_word": string.digits,
    "symbols_per_word": SYMBOLS,
    "stops_per_word": ".",
    "commas_per_word": ",;:",
    "exclamations_per_word": "!?",
}
STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    *_CHAR_CLASSES,
)


def text_statistics() -> Column:
    """Return a struct of all ``STATISTICS`` computed over the full ``text``. All are 0 for null or empty text."""
    return batches.apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def flag_repeated_tokens(codes: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that duplicate an earlier token, given their ``codes_per_text``."""
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def flag_repeated_trigrams(words: TokenBatch, codes: np.ndarray) -> np.ndarray:
    """Return a mask of words that belong to a trigram occurring at least twice in the same text."""
    bigrams = batches.factorize(codes[:-2] * len(codes) + codes[1:-1])
    trigrams = batches.factorize(bigrams * len(codes) + codes[2:])
    is_repeated = (np.bincount(trigrams)[trigrams] > 1) & (
        words.owner[:-2] == words.owner[2:]
    )
    word_mask = np.zeros(len(codes), bool)
    for offset in range(3):
        word_mask[offset : offset + len(is_repeated)] |= is_repeated
    return word_mask


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = batches.words(texts)
    lines = batches.split_lines(texts)
    lines = lines.where(batches.matches(lines.values, NON_WHITESPACE_PATTERN))
    codes = words.codes_per_text()
    lengths = batches.to_numpy(pc.utf8_length(words.values))
    n_words = words.total()
    per_word = 1 / np.maximum(n_words, 1)
    per_line = 1 / np.maximum(lines.total(), 1)
    return {
        "n_words": n_words,
        "word_length": words.total(lengths) * per_word,
        "words_per_line": n_words * per_line,
        "short_word_share": words.total(lengths <= 3) * per_word,
        "distinct_word_share": words.total(~flag_repeated_tokens(codes)) * per_word,
        "doubled_word_share": words.total(np.diff(codes, prepend=-1) == 0) * per_word,
        "repeated_phrase_share": words.total(flag_repeated_trigrams(words, codes))
        * per_word,
        "repeated_line_share": lines.total(flag_repeated_tokens(lines.codes_per_text()))
        * per_line,
        **{
            name: batches.count_characters(texts, chars) * per_word
            for name, chars in _CHAR_CLASSES.items()
        },
    }
