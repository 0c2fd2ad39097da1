"""Heuristic quality rules that remove low-quality lines and flag documents by the fraction of text removed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import batches
from millrace.llm.frames import with_struct_fields
from millrace.llm.statistics import (
    SYMBOLS,
    flag_repeated_trigrams,
    flag_repeated_tokens,
)

# Link and button labels, matched only against a whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "log ?out",
    "sign (in|up)",
    "register",
    "about( us)?",
    "contact( us)?",
    "next( page)?",
    "previous( page)?",
    "back to top",
    "skip to (main )?content",
    "read more",
    "share",
    "print",
)
# Phrases from legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of (use|service)",
    "uses? cookies",
    "accept (all )?cookies",
    "enable javascript",
    "javascript is (disabled|required)",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_ENDS_SENTENCE = r"""[.!?…。！？؟।]["'”’»)\]]*\s*$"""
_MENU_LINE = rf"(?i)^[^\pL\pN]*({'|'.join(MENU_LABELS)})[^\pL\pN]*$"
_BOILERPLATE = (
    rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b|^\s*(©|copyright (©|\(c\)|\d{{4}}))"
)

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double, "
    "clean_text string"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules.

    A line fails the *punctuation* rule if its symbols and exclamation marks, not counting the first, exceed
    ``marks_per_word`` per word, or if it lacks terminal punctuation and has fewer than ``stops_per_word``
    sentence terminators per word. It is *navigation* if it is a menu label, or has at least two separators and
    more than ``separators_per_word`` per word. It is *boilerplate* if it contains a boilerplate phrase and has
    at most ``boilerplate_words`` words.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``repeat_percent``
    percent of them are in repeated trigrams. It also fails if the fraction of text removed exceeds ``lost_share``.
    """

    marks_per_word: float = 0.5
    stops_per_word: float = 0.01
    separators_per_word: float = 0.2
    boilerplate_words: int = 40
    min_words: int = 50
    repeat_percent: int = 50
    lost_share: float = 0.5


def clean_lines(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that fail a quality rule, and mark documents as rejected if too much text is removed.

    Returns all rows with these columns added, each computed from the input text:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that contain a
      word and duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams);
    - ``base_failed`` (the text is too short or repetitive) and ``kept`` (it passes all document-level checks);
    - the number of lines failing each rule, ``lost_share`` (fraction of characters removed) and ``clean_text``.

    Null text is treated as empty: all counts are 0 and it is rejected. Blank lines are preserved. Rows are processed
    independently without a shuffle, so duplicate rows get identical results. Texts are never truncated, and a text
    exactly at a threshold passes. Existing columns with an output column's name are overwritten.
    Empty input produces empty output.
    """
    return with_struct_fields(
        docs, batches.apply_text_udf(partial(_clean_batch, limits=limits), _SCHEMA)
    )


def _evaluate_line_rules(
    lines: pa.Array, n_words: np.ndarray, limits: QualityThresholds
) -> dict[str, np.ndarray]:
    n_symbols = batches.count_characters(lines, "#*$%&!{}")
    n_terminators = batches.count_characters(lines, ".!?")
    n_separators = batches.to_numpy(pc.count_substring_regex(lines, r"\||\s[>»›·•/]\s"))
    is_unterminated = ~batches.matches(lines, _ENDS_SENTENCE) & (
        n_terminators < limits.stops_per_word * n_words
    )
    is_list = (n_separators >= 2) & (
        n_separators > limits.separators_per_word * n_words
    )
    return {
        "n_punctuation_lines": is_unterminated
        | (n_symbols - 1 > limits.marks_per_word * n_words),
        "n_navigation_lines": is_list | batches.matches(lines, _MENU_LINE),
        "n_boilerplate_lines": (n_words <= limits.boilerplate_words)
        & batches.matches(lines, _BOILERPLATE),
    }


def _clean_batch(
    texts: pa.Array, limits: QualityThresholds
) -> dict[str, np.ndarray | pa.Array]:
    lines = batches.split_lines(texts)
    line_words = batches.words(lines.values)
    words = batches.TokenBatch(
        line_words.values, lines.owner[line_words.owner], len(texts)
    )
    content_lines = lines.where(line_words.total() > 0)

    failures_by_rule = _evaluate_line_rules(lines.values, line_words.total(), limits)
    line_failed = np.logical_or.reduce(list(failures_by_rule.values()))
    line_lengths = batches.to_numpy(pc.utf8_length(lines.values))
    removed_fraction = lines.total(line_lengths * line_failed) / np.maximum(
        lines.total(line_lengths), 1
    )

    n_words = words.total()
    n_repeat_words = words.total(flag_repeated_trigrams(words, words.codes_per_text()))
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": words.total(batches.to_numpy(pc.utf8_length(words.values))),
        "n_symbols": batches.count_characters(texts, SYMBOLS),
        "n_dup_lines": content_lines.total(
            flag_repeated_tokens(content_lines.codes_per_text())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= limits.lost_share),
        **{name: lines.total(mask) for name, mask in failures_by_rule.items()},
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(
            lines.where(~line_failed).lists(), pa.scalar("\n", texts.type)
        ),
    }
