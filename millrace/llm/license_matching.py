"""Fuzzy-match a paragraph against a license family's templates, penalizing both extra and missing words."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from millrace.llm.license_templates import NEGATION_WORDS, STOP_WORDS, KEY_WORDS

# Number of words checked for a negation before a notice and for an added condition after it, within the same clause.
NEGATION_WINDOW = 6
CONDITION_WINDOW = 3

_CLAUSE_END = re.compile(r"[.!?;](?=\s)")
_WORD = re.compile(r"licen[sc]e:|[^\W_]+")


class LicenseTemplate(NamedTuple):
    """A tokenized template. A title must match a whole paragraph."""

    words: tuple[str, ...]
    is_title: bool


class Paragraph:
    """A text tokenized into lowercase words and their clause indices, with numbers and stop words removed."""

    def __init__(self, text: str) -> None:
        clauses = enumerate(_CLAUSE_END.split(text.lower()))
        tokens = [
            (word, clause_id)
            for clause_id, clause in clauses
            for word in _WORD.findall(clause)
        ]
        filtered = [
            (word, clause_id)
            for word, clause_id in tokens
            if not word.isdigit() and word not in STOP_WORDS
        ]
        self.words = tuple(word.replace("licence", "license") for word, _ in filtered)
        self._clauses = [clause_id for _, clause_id in filtered]

    def best_match(self, templates: Iterable[LicenseTemplate]) -> tuple[float, bool]:
        """Return the highest :meth:`similarity` across ``templates`` and whether that template is a title."""
        best, word_set = (0.0, False), set(self.words)
        upper_bounds = (
            (1 - sum(word not in word_set for word in t.words) / len(t.words), t)
            for t in templates
        )
        for upper_bound, template in sorted(upper_bounds, reverse=True):
            if (upper_bound, template.is_title) > best:
                best = max(best, (self.similarity(template), template.is_title))
        return best

    def similarity(self, template: LicenseTemplate) -> float:
        """Return 1 minus the normalized word-level edit distance between the template and the closest span.

        Insertions and deletions cost the same. The score is 0 if the span is negated, or if the keywords in and
        just after the span don't exactly match the template's.
        """
        edit_distance, start, end = self._closest_stretch(template)
        if start == end:
            return 0.0
        template_words = set(template.words)
        before = self._in_clause(range(start - NEGATION_WINDOW, start), start)
        span = set(self.words[start:end])
        after = self._in_clause(range(end, end + CONDITION_WINDOW), end - 1)
        if (
            NEGATION_WORDS & (before | span - template_words)
            or KEY_WORDS & (span | after) != KEY_WORDS & template_words
        ):
            return 0.0
        return 1 - edit_distance / max(len(template.words), end - start)

    def _in_clause(self, indices: range, anchor: int) -> set[str]:
        valid_indices = (index for index in indices if 0 <= index < len(self.words))
        return {
            self.words[index]
            for index in valid_indices
            if self._clauses[index] == self._clauses[anchor]
        }

    def _closest_stretch(self, template: LicenseTemplate) -> tuple[int, int, int]:
        """Return the edit distance, start and end of the closest span. Ties go to the earliest, then the longest.

        Each cell of the DP table packs the edit distance into its high digits and the span start into its low digits.
        """
        words = np.array(self.words, object)
        ends = np.arange(len(self.words) + 1)
        insertion_costs = ends * len(ends)
        row = insertion_costs if template.is_title else ends
        for word in template.words:
            match_costs = np.append(
                row[0] + len(ends), row[:-1] + (words != word) * len(ends)
            )
            row = (
                np.minimum.accumulate(
                    np.minimum(match_costs, row + len(ends)) - insertion_costs
                )
                + insertion_costs
            )
        end = len(words) - (0 if template.is_title else int(row[::-1].argmin()))
        return *divmod(int(row[end]), len(ends)), end
