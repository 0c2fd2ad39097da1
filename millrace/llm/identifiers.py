"""Detect email addresses, IP addresses, card and phone numbers with their offsets, using only Spark built-ins."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exists,
    forall,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of identifier.

    ``hint`` is a cheaper regex used to prefilter texts. A match of ``pattern`` counts only if it passes
    ``valid``, and ``canonical`` normalizes different formats of the same identifier.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches, without validating them."""
        candidates = regexp_extract_all(text, lit(self.pattern), 0)
        return when(text.rlike(self.hint), candidates).otherwise(array())

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match."""
        return exists(self.matches(text), self.valid)


def _extract_digits(number: Column) -> Column:
    return regexp_replace(number, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return lit(True)


def _is_ip_address(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card(number: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(
        regexp_extract_all(reverse(number), lit("[0-9]"), 0), to_luhn_term
    )
    return length(_extract_digits(number)).between(16, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(number: Column) -> Column:
    return length(_extract_digits(number)).between(8, 15)


# A leftmost match starts at the beginning of a character run or at the end of the previous match. Anchoring there and
# using possessive quantifiers keeps matching linear and avoids stack overflows, however long the runs are.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        lower,
    ),
    Detector(
        "ip",
        r"\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lower,
    ),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    Detector("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)


def build_name_detector(names: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for ``names`` that prefers the longest match at each position."""
    alternation = "|".join(
        re.escape(name) for name in sorted(filter(None, names), key=len, reverse=True)
    )
    return Detector(
        "name",
        r"\S",
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])",
        _always_valid,
        lower,
    )


def find_match_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Given ``id`` and ``text``, return one row per match with ``id``, ``kind``, ``match``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Spark has no built-in for match offsets, so they are
    computed per text as running sums of the lengths of the matches and the gaps between them.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        gap_lengths = transform(split("text", pattern), lambda gap: length(gap))
        return zip_with(
            regexp_extract_all("text", lit(pattern), 0),
            gap_lengths,
            lambda match, gap: struct(
                lit(kind).alias("kind"), match.alias("match"), gap.alias("gap")
            ),
        )

    matches_df = texts.select(
        "id", posexplode(concat(*(extract_matches(*item) for item in patterns.items())))
    )
    running_window = (
        Window.partitionBy("id", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches_df.select("id", "pos", "col.*")
        .where(col("match").isNotNull())
        .withColumn("end", F.sum(col("gap") + length("match")).over(running_window))
        .select(
            "id", "kind", "match", (col("end") - length("match")).alias("start"), "end"
        )
    )
