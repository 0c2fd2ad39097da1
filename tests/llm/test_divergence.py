"""Tests that the source audit matches the pure-Python reference regardless of block size."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from millrace.llm import divergence
from tests.llm.corpus import SYLLABLES, prose
from tests.llm.plain_chats import audit_sources
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, get_physical_plan
from tests.tables import collect_rows

pytestmark = pytest.mark.concurrent

SCHEMA = "lang string, source string, text string"


@pytest.mark.parametrize(
    ("block_groups", "block_terms"), [(16, 32_768), (3, 40), (1, 150)]
)
def test_audit_matches_brute_force(spark, block_groups, block_terms):
    rng = Random(0)
    sources = [None, "é", "Z", *"abcdef"]
    docs = [
        (
            rng.choice(["de", "en"]),
            sources[n % 9],
            prose(n, rng.randrange(60), SYLLABLES[n % 9 % 4 :][:6]),
        )
        for n in range(600)
    ]
    docs_df = spark.createDataFrame(docs, SCHEMA).repartition(3)
    audit_df = divergence.audit_sources(
        docs_df, block_groups=block_groups, block_terms=block_terms
    )
    assert collect_rows(audit_df) == audit_sources(docs)
    assert audit_df.where("part = 'pair'").count() == 2 * 9 * 8 and not re.search(
        UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(audit_df)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    docs = [
        *[("en", "web", "It's\x00a2b ÉÉ éé\xa0x 😀 ￮ KA")] * 10,
        ("en", "twin", "ka ka"),
        ("en", "other twin", "KA, ka!"),
        ("en", "silent", None),
        ("en", "long", prose("long", 600_000)),
        (None, None, "only once"),
        ("", "digits", "123"),
        ("alone", "one", "word"),
    ]
    conflicting_columns = {
        name: lit("x")
        for name in ("term", "n", "documents", "p", "value", "rank", "part", "item")
    }
    actual = collect_rows(
        divergence.audit_sources(
            spark.createDataFrame(docs, SCHEMA).withColumns(conflicting_columns)
        )
    )
    assert actual == audit_sources(docs)
    assert [row[1:] for row in actual if row[0] != "en"] == [
        ("", "pair", "digits", 0, 1),
        ("digits", "pair", "", 0, 1),
    ]
    assert ("en", "twin", "pair", "other twin", 0, 4) in actual


def test_filters_terms_by_document_frequency_not_term_frequency(spark):
    docs = [
        ("en", "a", "often " * 50),
        *[("en", "b", "spread")] * 2,
        ("en", "a", "spread wide"),
        ("en", "a", "wide"),
    ]
    profiles = divergence.build_term_profiles(
        spark.createDataFrame(docs, SCHEMA).repartition(4), min_documents=3
    )
    assert collect_rows(profiles.terms, "source", "term") == [
        ("a", "spread"),
        ("b", "spread"),
    ]


def test_probabilities_stay_exact_for_trillions_of_occurrences(spark):
    counts_df = spark.createDataFrame(
        [(10**13 + 1, 3 * 10**13 + 7, 5)], "n long, total long, n_terms long"
    )
    [actual] = counts_df.select(divergence._probability("n", "total")).first()
    assert actual == 1 + 10**9 * (10**13 + 3) // (3 * 10**13 + 17)


def test_empty_input_returns_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
