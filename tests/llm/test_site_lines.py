"""Tests for removing boilerplate lines based on their frequency within each site."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from millrace.llm.site_lines import (
    drop_site_boilerplate,
    extract_host,
    extract_visible_text,
)
from tests.llm.corpus import collect_sorted_by_id, make_documents

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("broadcast_lines", [1000, 0])
def test_dropped_lines_match_per_site_reference(spark, broadcast_lines):
    rng = Random(1)
    sites = rng.choices(["big", "small", "tiny", None], [20, 5, 1, 4], k=300)
    line_pool = ["", " ", "Menu", " Menu\r", *(f"line {n}" for n in range(40))]
    texts = [
        "\n".join(
            rng.choices(line_pool, [1 / (1 + n) for n in range(44)], k=rng.randrange(7))
        )
        for _ in sites
    ]
    pages_per_site = Counter(sites)
    line_doc_freq = Counter(
        (site, line)
        for site, text in zip(sites, texts)
        for line in {line.strip() for line in text.split("\n")}
    )

    def should_keep(site, line):
        n_pages = line_doc_freq[site, line.strip()]
        return (
            site is None
            or not line.strip()
            or n_pages < 3
            or n_pages / pages_per_site[site] <= 0.05
        )

    rows = collect_sorted_by_id(
        drop_site_boilerplate(
            make_documents(spark, texts, site=sites),
            col("site"),
            0.05,
            3,
            broadcast_lines,
        )
    )
    expected = [
        [line for line in text.split("\n") if should_keep(site, line)]
        for site, text in zip(sites, texts)
    ]
    assert (
        [row["text"] for row in rows]
        == ["\n".join(lines) for lines in expected]
        != texts
    )
    assert [row["n_lines"] - row["n_dropped_lines"] for row in rows] == [
        len(lines) for lines in expected
    ]


def test_boilerplate_threshold_is_exclusive_and_relative_to_site_size(spark):
    sites = ["small"] * 49 + ["tied"] * 50
    texts = [f"Page {n}" + "\nFooter" * (n % 49 < 5 and n < 98) for n in range(99)]
    rows = collect_sorted_by_id(
        drop_site_boilerplate(make_documents(spark, texts, site=sites), col("site"))
    )
    assert Counter(row["site"] for row in rows if "Footer" in row["text"]) == {
        "tied": 5
    }


def test_extracts_host_and_visible_text(spark):
    urls = [
        "HTTPS://user:pw@WWW.Example.org:8080/a?b",
        "//[::1]/x",
        "http://m.example.org#top",
        "no url",
        None,
    ]
    head = '<title>T</title><script>a = "</p>"</script><!-- c -->'
    html = f"{head}<p>One <b>bold</b> &amp;lt; 1 < 2<BR>Two</p><style>open"
    rows = collect_sorted_by_id(
        make_documents(spark, urls).select(
            "doc_id",
            extract_host(col("text")).alias("host"),
            extract_visible_text(lit(html)).alias("text"),
        )
    )
    assert [row["host"] for row in rows] == [
        "example.org",
        "[::1]",
        "m.example.org",
        None,
        None,
    ]
    assert rows[0]["text"] == "T\nOne bold &lt; 1 < 2\nTwo"
