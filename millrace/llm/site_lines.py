"""Line-level deduplication based on how often a line occurs across the pages of its site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from millrace.llm.frames import stash_columns, text_or_empty, restore_columns
from millrace.operators.joins import LookupTable, skew_join
from millrace.session import materialize

# Maximum number of boilerplate lines, across all sites, to broadcast as 8-byte hashes.
BROADCAST_LINES = 1_000_000

# Each site's hashes are split into this many buckets because Spark searches arrays linearly.
_NUM_LINE_BUCKETS = 256

_HIDDEN_HTML_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_BLOCK_TAGS = "p|div|br|li|ul|ol|h[1-6]|tr|table|title|nav|header|footer|article|section|aside|main|blockquote|pre"
# HTML entities that are common in boilerplate. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info, port or leading ``www.``, or null if there is none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per block element."""
    with_newlines = regexp_replace(
        regexp_replace(html, _HIDDEN_HTML_PATTERN, ""),
        rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>",
        "\n",
    )
    text = array_join(
        array_remove(
            split(regexp_replace(with_newlines, r"<[/!a-zA-Z][^<>]*+>", ""), "\n"), ""
        ),
        "\n",
    )
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def drop_site_boilerplate(
    docs: DataFrame,
    site: Column,
    ratio: float = 0.1,
    min_pages: int = 5,
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """Remove lines that appear on more than ``ratio`` of their site's pages and on at least ``min_pages`` pages.

    Returns every row with the cleaned ``text``, ``n_lines`` and ``n_dropped_lines``. Lines are trimmed,
    compared by 64-bit hash and counted once per page. Blank lines are kept.

    Each row is one page, so duplicate rows are counted separately. A null text stays null, has no lines and
    counts towards its site's page total. Rows with a null site keep their text unchanged. A page that is
    all boilerplate is kept with empty text. A line on exactly ``ratio`` of the pages is kept. All lines are counted,
    regardless of text length. Existing columns with an output name are overwritten. Empty input gives empty output.

    Only hashes are shuffled, after partial aggregation. A site has fewer boilerplate lines than its average
    lines per page divided by ``ratio``, regardless of page count. The hashes are broadcast if there are at
    most ``broadcast_lines`` in total; otherwise they are joined with salting for large sites.
    """
    pages = stash_columns(
        docs, when(site.isNotNull(), xxhash64(site)).alias("site"), col("text")
    )
    pages_with_site = pages.where(col("site").isNotNull())
    page_counts = LookupTable(pages_with_site.groupBy("site").count(), ["site"])
    boilerplate = materialize(
        _boilerplate_per_site(pages_with_site, page_counts, ratio, min_pages)
    )

    if (boilerplate.agg(F.sum("n_unwanted")).first()[0] or 0) <= broadcast_lines:
        pages = pages.join(broadcast(boilerplate), "site", "left")
    else:
        # Null sites would all land in one partition, so spread them out with join keys that match nothing.
        pages = pages.withColumn(
            "site", coalesce("site", xxhash64(lit("no site"), "text"))
        )
        pages = skew_join(
            pages, boilerplate, ["site"], "left", counts=page_counts.table
        )

    def should_keep(line: Column) -> Column:
        line_hash = xxhash64(_trim_line(line))
        return ~array_contains(
            try_element_at("unwanted", pmod(line_hash, _NUM_LINE_BUCKETS)), line_hash
        ).eqNullSafe(True)

    cleaned = pages.withColumn("lines", split("text", "\n")).withColumn(
        "kept", F.filter("lines", should_keep)
    )
    return restore_columns(
        cleaned,
        text=array_join("kept", "\n"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_dropped_lines=coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
            "long"
        ),
    )


def _boilerplate_per_site(
    pages: DataFrame, page_counts: LookupTable, ratio: float, min_pages: int
) -> DataFrame:
    non_blank_lines = array_remove(
        transform(split(text_or_empty(), "\n"), _trim_line), ""
    )
    hashes = array_distinct(transform(non_blank_lines, lambda line: xxhash64(line)))
    line_counts = (
        pages.select("site", explode(hashes).alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("n"))
    )
    return (
        page_counts.attach_to(line_counts.where(col("n") >= min_pages))
        .where(col("n") / col("count") > ratio)
        .groupBy("site", pmod("line", _NUM_LINE_BUCKETS).alias("shelf"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("site")
        .agg(
            map_from_entries(collect_list(struct("shelf", "lines"))).alias("unwanted"),
            F.sum(size("lines")).alias("n_unwanted"),
        )
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))
