"""Parse wave sensor report pages, whose chart script contains the last 72 hours of data as arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from millrace.functions.columns import with_pushdown_barrier
from millrace.functions.json_values import parse_json
from millrace.functions.stamps import parse_chart_labels, with_local_time
from millrace.operators.joins import repartition_if_small

# Prefix of the chart dataset name for each metric.
SERIES_NAMES = {"height": "Swell", "temperature": "Temperatur"}

# An array ends at the first "]," on its line.
_ARRAY_PATTERN = r"\s*(\[[^\]\n]*(?:\](?!,)[^\]\n]*)*+\]),"


def extract_chart_labels(html_col: str) -> Column:
    """Extract the chart's time labels, or null if they are missing or not valid JSON."""
    return parse_json(
        f'regexp_extract({html_col}, r"labels:{_ARRAY_PATTERN}")', "array<string>"
    )


def extract_chart_values(html_col: str, metric: str) -> Column:
    """Extract a metric's chart values, or null if they are missing or not valid JSON."""
    pattern = rf"label:\s*'{SERIES_NAMES[metric]}[^']*',\s*data:{_ARRAY_PATTERN}"
    return parse_json(f'regexp_extract({html_col}, r"{pattern}")', "array<double>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages with :func:`parse_charts` and deduplicate by ``page_id``."""
    return parse_charts(pages).dropDuplicates(["page_id"])


def parse_charts(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with ``shown``, ``height`` and ``temperature`` arrays.

    ``reason`` explains why a page has no usable data. An invalid temperature series only nulls that array.
    """
    arrays = struct(
        extract_chart_labels("html").alias("labels"),
        *(extract_chart_values("html", m).alias(m) for m in SERIES_NAMES),
    )
    charts = repartition_if_small(pages).select(
        "page_id",
        "site_id",
        "fetched_at",
        col("html").isNull().alias("failed"),
        inline(array(arrays)),
    )
    timestamped_charts = charts.withColumn(
        "shown", with_pushdown_barrier(parse_chart_labels("labels", "fetched_at"))
    ).withColumn(
        "temperature", expr("if(size(temperature) = size(labels), temperature, NULL)")
    )
    return timestamped_charts.selectExpr(
        "page_id",
        "site_id",
        "fetched_at",
        "shown",
        "height",
        "temperature",
        """CASE WHEN failed THEN 'fetch_failed'
                WHEN labels IS NULL THEN 'no_labels'
                WHEN height IS NULL THEN 'no_heights'
                WHEN size(height) <> size(labels) THEN 'unequal_lengths'
                WHEN size(filter(shown, (time, pos) ->
                       time IS NOT NULL AND coalesce(height[pos], temperature[pos]) IS NOT NULL)) = 0
                THEN 'no_points' END AS reason""",
    )


def explode_page_points(
    parsed_pages: DataFrame, metrics: Sequence[str] = tuple(SERIES_NAMES)
) -> DataFrame:
    """Explode :func:`parse_pages` output into one row per metric and label, dropping null timestamps and readings."""
    labels = parsed_pages.where("reason IS NULL").selectExpr(
        "*", "posexplode_outer(shown) AS (pos, time)"
    )
    stack_args = ", ".join(f"'{metric}', {metric}[pos]" for metric in metrics)
    return (
        with_local_time(labels, "time", "measured_at")
        .selectExpr("*", f"stack({len(metrics)}, {stack_args}) AS (metric, reading)")
        .where("measured_at IS NOT NULL AND reading IS NOT NULL")
        .select(
            "page_id",
            "metric",
            "pos",
            "site_id",
            "fetched_at",
            "measured_at",
            "reading",
        )
    )


def get_page_errors(parsed_pages: DataFrame) -> DataFrame:
    """Return pages from :func:`parse_pages` with any skipped data. Pages with a ``reason`` produced no points."""
    return parsed_pages.selectExpr(
        "page_id",
        "site_id",
        "fetched_at",
        "reason",
        "if(shown IS NULL, 0, size(filter(shown, time -> time IS NULL))) AS skipped_labels",
        "temperature IS NULL AS temperature_skipped",
    ).where("reason IS NOT NULL OR skipped_labels > 0 OR temperature_skipped")
