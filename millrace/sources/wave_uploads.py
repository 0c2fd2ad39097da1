"""Parse manually saved wave height files in any of the formats the site has used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from millrace.functions.clock import MINUTE, round_to
from millrace.functions.columns import with_pushdown_barrier
from millrace.functions.json_values import parse_json, parse_leading_json
from millrace.functions.stamps import (
    parse_chart_labels,
    with_local_time,
    with_parsed_timestamp,
)
from millrace.operators.joins import repartition_if_small
from millrace.sources.wave_pages import extract_chart_labels, extract_chart_values

# ID of the script element containing the data, and the JSON field for the height (in cm, despite its name).
DATA_SCRIPT_ID = "historical-swell-data"
HEIGHT_FIELD = "percent"

UPLOAD_COLUMNS = ("upload_id", "site_id", "uploaded_at", "file_name")

_DATA_SCRIPT_PATTERN = rf"""(?s)<script(?=\s)[^>]*?\sid=(?:"{DATA_SCRIPT_ID}"|'{DATA_SCRIPT_ID}')[^>]*+>(.*?)</script\s*>"""

# Chart points carry the displayed local time; points in the other formats carry a timestamp string.
_CHART_POINTS_SQL = """if(size(shown) = size(heights), filter(
    transform(shown, (time, pos) -> struct(pos AS pos, string(NULL) AS stamp, time AS shown, heights[pos] AS reading)),
    point -> point.shown IS NOT NULL AND point.reading IS NOT NULL), NULL)"""
_ENTRY_POINTS_SQL = f"""filter(
    transform(entries, (entry, pos) -> struct(
      pos AS pos, entry.time AS stamp, timestamp(NULL) AS shown, entry.{HEIGHT_FIELD} AS reading)),
    point -> point.reading IS NOT NULL)"""


def parse_uploads(uploads: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse each upload into one row with its ``file_format`` and ``points``, or a failure ``reason``.

    The format is detected from the content, in this order: a plain ``json`` array, the array in the
    data ``script`` element, a report page's ``chart``, and an array ``embedded`` in other text.
    Columns listed in ``also`` are passed through.
    """
    bare_json = regexp_extract("content", r"(?sU)^\s*+(?=\[)(.*\S)", 1)
    scripts = regexp_extract_all("content", lit(_DATA_SCRIPT_PATTERN), 1)
    script_arrays = transform(
        scripts, lambda script: regexp_extract(script, r"(?sU)^\s*+(\[.*\])\s*+\z", 1)
    )
    candidate_fields = struct(
        bare_json.alias("bare"),
        get(array_remove(script_arrays, ""), 0).alias("script"),
        extract_chart_labels("content").alias("labels"),
        extract_chart_values("content", "height").alias("heights"),
    )
    candidates = repartition_if_small(uploads).select(
        *UPLOAD_COLUMNS, *also, "content", inline(array(candidate_fields))
    )
    file_format = expr("""CASE WHEN bare <> '' THEN 'json'
                WHEN script IS NOT NULL THEN 'script'
                WHEN size(chart) > 0 THEN 'chart'
                WHEN opening > 0 THEN 'embedded' END""")
    schema = f"array<struct<time: string, {HEIGHT_FIELD}: double>>"
    entries = (
        when(col("file_format") == "json", parse_json("bare", schema))
        .when(col("file_format") == "script", parse_json("script", schema))
        .when(
            col("file_format") == "embedded",
            parse_leading_json("substr(content, opening)", schema),
        )
    )
    parsed_uploads = (
        candidates.withColumn("shown", parse_chart_labels("labels", "uploaded_at"))
        .withColumn("chart", with_pushdown_barrier(expr(_CHART_POINTS_SQL)))
        .withColumn("opening", _find_embedded_array_start())
        .withColumn("file_format", file_format)
        .withColumn("entries", entries)
        .withColumn(
            "points",
            with_pushdown_barrier(
                expr(f"if(file_format = 'chart', chart, {_ENTRY_POINTS_SQL})")
            ),
        )
    )
    return parsed_uploads.selectExpr(
        *UPLOAD_COLUMNS,
        *also,
        "file_format",
        "points",
        """CASE WHEN file_format IS NULL THEN 'unknown_format'
                WHEN points IS NULL THEN 'invalid_json'
                WHEN size(points) = 0 THEN 'no_heights' END AS reason""",
    )


def explode_upload_points(parsed_uploads: DataFrame) -> DataFrame:
    """Explode :func:`parse_uploads` output into one row per point, with the previous and next readings in its file."""
    points = parsed_uploads.selectExpr(
        "*", "posexplode_outer(points) AS (k, point)"
    ).where("k IS NOT NULL")
    timestamped_points = with_local_time(
        with_parsed_timestamp(points, "point.stamp", "stamped_at"),
        "point.shown",
        "shown_at",
    )
    return timestamped_points.withColumn(
        "measured_at", coalesce(round_to("stamped_at", MINUTE), "shown_at")
    ).selectExpr(
        "upload_id",
        "point.pos",
        "site_id",
        "uploaded_at",
        "file_format",
        "measured_at",
        "point.reading",
        "get(points, k - 1).reading AS previous_reading",
        "get(points, k + 1).reading AS next_reading",
    )


def get_unreadable_uploads(parsed_uploads: DataFrame) -> DataFrame:
    """Return uploads from :func:`parse_uploads` that produced no points, with the failure reason."""
    return parsed_uploads.where("reason IS NOT NULL").select(
        *UPLOAD_COLUMNS, "file_format", "reason"
    )


def _find_embedded_array_start() -> Column:
    """Return the position of the last ``[`` before the first height field, or 0 or null if there is none."""
    marker = f'"{HEIGHT_FIELD}"'
    prefix = substring_index("content", marker, 1)
    return when(
        col("content").contains(marker), length(regexp_extract(prefix, r"(?s)^.*\[", 0))
    )
