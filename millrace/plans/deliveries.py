"""Completeness checks that compare each collector run's expected sources with those that delivered data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, explode, expr, lit

from millrace.operators.merge import union_all
from millrace.plans.collection import RUN, RUN_KINDS
from millrace.sources.gauge_pages import top_readings
from millrace.sources.weather import LOCATION_SCHEMA, SOIL_VARIABLES, parse_locations

RUN_SOURCE_KEY = (*RUN, "kind", "source")

# The weather point numbers that each run requests, by request kind.
EXPECTED_POINTS = {
    "current": (1, 3, 7, 8, 9, 10),
    "hourly": range(1, 8),
    "daily": range(1, 5),
    "soil": (1, 8),
}

_HAS_DATA_SQL = f"""CASE kind
    WHEN 'current' THEN location.current IS NOT NULL
    WHEN 'hourly' THEN size(location.hourly.time) > 0 AND size(location.hourly.precipitation) > 0
    WHEN 'daily' THEN size(location.daily.time) > 0 AND size(location.daily.precipitation_sum) > 0
    ELSE size(location.hourly.time) > 0
         AND coalesce({", ".join(f"location.hourly.{name}" for name in SOIL_VARIABLES)}) IS NOT NULL END"""


def run_starts(
    pages: DataFrame, responses: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the run key of each document that belongs to a run, without parsing the documents."""
    live_pages = pages.where("history_days IS NULL").join(
        channels, "channel", "left_semi"
    )
    return live_pages.select(*RUN).union(
        responses.where(col("kind").isin(*RUN_KINDS)).select(*RUN)
    )


def attempts(pages: DataFrame, responses: DataFrame, channels: DataFrame) -> DataFrame:
    """Return fetch attempts by ``document_id`` and ``source``, with a ``delivered`` flag. May contain duplicates.

    A null source only records that the run occurred. Documents are processed independently, so inputs may be streams.
    """
    run_responses = responses.where(col("kind").isin(*RUN_KINDS))
    response_cols = (*RUN, "kind", "response_id AS document_id")
    return union_all(
        top_readings(pages, channels).selectExpr(
            *RUN,
            "'page' AS kind",
            "page_id AS document_id",
            "channel AS source",
            "status = 'ok' AS delivered",
        ),
        run_responses.selectExpr(
            *response_cols, "explode_outer(points) AS source", "false AS delivered"
        ),
        parse_locations(run_responses, LOCATION_SCHEMA)
        .where(_HAS_DATA_SQL)
        .selectExpr(*response_cols, "point AS source", "true AS delivered"),
    )


def expected_sources(runs: DataFrame, channel_names: Sequence[str]) -> DataFrame:
    """Return one row per run and expected ``kind`` and ``source``. ``runs`` must be deduplicated."""
    sources = {
        kind: [f"point{number}" for number in numbers]
        for kind, numbers in EXPECTED_POINTS.items()
    }
    source_map = create_map(
        *(
            lit(part)
            for entry in {**sources, "page": [*channel_names]}.items()
            for part in entry
        )
    )
    return runs.select(*RUN, explode(source_map).alias("kind", "source")).withColumn(
        "source", explode("source")
    )


def lacking(distinct_attempts: DataFrame, channel_names: Sequence[str]) -> DataFrame:
    """Return each run's expected sources that delivered no data, with the number of attempts as ``fetches``."""
    expected_df = expected_sources(
        distinct_attempts.select(*RUN).distinct(), channel_names
    )
    return (
        union_all(expected_df.withColumn("expected", lit(True)), distinct_attempts)
        .groupBy(*RUN_SOURCE_KEY)
        .agg(
            count("document_id").alias("fetches"),
            expr("any(expected) AND count_if(delivered) = 0 AS lacks"),
        )
        .where("lacks")
        .drop("lacks")
    )
