"""Jobs that maintain each site's effective-dated catchment settings and the rain outlooks derived from them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from millrace.jobs.outcome import JobResult
from millrace.plans import catchments, lag_tuning, rain, waves
from millrace.sinks.publish import publish_table, read_published
from millrace.sources.tables import SCHEMAS, Tables

REVISION_SCHEMA = f"{SCHEMAS['catchment_settings']}, origin string"


def retune_catchments(spark: SparkSession, source: str, output: str) -> JobResult:
    """Publish the manual settings and the travel times tuned at the end of each week to ``catchment_revisions``.

    Existing revisions are preserved on failure.
    """
    tables = Tables(spark, source, output)
    tuned_settings = lag_tuning.weekly_settings(
        tables.observations, waves.clean_heights(tables.wave_readings)
    )
    manual_settings = tables.read_optional("catchment_settings").withColumn(
        "origin", lit("hand")
    )
    revisions = manual_settings.unionByName(
        tuned_settings.withColumn("origin", lit("tuned"))
    )
    return JobResult(publish_table(revisions, f"{output}/catchment_revisions"))


def publish_rain_outlooks(
    spark: SparkSession, source: str, output: str, *, retune: bool = False
) -> JobResult:
    """Publish each outlook's arrivals to ``rain_outlooks``, using the published settings in effect at its run time.

    Settings are tuned first only if ``retune`` is set or none have been published yet.
    """
    revisions = (
        None
        if retune
        else read_published(spark, f"{output}/catchment_revisions", REVISION_SCHEMA)
    )
    if revisions is None:
        revisions = retune_catchments(spark, source, output).rows
    effective_settings = catchments.Catchments(catchments.in_force(revisions))
    outlooks = rain.versioned_arrivals(
        Tables(spark, source).weather_responses, effective_settings
    )
    return JobResult(publish_table(outlooks, f"{output}/rain_outlooks"))
