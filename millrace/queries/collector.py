"""Queries that build, backfill and summarise the observations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import layout
from millrace.jobs import backfill as backfill_jobs
from millrace.jobs import charts, cycle, history, loads, upkeep
from millrace.plans import backfill, collection, observations, slots
from millrace.plans.catchments import Catchments
from millrace.session import scratch_folder
from millrace.sources.tables import Tables


def collect_runs(spark: SparkSession, source: str) -> DataFrame:
    """Build one wide observation row for each run whose pages and responses have landed."""
    tables = Tables(spark, source)
    catchments = Catchments(tables.catchment_settings)
    return collection.collect_runs(
        tables.gauge_pages, tables.weather_responses, tables.channels, catchments
    )


def collection_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Run the full scheduled cycle and summarise the stored data per site."""
    return cycle.run_cycle(spark, source, scratch_folder(spark)).rows


def collect_repair_analyse(spark: SparkSession, source: str) -> DataFrame:
    """Run collection, backfill, flood analysis and the canal forecast on one table, and summarise per site."""
    return upkeep.collect_repair_analyse(spark, source, scratch_folder(spark)).rows


def merge_older_history(spark: SparkSession, source: str) -> DataFrame:
    """Compare each gauge's readings and flood events before and after merging legacy files into an existing store."""
    store = scratch_folder(spark)
    return history.merge_older_history(
        spark,
        source,
        store,
        before=history.analyse_new_observations(spark, source, store),
    ).rows


def backfill_gauges(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the gauge columns from all landed history, adding rows for missed runs."""
    backfilled = backfill_jobs.backfill_gauges(
        spark, source, scratch_folder(spark), days=None
    ).rows
    gauge_cols = (
        name
        for channel in layout.GAUGE_CHANNELS
        for name in (channel, layout.TIME_COLUMN_BY_CHANNEL[channel])
    )
    return backfilled.select(
        "site_id",
        "obs_id",
        "slot",
        "collected_at",
        backfill.cells_filled(),
        *gauge_cols,
    )


def backfill_weather(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the weather columns from the archive."""
    backfilled = backfill_jobs.backfill_weather(
        spark, source, scratch_folder(spark)
    ).rows
    return backfilled.select(
        "obs_id", "site_id", backfill.cells_filled(), *layout.WEATHER_CHANNELS
    )


def backfill_dry_run(spark: SparkSession, source: str) -> DataFrame:
    """Report what a gauge backfill followed by a weather backfill would change, per site and column."""
    tables = Tables(spark, source)
    return backfill.dry_run(
        tables.observations,
        tables.gauge_pages,
        tables.channels,
        tables.weather_responses,
    )


def recent_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest 350 observation rows and 1,100 wave heights per site."""
    return charts.publish_extracts(spark, source, scratch_folder(spark)).rows


def channel_series(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the observations into one series per site and channel, deduplicated by timestamp."""
    return loads.publish_channel_series(spark, source, scratch_folder(spark)).rows


def observation_slots(spark: SparkSession, source: str) -> DataFrame:
    """Assign each observation row to a 15-minute slot."""
    slotted = slots.with_slots(Tables(spark, source).observations)
    return slotted.select("obs_id", "site_id", "slot", "votes", "basis")


def collector_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the intervals in which collector runs were missed."""
    return slots.collector_gaps(Tables(spark, source).observations)


def channel_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, value range and time range of each collected series."""
    return observations.channel_summary(Tables(spark, source).observations)


def latest_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return each station's latest flow and level, with the age of each value."""
    return observations.latest_readings(Tables(spark, source).observations)


def hourly_flow_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the hourly mean flow for each gauge."""
    return observations.hourly_flow_means(Tables(spark, source).observations)


def relative_speed(spark: SparkSession, source: str) -> DataFrame:
    """Compute flow divided by level as a proxy for water velocity at each station."""
    return observations.relative_speed(Tables(spark, source).observations)


def reservoir_fill(spark: SparkSession, source: str) -> DataFrame:
    """Compute the reservoir's fill level relative to its operating range."""
    return observations.reservoir_fill(Tables(spark, source).observations)
