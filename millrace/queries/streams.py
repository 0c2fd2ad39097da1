"""Queries that run each stream against a new store until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import waves
from millrace.session import scratch_folder
from millrace.streaming import landings, notices, river, sensor, stateful


def stream_collect_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return one wide observation row per run, updated as its pages and responses arrive."""
    return landings.CollectedRuns(spark, source, scratch_folder(spark)).catch_up()


def stream_page_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated measurements from the live pages."""
    return landings.PageReadings(spark, source, scratch_folder(spark)).catch_up()


def stream_source_health(spark: SparkSession, source: str) -> DataFrame:
    """Return poll and failure statistics for each gauge source."""
    return landings.SourceHealth(spark, source, scratch_folder(spark)).catch_up()


def stream_archive_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return patches that backfill missing weather values from the archive."""
    return landings.ArchiveFill(spark, source, scratch_folder(spark)).catch_up()


def stream_wave_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the sensor series with all report pages merged in and recent artifacts dropped."""
    series = sensor.WaveRefresh(spark, source, scratch_folder(spark)).catch_up()
    return waves.with_time_key(series).select(
        *waves.POINT_KEY, "time_key", "reading", "origin"
    )


def stream_surf_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return all surf sessions, flagging the latest one for each site."""
    return sensor.SurfSessions(spark, source, scratch_folder(spark)).catch_up()


def stream_wave_slots(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the raw sensor lines into 15-minute windows."""
    return sensor.WaveSlots(spark, source, scratch_folder(spark)).catch_up()


def stream_near_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return the short-term forecast for the canal."""
    return river.NearForecast(spark, source, scratch_folder(spark)).catch_up()


def stream_flood_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return the time slots in which a gauge exceeds its rolling baseline."""
    return river.FloodAlerts(spark, source, scratch_folder(spark)).catch_up()


def stream_flood_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return flood waves, each identified by its first peak."""
    return river.FloodChains(spark, source, scratch_folder(spark)).catch_up()


def stream_flood_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return one notification for each flood wave that has been over for 30 hours."""
    return notices.FloodNotices(spark, source, scratch_folder(spark)).catch_up()


def stream_session_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return one notification for each completed surf session, with the reason it ended."""
    return notices.SessionNotices(spark, source, scratch_folder(spark)).catch_up()


def stream_missing_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return the pages and weather points missing from each collector run."""
    return stateful.MissingSources(spark, source, scratch_folder(spark)).catch_up()


def stream_first_sightings(spark: SparkSession, source: str) -> DataFrame:
    """Return each sensor measurement as first seen on a report page, plus the points too ``late`` for that feed."""
    return stateful.FirstSightings(spark, source, scratch_folder(spark)).catch_up()


def stream_hourly_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean hourly flow for each gauge."""
    return stateful.HourlyFlows(spark, source, scratch_folder(spark)).catch_up()


def stream_sensor_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the intervals with no gap over 15 minutes, per sensor series and completed UTC day."""
    return stateful.SensorCoverage(spark, source, scratch_folder(spark)).catch_up()
