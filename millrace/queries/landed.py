"""Queries on raw landed data: gauge pages, weather responses, files and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs import loads
from millrace.plans import alignment, weather
from millrace.plans.catchments import Catchments
from millrace.session import scratch_folder
from millrace.sources import gauge_pages, observation_files
from millrace.sources.tables import Tables


def page_diagnosis(
    spark: SparkSession, source: str, station: str | None = None
) -> DataFrame:
    """Profile every table on the gauge pages and flag the selected one, optionally filtering by ``station``."""
    tables = Tables(spark, source)
    channels = (
        tables.channels
        if station is None
        else tables.channels.where(col("station") == station)
    )
    return gauge_pages.profile_tables(tables.gauge_pages, channels)


def page_newest_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest reading on each live page, or the reason it is missing."""
    tables = Tables(spark, source)
    return gauge_pages.newest_readings(tables.gauge_pages, tables.channels)


def page_history_series(spark: SparkSession, source: str) -> DataFrame:
    """Extract full time series from the history pages, keeping the latest version of each value."""
    return loads.extract_page_history(spark, source, scratch_folder(spark)).rows


def page_history_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Count the valid, empty and unparseable values on each history page."""
    tables = Tables(spark, source)
    return gauge_pages.history_page_report(
        gauge_pages.history_rows(tables.gauge_pages, tables.channels)
    )


def weather_series(spark: SparkSession, source: str) -> DataFrame:
    """Explode the weather service's parallel arrays into long-format rows."""
    return loads.extract_weather_series(spark, source, scratch_folder(spark)).rows


def weather_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the current rain and air temperature per run and location."""
    return weather.current_weather(Tables(spark, source).weather_responses).drop(
        "response_id"
    )


def rain_horizon_sums(spark: SparkSession, source: str) -> DataFrame:
    """Sum the forecast rain over the next 6 and 24 hours per run and location."""
    return weather.horizon_sums(Tables(spark, source).weather_responses).drop(
        "response_id"
    )


def area_rain_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's weighted area rainfall for the current day and the next seven days."""
    tables = Tables(spark, source)
    return weather.area_rain(
        tables.weather_responses, Catchments(tables.catchment_settings)
    ).drop("response_id")


def soil_moisture_current(spark: SparkSession, source: str) -> DataFrame:
    """Return soil moisture at four depths for the hour of each run."""
    return weather.soil_moisture(Tables(spark, source).weather_responses).drop(
        "response_id"
    )


def weather_archive_hours(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate overlapping and revised archive responses into one hourly weather history per location."""
    return weather.archive_hours(Tables(spark, source).weather_responses)


def canal_series_load(spark: SparkSession, source: str) -> DataFrame:
    """Load every canal export line with its status; lines with status ``ok`` form the canal series."""
    lines = loads.load_canal_exports(spark, source, scratch_folder(spark)).rows
    return lines.select(
        "line_id", "site_id", "status", "measured_at", "q_m3s", "level_m"
    )


def event_log_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the manually maintained event log, returning each entry's parsed fields or parse error."""
    return loads.load_event_log(spark, source, scratch_folder(spark)).rows


def observation_file_migration(spark: SparkSession, source: str) -> DataFrame:
    """Migrate CSV rows from all collector versions to the current schema."""
    return loads.migrate_observation_files(spark, source, scratch_folder(spark)).rows


def observation_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each collector file's error count and whether it can be migrated."""
    return observation_files.file_report(
        observation_files.parse_files(Tables(spark, source).observation_files)
    )


def stamp_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit timestamp formats in the stored series, including local times affected by DST transitions."""
    tables = Tables(spark, source)
    return alignment.audit_timestamp_formats(
        wave_readings=tables.wave_readings, canal_readings=tables.canal_readings
    )
