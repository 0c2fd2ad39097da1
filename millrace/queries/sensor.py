"""Queries on the wave sensor time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import loads, sensor
from millrace.plans import surfing, waves
from millrace.session import scratch_folder
from millrace.sources import wave_uploads
from millrace.sources.tables import Tables


def wave_page_points(spark: SparkSession, source: str) -> DataFrame:
    """Extract heights and water temperatures from the report page charts."""
    return loads.extract_wave_pages(spark, source, scratch_folder(spark)).rows


def wave_upload_points(spark: SparkSession, source: str) -> DataFrame:
    """Extract heights from uploaded files in any supported format."""
    points = loads.extract_wave_uploads(spark, source, scratch_folder(spark)).rows
    return points.select(
        "upload_id",
        "pos",
        "site_id",
        "uploaded_at",
        "file_format",
        "measured_at",
        "reading",
    )


def wave_isolated_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Find uploaded readings that deviate sharply from two similar neighbours."""
    points = wave_uploads.explode_upload_points(
        wave_uploads.parse_uploads(Tables(spark, source).wave_uploads)
    )
    return points.where(waves.is_isolated_spike()).select(
        "upload_id",
        "pos",
        "site_id",
        "measured_at",
        "reading",
        "previous_reading",
        "next_reading",
    )


def wave_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored series after merging the report pages and dropping recent artifacts."""
    series = sensor.refresh(spark, source, scratch_folder(spark)).rows
    return waves.with_time_key(series).select(
        *waves.POINT_KEY, "time_key", "reading", "origin"
    )


def wave_upload_import(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored heights after merging the uploads."""
    heights = sensor.import_uploads(spark, source, scratch_folder(spark)).rows
    return waves.with_time_key(heights).selectExpr(
        "site_id",
        "measured_at",
        "time_key",
        "reading",
        "if(origin = 'upload', delivery_id, NULL) AS upload_id",
    )


def wave_import_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each uploaded file's points and the stored heights immediately after its import."""
    return sensor.report_uploads(spark, source, scratch_folder(spark)).rows


def surf_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Build a daily calendar of height data sources and surfable periods."""
    return sensor.publish_calendar(spark, source, scratch_folder(spark)).rows


def last_surf_slot(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest surfable slot for each site."""
    return sensor.publish_last_slots(spark, source, scratch_folder(spark)).rows


def wave_series_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the stored lines to one point per minute, with a canonical time key."""
    points = sensor.normalize_series(spark, source, scratch_folder(spark)).rows
    return points.select(*waves.POINT_KEY, "time_key", "reading", "line_count")


def wave_series_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return rejected and duplicate line counts, value range and time range for each sensor series."""
    return waves.series_summary(Tables(spark, source).wave_readings)


def wave_block_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Return all stored heights, flagging those inside sensor artifacts."""
    return sensor.clean_history(spark, source, scratch_folder(spark)).rows


def wave_step_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-site quantiles of the height change between consecutive readings."""
    return waves.step_quantiles(_steps(spark, source))


def wave_step_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate monthly quantiles of height changes across all sites, with a rank error of at most 0.0002."""
    return waves.monthly_step_quantiles(_steps(spark, source))


def surf_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Find all periods in which the wave was surfable for at least 30 minutes."""
    return surfing.sessions(waves.clean_heights(Tables(spark, source).wave_readings))


def _steps(spark: SparkSession, source: str) -> DataFrame:
    return waves.height_steps(
        waves.metric_series(Tables(spark, source).wave_readings, "height")
    )
