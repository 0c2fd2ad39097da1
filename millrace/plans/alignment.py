"""Align river, canal and wave readings to a 15-minute grid and join them to the event log.

Each per-source function returns site_id, measured_at and one value column, so that an analysis
reads and aligns only the sources it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, create_map, explode, lit

from millrace.functions.clock import QUARTER_HOUR, at_local_hour, local_date, round_to
from millrace.functions.stamps import classify_timestamp, with_parsed_timestamp
from millrace.layout import MAIN_FLOW
from millrace.operators.joins import skew_join
from millrace.operators.merge import union_all
from millrace.operators.nearest import nearest_per_slot
from millrace.plans import canal, waves
from millrace.plans.observations import readings_by_instant
from millrace.session import run_concurrently
from millrace.sources.lines import validate_canal_lines


def river_flow(observations: DataFrame) -> DataFrame:
    """Return the main gauge's flow as ``flow_q``."""
    return readings_by_instant(observations, [MAIN_FLOW]).withColumnRenamed(
        MAIN_FLOW, "flow_q"
    )


def canal_flow(canal_readings: DataFrame) -> DataFrame:
    """Return the measured canal flow as ``canal_q``."""
    return canal.build_series(validate_canal_lines(canal_readings)).selectExpr(
        "site_id", "measured_at", "q_m3s AS canal_q"
    )


def wave_height(wave_readings: DataFrame) -> DataFrame:
    """Return the cleaned wave heights as ``height_cm``."""
    return waves.clean_heights(wave_readings).withColumnRenamed("reading", "height_cm")


def water_temperature(wave_readings: DataFrame) -> DataFrame:
    """Return the water temperature as ``water_c``."""
    return waves.metric_series(wave_readings, "temperature").withColumnRenamed(
        "reading", "water_c"
    )


def align_sources(*sources: DataFrame) -> DataFrame:
    """Return one row per site and ``slot`` with each source's nearest value, without averaging or interpolation."""
    return nearest_per_slot(union_all(*sources), ["site_id"], "measured_at")


def align_all_sources(
    observations: DataFrame, canal_readings: DataFrame, wave_readings: DataFrame
) -> DataFrame:
    """Apply :func:`align_sources` to all four sources."""
    spark = observations.sparkSession
    river, heights = run_concurrently(
        spark, lambda: river_flow(observations), lambda: wave_height(wave_readings)
    )
    return align_sources(
        river, canal_flow(canal_readings), heights, water_temperature(wave_readings)
    )


def event_context(log_entries: DataFrame, aligned_df: DataFrame) -> DataFrame:
    """Enrich each valid log entry with river, canal and wave statistics for its 15-minute slot or day."""
    periods = create_map(
        lit(False), "slot", lit(True), at_local_hour(local_date("slot"), 0)
    )
    period_stats = (
        aligned_df.select("*", explode(periods).alias("whole_day", "period"))
        .groupBy("site_id", "whole_day", "period")
        .agg(
            count("*").alias("slots"),
            avg("flow_q").alias("mean_flow_q"),
            avg("canal_q").alias("mean_canal_q"),
            F.max("height_cm").alias("max_height_cm"),
        )
    )
    valid_entries = log_entries.where("status = 'ok'").withColumn(
        "period", round_to("event_at", QUARTER_HOUR)
    )
    return skew_join(
        valid_entries, period_stats, ["site_id", "whole_day", "period"], "left"
    ).selectExpr(
        "line_id",
        "site_id",
        "event_at",
        "event",
        "coalesce(slots, 0) AS slots",
        "mean_flow_q",
        "mean_canal_q",
        "max_height_cm",
    )


def audit_timestamp_formats(**tables: DataFrame) -> DataFrame:
    """Count the ``time_text`` formats per named table and site, with the first and last timestamp of each."""
    lines = union_all(
        *(
            df.select(lit(name).alias("source_table"), "site_id", "time_text")
            for name, df in tables.items()
        )
    )
    return (
        with_parsed_timestamp(lines, "time_text", "instant")
        .groupBy(
            "source_table",
            "site_id",
            classify_timestamp("time_text", "instant").alias("form"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("instant").alias("first_at"),
            F.max("instant").alias("last_at"),
        )
    )
