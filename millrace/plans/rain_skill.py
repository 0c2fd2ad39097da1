"""Evaluate logged rain forecasts against ground gauge measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, when

from millrace.functions.clock import HOUR, ceil_to, floor_to, shift, interval_index
from millrace.functions.numbers import TOLERANCE
from millrace.functions.statistics import pearson
from millrace.layout import RAIN_GAUGE_POINTS
from millrace.operators.chunks import in_own_chunk, overlapping_chunks
from millrace.operators.joins import shuffle_join
from millrace.plans.observations import readings_by_instant

HORIZONS_H = (6, 24)

_SKILL_KEY = ("site_id", "rain_gauge", "horizon_h")


def forecast_skill(observations: DataFrame) -> DataFrame:
    """Compare forecast and measured rain per site, ground gauge and horizon: means, MAE and Pearson correlation.

    A forecast is included only if the gauge reported in every hour that it covers.
    """
    return (
        shuffle_join(
            _forecasts(observations),
            _ground_totals(observations),
            [*_SKILL_KEY, "hour"],
        )
        .groupBy(*_SKILL_KEY)
        .agg(
            count("*").alias("cases"),
            avg("forecast_mm").alias("mean_forecast_mm"),
            avg("ground_mm").alias("mean_ground_mm"),
            expr("avg(abs(forecast_mm - ground_mm)) AS mae_mm"),
            pearson("forecast_mm", "ground_mm", TOLERANCE).alias("r"),
        )
    )


def _forecasts(observations: DataFrame) -> DataFrame:
    columns = {
        f"forecast_rain_{point}_{hours}h_mm": (gauge, hours)
        for gauge, point in RAIN_GAUGE_POINTS.items()
        for hours in HORIZONS_H
    }
    stack_args = ", ".join(
        f"{gauge}, {hours}, {name}" for name, (gauge, hours) in columns.items()
    )
    return (
        readings_by_instant(observations, list(columns))
        .withColumn("hour", floor_to("measured_at", HOUR))
        .selectExpr(
            "site_id",
            "hour",
            f"stack({len(columns)}, {stack_args}) AS (rain_gauge, horizon_h, forecast_mm)",
        )
        .where("forecast_mm IS NOT NULL")
    )


def _ground_totals(observations: DataFrame) -> DataFrame:
    """Sum measured rain over each horizon starting at ``hour``, dropping windows with missing hours.

    Hourly buckets are right-closed, so a reading exactly on the hour belongs to the preceding hour.
    """
    columns = {f"ground_rain{gauge}_mm": gauge for gauge in RAIN_GAUGE_POINTS}
    gauge_stack_args = ", ".join(f"{gauge}, {name}" for name, gauge in columns.items())
    hourly_rain = (
        readings_by_instant(observations, list(columns))
        .selectExpr(
            "site_id",
            "measured_at",
            f"stack({len(columns)}, {gauge_stack_args}) AS (rain_gauge, mm)",
        )
        .where("mm IS NOT NULL")
        .groupBy(
            "site_id",
            "rain_gauge",
            shift(ceil_to("measured_at", HOUR), -HOUR).alias("hour"),
        )
        .agg(F.sum("mm").alias("mm"))
    )
    window = Window.partitionBy("chunk", "site_id", "rain_gauge").orderBy(
        interval_index("hour", HOUR)
    )
    frames = {hours: window.rangeBetween(0, hours - 1) for hours in HORIZONS_H}
    totals = {
        f"in_{n}h": when(count("*").over(frame) == n, F.sum("mm").over(frame))
        for n, frame in frames.items()
    }
    horizon_stack_args = ", ".join(f"{hours}, in_{hours}h" for hours in HORIZONS_H)
    return (
        overlapping_chunks(hourly_rain, "hour", after=max(HORIZONS_H) * HOUR)
        .withColumns(totals)
        .where(in_own_chunk("hour"))
        .selectExpr(
            "site_id",
            "rain_gauge",
            "hour",
            f"stack({len(HORIZONS_H)}, {horizon_stack_args}) AS (horizon_h, ground_mm)",
        )
        .where("ground_mm IS NOT NULL")
    )
