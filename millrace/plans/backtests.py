"""Backtest the outlook's recession, spread and rain gain constants against historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from millrace.functions.clock import HOUR, elapsed, floor_to, shift
from millrace.functions.numbers import TOLERANCE
from millrace.operators.joins import join_lookup_table, skew_join, shuffle_join
from millrace.plans.canal_forecast import RAIN_GAIN, recession_factor, with_band
from millrace.session import materialize, run_concurrently

BACKTEST_HORIZONS_H = (6, 12, 24, 48, 72)

# The range of hours after a rain forecast that only the band covers, beyond the short-term forecast.
GAIN_HORIZON_H = (7, 72)


def band_coverage(
    forecasts: DataFrame,
    aligned_canal: DataFrame,
    horizons_h: Sequence[int] = BACKTEST_HORIZONS_H,
) -> DataFrame:
    """Project a zero-rain band from each on-the-hour forecast and measure how often it contains the observed flow."""
    bands = with_band(
        _filter_full_hours(forecasts)
        .selectExpr("site_id", "slot", "forecast_q AS anchor_q", "0D AS rain_index")
        .withColumn("hours", explode(lit(list(horizons_h))))
        .withColumn("slot", shift("slot", HOUR, "hours"))
    )
    too_low_sql, too_high_sql = (
        f"count_if({diff} > {TOLERANCE})"
        for diff in ("low_q - canal_q", "canal_q - high_q")
    )
    return (
        shuffle_join(bands, _filter_full_hours(aligned_canal), ["site_id", "slot"])
        .groupBy("site_id", col("hours").alias("horizon_h"))
        .agg(
            count("*").alias("cases"),
            expr(f"{too_low_sql} AS too_low"),
            expr(f"{too_high_sql} AS too_high"),
            expr(f"(count(*) - {too_low_sql} - {too_high_sql}) / count(*) AS coverage"),
            expr("avg(abs(canal_q - center_q)) AS center_mae"),
        )
    )


def fit_rain_gain(arrivals: DataFrame, aligned_canal: DataFrame) -> DataFrame:
    """Fit each site's canal flow per rain index point by least squares on the recession model's residuals."""
    horizon_arrivals = (
        arrivals.withColumn("issued_at", floor_to("run_at", HOUR))
        .withColumn("hours", elapsed("issued_at", "arrival_at"))
        .where(col("hours").between(*GAIN_HORIZON_H))
    )
    forecasts, hourly_flows = run_concurrently(
        arrivals.sparkSession,
        lambda: materialize(horizon_arrivals),
        lambda: materialize(_filter_full_hours(aligned_canal)),
    )
    samples = forecasts
    for time_col, flow_col in (("issued_at", "start_q"), ("arrival_at", "arrival_q")):
        measured_flows = hourly_flows.selectExpr(
            "site_id", f"slot AS {time_col}", f"canal_q AS {flow_col}"
        )
        samples = skew_join(
            samples,
            measured_flows,
            ["site_id", time_col],
            counts=forecasts.groupBy("site_id", time_col).count(),
        )
    residual = col("arrival_q") - col("start_q") * recession_factor("hours")
    samples = materialize(
        samples.select("site_id", "rain_index", residual.alias("surplus"))
    )
    gains = samples.groupBy("site_id").agg(
        expr(
            "try_divide(sum(rain_index * surplus), sum(rain_index * rain_index)) AS gain"
        )
    )
    return (
        join_lookup_table(samples, gains, ["site_id"])
        .groupBy("site_id")
        .agg(
            count("*").alias("cases"),
            F.max("gain").alias("gain"),
            expr("avg(abs(surplus - gain * rain_index)) AS mae_fitted"),
            expr(f"avg(abs(surplus - {RAIN_GAIN}D * rain_index)) AS mae_default"),
        )
    )


def _filter_full_hours(df: DataFrame) -> DataFrame:
    return df.where(col("slot") == floor_to("slot", HOUR))
