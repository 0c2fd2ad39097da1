"""Queries that align and correlate the sources, fit forecast parameters and backtest them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import analysis, loads
from millrace.layout import MAIN_GAUGE
from millrace.plans import (
    alignment,
    backtests,
    calibration,
    floods,
    flow_ratios,
    lag_tuning,
    observations,
    waves,
)
from millrace.queries.forecasts import (
    canal_near_forecast,
    rain_arrival_index,
    wave_height_forecast,
)
from millrace.session import scratch_folder, run_concurrently
from millrace.sources.lines import parse_event_log
from millrace.sources.tables import Tables


def sources_aligned(spark: SparkSession, source: str) -> DataFrame:
    """Align river flow, canal flow, wave height and water temperature on a 15-minute grid."""
    return loads.publish_aligned_sources(spark, source, scratch_folder(spark)).rows


def event_log_context(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each logged event with the river, canal and wave conditions at that time."""
    tables = Tables(spark, source)
    aligned = alignment.align_all_sources(
        tables.observations, tables.canal_readings, tables.wave_readings
    )
    return alignment.event_context(parse_event_log(tables.log_lines), aligned)


def canal_drain_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return logged drain periods with the canal and wave shortfalls against predictions from river flow."""
    return analysis.report_drains(spark, source, scratch_folder(spark)).rows


def canal_best_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the lag from the main gauge to the canal by cross-correlation."""
    return calibration.lag_correlations(
        alignment.align_sources(*_load_river_and_canal(spark, source))
    )


def canal_curve_knots(spark: SparkSession, source: str) -> DataFrame:
    """Compute the knots of each site's river-to-canal curve as bin means."""
    return analysis.fit_canal_curves(spark, source, scratch_folder(spark)).rows


def canal_curve_monotone(spark: SparkSession, source: str) -> DataFrame:
    """Fit a monotonic river-to-canal curve per site and report the canal's capacity."""
    return calibration.monotone_curve(
        calibration.curve_knots(_load_lagged_pairs(spark, source))
    )


def canal_recalibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare measured canal flow with the estimate from each site's calibrated lag and curve."""
    return analysis.recalibrate_canal(spark, source, scratch_folder(spark)).rows


def canal_curve_quality(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how well the default transfer curve fits each site's canal flow."""
    return calibration.curve_quality(_load_lagged_pairs(spark, source))


def canal_parabola_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a quadratic river-to-canal flow model as a baseline for the saturating curve."""
    return calibration.parabola_fit(_load_lagged_pairs(spark, source))


def wave_curve_fit(spark: SparkSession, source: str) -> DataFrame:
    """Hold out the latest 20% of each site's wave heights and compare them with a curve fitted on the rest."""
    return analysis.fit_wave_curves(spark, source, scratch_folder(spark)).rows


def flow_ratio_climatology(spark: SparkSession, source: str) -> DataFrame:
    """Compute the typical change in each gauge's flow over 24 and 72 hours."""
    return flow_ratios.climatology(
        floods.flow_readings(Tables(spark, source).observations)
    )


def flow_ratio_spread_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate flow recession and spread by month and hourly lead time up to three days, with a rank error of 0.005."""
    return flow_ratios.seasonal_spread(
        floods.flow_readings(Tables(spark, source).observations, [MAIN_GAUGE])
    )


def outlook_band_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest how often the measured canal flow fell within the no-rain forecast band."""
    return backtests.band_coverage(
        canal_near_forecast(spark, source), _load_aligned_canal(spark, source)
    )


def rain_gain_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit each site's rain gain, the canal flow per unit of the rain index."""
    return backtests.fit_rain_gain(
        rain_arrival_index(spark, source), _load_aligned_canal(spark, source)
    )


def height_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each collected series with wave height and with the forecast residuals."""
    tables = Tables(spark, source)
    channels, heights, forecast = run_concurrently(
        spark,
        lambda: observations.all_readings(tables.observations),
        lambda: alignment.wave_height(tables.wave_readings),
        lambda: wave_height_forecast(spark, source),
    )
    canal = alignment.canal_flow(tables.canal_readings).withColumnRenamed(
        "canal_q", "canal"
    )
    return calibration.height_correlations(
        [*channels, canal], alignment.align_sources(heights), forecast
    )


def rain_travel_time_tuning(spark: SparkSession, source: str) -> DataFrame:
    """Tune the rain-to-wave travel times to best match each wave's observed response."""
    tables = Tables(spark, source)
    return lag_tuning.tune_rain_lags(
        tables.observations, waves.clean_heights(tables.wave_readings)
    )


def _load_river_and_canal(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, source)
    return alignment.river_flow(tables.observations), alignment.canal_flow(
        tables.canal_readings
    )


def _load_lagged_pairs(spark: SparkSession, source: str) -> DataFrame:
    return calibration.lagged_pairs(*_load_river_and_canal(spark, source))


def _load_aligned_canal(spark: SparkSession, source: str) -> DataFrame:
    return alignment.align_sources(
        alignment.canal_flow(Tables(spark, source).canal_readings)
    )
