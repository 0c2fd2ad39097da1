"""Queries that forecast canal flow and wave height."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import charts, live, settings
from millrace.layout import MAIN_GAUGE
from millrace.plans import alignment, floods, rain, rain_skill, wave_forecast
from millrace.plans.canal_forecast import near_forecast
from millrace.plans.canal_outlook import CanalOutlook
from millrace.plans.catchments import Catchments
from millrace.plans.observations import latest_run_per_site
from millrace.session import scratch_folder, run_concurrently
from millrace.sources.lines import validate_canal_lines
from millrace.sources.tables import Tables


def canal_near_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Predict canal flow over the full history from the main gauge's peak about 4.5 hours earlier."""
    return near_forecast(Tables(spark, source).observations)


def rain_arrival_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute an hourly index of the water reaching the canal for each rain outlook."""
    tables = Tables(spark, source)
    return rain.arrival_index(
        tables.weather_responses, Catchments(tables.catchment_settings)
    )


def dated_catchment_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Compute each rain outlook's arrivals using its site's travel times, tuned on the preceding weeks."""
    return settings.publish_rain_outlooks(spark, source, scratch_folder(spark)).rows


def rain_outlook_band(spark: SparkSession, source: str) -> DataFrame:
    """Forecast lower and upper bounds on canal flow for the coming days."""
    return _build_canal_outlook(Tables(spark, source)).band()


def canal_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return the canal chart data: measured flow, short-term forecast and forecast band on one time axis per site."""
    return charts.publish_canal_forecast(
        spark, source, scratch_folder(spark)
    ).rows.drop("rain_forecast_ok")


def forecast_headlines(spark: SparkSession, source: str) -> DataFrame:
    """Return the summary metrics shown above each site's canal chart."""
    tables = Tables(spark, source)
    return _build_canal_outlook(tables).headlines(
        validate_canal_lines(tables.canal_readings)
    )


def wave_height_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast wave height and surfability by chaining the river-to-canal and canal-to-wave curves."""
    knots = wave_forecast.wave_knots(Tables(spark, source).wave_curve)
    return wave_forecast.height_forecast(canal_near_forecast(spark, source), knots)


def wave_self_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Bias-correct the wave forecast using its error over the last hour, six hours and three days."""
    return wave_forecast.self_calibration(*_load_forecast_and_heights(spark, source))


def wave_forecast_skill(spark: SparkSession, source: str) -> DataFrame:
    """Compute the wave forecast's mean error and hit rate per lookback window."""
    return wave_forecast.skill(
        *_load_forecast_and_heights(spark, source),
        latest_run_per_site(Tables(spark, source).observations),
    )


def upstream_anchored_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the main gauge's flow up to 12 hours ahead from the relative change at an upstream gauge."""
    readings = floods.flow_readings(
        Tables(spark, source).observations, [wave_forecast.UPSTREAM_GAUGE, MAIN_GAUGE]
    )
    return wave_forecast.upstream_outlook(
        floods.non_null_flows(floods.build_flow_segments(readings))
    )


def travel_shifted_rain(spark: SparkSession, source: str) -> DataFrame:
    """Shift each run's rain forecasts by travel time to get the weighted amounts arriving over the next three days."""
    tables = Tables(spark, source)
    return rain.travel_shifted_rain(
        tables.observations, Catchments(tables.catchment_settings)
    )


def seven_day_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Forecast when the wave will next be surfable: daily rain, probability, and the earliest and most likely day."""
    return rain.seven_day_outlook(Tables(spark, source).observations)


def live_wave_model(spark: SparkSession, source: str) -> DataFrame:
    """Run the full wave forecast with per-site fits, covering three days before and after each site's as-of time."""
    return live.publish_live_forecast(spark, source, scratch_folder(spark)).rows


def live_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the live model at every past hour against the static forecast and the observed height."""
    return live.backtest_live_model(spark, source, scratch_folder(spark)).rows


def rain_forecast_skill(spark: SparkSession, source: str) -> DataFrame:
    """Score the logged 6-hour and 24-hour rain forecasts against each ground gauge."""
    return rain_skill.forecast_skill(Tables(spark, source).observations)


def _build_canal_outlook(tables: Tables) -> CanalOutlook:
    return CanalOutlook(
        tables.observations,
        tables.weather_responses,
        catchments=Catchments(tables.catchment_settings),
    )


def _load_forecast_and_heights(spark: SparkSession, source: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: wave_height_forecast(spark, source),
        lambda: alignment.align_sources(
            alignment.wave_height(Tables(spark, source).wave_readings)
        ),
    )
