"""Publish and backtest the live wave forecast, which uses per-site fitted parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import analysis
from millrace.jobs.outcome import JobResult, publish_report
from millrace.operators.merge import union_all
from millrace.plans import (
    alignment,
    calibration,
    live_backtest,
    live_model,
    rain,
    wave_forecast,
)
from millrace.plans.canal_forecast import near_forecast
from millrace.plans.catchments import Catchments
from millrace.plans.live_model import ModelLimits
from millrace.plans.observations import latest_run_per_site
from millrace.session import materialize, run_concurrently
from millrace.sinks.publish import publish_table, recover_from_backup
from millrace.sources.tables import Tables


def publish_live_forecast(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    refit: bool = False,
    limits: ModelLimits = ModelLimits(),
) -> JobResult:
    """Publish the wave forecast as ``live_forecast``, covering three days before and after each site's latest run.

    Uses the ``travel_time_laws``, ``canal_curves`` and ``wave_curves`` tables in ``output``. Missing models are
    fitted first; with ``refit``, all of them are refitted.
    """
    tables = Tables(spark, source, output)

    def load_or_fit(table_name: str, fit_job) -> DataFrame:
        if refit or not recover_from_backup(spark, f"{output}/{table_name}"):
            fit_job(spark, source, output)
        return spark.read.parquet(f"{output}/{table_name}")

    (
        travel_time_models_df,
        canal_curves_df,
        wave_curves_df,
        river_df,
        heights_df,
        arrivals_df,
        knots,
    ) = run_concurrently(
        spark,
        lambda: load_or_fit("travel_time_laws", analysis.fit_travel_times),
        lambda: load_or_fit("canal_curves", analysis.fit_canal_curves),
        lambda: load_or_fit(
            "wave_curves", lambda *args: analysis.fit_wave_curves(*args, hold_out=False)
        ),
        lambda: materialize(live_model.river_slots(tables.observations)),
        lambda: alignment.wave_height(tables.wave_readings),
        lambda: rain.latest_arrivals(
            tables.read_optional("weather_responses"),
            Catchments(tables.catchment_settings),
        ),
        lambda: wave_forecast.wave_knots(tables.wave_curve, limits.canal_q),
    )
    model_params_df = union_all(
        travel_time_models_df,
        calibration.monotone_curve(canal_curves_df),
        calibration.measured_knots(wave_curves_df).selectExpr(
            "site_id", "canal_q_m3s AS knot_canal_q", "height_cm AS fitted_cm"
        ),
    )
    measurement_dfs = [alignment.canal_flow(tables.canal_readings), heights_df]
    forecast_df = live_model.live_forecast(
        latest_run_per_site(tables.observations),
        river_df,
        measurement_dfs,
        arrivals_df,
        model_params_df,
        knots,
        limits,
    )
    return JobResult(publish_table(forecast_df, f"{output}/live_forecast"))


def backtest_live_model(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limits: ModelLimits = ModelLimits(),
) -> JobResult:
    """Replay the live forecast for every past hour and score it against the fixed baseline 6, 12 and 24 hours ahead."""
    tables = Tables(spark, source, output)
    responses_df = tables.read_optional("weather_responses")

    def align_measurements() -> DataFrame:
        flow_dfs = alignment.river_flow(tables.observations), alignment.canal_flow(
            tables.canal_readings
        )
        return alignment.align_sources(
            *flow_dfs, alignment.wave_height(tables.wave_readings)
        )

    river_df, aligned_df, arrivals_df, hops_df, knots = run_concurrently(
        spark,
        lambda: materialize(live_model.river_slots(tables.observations)),
        lambda: materialize(align_measurements()),
        lambda: materialize(
            rain.arrival_index(responses_df, Catchments(tables.catchment_settings))
        ),
        lambda: materialize(
            live_backtest.finalized_hops(tables.observations, tables.gauge_order)
        ),
        lambda: wave_forecast.wave_knots(tables.wave_curve, limits.canal_q),
    )
    baseline_df = wave_forecast.height_forecast(
        near_forecast(tables.observations), knots
    )
    backtest_df = materialize(
        live_backtest.replay_forecasts(
            baseline_df, river_df, aligned_df, arrivals_df, hops_df, knots, limits
        )
    )
    return JobResult(
        backtest_df,
        {
            "live_model_scores": publish_report(
                live_backtest.scores(backtest_df), output, "live_model_scores"
            )
        },
    )
