"""Queries on floods, their travel times and catchment hydrology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import analysis
from millrace.layout import MAIN_GAUGE
from millrace.plans import floods, hydrology, observations, travel_times
from millrace.session import materialize, scratch_folder
from millrace.sources.tables import Tables


def gauge_flow_grid(spark: SparkSession, source: str) -> DataFrame:
    """Resample each gauge's flow to a regular 15-minute grid."""
    return floods.flow_grid(_load_flow_readings(spark, source))


def gauge_baselines(spark: SparkSession, source: str) -> DataFrame:
    """Return each slot's flow with its rolling 24-hour median and an elevated-flow flag."""
    return floods.baselines(
        floods.build_baseline_segments(_load_flow_readings(spark, source))
    )


def gauge_baselines_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the rolling 24-hour median with a rank error of at most 0.05."""
    return floods.approximate_baselines(_load_flow_readings(spark, source))


def flood_events(spark: SparkSession, source: str) -> DataFrame:
    """Detect periods of elevated flow at each gauge, with their peaks and baselines."""
    return floods.detect_flood_events(
        floods.segments_from_observations(Tables(spark, source).observations)
    )


def gauge_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report each gauge's event count and whether it has enough data for flood analysis."""
    observations_df = Tables(spark, source).observations
    segments = floods.segments_from_observations(observations_df)
    return floods.gauge_activity(
        observations_df, segments, floods.detect_flood_events(segments)
    )


def flood_wave_chains(spark: SparkSession, source: str) -> DataFrame:
    """Link flood peaks downstream into numbered waves, with the travel time between successive gauges."""
    chains = analysis.analyse_floods(spark, source, scratch_folder(spark)).rows
    return chains.select(
        "site_id", "wave", "gauge", "peak_at", "peak_q", "lag_h", "suspicious"
    )


def flood_wave_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each flood wave's first gauge, last gauge and total travel time."""
    return floods.wave_spans(floods.number_waves(_build_wave_chains(spark, source)))


def travel_time_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise flood peak travel times for each pair of gauges."""
    return travel_times.hop_summary(materialize(_build_wave_chains(spark, source)))


def travel_time_power_law(spark: SparkSession, source: str) -> DataFrame:
    """Fit the parameters of ``T = T10 * (Q/10)^-b`` for each river section."""
    return analysis.fit_travel_times(spark, source, scratch_folder(spark)).rows


def cascade_travel_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute the travel time through the downstream sections for each gauge and timestamp."""
    tables = Tables(spark, source)
    segments = floods.segments_from_observations(tables.observations)
    power_laws = travel_times.power_laws(
        floods.build_wave_chains(
            floods.detect_flood_events(segments), tables.gauge_order
        )
    )
    return travel_times.cascade(floods.non_null_flows(segments), power_laws)


def speed_versus_travel_time(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how well the relative speed at a flood peak explains its travel time to the next gauge."""
    speeds = observations.relative_speed(Tables(spark, source).observations)
    return travel_times.speed_versus_lag(_build_wave_chains(spark, source), speeds)


def runoff_by_soil_moisture(spark: SparkSession, source: str) -> DataFrame:
    """Analyse the flood response to rain by antecedent soil moisture."""
    df = Tables(spark, source).observations
    return hydrology.runoff_by_moisture(
        floods.detect_flood_events(floods.segments_from_observations(df, [MAIN_GAUGE])),
        df,
    )


def model_versus_ground_rain(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily modelled rainfall with ground gauge measurements."""
    return hydrology.model_versus_ground_rain(Tables(spark, source).observations)


def groundwater_baseflow_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit dry-day baseflow against groundwater level."""
    return hydrology.baseflow_fit(Tables(spark, source).observations)


def _load_flow_readings(spark: SparkSession, source: str) -> DataFrame:
    return floods.flow_readings(Tables(spark, source).observations)


def _build_wave_chains(spark: SparkSession, source: str) -> DataFrame:
    return floods.build_wave_chains(
        flood_events(spark, source), Tables(spark, source).gauge_order
    )
