"""Walk-forward backtest of the live wave model over the full history, using only data available at each issue time.

The model's parameters are refitted at the start of every week on all data available by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, lit, when

from millrace.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    WEEK,
    ceil_to,
    elapsed_rounded,
    floor_to,
    shift,
    interval_start,
)
from millrace.functions.curves import Knots
from millrace.operators.chunks import overlapping_chunks
from millrace.operators.grid import FillRule
from millrace.operators.joins import LookupTable, join_lookup_table, shuffle_join
from millrace.operators.merge import keep_max_per_key, union_all
from millrace.plans import floods, live_fits
from millrace.plans.canal_forecast import PEAK_MARGIN
from millrace.plans.live_fits import PERIOD_KEY
from millrace.plans.live_model import WARMUP_PERIOD, ModelLimits, LiveModel
from millrace.plans.rain import CANAL_LAG
from millrace.plans.wave_forecast import high_enough
from millrace.session import materialize

LEADS_H = (6, 12, 24)

# Delay after a flood ends by which any other flood that could link to it has been detected.
_FINALIZATION_DELAY = (
    floods.MAX_TRAVEL + floods.EVENT_GAP + floods.EVENT_MIN_LENGTH + 2 * HOUR
)


def finalized_hops(
    observations: DataFrame, gauge_order: DataFrame | None = None
) -> DataFrame:
    """Return all flood wave hops with ``known_at``, the time from which later readings can no longer change the hop.

    A hop is final once its cluster of floods has ended. Long gaps aren't filled, since that would leak future data.
    """
    readings = floods.flow_readings(observations)
    segments = materialize(
        floods.build_baseline_segments(readings, fill=FillRule(short_gaps_only=True))
    )
    events = materialize(floods.detect_flood_events(segments))
    asc_window = Window.partitionBy("site_id").orderBy("start_at", "gauge")
    latest_end = F.max("end_at").over(asc_window)
    is_cluster_end = coalesce(
        F.lead("start_at").over(asc_window) > shift(latest_end, floods.MAX_TRAVEL),
        lit(True),
    )
    desc_window = Window.partitionBy("site_id").orderBy(desc("start_at"), desc("gauge"))
    marked_events = events.withColumn(
        "calm_at", when(is_cluster_end, shift(latest_end, _FINALIZATION_DELAY))
    )
    finalization_times = marked_events.select(
        "site_id",
        "gauge",
        "peak_at",
        F.min("calm_at").over(desc_window).alias("known_at"),
    )
    hops = floods.build_wave_chains(events, gauge_order).where("up_gauge IS NOT NULL")
    return shuffle_join(hops, finalization_times, ["site_id", "gauge", "peak_at"])


def replay_forecasts(
    fixed_forecast: DataFrame,
    river: DataFrame,
    aligned: DataFrame,
    arrivals: DataFrame,
    hops: DataFrame,
    wave_knots: Knots,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Return the measured height, last ``fixed_forecast`` value and model prediction per hourly issue and lead time.

    ``river`` holds the model's river slots, ``aligned`` the flows and heights, ``arrivals`` the rain index of
    every outlook, and ``hops`` the output of :func:`finalized_hops`. All inputs are read more than once.
    """
    issues = materialize(
        fixed_forecast.select(
            "site_id",
            shift("slot", PEAK_MARGIN - CANAL_LAG).alias("issued_at"),
            "forecast_cm",
        )
        .where(
            col("forecast_cm").isNotNull()
            & (col("issued_at") == floor_to("issued_at", HOUR))
        )
        .select(
            "site_id",
            "issued_at",
            col("forecast_cm").alias("fixed_cm"),
            floor_to("issued_at", WEEK).alias("period"),
        )
    )
    issue_ranges = issues.groupBy(*PERIOD_KEY).agg(
        F.min("issued_at").alias("first_issue"), F.max("issued_at").alias("last_issue")
    )
    periods = LookupTable(issue_ranges, PERIOD_KEY, salts=1)
    heights = aligned.where("height_cm IS NOT NULL").select(
        "site_id", "slot", "height_cm"
    )

    def assign_periods(df: DataFrame, time_col: str) -> DataFrame:
        chunked = overlapping_chunks(df, time_col, before=WARMUP_PERIOD)
        return periods.attach_to(
            chunked.withColumn("period", interval_start("chunk", WEEK)), "left_semi"
        )

    fits = union_all(
        live_fits.river_constants(
            river.withColumn("known_at", ceil_to("slot", WEEK)), periods.table
        ),
        live_fits.power_laws_as_of(hops, periods.table),
        live_fits.curves_as_of(aligned, periods.table),
    )
    readings = assign_periods(union_all(river, heights), "slot")
    rain = assign_periods(_hourly_outlooks(arrivals), "known_at")
    model = LiveModel(periods.table, readings, rain, fits, wave_knots, limits)
    forecasts = model.forecasts(
        [lead * HOUR // QUARTER_HOUR for lead in LEADS_H], every=HOUR
    )
    return shuffle_join(
        shuffle_join(forecasts, heights, ["site_id", "slot"]),
        issues,
        ["site_id", "issued_at"],
    ).select(
        "site_id",
        "issued_at",
        elapsed_rounded("issued_at", "slot", HOUR).cast("int").alias("lead_h"),
        col("height_cm").alias("measured_cm"),
        "fixed_cm",
        col("forecast_cm").alias("predicted_cm"),
    )


def scores(cases: DataFrame) -> DataFrame:
    """Compute MAE and surfable hit rate per site and lead time for both forecasts from :func:`replay_forecasts`."""
    metrics = [count("*").alias("cases")]
    for forecast in ("fixed", "predicted"):
        is_hit = high_enough(f"{forecast}_cm") == high_enough("measured_cm")
        metrics += [
            expr(f"avg(abs({forecast}_cm - measured_cm)) AS {forecast}_mae_cm"),
            avg(is_hit.cast("double")).alias(f"{forecast}_hit_rate"),
        ]
    return cases.groupBy("site_id", "lead_h").agg(*metrics)


def _hourly_outlooks(arrivals: DataFrame) -> DataFrame:
    """Return the upcoming hours of the latest outlook as of each full hour."""
    with_known_at = arrivals.withColumn("known_at", ceil_to("run_at", HOUR))
    order_cols = ["run_at", "response_id"]
    latest = keep_max_per_key(
        with_known_at.select("site_id", "known_at", *order_cols),
        ["site_id", "known_at"],
        order_cols,
    )
    return join_lookup_table(
        with_known_at.where("arrival_at >= known_at"),
        latest.select("response_id"),
        ["response_id"],
        salts=1,
    )
