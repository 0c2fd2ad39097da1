"""Canal flow forecasts: a short-term forecast from the main gauge, followed by a multi-day band based on rain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from millrace.functions.clock import HOUR
from millrace.functions.columns import ColumnOrName, as_column, with_pushdown_barrier
from millrace.functions.curves import interpolate_fixed
from millrace.functions.numbers import clip, round_half_up
from millrace.layout import MAIN_FLOW, TIME_COLUMN_BY_CHANNEL
from millrace.operators.rolling import sliding_max
from millrace.plans.observations import split_by_timestamp
from millrace.plans.rain import CANAL_LAG

# (river flow, canal flow) pairs in m^3/s. The intake's capacity is about 23.
TRANSFER_KNOTS = (
    (0, 2.5),
    (2, 3.6),
    (4, 5.3),
    (6, 7.6),
    (8, 11.3),
    (10, 14.4),
    (12, 16.2),
    (14.5, 19.4),
    (18, 21.7),
    (22.5, 23.1),
    (35, 23.2),
    (65, 23.0),
    (130, 22.6),
)
CAPACITY_Q = 23.2

# The short-term forecast uses the peak river flow within this margin on either side of the lag. The
# forecast band starts once the last measurement leaves that window.
PEAK_MARGIN = 2 * HOUR
HANDOVER = CANAL_LAG + PEAK_MARGIN

# Without rain: the median day-over-day flow ratio, and the 10th and 90th percentile ratios by hours ahead.
DAILY_RECESSION = 0.961
LOW_SPREAD = ((0, 1.0), (24, 0.718), (72, 0.574))
HIGH_SPREAD = ((0, 1.0), (24, 1.419), (72, 1.898))

# Flow added per rain index point, its multipliers for the lower and upper bounds, and the band's limits.
RAIN_GAIN = 0.12
LOW_RAIN_SHARE = 0.3
HIGH_RAIN_SHARE = 1.6
BAND_FLOOR_Q = 0.5
BAND_CEILING_Q = 23.7


def river_to_canal_flow(flow_col: str) -> Column:
    """Convert river flow to canal flow by interpolating the transfer curve."""
    return interpolate_fixed(TRANSFER_KNOTS, flow_col)


def recession_factor(hours: ColumnOrName) -> Column:
    """Return the fraction of flow that typically remains after ``hours`` without rain."""
    return F.pow(lit(DAILY_RECESSION), as_column(hours) / 24)


def main_gauge_samples(observations: DataFrame) -> DataFrame:
    """Return all timestamped main gauge flows as ``peak_q``, including duplicates and revisions."""
    readings = split_by_timestamp(
        observations, {MAIN_FLOW: TIME_COLUMN_BY_CHANNEL[MAIN_FLOW]}
    )
    return readings.selectExpr(
        "site_id", "measured_at", f"{MAIN_FLOW} AS peak_q"
    ).where("peak_q IS NOT NULL")


def river_peaks(samples: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Return the peak river flow within ``PEAK_MARGIN`` of ``slot - CANAL_LAG`` for each site and ``slot``."""
    return sliding_max(
        samples,
        keys,
        "measured_at",
        "peak_q",
        oldest=HANDOVER,
        newest=CANAL_LAG - PEAK_MARGIN,
    )


def with_forecast(peaks: DataFrame) -> DataFrame:
    """Add ``forecast_q``, the canal flow for ``peak_q`` rounded to one decimal place."""
    unrounded_df = peaks.withColumn("forecast_q", river_to_canal_flow("peak_q"))
    return unrounded_df.withColumn(
        "forecast_q", with_pushdown_barrier(round_half_up("forecast_q", 1))
    )


def near_forecast(observations: DataFrame) -> DataFrame:
    """Compute the short-term forecast over the full history, returning site_id, slot, peak_q and forecast_q."""
    return with_forecast(river_peaks(main_gauge_samples(observations)))


def with_band(df: DataFrame) -> DataFrame:
    """Add ``center_q``, ``low_q`` and ``high_q``, computed from ``anchor_q``, ``hours`` ahead and ``rain_index``."""
    anchor_flow = col("anchor_q")
    rain_flow = col("rain_index") * RAIN_GAIN
    lower_bound = (
        anchor_flow * interpolate_fixed(LOW_SPREAD, "hours")
        + rain_flow * LOW_RAIN_SHARE
    )
    upper_bound = (
        anchor_flow * interpolate_fixed(HIGH_SPREAD, "hours")
        + rain_flow * HIGH_RAIN_SHARE
    )
    return df.withColumns(
        {
            "center_q": least(
                anchor_flow * recession_factor("hours") + rain_flow, lit(CAPACITY_Q)
            ),
            "low_q": clip(lower_bound, BAND_FLOOR_Q, CAPACITY_Q),
            "high_q": least(upper_bound, lit(BAND_CEILING_Q)),
        }
    )
