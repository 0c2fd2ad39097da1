"""Detect flood events at each gauge and track their peaks downstream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
)

from millrace import layout
from millrace.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    WEEK,
    elapsed,
    shift,
    interval_index,
)
from millrace.functions.columns import with_pushdown_barrier
from millrace.functions.numbers import TOLERANCE, is_finite_sql
from millrace.operators.chains import link_peaks
from millrace.operators.dated import VersionedDimension
from millrace.operators.grid import (
    FILL_ONE_HOUR,
    GRID_CHUNK,
    DerivedArrays,
    FillRule,
    resample_to_grid,
    slot_sql,
    explode_segments,
)
from millrace.operators.joins import shuffle_join
from millrace.operators.ranking import number_rows
from millrace.operators.rolling import sliding_median
from millrace.operators.runs import link_partial_sessions
from millrace.plans.observations import readings_by_instant
from millrace.session import materialize

GAUGE_KEY = ("site_id", "gauge")
WAVE_KEY = ("site_id", "first_gauge", "started_at")

# The baseline is the 24-hour rolling median. Flow is elevated when it exceeds the baseline by both 25%
# and MIN_RISE m^3/s, so that small fluctuations in a nearly dry river are ignored.
BASELINE_SLOTS = 96
BASELINE_MIN_VALUES = 3
RISE_FACTOR = 1.25
MIN_RISE = 1.0

EVENT_GAP = 3 * HOUR
EVENT_MIN_LENGTH = HOUR
ACTIVE_MIN_VALUES = 10

# Maximum travel time of a peak to the next gauge. A lag above SUSPICIOUS_LAG_H may indicate a different wave.
MAX_TRAVEL = 30 * HOUR
SUSPICIOUS_LAG_H = 15

_BASELINE_SPAN = BASELINE_SLOTS * QUARTER_HOUR
_SLOT_COLUMNS = (*GAUGE_KEY, f"{slot_sql()} AS slot")
_FLOW_SQL = "nanvl(values[at], NULL) AS q"
_BASELINE_SQL = "nanvl(baselines[at], NULL) AS baseline_q"


def flow_readings(
    observations: DataFrame, gauges: Sequence[int] = layout.GAUGES
) -> DataFrame:
    """Return the gauges' flow columns, with one row per site and ``measured_at``."""
    return readings_by_instant(
        observations, [layout.FLOW_COLUMNS[gauge] for gauge in gauges]
    )


def build_flow_segments(readings: DataFrame, **options: Any) -> DataFrame:
    """Resample :func:`flow_readings` to the quarter-hour grid, as segments per site and gauge; see :func:`resample_to_grid`."""
    columns = {
        gauge: name
        for gauge, name in layout.FLOW_COLUMNS.items()
        if name in readings.columns
    }
    return resample_to_grid(
        readings, ["site_id"], "measured_at", columns, **options
    ).withColumnRenamed("series", "gauge")


def flow_grid(readings: DataFrame, fill: FillRule = FILL_ONE_HOUR) -> DataFrame:
    """Return each gauge's flow ``q`` per quarter-hour, with its ``origin``: measured, filled or gap."""
    return explode_segments(build_flow_segments(readings, fill=fill)).selectExpr(
        *_SLOT_COLUMNS,
        _FLOW_SQL,
        "if(measured[at], 'measured', if(isnan(values[at]), 'gap', 'filled')) AS origin",
    )


def non_null_flows(segments: DataFrame) -> DataFrame:
    """Explode flow segments into one row per slot with a non-null flow ``q``."""
    return (
        explode_segments(segments)
        .selectExpr(*_SLOT_COLUMNS, _FLOW_SQL)
        .where("q IS NOT NULL")
    )


def build_baseline_segments(
    readings: DataFrame,
    min_rise: float = MIN_RISE,
    chunk: timedelta = GRID_CHUNK,
    fill: FillRule = FILL_ONE_HOUR,
    *,
    materialized: bool = False,
) -> DataFrame:
    """Extend :func:`build_flow_segments` with the arrays ``baselines``, ``thresholds`` and ``elevated``.

    The arrays are also valid for a few hours around each chunk, so events can be tracked across chunk boundaries.
    """

    def compare_to_baseline(flows: np.ndarray) -> tuple[np.ndarray, ...]:
        baseline, _ = _rolling_baseline(flows)
        threshold = np.maximum(baseline * RISE_FACTOR, baseline + min_rise)
        return baseline, threshold, flows - threshold > TOLERANCE

    derived = DerivedArrays(
        "baselines array<double>, thresholds array<double>, elevated array<boolean>",
        compare_to_baseline,
    )
    overlap = {"before": _BASELINE_SPAN + EVENT_GAP, "after": EVENT_GAP}
    return build_flow_segments(
        readings,
        **overlap,
        fill=fill,
        derived=derived,
        chunk=chunk,
        materialized=materialized,
    )


def segments_from_observations(
    observations: DataFrame,
    gauges: Sequence[int] = layout.GAUGES,
    min_rise: float = MIN_RISE,
) -> DataFrame:
    """Build materialized baseline segments for :func:`detect_flood_events` from raw observations."""
    return segments_from_readings(
        materialize(flow_readings(observations, gauges)), min_rise
    )


def segments_from_readings(
    readings: DataFrame, min_rise: float = MIN_RISE
) -> DataFrame:
    """Like :func:`segments_from_observations`, for callers that reuse the materialized :func:`flow_readings`."""
    return materialize(
        build_baseline_segments(readings, min_rise, materialized=True).drop(
            "thresholds", "measured"
        )
    )


def baselines(segments: DataFrame) -> DataFrame:
    """Explode baseline segments into per-slot ``q``, ``baseline_q``, ``threshold_q`` and ``elevated``."""
    threshold_exprs = (
        "nanvl(thresholds[at], NULL) AS threshold_q",
        "elevated[at] AS elevated",
    )
    return explode_segments(segments).selectExpr(
        *_SLOT_COLUMNS, _FLOW_SQL, _BASELINE_SQL, *threshold_exprs
    )


def approximate_baselines(readings: DataFrame, rank_error: float = 0.05) -> DataFrame:
    """Approximate the rolling median to within ``rank_error``, at about a ninth of the sorting cost."""
    derived = DerivedArrays(
        "baselines array<double>, counts array<int>",
        lambda flows: _rolling_baseline(flows, rank_error),
    )
    segments = build_flow_segments(readings, before=_BASELINE_SPAN, derived=derived)
    return explode_segments(segments).selectExpr(
        *_SLOT_COLUMNS, "counts[at] AS window_values", _BASELINE_SQL
    )


def value_counts(segments: DataFrame) -> DataFrame:
    """Count each segment's non-missing flows as ``grid_values``, starting at ``start_at`` and excluding the overlap."""
    valid_values_sql = "array_remove(slice(values, own_first + 1, own_last - own_first + 1), double('NaN'))"
    return segments.selectExpr(
        *GAUGE_KEY,
        f"{slot_sql('own_first')} AS start_at",
        f"bigint(size({valid_values_sql})) AS grid_values",
    )


def find_partial_events(segments: DataFrame) -> DataFrame:
    """Return the part of each elevated-flow interval that falls within each baseline segment.

    An interval includes the slots between its elevated slots, and one of those may be its peak.
    ``crest`` holds the first slot of each distinct flow within tolerance of the partial event's maximum.
    """
    peak_flows_sql = (
        f"array_distinct(filter(flows, q -> q BETWEEN peak_q - {TOLERANCE} AND peak_q))"
    )
    peak_indices_sql = (
        f"transform({peak_flows_sql}, q -> rise + int(array_position(flows, q)) - 1)"
    )
    peak_struct_sql = f"struct({slot_sql('top')} AS slot, values[top] AS q, nanvl(baselines[top], NULL) AS baseline_q)"
    return (
        _elevated_intervals(segments)
        .withColumn("flows", expr("slice(values, rise + 1, fall - rise + 1)"))
        .withColumn("peak_q", expr("array_max(array_remove(flows, double('NaN')))"))
        .selectExpr(
            *GAUGE_KEY,
            f"{slot_sql('rise')} AS start_at",
            f"{slot_sql('fall')} AS end_at",
            "peak_q",
            f"transform({peak_indices_sql}, top -> {peak_struct_sql}) AS crest",
        )
    )


def merge_partial_events(
    pieces: DataFrame, counts: DataFrame, chunk: timedelta = GRID_CHUNK
) -> DataFrame:
    """Merge the output of :func:`find_partial_events` into events, for gauges with sufficient :func:`value_counts`."""
    events = (
        link_partial_sessions(pieces, GAUGE_KEY, EVENT_GAP, chunk)
        .groupBy(*GAUGE_KEY, "scope", "run")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.max("peak_q").alias("peak_q"),
            flatten(collect_list("crest")).alias("crest"),
        )
        .where(col("end_at") >= shift("start_at", EVENT_MIN_LENGTH))
        .withColumn(
            "peak",
            expr(f"array_min(filter(crest, top -> top.q >= peak_q - {TOLERANCE}))"),
        )
        .selectExpr(
            *GAUGE_KEY,
            "start_at",
            "end_at",
            "peak.slot AS peak_at",
            "peak_q",
            "peak.baseline_q AS base_q",
        )
    )
    return shuffle_join(
        events,
        _sum_value_counts(counts).where(f"grid_values >= {ACTIVE_MIN_VALUES}"),
        GAUGE_KEY,
        "left_semi",
    )


def detect_flood_events(
    segments: DataFrame, chunk: timedelta = GRID_CHUNK
) -> DataFrame:
    """Detect periods of elevated flow lasting at least an hour in materialized baseline segments."""
    return merge_partial_events(
        find_partial_events(segments), value_counts(segments), chunk
    )


def gauge_activity(
    observations: DataFrame, segments: DataFrame, events: DataFrame
) -> DataFrame:
    """Report the event count for every site and gauge, and whether it has enough data to analyse."""
    counts_sql = ", ".join(
        f"{gauge}, count_if({is_finite_sql(name)})"
        for gauge, name in layout.FLOW_COLUMNS.items()
    )
    return (
        observations.groupBy("site_id")
        .agg(expr(f"map({counts_sql}) AS counts"))
        .selectExpr("site_id", "explode_outer(counts) AS (gauge, raw_values)")
        .join(_sum_value_counts(value_counts(segments)), list(GAUGE_KEY), "left")
        .join(
            events.groupBy(*GAUGE_KEY).agg(count("*").alias("event_count")),
            list(GAUGE_KEY),
            "left",
        )
        .fillna(0, ["grid_values", "event_count"])
        .selectExpr(
            *GAUGE_KEY,
            "raw_values",
            "grid_values",
            f"grid_values >= {ACTIVE_MIN_VALUES} AS active",
            f"raw_values < {ACTIVE_MIN_VALUES} AS sparse",
            "event_count",
        )
    )


def build_wave_chains(
    events: DataFrame, gauge_order: DataFrame | None = None
) -> DataFrame:
    """Link event peaks downstream into waves that span at least two gauges.

    A wave is keyed by ``first_gauge`` and ``started_at``. Every row after the first also describes the
    hop from the upstream gauge: ``up_gauge``, ``up_peak_at``, ``up_peak_q`` and the travel time ``lag_h``.

    A gauge's downstream position (``place``) is its number, unless a ``gauge_order`` version is valid for the site at peak time.
    Gauges missing from that version are excluded, and no wave spans two versions.
    """
    peaks = events.select(*GAUGE_KEY, "peak_at", "peak_q", col("gauge").alias("place"))
    partition_keys = ["site_id"]
    if gauge_order is not None:
        versioned = VersionedDimension(gauge_order, partition_keys, "gauge").attach_to(
            peaks, "peak_at"
        )
        # Break ties in position by gauge number.
        position = expr(
            "if(valid_from IS NULL, gauge, shiftleft(bigint(revision[gauge].place), 32) + gauge)"
        )
        positioned = versioned.withColumns(
            {"place": position, "valid_from": unix_micros("valid_from")}
        )
        peaks = positioned.dropna(subset="place").drop("revision")
        partition_keys = [*partition_keys, "valid_from"]
    wave_window = Window.partitionBy("site_id", "first_station", "started_at").orderBy(
        "place"
    )
    return (
        link_peaks(peaks, partition_keys, "place", "peak_at", MAX_TRAVEL)
        .withColumns(
            {
                f"up_{name}": lag(name).over(wave_window)
                for name in ("gauge", "peak_at", "peak_q")
            }
        )
        .withColumns(
            {
                "down_gauge": lead("gauge").over(wave_window),
                "first_gauge": first("gauge").over(wave_window),
            }
        )
        .where("up_gauge IS NOT NULL OR down_gauge IS NOT NULL")
        .withColumn("lag_h", elapsed("up_peak_at", "peak_at"))
        .withColumn("suspicious", expr(f"coalesce(lag_h > {SUSPICIOUS_LAG_H}, false)"))
        .drop("down_gauge", "first_station", "valid_from")
    )


def wave_close_times(chains: DataFrame) -> DataFrame:
    """Aggregate each wave chain into one row with ``closed_at``, the time after which no further peak can be linked."""
    peaks = sort_array(collect_list(struct("place", "gauge", "peak_q")))
    return chains.groupBy(*WAVE_KEY).agg(
        shift(F.max("peak_at"), MAX_TRAVEL).alias("closed_at"),
        peaks["gauge"].alias("gauges"),
        peaks["peak_q"].alias("peak_flows"),
        elapsed(F.min("peak_at"), F.max("peak_at")).alias("span_h"),
        bool_or("suspicious").alias("suspicious"),
    )


def number_waves(chains: DataFrame) -> DataFrame:
    """Add ``wave``, a 1-based sequence number for each site's wave chains, ordered by first gauge and start time."""
    peak_rows = collect_list(
        struct(*(column for column in chains.columns if column not in WAVE_KEY))
    )
    waves = materialize(chains.groupBy(*WAVE_KEY).agg(peak_rows.alias("peaks")))
    bucket = struct(
        "first_gauge", interval_index("started_at", 13 * WEEK).alias("season")
    )
    numbered = number_rows(waves, ["site_id"], bucket, ["started_at"])
    return numbered.selectExpr(*WAVE_KEY, "row_no AS wave", "inline(peaks)")


def wave_spans(numbered_waves: DataFrame) -> DataFrame:
    """Summarise each wave from :func:`number_waves`: its first and last gauge and the travel time between them."""
    return numbered_waves.groupBy("site_id", "wave").agg(
        min_by("gauge", "place").alias("first_gauge"),
        max_by("gauge", "place").alias("last_gauge"),
        count("*").cast("int").alias("gauges"),
        F.min("peak_at").alias("started_at"),
        elapsed(F.min("peak_at"), F.max("peak_at")).alias("span_h"),
        min_by("peak_q", "place").alias("first_q"),
        max_by("peak_q", "place").alias("last_q"),
        bool_or("suspicious").alias("suspicious"),
    )


def _rolling_baseline(
    flows: np.ndarray, rank_error: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    medians, counts = sliding_median(flows, BASELINE_SLOTS, rank_error)
    return np.where(counts >= BASELINE_MIN_VALUES, medians, np.nan), counts


def _elevated_intervals(segments: DataFrame) -> DataFrame:
    """Return one row per elevated interval, with first and last slot indices ``rise`` and ``fall``, excluding the overlap.

    Each segment is encoded as a bit string. An interval starts at a 1 preceded by ``EVENT_GAP`` worth of zeros
    and ends at the first 1 followed by such a gap. This avoids a shuffle.
    """
    gap_pattern = "0" * (EVENT_GAP // QUARTER_HOUR)
    bits_sql = "array_join(cast(cast(elevated AS array<int>) AS array<string>), '')"
    return (
        segments.selectExpr(
            "*", f"'{gap_pattern}' || {bits_sql} || '{gap_pattern}' AS marks"
        )
        .selectExpr("*", "posexplode_outer(elevated) AS (at, is_elevated)")
        .where(
            f"is_elevated AND NOT get(elevated, at - 1) <=> true AND substr(marks, at + 1, {len(gap_pattern)}) = '{gap_pattern}'"
        )
        .withColumn(
            "fall",
            with_pushdown_barrier(
                expr(
                    f"locate('1{gap_pattern}', marks, at + 1) - {len(gap_pattern) + 1}"
                )
            ),
        )
        .withColumns(
            {"rise": greatest("at", "own_first"), "fall": least("fall", "own_last")}
        )
        .where("rise <= fall")
    )


def _sum_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*GAUGE_KEY).agg(F.sum("grid_values").alias("grid_values"))
