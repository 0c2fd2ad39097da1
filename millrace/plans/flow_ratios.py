"""Flow ratio statistics by horizon, used to derive the outlook's recession and spread.

A ratio is a gauge's flow some hours after a slot, divided by its flow at the slot, which must be positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, least, lit, trunc

from millrace.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    at_local_hour,
    local_date,
    interval_index,
    interval_start,
)
from millrace.operators.grid import explode_segments
from millrace.operators.quantiles import exact_quantiles, quantiles_of_tallies, tally
from millrace.plans.floods import GAUGE_KEY, build_flow_segments
from millrace.session import materialize

RATIO_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
CLIMATOLOGY_HORIZONS_H = (24, 72)

_SLOTS_PER_HOUR = HOUR // QUARTER_HOUR


def climatology(
    readings: DataFrame, horizons_h: Sequence[int] = CLIMATOLOGY_HORIZONS_H
) -> DataFrame:
    """Compute exact ratio quantiles per site, gauge and horizon."""
    segments = materialize(
        build_flow_segments(readings, after=max(horizons_h) * HOUR).drop("measured")
    )
    ratios = (
        explode_segments(segments)
        .where("values[at] > 0")
        .withColumn("horizon_h", explode(lit(list(horizons_h))))
        .withColumn(
            "ratio",
            expr(
                f"nanvl(get(values, at + horizon_h * {_SLOTS_PER_HOUR}) / values[at], NULL)"
            ),
        )
    )
    quantiles = exact_quantiles(
        ratios, [*GAUGE_KEY, "horizon_h"], "ratio", RATIO_QUANTILES, materialized=True
    )
    return quantiles.withColumnRenamed("n", "ratios")


def seasonal_spread(
    readings: DataFrame, max_horizon_h: int = 72, rank_error: float = 0.005
) -> DataFrame:
    """Approximate ratio quantiles across all sites per local month and hourly horizon, to within ``rank_error``.

    At 72 ratios per slot, exploding them into rows is too expensive. Instead, each batch of segments sorts its
    ratios into equal-frequency bins and emits only the median of each bin, weighted by the bin size.
    """
    lookahead_slots = max_horizon_h * _SLOTS_PER_HOUR
    num_bins = math.ceil(1 / rank_error)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flows = batch["values"].flatten().to_numpy()
            slot_counts = batch["own"].to_numpy()
            slice_ids = np.repeat(np.arange(len(slot_counts)), slot_counts)
            slots = np.arange(len(slice_ids)) + slice_ids * lookahead_slots
            months = batch["month_no"].to_numpy()[slice_ids]
            for month in np.unique(months):
                starts = slots[(months == month) & (flows[slots] > 0)]
                for horizon in range(1, max_horizon_h + 1):
                    yield _downsample_ratios(
                        flows[starts + horizon * _SLOTS_PER_HOUR] / flows[starts],
                        num_bins,
                        month,
                        horizon,
                    )

    # Sorting makes the batches deterministic, so a retried task produces the same output as the lost attempt.
    summaries = (
        _split_by_month(
            build_flow_segments(readings, after=max_horizon_h * HOUR), lookahead_slots
        )
        .hint("rebalance", "month_no")
        .sortWithinPartitions("month_no", *GAUGE_KEY, "chunk")
        .mapInArrow(
            summarise_batches,
            "month_no int, horizon_h int, ratio double, copies bigint",
        )
    )
    keys = ["month_no", "horizon_h"]
    ratio_counts = tally(summaries, keys, "ratio", "copies")
    return quantiles_of_tallies(
        ratio_counts, keys, "ratio", RATIO_QUANTILES
    ).withColumnRenamed("n", "ratios")


def _split_by_month(segments: DataFrame, lookahead_slots: int) -> DataFrame:
    """Split segments at local month boundaries. Each slice has ``own`` values followed by ``lookahead_slots`` more.

    A chunk is never longer than a month, so it crosses at most one boundary.
    """
    first_day = trunc(local_date(interval_start("start", QUARTER_HOUR)), "month")
    boundary_offset = interval_index(
        at_local_hour(add_months(first_day, 1), 0), QUARTER_HOUR
    ) - col("start")
    month_slices_sql = "stack(2, month, 0, turn, month % 12 + 1, turn, own_last + 1 - turn) AS (month_no, offset, own)"
    padded_sql = f"concat(values, array_repeat(double('NaN'), {lookahead_slots}))"
    return (
        segments.withColumns(
            {
                "month": F.month(first_day),
                "turn": least(boundary_offset.cast("int"), col("own_last") + 1),
            }
        )
        .selectExpr("*", month_slices_sql)
        .where("own > 0")
        .selectExpr(
            *GAUGE_KEY,
            "chunk",
            "month_no",
            "own",
            f"slice({padded_sql}, offset + 1, own + {lookahead_slots}) AS values",
        )
    )


def _downsample_ratios(
    ratios: np.ndarray, num_bins: int, month: int, horizon: int
) -> pa.RecordBatch:
    sorted_ratios = np.sort(ratios[~np.isnan(ratios)])
    bin_edges = np.unique(np.arange(num_bins + 1) * len(sorted_ratios) // num_bins)
    bin_sizes = np.diff(bin_edges)
    return pa.record_batch(
        {
            "month_no": np.full(len(bin_sizes), month, np.int32),
            "horizon_h": np.full(len(bin_sizes), horizon, np.int32),
            "ratio": sorted_ratios[bin_edges[:-1] + bin_sizes // 2],
            "copies": bin_sizes,
        }
    )
