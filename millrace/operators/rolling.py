"""Sliding-window medians, maxima and means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    greatest,
    sequence,
    unix_micros,
    when,
)

from millrace.functions.clock import (
    QUARTER_HOUR,
    WEEK,
    ceil_to,
    to_micros,
    shift,
    interval_index,
    interval_start,
)
from millrace.operators.chunks import in_own_chunk, overlapping_chunks


def sliding_median(
    values: np.ndarray, window_size: int, rank_error: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median and count of the non-NaN values in the trailing window ending at each element.

    As a window function, Spark's ``percentile`` builds a hash map for every row. Sorting all windows
    of an array at once is far cheaper, especially as they hold small integer ranks instead of the values.

    Shifting a full window by one slot changes any rank by at most one. Full windows can therefore reuse
    the median of a nearby full window within ``rank_error``, so only a fraction of them need sorting.
    """
    padded = np.concatenate([np.full(window_size - 1, np.nan), values])
    order = np.argsort(padded)
    sorted_values = padded[order]
    ranks = np.argsort(order).astype(np.int16 if len(padded) <= 2**15 else np.int32)
    windows = sliding_window_view(ranks, window_size)
    counts = np.convolve(~np.isnan(values), np.ones(window_size, dtype=np.int32))[
        : len(values)
    ]
    max_shift = int(rank_error * window_size)
    indices = np.arange(len(values))
    sample_indices = np.minimum(
        indices - indices % (2 * max_shift + 1) + max_shift, indices[-1]
    )
    can_reuse = (counts == window_size) & (counts[sample_indices] == window_size)
    unique_indices, inverse = np.unique(
        np.where(can_reuse, sample_indices, indices), return_inverse=True
    )
    ranked = windows[unique_indices]
    sizes = counts[unique_indices]
    row = np.arange(len(unique_indices))
    ranked.sort()
    return (
        sorted_values[ranked[row, (sizes - 1) // 2]] / 2
        + sorted_values[ranked[row, sizes // 2]] / 2
    )[inverse], counts


def sliding_max(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    oldest: timedelta,
    newest: timedelta,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Compute the maximum from ``slot - oldest`` to ``slot - newest``, inclusive, for each 15-minute slot.

    Returns the keys, ``slot`` and ``value_col`` for slots with a non-empty window. Samples that cover the
    same slots are pre-aggregated before the shuffle and fan out only within their chunk.
    """
    slots_per_chunk = chunk // QUARTER_HOUR
    slot_ranges = samples.groupBy(
        *keys,
        ceil_to(shift(time_col, newest), QUARTER_HOUR).alias("first_slot"),
        interval_index(shift(time_col, oldest), QUARTER_HOUR).alias("last_number"),
    ).agg(F.max(value_col).alias(value_col))
    chunked_df = overlapping_chunks(
        slot_ranges, "first_slot", before=oldest - newest, chunk=chunk
    )
    first_slot = greatest(
        interval_index("first_slot", QUARTER_HOUR), col("chunk") * slots_per_chunk
    )
    last_slot = expr(f"least(last_number, (chunk + 1) * {slots_per_chunk} - 1)")
    return (
        chunked_df.repartition("chunk", *keys)
        .withColumn(
            "number",
            explode(when(first_slot <= last_slot, sequence(first_slot, last_slot))),
        )
        .groupBy("chunk", *keys, "number")
        .agg(F.max(value_col).alias(value_col))
        .select(*keys, interval_start("number", QUARTER_HOUR).alias("slot"), value_col)
    )


def trailing_means(
    grid: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Mapping[str, timedelta],
    chunk: timedelta = 4 * WEEK,
) -> DataFrame:
    """Add a trailing mean column for each named span, over the half-open window ``(time - span, time]``."""
    window = Window.partitionBy("chunk", *keys).orderBy("tick")
    means = {
        name: avg(value_col).over(window.rangeBetween(1 - to_micros(span), 0))
        for name, span in spans.items()
    }
    return (
        overlapping_chunks(grid, time_col, before=max(spans.values()), chunk=chunk)
        .withColumn("tick", unix_micros(time_col))
        .withColumns(means)
        .where(in_own_chunk(time_col, chunk))
        .drop("chunk", "tick")
    )
