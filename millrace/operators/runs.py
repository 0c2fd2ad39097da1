"""Gap-based sessionization of time series.

A session can span an entire series, so rows are first aggregated into partial sessions within each
chunk. Only partial sessions near a chunk boundary need to be linked across chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnull,
    lag,
    lead,
    when,
)

from millrace.functions.clock import WEEK, shift, interval_index


def sessionize_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate consecutive rows at most ``max_gap`` apart into sessions within each ``chunk``.

    Returns ``chunk``, the keys, ``start_at``, ``end_at`` and the given ``aggregates``.
    """
    return (
        _assign_session_ids(df, ["chunk", *keys], time_col, time_col, max_gap)
        .groupBy("chunk", *keys, "run")
        .agg(
            F.min(time_col).alias("start_at"),
            F.max(time_col).alias("end_at"),
            *aggregates,
        )
        .drop("run")
    )


def link_partial_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Add ``scope`` and ``run`` to partial sessions. Together with the keys, they identify the full session."""
    first_chunk = interval_index(shift("start_at", -max_gap), chunk)
    scope = when(
        first_chunk == interval_index(shift("end_at", max_gap), chunk), first_chunk
    )
    return _assign_session_ids(
        sessions.withColumn("scope", scope),
        [*keys, "scope"],
        "start_at",
        "end_at",
        max_gap,
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge ``[start_at, end_at]`` spans that overlap or are at most ``max_gap`` apart. Rows per key must be bounded."""
    window = Window.partitionBy(*keys).orderBy("start_at", "end_at")
    prev_max_end = F.max("end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn("run", col("start_at") > shift(prev_max_end, max_gap))
    sessions = flagged_df.withColumn("run", count_if("run").over(window)).groupBy(
        *keys, "run"
    )
    return sessions.agg(
        F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at")
    ).drop("run")


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Return the keys, ``after`` and ``until`` for consecutive timestamps more than ``max_gap`` apart."""
    chunk_window = Window.partitionBy("chunk", *keys).orderBy("after")
    is_gap = col("until") > shift("after", max_gap)
    candidates = (
        df.select(
            *keys,
            col(time_col).alias("after"),
            interval_index(time_col, chunk).alias("chunk"),
        )
        .withColumns(
            {
                "until": lead("after").over(chunk_window),
                "chunk_first": first("after").over(chunk_window),
            }
        )
        .where(isnull("until") | is_gap)
    )
    # Only the last row of each chunk lacks a next timestamp, so only those rows share a cross-chunk partition.
    boundary_window = Window.partitionBy(
        *keys, expr("if(until IS NULL, NULL, chunk)")
    ).orderBy("after")
    filled_df = candidates.withColumn(
        "until", coalesce("until", lead("chunk_first").over(boundary_window))
    )
    return filled_df.where(is_gap).select(*keys, "after", "until")


def _assign_session_ids(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(start_col)
    flagged_df = df.withColumn(
        "run", col(start_col) > shift(lag(end_col).over(window), max_gap)
    )
    return flagged_df.withColumn("run", count_if("run").over(window))
