"""Look up multiple lagged values on a regular time grid."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from millrace.functions.clock import QUARTER_HOUR, WEEK, interval_index
from millrace.functions.columns import with_pushdown_barrier
from millrace.operators.chunks import overlapping_chunks


def with_history(
    grid: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_lag: timedelta,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Prepare a 15-minute grid for :func:`lag_value` lookups of ``value_col``, up to ``max_lag`` back.

    Each chunk's values are collected into a ``history`` array, and ``at`` is the row's index in that array.
    Any number of lags then costs one shuffle of the grid, whereas self-joins would shuffle it once per lag.
    """
    lookback_slots = max_lag // QUARTER_HOUR
    payload_cols = [name for name in grid.columns if name not in keys]
    index = (
        interval_index(time_col, QUARTER_HOUR)
        - col("chunk") * (chunk // QUARTER_HOUR)
        + lookback_slots
    ).cast("int")
    history_sql = f"""flatten(transform(cells, (cell, k) -> array_append(
        array_repeat(double(NULL), cell.at - if(k = 0, 0, cells[k - 1].at + 1)), cell.{value_col})))"""
    return (
        overlapping_chunks(grid, time_col, before=max_lag, chunk=chunk)
        .groupBy("chunk", *keys)
        .agg(
            sort_array(collect_list(struct(index.alias("at"), *payload_cols))).alias(
                "cells"
            )
        )
        .select(
            *keys, "cells", with_pushdown_barrier(expr(history_sql)).alias("history")
        )
        .selectExpr(*keys, "history", "inline_outer(cells)")
        .where(f"at >= {lookback_slots}")
    )


def lag_value(steps: str | int) -> Column:
    """Return the value ``steps`` 15-minute slots earlier, or null if missing. Requires :func:`with_history`."""
    return expr(f"history[at - ({steps})]")
