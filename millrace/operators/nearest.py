"""Nearest-timestamp lookups with a tolerance, implemented as aggregations rather than range joins.

Both lookups match each column independently, ignore nulls and break ties in favor of the later
reading. A column must have at most one value per key and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from millrace.functions.clock import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    WEEK,
    ceil_to,
    to_micros,
    shift,
    interval_index,
    interval_start,
)
from millrace.operators.chunks import in_own_chunk, overlapping_chunks
from millrace.operators.joins import join_lookup_table
from millrace.operators.merge import union_all

# Slightly more than half a slot, so that every reading matches at least one 15-minute slot.
NEAREST_TOLERANCE = 8 * MINUTE


def nearest_per_slot(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta = NEAREST_TOLERANCE,
) -> DataFrame:
    """Resample each value column to its nearest reading per 15-minute ``slot``, omitting empty slots.

    A slot's readings are rarely in the same task, so partial aggregation would hold nearly one entry per
    reading. They are therefore repartitioned first, by key and day, which compresses well.
    """
    value_cols = [name for name in readings.columns if name not in (*keys, time_col)]
    first_slot = interval_index(
        ceil_to(shift(time_col, -tolerance), QUARTER_HOUR), QUARTER_HOUR
    )
    last_slot = interval_index(shift(time_col, tolerance), QUARTER_HOUR)
    is_candidate = (first_slot <= last_slot) & expr(
        f"coalesce({', '.join(value_cols)}) IS NOT NULL"
    )
    return (
        readings.withColumn(
            "number", explode(when(is_candidate, sequence(first_slot, last_slot)))
        )
        .withColumn("slot", interval_start("number", QUARTER_HOUR))
        .select(
            *keys,
            interval_index("slot", DAY).alias("day"),
            "slot",
            _time_distance(time_col, "slot"),
            *value_cols,
        )
        .repartition(*keys, "day")
        .groupBy(*keys, "day", "slot")
        .agg(*_nearest_values(value_cols))
        .drop("day")
    )


def nearest_at(
    targets: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta = NEAREST_TOLERANCE,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Return the nearest reading of each value column at every timestamp in either input.

    ``count`` is the number of ``targets`` at the timestamp. Duplicates are aggregated before the shuffle,
    and each reading fans out only to the distinct timestamps within the tolerance: at most 17 if they
    fall on whole minutes.
    """
    value_cols = [name for name in readings.columns if name not in (*keys, time_col)]
    timeline = (
        union_all(targets.selectExpr(*keys, time_col, "true AS is_target"), readings)
        .where(f"{time_col} IS NOT NULL")
        .groupBy(*keys, time_col)
        .agg(
            count("is_target").alias("count"),
            *(expr(f"max({name}) AS {name}") for name in value_cols),
        )
    )
    window = Window.partitionBy("chunk", *keys).orderBy(unix_micros(time_col))
    nearby_timestamps = collect_list(time_col).over(
        window.rangeBetween(-to_micros(tolerance), to_micros(tolerance))
    )
    return (
        overlapping_chunks(
            timeline, time_col, before=tolerance, after=tolerance, chunk=chunk
        )
        .withColumn("instants", nearby_timestamps)
        .withColumn("instant", explode("instants"))
        .where(in_own_chunk("instant", chunk))
        .select("*", _time_distance(time_col, "instant"))
        .groupBy("chunk", *keys, "instant")
        .agg(
            expr(f"sum(if({time_col} = instant, count, 0)) AS count"),
            *_nearest_values(value_cols),
        )
        .selectExpr(*keys, f"instant AS {time_col}", "count", *value_cols)
    )


def filter_targets_near_readings(
    targets: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta = NEAREST_TOLERANCE,
) -> DataFrame:
    """Filter ``targets`` to the days within ``tolerance`` of a reading with the same key.

    Other targets cannot match in :func:`nearest_at`, which would still carry all value columns for each of them.
    """
    daily_chunks = overlapping_chunks(
        readings, time_col, before=tolerance, after=tolerance, chunk=DAY
    )
    # Join on a hash of the keys so that keys containing nulls also match.
    covered_days = daily_chunks.select(
        xxhash64(*keys, "chunk").alias("key_day")
    ).distinct()
    keyed_targets = targets.withColumn(
        "key_day", xxhash64(*keys, interval_index(time_col, DAY))
    )
    return join_lookup_table(
        keyed_targets, covered_days, ["key_day"], "left_semi"
    ).drop("key_day")


def _time_distance(time_col: str, target_col: str) -> Column:
    # Four times the distance, minus one for later readings and plus one for earlier ones to break ties.
    return expr(
        f"abs(4 * (unix_micros({time_col}) - unix_micros({target_col})) - 1) AS remoteness"
    )


def _nearest_values(value_cols: Sequence[str]) -> list[Column]:
    return [
        expr(f"min_by({name}, if({name} IS NULL, NULL, remoteness)) AS {name}")
        for name in value_cols
    ]
