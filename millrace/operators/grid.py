"""Resample irregular readings onto a regular 15-minute grid.

The grid is stored as *segments*: one row per series and time chunk, with one array element per slot
beginning at slot index ``start``, and NaN for gaps. Elements ``own_first`` to ``own_last`` belong to
the chunk; the rest are in its margins. Spark shuffles the required readings to each chunk. It has no
built-in interpolation, so that is done with a few array operations per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lag,
    lead,
    sequence,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    WEEK,
    to_micros,
    shift,
    interval_index,
)
from millrace.operators.chunks import NO_MARGIN, overlapping_chunks
from millrace.session import materialize

GRID_CHUNK = 4 * WEEK

_SLOT_MICROS = to_micros(QUARTER_HOUR)
_HOUR_MICROS = to_micros(HOUR)


@dataclass(frozen=True)
class FillRule:
    """Gap-filling policy: fill up to ``slots`` slots after a reading, optionally only if that closes the gap."""

    slots: int = 4
    short_gaps_only: bool = False


@dataclass(frozen=True)
class DerivedArrays:
    """Additional array columns computed from each segment's values in the same pass."""

    schema: str
    compute: Callable[[np.ndarray], Sequence[np.ndarray]]


FILL_ONE_HOUR = FillRule()


def resample_to_grid(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[int, str],
    *,
    before: timedelta = NO_MARGIN,
    after: timedelta = NO_MARGIN,
    fill: FillRule = FILL_ONE_HOUR,
    derived: DerivedArrays | None = None,
    chunk: timedelta = GRID_CHUNK,
    materialized: bool = False,
) -> DataFrame:
    """Interpolate the numbered ``columns`` into segments. Each must have at most one value per key and timestamp.

    Returns the keys, ``chunk``, the column's number as ``series``, the segment bounds, the ``values`` and
    ``measured`` arrays, and any ``derived`` arrays.

    A series spans its readings, rounded outwards to whole hours, and each segment extends its chunk by the
    ``before`` and ``after`` margins. Slots without a reading are linearly interpolated towards the next
    reading, regardless of distance, or forward-filled if there is none.

    The readings are scanned several times, so they are materialized unless ``materialized`` says they already are.
    """
    readings = readings.select(*keys, time, *columns.values())
    readings = readings if materialized else materialize(readings)
    lookback = before + max(fill.slots * QUARTER_HOUR, HOUR)
    chunked_readings = overlapping_chunks(
        _downsample_readings(readings, keys, time),
        time,
        before=lookback,
        after=after,
        chunk=chunk,
    )

    arrays_ddl = "values array<double>, measured array<boolean>" + (
        f", {derived.schema}" if derived else ""
    )
    segment_schema = StructType.fromDDL(
        f"chunk bigint, series int, start bigint, own_first int, own_last int, {arrays_ddl}"
    )
    schema = StructType([*(readings.schema[key] for key in keys), *segment_schema])
    arrow_schema = to_arrow_schema(schema)
    slots_per_chunk, slots_before, slots_after = (
        duration // QUARTER_HOUR for duration in (chunk, before, after)
    )

    def build_segments(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(time)
        all_times = table[time].to_numpy()
        chunk_idx = key[-1].as_py()
        segments = []
        for series, name in columns.items():
            samples = table[name].to_numpy()
            times = all_times[~np.isnan(samples)]
            samples = samples[~np.isnan(samples)]
            slots = _enclosing_slots(
                times,
                chunk_idx * slots_per_chunk - slots_before,
                (chunk_idx + 1) * slots_per_chunk + slots_after,
            )
            in_chunk_idx = np.flatnonzero(slots // slots_per_chunk == chunk_idx)
            if in_chunk_idx.size:
                values, measured = _interpolate(times, samples, slots, fill)
                derived_arrays = derived.compute(values) if derived else ()
                segments.append(
                    (
                        *key,
                        series,
                        slots[0],
                        in_chunk_idx[0],
                        in_chunk_idx[-1],
                        values,
                        measured,
                        *derived_arrays,
                    )
                )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, segment)) for segment in segments],
            arrow_schema,
        )

    return (
        chunked_readings.unionByName(
            _replicate_across_gaps(readings, keys, time, after, chunk)
        )
        .withColumn(time, unix_micros(time))
        .groupBy(*keys, "chunk")
        .applyInArrow(build_segments, schema)
    )


def explode_segments(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per slot, excluding margins, with the slot's array index in ``at``."""
    return segments.withColumn("at", expr("explode(sequence(own_first, own_last))"))


def slot_sql(index: str = "at") -> str:
    """Return a SQL expression for the timestamp at a segment's array ``index``."""
    return f"timestamp_micros((start + {index}) * {_SLOT_MICROS})"


def _downsample_readings(
    readings: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Keep on-grid readings and only the first and last between two slots, bounding chunk size for dense series."""
    on_grid = expr(f"unix_micros({time}) % {_SLOT_MICROS} = 0")
    between_slots = _first_and_last_per_period(
        readings.where(~on_grid), keys, time, interval_index(time, QUARTER_HOUR)
    )
    return readings.where(on_grid).unionByName(_pivot_series(between_slots, readings))


def _replicate_across_gaps(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    after: timedelta,
    chunk: timedelta,
) -> DataFrame:
    """Replicate the two readings on either side of a segment's end into every chunk between them.

    The window processes at most two rows per series and chunk, regardless of the number of readings.
    """
    series_window = Window.partitionBy(*keys, "series").orderBy(time)
    prev_time, next_time = (
        coalesce(offset_fn(time).over(series_window), time) for offset_fn in (lag, lead)
    )
    target_chunks = sequence(
        interval_index(shift("earliest", -after), chunk),
        interval_index("latest", chunk),
    )
    replicated = (
        _first_and_last_per_period(
            readings, keys, time, interval_index(shift(time, -after), chunk)
        )
        .withColumns({"earliest": prev_time, "latest": next_time})
        .withColumn("chunk", explode(target_chunks))
    )
    return _pivot_series(replicated, readings, "chunk")


def _first_and_last_per_period(
    readings: DataFrame, keys: Sequence[str], time: str, period: Column
) -> DataFrame:
    """Return each column's first and last non-null ``value`` per key and period, with its name in ``series``."""
    endpoints = (
        f"struct({agg_name}({time}) AS {time}, {agg_name}_by(value, {time}) AS value)"
        for agg_name in ("min", "max")
    )
    return (
        readings.unpivot([*keys, time], None, "series", "value")
        .where("value IS NOT NULL")
        .groupBy(*keys, "series", period)
        .agg(expr(f"array_distinct(array({', '.join(endpoints)})) AS ends"))
        .selectExpr(*keys, "series", "inline_outer(ends)")
    )


def _pivot_series(
    long_df: DataFrame, template_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Pivot each ``value`` back into the column named by ``series``, leaving the other value columns null."""
    columns = (
        (
            name
            if name in long_df.columns
            else f"if(series = '{name}', value, NULL) AS {name}"
        )
        for name in template_df.columns
    )
    return long_df.selectExpr(*columns, *extra_cols)


def _enclosing_slots(times: np.ndarray, start: int, stop: int) -> np.ndarray:
    if not times.size:
        return times
    first_hour = times[0] // _HOUR_MICROS
    last_hour = -(-times[-1] // _HOUR_MICROS)
    return np.arange(
        max(start, first_hour * _HOUR_MICROS // _SLOT_MICROS),
        min(stop, last_hour * _HOUR_MICROS // _SLOT_MICROS + 1),
    )


def _interpolate(
    times: np.ndarray, samples: np.ndarray, slots: np.ndarray, fill: FillRule
) -> tuple[np.ndarray, np.ndarray]:
    slot_times = slots * _SLOT_MICROS
    prev_idx = np.searchsorted(times, slot_times, side="right") - 1
    next_idx = np.minimum(prev_idx + 1, len(times) - 1)
    measured = slot_times == times[prev_idx]
    last_fillable_slot = times[prev_idx] // _SLOT_MICROS + fill.slots
    fillable = (prev_idx >= 0) & (slots <= last_fillable_slot)
    if fill.short_gaps_only:
        fillable &= (times[next_idx] > slot_times) & (
            times[next_idx] <= (last_fillable_slot + 1) * _SLOT_MICROS
        )
    fraction = (slot_times - times[prev_idx]) / np.maximum(
        times[next_idx] - times[prev_idx], 1
    )
    interpolated = (
        samples[prev_idx] + (samples[next_idx] - samples[prev_idx]) * fraction
    )
    return (
        np.select([measured, fillable], [samples[prev_idx], interpolated], np.nan),
        measured,
    )
