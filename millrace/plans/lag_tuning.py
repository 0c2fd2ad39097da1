"""Tune the travel times from the three ground rain gauges to the wave.

The correlation between wave height and any sum of lagged rain series can be derived from the co-moments
of the height and all lagged series. Spark computes those once per site and year of hourly values; the
lag search then runs on that small matrix instead of rescanning the data in every iteration.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from millrace.functions.clock import (
    HOUR,
    WEEK,
    floor_to,
    interval_index,
    interval_start,
)
from millrace.functions.numbers import TOLERANCE
from millrace.functions.statistics import MIN_PAIRS
from millrace.layout import RAIN_GAUGE_POINTS
from millrace.operators.chunks import overlapping_chunks
from millrace.operators.merge import union_all
from millrace.plans.catchments import CATCHMENT
from millrace.plans.observations import readings_by_instant

RAIN_COLUMNS = [f"ground_rain{number}_mm" for number in RAIN_GAUGE_POINTS]
START_LAGS_H = tuple(CATCHMENT[point].travel_h for point in RAIN_GAUGE_POINTS.values())
MAX_LAG_H = 48

# Zero-based index of the ground rain gauge whose lag adjustment is applied to each point's travel time.
RAIN_INDEX_BY_POINT = {
    "point1": 0,
    "point2": 0,
    "point3": 1,
    "point4": 1,
    "point5": 1,
    "point6": 2,
    "point7": 2,
}

# A sum of squares this small relative to those of its terms is rounding error: the summed series is constant.
CANCELLATION_TOLERANCE = 1e-12

_FIRST_MONDAY_H = 4 * 24
_MOMENTS_SCHEMA = "site_id bigint, hours bigint, lowest double, highest double, means array<double>, moments array<double>"
_RESULT_SCHEMA = (
    "site_id bigint, lags array<bigint>, start_r double, final_r double, passes bigint"
)


def tune_rain_lags(
    observations: DataFrame, heights: DataFrame, chunk: timedelta = 52 * WEEK
) -> DataFrame:
    """Find the lags at which the summed rain correlates best with wave height, for each site with heights.

    Uses coordinate ascent over whole-hour lags, starting from the estimates and stopping when no lag changes.
    """
    offset = interval_index("hour", HOUR) - col("chunk") * (chunk // HOUR) + MAX_LAG_H
    return (
        overlapping_chunks(
            _aggregate_hourly(observations, heights),
            "hour",
            before=MAX_LAG_H * HOUR,
            chunk=chunk,
        )
        .withColumn("hour", offset)
        .groupBy("site_id", "chunk")
        .applyInArrow(_summarise_chunk, _MOMENTS_SCHEMA)
        .groupBy("site_id")
        .applyInArrow(_search_lags, _RESULT_SCHEMA)
        .selectExpr(
            "site_id",
            *(f"int(lags[{k}]) AS lag{k + 1}_h" for k in range(len(RAIN_COLUMNS))),
            "start_r",
            "final_r",
            "int(passes) AS rounds",
        )
    )


def weekly_settings(observations: DataFrame, heights: DataFrame) -> DataFrame:
    """Build a catchment revision per site and week with heights, valid from the week's end on Monday at 00:00 UTC.

    Travel times match :func:`tune_rain_lags` run on all earlier hours, so there is no look-ahead bias.
    Co-moments are accumulated week by week, which keeps the cost linear. A task holds one row per hour
    of a site, regardless of the number of readings.
    """
    hourly = _aggregate_hourly(observations, heights).withColumn(
        "hour", interval_index("hour", HOUR)
    )
    weekly_lags = hourly.groupBy("site_id").applyInArrow(
        _search_weekly, "site_id bigint, hour bigint, lags array<bigint>"
    )
    stack_args = ", ".join(
        f"""'{name}', int(greatest({travel_h - START_LAGS_H[RAIN_INDEX_BY_POINT[name]]} + lags[{RAIN_INDEX_BY_POINT[name]}], 0)),
            {weight}D, {area_weight}D"""
        for name, (travel_h, weight, area_weight) in CATCHMENT.items()
    )
    return weekly_lags.withColumn(
        "valid_from", interval_start("hour", HOUR)
    ).selectExpr(
        "site_id",
        "valid_from",
        f"stack({len(CATCHMENT)}, {stack_args}) AS (point, travel_h, weight, area_weight)",
    )


@dataclass(frozen=True)
class _Moments:
    """Co-moments of a matrix with one column per rain gauge and lag, and the height as the last column."""

    hours: int
    lowest: float
    highest: float
    means: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> _Moments:
        centred = matrix - (means := matrix.mean(axis=0))
        return cls(
            len(matrix),
            matrix[:, -1].min(),
            matrix[:, -1].max(),
            means,
            (centred.T @ centred).ravel(),
        )

    def __add__(self, other: _Moments) -> _Moments:
        hours = self.hours + other.hours
        delta = other.means - self.means
        correction = np.outer(delta, delta * (self.hours * other.hours / hours)).ravel()
        height_range = min(self.lowest, other.lowest), max(self.highest, other.highest)
        means = self.means + delta * (other.hours / hours)
        return _Moments(
            hours, *height_range, means, self.moments + other.moments + correction
        )

    def scores(self, candidates: np.ndarray) -> np.ndarray:
        """Return the correlation for each row of candidate lags, or 0 where it is undefined."""
        moments = self.moments.reshape(len(self.means), -1)
        is_scorable = (
            self.hours >= MIN_PAIRS and self.highest - self.lowest >= TOLERANCE
        )
        columns = candidates + (MAX_LAG_H + 1) * np.arange(len(RAIN_COLUMNS))
        sum_squares = moments[columns[:, :, None], columns[:, None, :]].sum(axis=(1, 2))
        noise_floor = np.maximum(
            CANCELLATION_TOLERANCE * moments[columns, columns].sum(axis=1),
            self.hours * (TOLERANCE / 2) ** 2,
        )
        denominator = np.where(
            is_scorable & (sum_squares > noise_floor),
            np.sqrt(np.abs(sum_squares * moments[-1, -1])),
            np.inf,
        )
        return moments[columns, -1].sum(axis=1) / denominator + 0.0

    def search(self) -> dict[str, object]:
        """Return the best ``lags`` found, the initial and final correlations, and the number of ``passes``."""
        lags = np.array(START_LAGS_H)
        initial_score = best_score = self.scores(lags[None])[0]
        passes, improved = 0, True
        while improved:
            passes, improved = passes + 1, False
            for rain_index in range(len(lags)):
                candidates = np.tile(lags, (MAX_LAG_H + 1, 1))
                candidates[:, rain_index] = np.arange(MAX_LAG_H + 1)
                scores = self.scores(candidates)
                best_index = np.argmax(scores >= scores.max() - TOLERANCE)
                if scores[best_index] > best_score + TOLERANCE:
                    lags = candidates[best_index]
                    best_score = scores[best_index]
                    improved = True
        return {
            "lags": lags,
            "start_r": initial_score,
            "final_r": best_score,
            "passes": passes,
        }


class _HourlySeries:
    """Hourly rain and height values for one site, sorted by hour."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("hour")
        self.numbers = rows["hour"].to_numpy()
        self._heights = rows["height"].to_numpy()
        self._rains = np.array(
            [rows[name].fill_null(0.0).to_numpy() for name in RAIN_COLUMNS]
        )
        self.with_height = np.flatnonzero(~np.isnan(self._heights))

    def moments(self, target_indices: np.ndarray) -> _Moments:
        """Compute the co-moments of the heights at ``target_indices`` and their lagged rain values."""
        lagged_hours = self.numbers[target_indices, None] - np.arange(MAX_LAG_H + 1)
        indices = np.searchsorted(self.numbers, lagged_hours)
        lagged_rain = np.where(
            self.numbers[indices] == lagged_hours, self._rains[:, indices], 0.0
        )
        return _Moments.of(
            np.column_stack([*lagged_rain, self._heights[target_indices]])
        )


def _aggregate_hourly(observations: DataFrame, heights: DataFrame) -> DataFrame:
    return (
        union_all(readings_by_instant(observations, RAIN_COLUMNS), heights)
        .groupBy("site_id", floor_to("measured_at", HOUR).alias("hour"))
        .agg(
            avg("reading").alias("height"),
            *(F.sum(name).alias(name) for name in RAIN_COLUMNS),
        )
    )


def _summarise_chunk(rows: pa.Table) -> pa.Table:
    series = _HourlySeries(rows)
    target_indices = series.with_height[series.numbers[series.with_height] >= MAX_LAG_H]
    return (
        _single_row_table(rows, **vars(series.moments(target_indices)))
        if len(target_indices)
        else pa.table({})
    )


def _search_lags(chunks: pa.Table) -> pa.Table:
    chunk_moments = map(
        _Moments, *(chunks[field.name].to_numpy() for field in fields(_Moments))
    )
    return _single_row_table(chunks, **reduce(add, chunk_moments).search())


def _search_weekly(rows: pa.Table) -> pa.Table:
    series = _HourlySeries(rows)
    hours_per_week = WEEK // HOUR
    weeks, start_indices = np.unique(
        (series.numbers[series.with_height] - _FIRST_MONDAY_H) // hours_per_week,
        return_index=True,
    )
    cumulative_moments = accumulate(
        map(series.moments, np.split(series.with_height, start_indices[1:]))
    )
    revisions = [
        {
            "site_id": rows["site_id"][0],
            "hour": (week + 1) * hours_per_week + _FIRST_MONDAY_H,
            "lags": moments.search()["lags"],
        }
        for week, moments in zip(weeks, cumulative_moments)
    ]
    return pa.Table.from_pylist(revisions)


def _single_row_table(group: pa.Table, **values: object) -> pa.Table:
    return pa.Table.from_pylist([{"site_id": group["site_id"][0], **values}])
