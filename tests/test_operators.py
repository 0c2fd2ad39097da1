"""Test the distributed operators against pure-Python references, using small chunks to exercise chunk boundaries."""

from __future__ import annotations

import math
import statistics
import time
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from millrace.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, interval_index
from millrace.operators.grid import (
    FillRule,
    resample_to_grid,
    slot_sql,
    explode_segments,
)
from millrace.operators.intervals import aggregate_covering_intervals
from millrace.operators.isotonic import isotonic_fit
from millrace.operators.joins import (
    ROWS_PER_SALT,
    LookupTable,
    join_lookup_table,
    skew_join,
)
from millrace.operators.lags import lag_value, with_history
from millrace.operators.merge import keep_max_per_key
from millrace.operators.nearest import nearest_at, nearest_per_slot
from millrace.operators.ranking import last_n_per_group, number_all, number_rows
from millrace.operators.rolling import sliding_max, sliding_median, trailing_means
from millrace.operators.runs import find_gaps, sessionize_chunks, link_partial_sessions
from millrace.operators.spikes import flag_block_spikes
from tests.tables import collect_rows, utc

START = utc("2024-01-04T00:00")
SERIES_SCHEMA = "k int, t timestamp, v double"
SECOND = timedelta(seconds=1)


def make_random_series(
    seed: int, steps: list[timedelta], count: int = 40, num_series: int = 25
) -> dict[int, dict]:
    """Generate time series as ``{key: {timestamp: value}}``, with intervals drawn at random from ``steps``."""
    rng, series = Random(seed), {}
    for key in range(num_series):
        ts, series[key] = START, {}
        for _ in range(rng.randint(1, count)):
            ts += rng.choice(steps)
            series[key][ts] = float(rng.randint(-5, 30))
    return series


def make_series_df(spark, series: dict[int, dict]):
    return spark.createDataFrame(
        [(k, t, v) for k, points in series.items() for t, v in points.items()],
        SERIES_SCHEMA,
    )


def quarter_hour_range(start, end):
    """Return the quarter-hour slots from ``start`` to ``end`` inclusive, rounding both bounds down."""
    return [
        START + n * QUARTER_HOUR
        for n in range(
            (start - START) // QUARTER_HOUR, (end - START) // QUARTER_HOUR + 1
        )
    ]


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


IRREGULAR_STEPS = [QUARTER_HOUR] * 6 + [
    SECOND,
    7 * MINUTE,
    8 * MINUTE,
    450 * SECOND,
    HOUR,
    75 * MINUTE,
    4 * HOUR,
    31 * HOUR,
]


def reference_grid(points: dict) -> dict:
    first_hour = START + (min(points) - START) // HOUR * HOUR
    last_hour = START - (START - max(points)) // HOUR * HOUR
    grid = {}
    for slot in quarter_hour_range(first_hour, last_hour):
        prev_ts = max((t for t in points if t <= slot), default=None)
        next_ts = min((t for t in points if t > slot), default=None)
        if prev_ts is None or slot - prev_ts > HOUR:
            grid[slot] = None
        elif next_ts is None:
            grid[slot] = points[prev_ts]
        else:
            grid[slot] = points[prev_ts] + (points[next_ts] - points[prev_ts]) * (
                (slot - prev_ts) / (next_ts - prev_ts)
            )
    return grid


@pytest.mark.parametrize("chunk", [2 * HOUR, 7 * HOUR])
def test_resampled_grid_matches_reference_including_chunk_overlap(spark, chunk):
    series = make_random_series(1, IRREGULAR_STEPS)
    expected = {
        (k, slot): value
        for k, points in series.items()
        for slot, value in reference_grid(points).items()
    }
    segments_df = resample_to_grid(
        make_series_df(spark, series),
        ["k"],
        "t",
        {1: "v"},
        before=90 * MINUTE,
        after=HOUR,
        chunk=chunk,
    )
    columns = ("k", slot_sql(), "nanvl(values[at], NULL)")

    assert collect_rows(
        explode_segments(segments_df).selectExpr(*columns)
    ) == approx_rows((*key, v) for key, v in expected.items())
    rows_with_overlap = collect_rows(
        segments_df.selectExpr("*", "posexplode(values) AS (at, value)").selectExpr(
            *columns
        )
    )
    assert rows_with_overlap == approx_rows(
        (k, slot, expected[k, slot]) for k, slot, _ in rows_with_overlap
    )


def test_long_gap_is_filled_for_four_slots_or_left_null_depending_on_fill_rule(spark):
    points = {START + n * QUARTER_HOUR: float(n) for n in (0, 7, 12, 14)}

    def fill_gaps(rule):
        slots_df = explode_segments(
            resample_to_grid(
                make_series_df(spark, {1: points}), ["k"], "t", {1: "v"}, fill=rule
            )
        )
        return [
            value
            for _, value in collect_rows(
                slots_df.selectExpr("at", "round(nanvl(values[at], NULL), 9)")
            )
        ]

    assert fill_gaps(FillRule()) == [
        0,
        1,
        2,
        3,
        4,
        None,
        None,
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
        14,
        14,
    ]
    assert fill_gaps(FillRule(short_gaps_only=True)) == [
        0,
        *[None] * 6,
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
        None,
        None,
    ]


@pytest.mark.parametrize("seed", range(8))
def test_sliding_median_is_exact_or_within_rank_error(seed):
    rng = np.random.default_rng(seed)
    values = np.cumsum(rng.normal(seed % 2, 1, rng.integers(1, 700)))
    values[rng.random(len(values)) < seed % 4 * 0.004] = np.nan
    values[300 : 300 + seed * 15] = np.nan
    (exact, counts), (approximate, _) = sliding_median(values, 96), sliding_median(
        values, 96, 0.05
    )
    for end in range(len(values)):
        window = sorted(
            value
            for value in values[max(end - 95, 0) : end + 1]
            if not math.isnan(value)
        )
        n = len(window)
        assert counts[end] == n
        assert exact[end] == pytest.approx(
            statistics.median(window) if window else math.nan, nan_ok=True
        )
        if n >= 3:
            assert (
                window[math.floor(0.45 * n) - 1]
                <= approximate[end]
                <= window[min(n - 1, math.ceil(0.55 * n))]
            )


def test_sliding_max_includes_both_window_bounds(spark):
    series = make_random_series(2, IRREGULAR_STEPS)
    min_lag = 150 * MINUTE
    max_lag = 390 * MINUTE
    expected = [
        (k, slot, max(window))
        for k, points in series.items()
        for slot in quarter_hour_range(min(points), max(points) + max_lag)
        if (window := [v for t, v in points.items() if min_lag <= slot - t <= max_lag])
    ]
    assert (
        collect_rows(
            sliding_max(
                make_series_df(spark, series),
                ["k"],
                "t",
                "v",
                oldest=max_lag,
                newest=min_lag,
                chunk=HOUR,
            )
        )
        == expected
    )


def test_trailing_means_exclude_window_start(spark):
    series = make_random_series(3, [QUARTER_HOUR, QUARTER_HOUR, HOUR])
    expected = [
        (
            k,
            window_end,
            statistics.mean(
                v for t, v in points.items() if window_end - HOUR < t <= window_end
            ),
        )
        for k, points in series.items()
        for window_end in points
    ]
    means_df = trailing_means(
        make_series_df(spark, series), ["k"], "t", "v", {"mean": HOUR}, chunk=2 * HOUR
    )
    assert collect_rows(means_df, "k", "t", "mean") == approx_rows(expected)


def test_lags_preserve_time_gaps(spark):
    series = make_random_series(4, [QUARTER_HOUR, QUARTER_HOUR, HOUR, 5 * HOUR])
    expected = [
        (k, t, v, points.get(t - 2 * HOUR))
        for k, points in series.items()
        for t, v in points.items()
    ]
    history_df = with_history(
        make_series_df(spark, series), ["k"], "t", "v", 2 * HOUR, chunk=3 * HOUR
    )
    assert (
        collect_rows(history_df.select("k", "t", lag_value(0), lag_value(8)))
        == expected
    )


def find_nearest_value(points: dict, target):
    candidates = [t for t in points if abs(t - target) <= 8 * MINUTE]
    return (
        points[min(candidates, key=lambda t: (abs(t - target), target - t))]
        if candidates
        else None
    )


def test_nearest_per_slot_breaks_ties_by_later_timestamp(spark):
    series = make_random_series(5, IRREGULAR_STEPS)
    expected = [
        (k, slot, value)
        for k, points in series.items()
        for slot in quarter_hour_range(min(points), max(points) + HOUR)
        if (value := find_nearest_value(points, slot)) is not None
    ]
    assert (
        collect_rows(nearest_per_slot(make_series_df(spark, series), ["k"], "t"))
        == expected
    )


def test_nearest_at_returns_rows_for_both_target_and_reading_timestamps(spark):
    steps = [MINUTE, 2 * MINUTE, 8 * MINUTE, 16 * MINUTE, 18 * MINUTE]
    series = make_random_series(6, steps)
    targets = make_random_series(7, steps)
    expected = [
        (k, t, 2 * (t in targets[k]), find_nearest_value(series[k], t))
        for k in series
        for t in sorted({*series[k], *targets[k]})
    ]
    duplicated_targets_df = make_series_df(spark, targets).union(
        make_series_df(spark, {**targets, 99: {None: 1.0}})
    )
    assert (
        collect_rows(
            nearest_at(
                duplicated_targets_df,
                make_series_df(spark, series),
                ["k"],
                "t",
                chunk=HOUR,
            )
        )
        == expected
    )


def test_sessions_and_gaps_span_chunk_boundaries(spark):
    series = make_random_series(8, [QUARTER_HOUR, HOUR, HOUR, HOUR + SECOND, 20 * HOUR])
    max_gap = HOUR
    chunk = 5 * HOUR
    gaps = [
        (k, a, b)
        for k, points in series.items()
        for a, b in pairwise(points)
        if b - a > max_gap
    ]
    starts = sorted(
        [(k, min(points)) for k, points in series.items()]
        + [(k, b) for k, _, b in gaps]
    )
    ends = sorted(
        [(k, max(points)) for k, points in series.items()]
        + [(k, a) for k, a, _ in gaps]
    )

    partial_sessions_df = sessionize_chunks(
        make_series_df(spark, series).withColumn("chunk", interval_index("t", chunk)),
        ["k"],
        "t",
        max_gap,
    )
    sessions_df = (
        link_partial_sessions(partial_sessions_df, ["k"], max_gap, chunk)
        .groupBy("k", "scope", "run")
        .agg(F.min("start_at"), F.max("end_at"))
    )
    assert collect_rows(sessions_df.drop("scope", "run")) == [
        (k, start, end) for (k, start), (_, end) in zip(starts, ends)
    ]
    assert (
        collect_rows(
            find_gaps(make_series_df(spark, series), ["k"], "t", max_gap, chunk)
        )
        == gaps
    )


def reference_spikes(points: dict) -> set:
    steps = [(t1, t1 - t0, points[t0], points[t1]) for t0, t1 in pairwise(points)]
    flagged, last_spike_end = set(), START
    for index, (jump_ts, jump_duration, baseline, jump_value) in enumerate(steps):
        if (
            jump_ts <= last_spike_end
            or jump_duration > 10 * MINUTE
            or abs(jump_value - baseline) <= 30
        ):
            continue
        for return_ts, return_duration, prev_value, return_value in steps[index + 1 :]:
            if return_duration > 10 * MINUTE or return_ts - jump_ts > HOUR:
                break
            if (
                abs(return_value - prev_value) > 30
                and (return_value > prev_value) != (jump_value > baseline)
                and abs(return_value - baseline) <= 12
            ):
                flagged |= {t for t in points if jump_ts <= t < return_ts}
                last_spike_end = return_ts
                break
    return flagged


@pytest.mark.parametrize("chunk", [20 * MINUTE, 90 * MINUTE, DAY])
def test_block_spikes_match_sequential_reference(spark, chunk):
    rng = Random(9)
    steps = [MINUTE, *[5 * MINUTE] * 12, 10 * MINUTE, 10 * MINUTE, 11 * MINUTE]
    series = {
        k: {
            t: rng.choice([20.0, 20.0, 20.0, 32.0, 33.0, 50.0, 51.0, 85.0])
            for t in points
        }
        for k, points in make_random_series(10, steps, count=150).items()
    }
    series[98] = {START + (n + 1) * 5 * MINUTE: 20.0 + 50 * (n % 2) for n in range(900)}
    series[99] = {
        START + (n + 1) * 5 * MINUTE: 20.0 + 50 * (n // 12 % 2) for n in range(300)
    }
    expected = sorted(
        (k, t) for k, points in series.items() for t in reference_spikes(points)
    )
    flagged_df = flag_block_spikes(
        make_series_df(spark, series), ["k"], "t", "v", chunk=chunk
    )
    assert collect_rows(flagged_df.where("spike"), "k", "t") == expected
    assert flagged_df.count() == sum(map(len, series.values()))


def test_removing_four_point_block_spike_leaves_no_spikes(spark):
    heights = [21.7, 84.7, 84.7, 84.7, 83.4, 17.6, 47.6, 17.6]
    points_df = make_series_df(
        spark, {1: {START + n * 5 * MINUTE: height for n, height in enumerate(heights)}}
    )
    clean_df = (
        flag_block_spikes(points_df, ["k"], "t", "v").where("NOT spike").drop("spike")
    )
    assert [v for _, v in collect_rows(clean_df, "t", "v")] == [21.7, 17.6, 47.6, 17.6]
    assert flag_block_spikes(clean_df, ["k"], "t", "v").where("spike").isEmpty()


def reference_chains(peaks: set) -> dict:
    """Map each peak to the first peak of its chain, building the chains greedily one at a time."""
    heads = {}
    for head in sorted(peaks):
        tail = None if head in heads else head
        while tail:
            heads[tail] = head
            candidates = [
                (s, t)
                for s, t in peaks - heads.keys()
                if s > tail[0] and tail[1] <= t <= tail[1] + 30 * HOUR
            ]
            tail = min(candidates, default=None)
    return heads


def test_row_numbers_and_last_n_are_correct_across_buckets(spark):
    series = make_random_series(13, IRREGULAR_STEPS)
    df = make_series_df(spark, series)
    hour_bucket = interval_index("t", HOUR)
    expected_numbered = [
        (k, t, n + 1, len(points))
        for k, points in series.items()
        for n, t in enumerate(points)
    ]
    expected_last_n = [
        (k, t, n + 1)
        for k, points in series.items()
        for n, t in enumerate(list(points)[-7:])
    ]
    assert (
        collect_rows(
            number_rows(df, ["k"], hour_bucket, ["t"]), "k", "t", "row_no", "row_total"
        )
        == expected_numbered
    )
    assert (
        collect_rows(last_n_per_group(df, ["k"], "t", 7, hour_bucket), "k", "t", "pos")
        == expected_last_n
    )


def test_isotonic_fit_matches_pool_adjacent_violators(spark):
    rng, bins, expected = Random(14), [], []
    for k in range(30):
        group_bins = [
            (k, n, rng.gauss(n, 4), rng.randint(1, 50))
            for n in range(rng.randint(1, 13))
        ]
        pools = []
        for _, _, value, weight in group_bins:
            pools.append((value * weight, weight, 1))
            while (
                len(pools) > 1
                and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
            ):
                pools[-2:] = [tuple(map(sum, zip(*pools[-2:])))]
        bins += group_bins
        expected += [
            total / weight for total, weight, size in pools for _ in range(size)
        ]
    fitted_df = isotonic_fit(
        spark.createDataFrame(bins, "k int, n int, v double, w int"),
        ["k"],
        "n",
        "v",
        "w",
    )
    assert [
        value for *_, value in collect_rows(fitted_df, "k", "n", "fitted")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_table_over_broadcast_threshold_uses_salted_join(spark, how):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 1, id % 50) AS k", "id")
    lookup_df = spark.range(40).selectExpr("id AS k", "-id AS fact")
    salted_df = join_lookup_table(df, lookup_df, ["k"], how, broadcast_cells=10)
    assert (
        collect_rows(salted_df)
        == collect_rows(join_lookup_table(df, lookup_df, ["k"], how))
        == collect_rows(df.join(lookup_df, "k", how))
    )
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_splits_hot_key_across_partitions(spark, hot_key):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30 * ROWS_PER_SALT).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS k", "id"
    )
    lookup_df = spark.range(900).selectExpr("id AS k", "-id AS found")
    joined_df = skew_join(skewed_df, lookup_df, ["k"], "left")
    agg_exprs = ("count(*)", "count(found)", "sum(found * id)")
    assert joined_df.columns == ["k", "id", "found"]
    assert collect_rows(joined_df.selectExpr(*agg_exprs)) == collect_rows(
        skewed_df.join(lookup_df, "k", "left").selectExpr(*agg_exprs)
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .where(f"k <=> {hot_key}")
        .groupBy("task")
        .count()
    )
    assert (
        max(count for _, count in collect_rows(partition_counts_df)) < 3 * ROWS_PER_SALT
    )


def test_keep_max_per_key_preserves_entire_row(spark):
    df = spark.createDataFrame(
        [(1, None, "a", 1), (1, 2, None, 1), (1, 1, "z", 1)],
        "k int, rank int, text string, n int",
    )
    assert collect_rows(keep_max_per_key(df, ["k"], ["rank"], n=F.sum("n"))) == [
        (1, 2, None, 3)
    ]


def test_all_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    numbered_df = number_all(
        session.range(500).selectExpr("id * 7 % 500 AS value"), ["value"]
    )
    assert collect_rows(numbered_df) == [(n, n + 1) for n in range(500)]


def test_covering_interval_aggregates_match_range_join(spark):
    rng = Random(8)
    intervals = [
        (1, start, rng.choice([None, start + rng.randint(1, 30)]), n)
        for n, start in enumerate(rng.choices(range(33), k=60))
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key int, at long, until long, total long"
    ).selectExpr("*", "total AS least")
    points_df = spark.range(33).selectExpr("1 AS key", "id AS at")
    result_df = aggregate_covering_intervals(
        points_df,
        intervals_df,
        ["key"],
        "at",
        "until",
        {"total": F.sum, "least": F.min},
    )
    covering_values = [
        [n for _, start, end, n in intervals if start <= point < (end or 99)]
        for point in range(33)
    ]
    assert collect_rows(result_df, "at", "total", "least") == [
        (point, sum(values) if values else None, min(values, default=None))
        for point, values in enumerate(covering_values)
    ]


def test_lookup_table_over_broadcast_threshold_patches_rows_matching_condition(spark):
    lookup = LookupTable(
        spark.range(6).selectExpr("id", "id * 10 AS patch"), ["id"], broadcast_cells=0
    )
    assert collect_rows(lookup.patch(spark.range(3, 8), col("id") > 4)) == [
        (3, None),
        (4, None),
        (5, 50),
        (6, None),
        (7, None),
    ]
