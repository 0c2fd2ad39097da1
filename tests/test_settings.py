"""Versioned settings apply per site from their effective date, and tuned settings use only historical data."""

from __future__ import annotations

import json
from random import Random

import numpy as np
import pandas as pd
import pytest

from millrace.functions.clock import DAY, HOUR, WEEK
from millrace.jobs import settings
from millrace.operators.dated import VersionedDimension
from millrace.queries import forecasts, landed
from tests.tables import make_observation, collect_rows, utc, write_tables

pytestmark = pytest.mark.concurrent

MONDAY = utc("2024-01-01T00:00")


def make_outlook_response(
    response_id: int, site_id: int, run_at, points=("point1",)
) -> dict:
    """Build an outlook response with 16 mm of rain at each point in the hour of the run."""
    body = json.dumps(
        [{"hourly": {"time": [f"{run_at:%Y-%m-%dT%H:00}"], "precipitation": [16]}}]
        * len(points)
    )
    return dict(
        response_id=response_id,
        site_id=site_id,
        run_at=run_at,
        kind="outlook",
        points=[*points],
        body=body,
    )


def make_setting(site_id: int, valid_from, point: str, **values) -> dict:
    return {"site_id": site_id, "valid_from": valid_from, "point": point, **values}


@pytest.mark.parametrize("step", [HOUR, 3 * DAY, WEEK])
@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_as_of_join_attaches_latest_revision_per_key(spark, broadcast_cells, step):
    rng = Random(0)
    days = [None, *(MONDAY + n * DAY for n in range(9))]
    dimension_rows = [
        (rng.randrange(3), rng.choice(days[:-1:2]), rng.choice("ab"), n)
        for n in range(20)
    ]
    fact_rows = [(site_id, event_time) for site_id in range(4) for event_time in days]
    dimension_df = spark.createDataFrame(
        dimension_rows, "site_id long, valid_from timestamp, name string, n int"
    )
    dimension = VersionedDimension(
        dimension_df, ["site_id"], "name", broadcast_cells, step
    )
    joined_df = dimension.attach_to(
        spark.createDataFrame(fact_rows, "site_id long, at timestamp"), "at"
    )

    def get_expected_row(site_id, event_time):
        valid_from = max(
            (
                day
                for key, day, _, _ in dimension_rows
                if key == site_id and day and event_time and day <= event_time
            ),
            default=None,
        )
        revision_entries = [
            (name, n)
            for key, day, name, n in dimension_rows
            if valid_from and (key, day) == (site_id, valid_from)
        ]
        return site_id, event_time, valid_from, dict(revision_entries).get("a")

    assert collect_rows(
        joined_df.selectExpr("site_id", "at", "valid_from", "revision['a'].n")
    ) == [get_expected_row(*row) for row in fact_rows]


def test_join_candidates_stay_bounded_with_long_history_and_outlier_date(spark):
    weeks = [MONDAY + n * WEEK for n in range(500)]
    dimension_rows = [
        (site_id, week, "a", n) for site_id in (1, 2) for n, week in enumerate(weeks)
    ]
    dimension_rows.append((2, utc("9000-01-01T00:00"), "a", -1))
    dimension_df = spark.createDataFrame(
        dimension_rows, "site_id long, valid_from timestamp, name string, n int"
    )
    fact_rows = [
        (site_id, week + 3 * DAY, n)
        for site_id in (1, 2)
        for n, week in enumerate(weeks)
    ]
    fact_df = spark.createDataFrame(fact_rows, "site_id long, at timestamp, week int")
    dimension = VersionedDimension(dimension_df, ["site_id"], "name")

    assert (
        collect_rows(
            dimension.attach_to(fact_df, "at").selectExpr(
                "site_id", "at", "revision['a'].n"
            )
        )
        == fact_rows
    )
    candidate_counts = dict(
        collect_rows(dimension.candidates(fact_df, "at").groupBy("site_id").count())
    )
    # The interval before a site's first revision also falls in its first time bucket, adding one candidate.
    assert candidate_counts[1] == len(weeks) + 1 and candidate_counts[2] < 14 * len(
        weeks
    )


def test_catchment_settings_apply_per_site_from_effective_date(spark, tmp_path):
    changed_at = MONDAY + 10 * DAY
    points = ("point1", "point2", "spring")
    manual_settings = [
        *(
            make_setting(1, changed_at, "point1", travel_h=3, area_weight=1.0),
            make_setting(1, changed_at, "spring", area_weight=3.0),
        ),
        make_setting(2, MONDAY, "spring", travel_h=0, weight=2.0),
    ]
    daily_body = json.dumps(
        [
            {"daily": {"time": ["2024-01-01"], "precipitation_sum": [mm]}}
            for mm in (10, 20, 50)
        ]
    )
    runs = [(1, changed_at - HOUR), (1, changed_at), (2, changed_at)]
    outlooks = [
        make_outlook_response(n, site_id, run_at, points)
        for n, (site_id, run_at) in enumerate(runs)
    ]
    daily_responses = [
        {
            **row,
            "response_id": 10 + row["response_id"],
            "kind": "daily",
            "body": daily_body,
        }
        for row in outlooks
    ]
    rain = {
        f"forecast_rain_point{number}_{hours}h_mm": 6.0
        for number in (1, 2)
        for hours in (6, 24)
    }
    observations = [
        {**make_observation(n, run_at, **rain), "site_id": site_id}
        for n, (site_id, run_at) in enumerate(runs)
    ]
    source = write_tables(
        tmp_path,
        catchment_settings=manual_settings,
        weather_responses=outlooks + daily_responses,
        observations=observations,
    )

    arrivals_df = forecasts.rain_arrival_index(spark, source)
    summary_df = arrivals_df.groupBy("response_id").agg(
        {"arrival_at": "max", "rain_index": "sum"}
    )
    assert collect_rows(
        summary_df, "response_id", "max(arrival_at)", "sum(rain_index)"
    ) == [
        (0, changed_at + 37 * HOUR, pytest.approx(16 * 2.3)),
        (1, changed_at + 11 * HOUR, pytest.approx(16 * 1.2)),
        (2, changed_at + 8 * HOUR, 16 * 2),
    ]
    assert collect_rows(landed.area_rain_daily(spark, source), "run_at", "area_mm") == [
        (changed_at - HOUR, 13),
        (changed_at, 40),
    ]
    assert collect_rows(
        forecasts.travel_shifted_rain(spark, source),
        "obs_id",
        "points_used",
        "day1_mm",
        "day2_mm",
    ) == [
        (0, 2, 0, pytest.approx(6 * 2.3)),
        (1, 1, pytest.approx(6 * 1.2), 0),
        (2, 0, None, None),
    ]


def reference_tuned_lags(target: pd.Series, rain_series: np.ndarray) -> list[int]:
    """Tune the three lags by coordinate ascent, recomputing each correlation from scratch."""

    def score_lags(lags):
        total_rain = sum(
            np.pad(rain, (48, 0))[target.index + 48 - lag]
            for rain, lag in zip(rain_series, lags)
        )
        return (
            np.corrcoef(total_rain, target)[0, 1]
            if len(target) > 2 and np.ptp(total_rain)
            else 0
        )

    lags, previous_lags = [30, 22, 6], None
    while lags != previous_lags:
        previous_lags = list(lags)
        for k in range(3):
            scores = np.array(
                [score_lags([*lags[:k], lag, *lags[k + 1 :]]) for lag in range(49)]
            )
            best_lag = int(np.argmax(scores >= scores.max() - 1e-9))
            lags[k] = best_lag if scores[best_lag] > scores[lags[k]] + 1e-9 else lags[k]
    return lags
