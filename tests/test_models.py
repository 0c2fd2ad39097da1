"""Test queries that have no exact SQL reference using error bounds, invariants, brute force and held-out accuracy."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from millrace import layout
from millrace.functions.clock import HOUR
from millrace.plans import waves
from millrace.queries import forecasts, sensor
from millrace.session import materialize
from tests.compare import to_local_time, table, to_pandas
from tests.tables import write_tables

pytestmark = pytest.mark.concurrent


def assert_within_rank_error(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


def test_monthly_step_quantiles_are_within_rank_error(spark, folder):
    heights_pdf = (
        table("wave_series_normalize", folder)
        .query("metric == 'height'")
        .sort_values(["site_id", "measured_at"])
    )
    diffs_pdf = heights_pdf.groupby("site_id")[["measured_at", "reading"]].diff()
    steps = diffs_pdf["reading"].abs()[
        diffs_pdf["measured_at"] <= pd.Timedelta(minutes=10)
    ]
    steps_by_period = {
        "all": steps,
        **dict(
            list(
                steps.groupby(
                    to_local_time(heights_pdf["measured_at"]).dt.strftime("%Y-%m")
                )
            )
        ),
    }
    actual = sensor.wave_step_quantiles_approx(spark, folder).collect()
    assert {row.period: row.step_count for row in actual} == {
        period: len(group) for period, group in steps_by_period.items()
    }
    for row in actual:
        for name, quantile in waves.STEP_QUANTILES.items():
            assert_within_rank_error(
                row[name], steps_by_period[row.period], quantile, 0.0002
            )


def tune_by_brute_force(target: pd.Series, rain_series: list[pd.Series]) -> tuple:
    lagged = [
        [
            rain.reindex(target.index - lag * HOUR, fill_value=0.0).to_numpy()
            for lag in range(49)
        ]
        for rain in rain_series
    ]

    def score(lags):
        total = sum(lagged[rain_index][lag] for rain_index, lag in enumerate(lags))
        is_degenerate = len(target) < 3 or min(np.ptp(total), np.ptp(target)) < 1e-9
        return 0.0 if is_degenerate else np.corrcoef(total, target)[0, 1]

    lags, prev_lags, passes = [30, 22, 6], None, 0
    while lags != prev_lags:
        prev_lags, passes = list(lags), passes + 1
        for rain_index in range(3):
            scores = [
                score([*lags[:rain_index], lag, *lags[rain_index + 1 :]])
                for lag in range(49)
            ]
            best_lag = next(
                lag for lag in range(49) if scores[lag] >= max(scores) - 1e-9
            )
            if scores[best_lag] > score(lags) + 1e-9:
                lags[rain_index] = best_lag
    return (
        *lags,
        pytest.approx(score([30, 22, 6]), abs=1e-9),
        pytest.approx(score(lags), abs=1e-9),
        passes,
    )


def test_seven_day_outlook_satisfies_invariants(spark, tmp_path):
    def make_row(
        obs_id, site_id, rain, collected_at="2024-03-30T10:00:00", start="2024-03-30"
    ):
        fields = {
            "obs_id": obs_id,
            "site_id": site_id,
            "collected_at": collected_at,
            layout.AREA_RAIN_START: start,
        }
        return {**fields, **dict(zip(layout.AREA_RAIN_COLUMNS, rain))}

    shower = [0, None, 12, math.nan, -3, 0, 0, 0]
    observations = [
        make_row(1, 1, [0] * 8),
        make_row(2, 1, [99] * 8, collected_at="2024-03-30T09:00:00"),
        make_row(
            3, 1, [99] * 8, collected_at="2024-03-30T11:00:00", start="2024-03-30 "
        ),
        make_row(4, 2, [99] * 8),
        make_row(5, 2, shower),
        make_row(6, 3, [*shower[:5], 40, 0, 0]),
        make_row(7, 4, [500] * 8, collected_at="2024-03-31T18:00:00"),
        make_row(8, 5, [500] * 8, collected_at="never"),
    ]
    outlook_pdf = to_pandas(
        forecasts.seven_day_outlook(
            spark, write_tables(tmp_path, observations=observations)
        )
    )
    outlook_by_site = {
        site_id: group.set_index("day_index").sort_index()
        for site_id, group in outlook_pdf.groupby("site_id")
    }
    dry, one_shower, two_showers, collected_late = (
        outlook_by_site[site_id]["chance"] for site_id in (1, 2, 3, 4)
    )

    def get_flagged_days(flag):
        return {
            site_id: list(group.index[group[flag]])
            for site_id, group in outlook_by_site.items()
        }

    assert (
        outlook_pdf["chance"].between(0, 1).all()
        and (dry == 0).all()
        and one_shower[3] > 0
    )
    assert (two_showers >= one_shower).all() and (
        two_showers[:5] == one_shower[:5]
    ).all()
    assert list(collected_late) == [0, 0, 1, 1, 1, 1, 1, 1]
    assert get_flagged_days("earliest_possible") == {1: [], 2: [3], 3: [3], 4: [2]}
    assert get_flagged_days("most_likely") == {1: [], 2: [3], 3: [6], 4: [2]}
    assert list(outlook_by_site[2]["rain_mm"].isna()) == [
        False,
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert outlook_by_site[2]["forecast_date"][7] == date(2024, 4, 6)
