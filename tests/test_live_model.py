"""Tests for the live wave model: forecast branches, per-site fitted curves and out-of-sample accuracy."""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from millrace.functions.clock import DAY, HOUR, QUARTER_HOUR
from millrace.plans.live_model import LiveModel
from millrace.queries import forecasts
from tests.compare import to_local_time, table, to_pandas
from tests.plans import get_physical_plan
from tests.tables import (
    format_local_time,
    make_observation,
    collect_rows,
    utc,
    write_tables,
)

pytestmark = pytest.mark.concurrent

START = utc("2024-01-01T00:00")
CUTOFF = START + 24 * DAY + 9 * HOUR


def test_live_model_forecasts_flood_and_recession(spark, tmp_path):
    now = utc("2024-01-20T12:00")
    timestamps = [now - n * QUARTER_HOUR for n in range(5 * 96)]
    observations = [
        {
            "obs_id": n,
            "site_id": 1,
            "collected_at": ts.isoformat(),
            "gauge6_q_m3s": 6.0,
            "gauge2_q_m3s": 30.0 if now - ts < 2 * HOUR else 10.0,
        }
        for n, ts in enumerate(timestamps)
    ]
    # A river flow of 6 m³/s maps to a canal flow of 7.6 m³/s and a height of 31.67 cm; this sensor has a +5 cm bias.
    heights = [
        {
            "line_id": n,
            "site_id": 1,
            "metric": "height",
            "time_text": format_local_time(ts),
            "reading": 7.6 * 50 / 12 + 5,
        }
        for n, ts in enumerate(timestamps)
    ]
    source = write_tables(tmp_path, observations=observations, wave_readings=heights)
    forecast_pdf = to_pandas(forecasts.live_wave_model(spark, source)).sort_values(
        "slot"
    )
    branches = dict(list(forecast_pdf.groupby("branch")))

    assert len(forecast_pdf) == 6 * 96 + 1
    assert list(forecast_pdf["branch"].drop_duplicates()) == [
        "gauge",
        "upstream",
        "recession",
    ]
    assert forecast_pdf["correction_cm"].to_numpy() == pytest.approx(5)
    assert (branches["gauge"]["river_q"] == 6).all() and not branches["gauge"][
        "surfable"
    ].any()
    assert branches["upstream"]["river_q"].max() == pytest.approx(18)
    assert (
        branches["upstream"]["travel_h"].min()
        < 4.5
        < branches["gauge"]["travel_h"].min()
    )
    recession_flows = branches["recession"]["river_q"]
    assert (
        recession_flows.is_monotonic_decreasing and recession_flows.between(6, 18).all()
    )
    assert set(
        to_local_time(forecast_pdf[forecast_pdf["surfable"]]["slot"]).dt.hour
    ) == set(range(8, 20))


def test_live_model_outperforms_fixed_forecast_out_of_sample(spark, sample_folder):
    live_pdf = to_pandas(forecasts.live_wave_model(spark, sample_folder)).sort_values(
        ["site_id", "slot"]
    )
    assert not live_pdf.duplicated(["site_id", "slot"]).any()
    live_pdf["an_hour_ahead_cm"] = live_pdf["model_cm"] + live_pdf.groupby("site_id")[
        "correction_cm"
    ].shift(4)
    fixed_pdf = table("wave_height_forecast", sample_folder).rename(
        columns={"forecast_cm": "fixed_cm"}
    )
    joined_pdf = live_pdf.merge(fixed_pdf, on=["site_id", "slot"]).dropna(
        subset=["measured_cm", "an_hour_ahead_cm"]
    )
    mae = (
        joined_pdf[["an_hour_ahead_cm", "fixed_cm"]]
        .sub(joined_pdf["measured_cm"], axis=0)
        .abs()
        .mean()
    )
    assert len(joined_pdf) > 1000
    assert mae["an_hour_ahead_cm"] < 0.7 * mae["fixed_cm"]


def test_every_site_with_an_issue_time_has_rows_and_a_status(spark, tmp_path):
    def make_row(site_id, n, **flows):
        return {
            **make_observation(site_id * 10_000 + n, START + n * HOUR, **flows),
            "site_id": site_id,
        }

    hours = range(25 * 24)
    rows = [
        *(
            make_row(
                1,
                n,
                gauge2_q_m3s=4.0 if n < 300 else 6.0,
                gauge6_q_m3s=8.0 if n < 120 else None,
            )
            for n in hours
        ),
        make_row(2, 0),
        *(make_row(3, n, gauge6_q_m3s=0.001) for n in hours),
    ]
    forecast_df = forecasts.live_wave_model(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert collect_rows(
        forecast_df.where("slot = issued_at"),
        "site_id",
        "status",
        "gauge_at",
        "branch",
        "river_q",
        "clamped",
    ) == [
        (1, "stale", START + 119 * HOUR, "upstream", 12.0, False),
        (2, "no_gauge", None, None, None, False),
        (3, "ok", START + hours[-1] * HOUR, "gauge", 0.001, True),
    ]


def test_issue_times_explode_without_shuffle_and_partitions_scale_with_history(spark):
    def make_empty_df(columns: str):
        return spark.createDataFrame(
            [], f"site_id bigint, period timestamp, {columns}"
        ).limit(0)

    period_schema = (
        "site_id bigint, period timestamp, first_issue timestamp, last_issue timestamp"
    )
    periods_df = spark.createDataFrame(
        [(site_id, START, START, START + 7 * DAY) for site_id in range(10_000)],
        period_schema,
    )
    fit_columns = "t10_h b knot_flow_q fitted_q knot_canal_q fitted_cm base_q flow_ratio last_q".split()
    model = LiveModel(
        periods_df,
        make_empty_df(
            "slot timestamp, main_q double, upstream_q double, height_cm double"
        ),
        make_empty_df("known_at timestamp, arrival_at timestamp, rain_index double"),
        make_empty_df(
            ", ".join(
                [
                    "up_gauge int",
                    "last_at timestamp",
                    *(f"{name} double" for name in fit_columns),
                ]
            )
        ),
        [(0.0, 0.0), (12.0, 50.0)],
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)",
        get_physical_plan(model.forecasts([24, 96], HOUR)),
    )
    assert [keys for keys, _ in shuffles if "issue#" in keys] == []
    assert max(int(num_partitions) for _, num_partitions in shuffles) > 250


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    """Return two backtests on flood data that diverges after the cutoff, and the live forecast at the cutoff."""

    def write_river_tables(post_cutoff_factor: float | None) -> str:
        def simulate_flow(ts, delay_h):
            days = (ts - delay_h * HOUR - START) / DAY
            unscaled_flow = 6 + (5 + days // 4) * math.exp(-(((days % 4 - 1) * 4) ** 2))
            return round(unscaled_flow * (post_cutoff_factor if ts > CUTOFF else 1), 2)

        def make_gauge_flows(ts):
            return {
                f"gauge{gauge}_q_m3s": simulate_flow(ts, 3 * (gauge - 2))
                for gauge in (2, 3, 6)
            }

        indexed_timestamps = list(
            enumerate(
                ts
                for n in range(29 * 96)
                if (ts := START + n * QUARTER_HOUR) <= CUTOFF or post_cutoff_factor
            )
        )
        lines = [
            (
                {"line_id": n, "site_id": 1, "time_text": format_local_time(ts)},
                0.8 * simulate_flow(ts, 16.5),
            )
            for n, ts in indexed_timestamps
        ]
        return write_tables(
            tmp_path_factory.mktemp("river"),
            observations=[
                make_observation(
                    n, ts, gauge6_q_time=format_local_time(ts), **make_gauge_flows(ts)
                )
                for n, ts in indexed_timestamps
            ],
            canal_readings=[
                {**line, "file_name": "a", "q_m3s": q} for line, q in lines
            ],
            wave_readings=[
                {**line, "metric": "height", "reading": 10 + 2 * q} for line, q in lines
            ],
        )

    runs = [
        (forecasts.live_model_backtest, 1),
        (forecasts.live_model_backtest, 2),
        (forecasts.live_wave_model, None),
    ]
    with ThreadPoolExecutor(3) as pool:
        return list(
            pool.map(lambda run: run[0](spark, write_river_tables(run[1])), runs)
        )


def test_backtest_does_not_leak_future_data(replays):
    baseline, perturbed = (
        collect_rows(backtest_df, "issued_at", "lead_h", "predicted_cm")
        for backtest_df in replays[:2]
    )
    assert (
        [row for row in baseline if row[0] <= CUTOFF]
        == [row for row in perturbed if row[0] <= CUTOFF]
        != []
    )
    assert baseline != perturbed


def test_backtest_matches_published_model_with_site_specific_curves(replays):
    backtest_df, _, live_df = replays
    published = dict(collect_rows(live_df, "slot", "forecast_cm"))
    replayed = {
        lead: cm
        for issued_at, lead, cm in collect_rows(
            backtest_df, "issued_at", "lead_h", "predicted_cm"
        )
        if issued_at == CUTOFF
    }
    assert replayed == pytest.approx(
        {lead: published[CUTOFF + lead * HOUR] for lead in (6, 12, 24)}, abs=0.25
    )
    # The default curves would map the base flow to 7.6 m³/s and 31.7 cm.
    assert collect_rows(
        live_df.where("slot = issued_at"), "estimated_canal_q", "model_cm"
    ) == [pytest.approx((4.8, 19.6), abs=0.1)]
