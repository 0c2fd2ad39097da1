"""Check that jobs sharing a store see each other's writes and process data incrementally."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from millrace.jobs import sensor
from millrace.plans.canal_forecast import near_forecast
from millrace.queries.sensor import wave_series_summary
from millrace.sinks.store import Store
from millrace.sources.tables import Tables
from millrace.streaming.river import FloodAlerts, NearForecast
from tests.compare import assert_same_rows, to_pandas
from tests.tables import (
    CHANNELS,
    make_gauge_page,
    make_height_lines,
    append_rows,
    make_live_page,
    format_local_time,
    make_report_page,
    collect_rows,
    utc,
)
from tests.tables import write_file, write_tables

pytestmark = pytest.mark.concurrent

NOW = utc("2024-01-20T12:00")
POINT_COLUMNS = ("site_id", "metric", "measured_at", "reading", "origin")


def write_initial_source(folder: Path) -> str:
    """Write source tables with one live page and no observations, and return the directory path."""
    for table in ("weather_responses", "wave_pages"):
        write_file(folder / f"{table}.parquet/none.parquet", table, [])
    write_file(
        folder / "gauge_pages.parquet/first.parquet",
        "gauge_pages",
        [make_live_page(1, NOW)],
    )
    write_file(folder / "channels.parquet", "channels", CHANNELS)
    return str(folder)


def make_history_page(gauge: int) -> dict:
    """Build a history page with one flood event that lags two hours between consecutive gauges."""
    rows = [
        (
            format_local_time(NOW - n * QUARTER_HOUR, "%d.%m.%Y %H:%M"),
            "12" if 0 <= n - 8 * (8 - gauge) < 6 else "4,5",
        )
        for n in range(100)
    ]
    return {
        **make_live_page(gauge, NOW + HOUR, f"gauge{gauge}_q_m3s"),
        "history_days": 2,
        "html": make_gauge_page(rows),
    }


@pytest.mark.parametrize(
    "jobs",
    [(sensor.refresh, sensor.import_uploads), (sensor.import_uploads, sensor.refresh)],
)
def test_page_takes_precedence_over_later_upload_across_job_orders_and_reruns(
    spark, tmp_path, jobs
):
    content = json.dumps([{"time": NOW.isoformat(), "percent": 44}])
    upload = {
        "upload_id": 1,
        "site_id": 1,
        "uploaded_at": NOW + DAY,
        "file_name": "a",
        "content": content,
    }
    source = write_tables(
        tmp_path / "in",
        wave_uploads=[upload],
        wave_pages=[make_report_page(1, NOW, [20])],
    )
    results = {job: job(spark, source, f"{tmp_path}/store") for job in jobs * 2}
    assert collect_rows(
        results[sensor.refresh].rows.where("metric = 'height'"), "reading", "origin"
    ) == [(20, "page")]
    assert collect_rows(
        wave_series_summary(spark, f"{tmp_path}/store"), "metric", "max_reading"
    ) == [("height", 20), ("temperature", 9)]


@pytest.mark.parametrize(
    "pattern", [[30, 31, 32, 80, 33], [20, 70]], ids=["calm", "flapping"]
)
def test_incremental_refresh_parses_and_writes_only_new_page(spark, tmp_path, pattern):
    readings = make_height_lines(
        NOW - 20 * DAY - 5 * MINUTE, pattern * (20 * 288 // len(pattern))
    )
    pages = [
        make_report_page(1, NOW + HOUR, [20, 80]),
        make_report_page(2, NOW + HOUR + 10 * MINUTE, [21, 22]),
    ]
    pages[0]["fetched_at"] = pages[1]["fetched_at"]
    source = write_tables(tmp_path / "in", wave_readings=readings, wave_pages=pages[:1])
    store_path = tmp_path / "store"
    sensor.refresh(spark, source, str(store_path))
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in store_path.glob("wave_*/batch=*/*/part-*")
    }

    append_rows(source, "wave_pages", pages[1])
    assert collect_rows(
        sensor.parse_new_pages(Tables(spark, source), Store(spark, str(store_path))),
        "page_id",
    ) == [(2,)]
    updated_df = sensor.refresh(spark, source, str(store_path)).rows
    assert_same_rows(
        updated_df.select(*POINT_COLUMNS),
        sensor.refresh(spark, source, f"{tmp_path}/rebuilt").rows.select(
            *POINT_COLUMNS
        ),
    )
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    [new_partition] = store_path.glob("wave_heights/batch=1/period=*")
    assert {
        measured_at.date()
        for measured_at in pq.read_table(new_partition)["measured_at"].to_pylist()
    } == {NOW.date()}
