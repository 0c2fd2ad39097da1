"""Loading a store incrementally gives the same result as a full rebuild."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path
from random import Random

import pytest

from millrace import layout
from millrace.jobs import sensor
from millrace.session import run_concurrently
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.tables import append_rows, utc, write_tables

pytestmark = pytest.mark.concurrent

START = utc("2024-01-01T00:00")


def split_randomly(rows: list[dict], rng: Random) -> list[list[dict]]:
    shuffled = rng.sample(rows, len(rows))
    return [shuffled[::2], shuffled[1::2]]


def test_incremental_load_matches_full_rebuild_regardless_of_arrival_order(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    rng = Random(0)
    source = write_tables(tmp_path / "in")
    batches_by_table = {
        name: split_randomly(tables[name], rng)
        for name in ("wave_readings", "wave_pages", "wave_uploads")
    }
    for step, job in enumerate((sensor.refresh, sensor.import_uploads)):
        for name, batches in batches_by_table.items():
            append_rows(source, name, *batches[step])
        job(spark, source, f"{tmp_path}/stepwise")
    outputs = (f"{tmp_path}/stepwise", f"{tmp_path}/rebuilt")
    incremental, rebuilt = run_concurrently(
        spark,
        *(
            partial(sensor.publish_calendar, spark, source, output)
            for output in outputs
        ),
    )
    assert_same_rows(incremental.rows, rebuilt.rows)
    for name, report_df in rebuilt.reports.items():
        assert_same_rows(incremental.reports[name], report_df)
        assert not report_df.isEmpty()


def make_collector_file(
    file_id: int, rows: list[dict], *extra_lines: str, site_id: int = 1
) -> dict:
    header = layout.COLUMNS[
        : 1 + max(map(layout.COLUMNS.index, ("gauge5_q_m3s", "gauge6_q_m3s")))
    ]
    lines = [
        ",".join(header),
        *(",".join(str(row.get(name, "")) for name in header) for row in rows),
        *extra_lines,
    ]
    return {
        "file_id": file_id,
        "site_id": site_id,
        "file_name": f"{file_id}.csv",
        "content": "\n".join(lines),
    }
