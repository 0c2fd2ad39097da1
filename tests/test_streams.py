"""Check that streams converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array

from millrace.functions.clock import DAY, MINUTE, QUARTER_HOUR
from millrace.plans.waves import with_time_key
from millrace.queries.collector import collect_runs
from millrace.streaming import notices, river, sensor
from tests.compare import assert_same_rows, run_sql_query
from tests.tables import (
    make_height_lines,
    format_local_time,
    make_observation,
    collect_rows,
    utc,
    write_file,
    write_tables,
)

CHUNK = 2 * DAY


def stop(*_):
    raise RuntimeError("made-up stop")


def write_stream_input(stream, file_number: int, rows: list[dict]) -> None:
    write_file(
        Path(stream.tables.path(stream.follows)) / f"landed-{file_number}.parquet",
        stream.follows,
        rows,
    )


def to_comparable_table(stream, result_df):
    if isinstance(stream, sensor.WaveRefresh):
        result_df = with_time_key(result_df).select(
            "site_id", "metric", "measured_at", "time_key", "reading", "origin"
        )
    return result_df.toArrow()


@pytest.mark.concurrent
def test_alerts_update_on_reading_after_long_gap_and_on_first_gauge_timestamp(
    spark, tmp_path
):
    start = utc("2024-01-01T00:00")

    def make_row(obs_id, collected_at, flow, **overrides):
        return {
            "obs_id": obs_id,
            "site_id": 1,
            "collected_at": collected_at.isoformat(),
            "gauge1_q_m3s": flow,
            **overrides,
        }

    source = write_tables(
        tmp_path / "in",
        observations=[make_row(n, start + n * QUARTER_HOUR, 2.0) for n in range(20)],
    )
    stream = river.FloodAlerts(spark, source, f"{tmp_path}/store", CHUNK)
    assert stream.catch_up().isEmpty()

    write_stream_input(stream, 1, [make_row(20, start + 60 * DAY, 1e5)])
    assert collect_rows(stream.catch_up(), "slot") == [
        (start + n * QUARTER_HOUR,) for n in range(20, 24)
    ]

    write_stream_input(
        stream,
        2,
        [
            make_row(
                21,
                start + 200 * DAY,
                2.0,
                gauge1_q_time=format_local_time(start + 200 * DAY),
            )
        ],
    )
    assert stream.catch_up().isEmpty()


@pytest.mark.concurrent
def test_one_late_reading_reclassifies_a_week_of_artifacts(spark, tmp_path):
    start = utc("2024-01-01T00:00")
    alternating_readings = [
        {
            "line_id": n,
            "site_id": 1,
            "metric": "height",
            "time_text": format_local_time(start + n * 5 * MINUTE),
            "reading": 20 + n % 2 * 50,
        }
        for n in range(2200)
    ]
    source = write_tables(tmp_path / "in", wave_readings=alternating_readings[1:])
    stream = sensor.SurfSessions(spark, source, f"{tmp_path}/store", CHUNK)
    assert collect_rows(stream.catch_up(), "latest") == [(False,)] * 7 + [(True,)]

    write_stream_input(stream, 1, alternating_readings[:1])
    assert stream.catch_up().isEmpty() and stream.last_slots.read().isEmpty()


def read_batch_rows(store_path: Path, table: str, batch_id: int) -> list[dict]:
    partition_paths = store_path.glob(f"{table}/batch={batch_id}/period=*")
    return [row for path in partition_paths for row in pq.read_table(path).to_pylist()]


@pytest.mark.concurrent
def test_one_new_reading_writes_one_point_and_one_artifact(spark, tmp_path):
    start = utc("2024-01-01T10:00")
    site1_readings = [
        row
        for day in range(9)
        for row in make_height_lines(start + day * DAY, [20, 80, 20], 3 * day)
    ]
    readings = [
        *(
            {**row, "line_id": -1 - row["line_id"], "site_id": 2}
            for row in site1_readings
        ),
        *site1_readings,
    ]
    stream = sensor.SurfSessions(
        spark,
        write_tables(tmp_path / "in", wave_readings=readings[:-1]),
        f"{tmp_path}/store",
    )
    stream.catch_up()
    write_stream_input(stream, 1, readings[-1:])
    stream.catch_up()
    assert stream.blocks.read().count() == 18
    assert [
        len(read_batch_rows(tmp_path / "store", table, 1))
        for table in ("points", "blocks", "sessions")
    ] == [1, 1, 0]


@pytest.mark.concurrent
def test_scope_expands_over_contiguous_intervals_per_site_and_stops_at_gap(
    spark, tmp_path
):
    stream = sensor.SurfSessions(spark, f"{tmp_path}/in", f"{tmp_path}/store", CHUNK)
    start = utc("1970-01-01T00:00")
    schema = "site_id bigint, first_at timestamp, last_at timestamp"
    intervals = [
        (site_id, start + n * CHUNK, start + (n + 1) * CHUNK)
        for site_id in (1, 2)
        for n in (*range(8), 50)
    ]
    table = stream.table("spans", schema, ["site_id", "first_at"], "first_at")
    table.replace(spark.createDataFrame(intervals, schema), None)
    scope_df = spark.createDataFrame([(1, 0), (2, 30)], "site_id bigint, chunk bigint")
    expanded_scope = set(
        collect_rows(
            stream.until_calm(scope_df, table, array("first_at", "last_at")),
            "site_id",
            "chunk",
        )
    )
    assert (
        {(1, n) for n in range(9)}
        <= expanded_scope - {(2, 30)}
        <= {(1, n) for n in range(20)}
    )


@pytest.mark.concurrent
def test_one_new_observation_writes_only_changed_rows_to_flood_tables(spark, tmp_path):
    start = utc("2024-01-01T00:00")

    def make_row(site_id, n):
        flows = {
            f"gauge{gauge}_q_m3s": 1.0 + 4 * (0 <= n % 288 - 8 * gauge < 6)
            for gauge in (5, 6)
        }
        return {
            **make_observation(site_id * 10_000 + n, start + n * QUARTER_HOUR, **flows),
            "site_id": site_id,
        }

    rows = [make_row(site_id, n) for site_id in (2, 1) for n in range(5 * 288)]
    stream = river.FloodChains(
        spark, write_tables(tmp_path / "in", observations=rows), f"{tmp_path}/store"
    )
    assert stream.catch_up().count() == 20
    write_stream_input(
        stream,
        1,
        [{**make_row(1, 4 * 288 + 50), "obs_id": 99_999, "gauge6_q_m3s": 9.0}],
    )
    assert collect_rows(stream.catch_up().where("peak_q = 9"), "lag_h") == [(2.5,)]
    row_counts = {
        table: len(read_batch_rows(tmp_path / "store", table, 1))
        for table in ("readings", "occupied", "pieces", "waves")
    }
    assert row_counts == {"readings": 1, "occupied": 2, "pieces": 1, "waves": 1}


def rechain_with_late_rows(
    spark, tmp_path, initial_rows: list[dict], late_rows: list[dict]
):
    """Return the flood waves before and after ingesting late rows, and the number of chunks recomputed."""
    source = write_tables(tmp_path / "in", observations=initial_rows)
    captured_scopes = []
    stream = river.FloodChains(spark, source, f"{tmp_path}/store", CHUNK)
    before_df = stream.catch_up()

    def capture_scope(stale_df):
        captured_scopes.append(river.FloodChains.spells_around(stream, stale_df))
        return captured_scopes[-1]

    stream.spells_around = capture_scope
    write_stream_input(stream, 1, late_rows)
    after_df = stream.catch_up()
    assert_same_rows(after_df, run_sql_query("stream_flood_chains", source))
    return before_df, after_df, captured_scopes[0].count()
