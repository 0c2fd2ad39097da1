"""The export's task count scales with the number of sensor lines, regardless of the session's partition count."""

from __future__ import annotations

import csv
import random

from millrace.functions.clock import MINUTE
from millrace.jobs import sensor
from millrace.plans import waves
from tests.plans import executed_plans
from tests.tables import (
    make_height_lines,
    format_local_time,
    collect_rows,
    utc,
    write_tables,
)

START = utc("2024-01-15T00:00")


def test_lines_are_aggregated_only_after_a_single_shuffle(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", wave_readings=make_height_lines(START, [40.0, 41.0])
    )
    with executed_plans() as plans:
        sensor.normalize_series(spark, source, f"{tmp_path}/out")
    [plan] = [plan for plan in plans if "min_by" in plan]
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Sort" in after_shuffle and "Aggregate" not in before_shuffle


def test_long_series_is_exported_as_sorted_part_files_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(waves, "MOST_LINES_PER_TASK", 200, raising=False)
    heights = [float(n) for n in range(1500)]
    lines = make_height_lines(START, heights) + make_height_lines(
        START, [-1.0] * len(heights), first_id=len(heights)
    )
    random.Random(1).shuffle(lines)
    source = write_tables(tmp_path / "in", wave_readings=lines)
    points_df = sensor.normalize_series(spark, source, f"{tmp_path}/out").rows

    timestamps = [START + n * 5 * MINUTE for n in range(len(heights))]
    assert collect_rows(points_df, "measured_at", "reading", "line_count") == [
        (*point, 2) for point in zip(timestamps, heights)
    ]
    files = sorted((tmp_path / "out/wave_series").glob("part-*"))
    parts = [list(csv.DictReader(file.read_text().splitlines())) for file in files]
    assert max(map(len, parts)) <= 200
    assert [row["time"] for part in parts for row in part] == [
        f"{format_local_time(ts)}+01:00" for ts in timestamps
    ]
