"""Tests for reading files and landed documents. All malformed input is synthetic."""

from __future__ import annotations

import json
import math
import os

import pytest

from millrace import layout
from millrace.jobs import sensor
from millrace.queries import landed
from millrace.sinks.publish import read_published_csv
from millrace.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.tables import make_gauge_page, collect_rows, utc, write_tables

pytestmark = pytest.mark.concurrent

RUN_AT = utc("2024-01-05T09:00:20.25")
TIMESTAMP_TEXT = "2024-01-05T10:00:00"


def make_page(page_id, channel, html, **overrides):
    return {
        "page_id": page_id,
        "site_id": 1,
        "run_at": RUN_AT,
        "channel": channel,
        "html": html,
        **overrides,
    }


def make_response(response_id, kind, points, body, **overrides):
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "site_id": 1,
        "run_at": RUN_AT,
        "kind": kind,
        "points": points,
        "body": body_text,
        **overrides,
    }


def write_csv(folder, file_name, text, mtime=None):
    path = folder / "site_id=1" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    if mtime:
        os.utime(path, (mtime, mtime))
    return str(folder)


def test_layout_matches_stored_observation_schema(spark, sample_folder):
    assert Tables(spark, sample_folder).stored_columns("observations") == [
        "obs_id",
        "site_id",
        *layout.COLUMNS,
    ]
    assert (len(layout.CHANNELS), len(layout.TIME_COLUMNS)) == (62, 22)


def test_page_diagnosis_filters_by_station(spark, tmp_path):
    html = make_gauge_page([("05.01.2024 10:00", "1")])
    source = write_tables(
        tmp_path,
        gauge_pages=[
            make_page(1, "gauge1_w_cm", html),
            make_page(2, "gauge2_w_cm", html),
        ],
    )
    diagnosis_df = landed.page_diagnosis(spark, source, "gauge2")
    assert collect_rows(diagnosis_df, "page_id", "table_no", "chosen") == [
        (2, 0, False),
        (2, 1, True),
    ]


def test_migration_matches_line_by_line_parsing(spark, sample_folder):
    def parse_field(column, text):
        if column not in layout.CHANNELS:
            return text or None
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    expected = []
    for file in Tables(spark, sample_folder).observation_files.collect():
        header, *lines = [line.split(",") for line in file.content.splitlines()] or [
            [""]
        ]
        if tuple(header) == layout.COLUMNS[: len(header)]:
            expected += [
                (
                    file.file_id,
                    line_number,
                    file.site_id,
                    *map(
                        parse_field, layout.COLUMNS, fields + [""] * len(layout.COLUMNS)
                    ),
                )
                for line_number, fields in enumerate(lines, start=2)
                if fields != [""] and not any(fields[len(header) :])
            ]
    assert collect_rows(
        landed.observation_file_migration(spark, sample_folder)
    ) == sorted(expected)
    accepted_df = landed.observation_file_audit(spark, sample_folder).where(
        "status IN ('current', 'migrated')"
    )
    assert collect_rows(accepted_df.selectExpr("sum(data_lines - overlong_lines)")) == [
        (len(expected),)
    ]


def test_json_parsing_rejects_trailing_content_and_allows_duplicate_keys(
    spark, tmp_path
):
    location_json = '{"current": {"precipitation": 1}}'
    bodies = [
        '{"current": {"precipitation": 1, "precipitation": 2, "temperature_2m": "3"}}',
        *(
            f"{location_json}{suffix}"
            for suffix in (
                '],"x":[1',
                ',"x":1',
                f",{location_json}",
                "}",
                '],"value":[{}',
            )
        ),
    ]
    responses = [
        make_response(n, "current", [f"point{n}"], body)
        for n, body in enumerate(bodies)
    ]
    weather_df = landed.weather_current(
        spark, write_tables(tmp_path, weather_responses=responses)
    )
    assert collect_rows(weather_df, "point", "rain_mm", "temp_c") == [
        ("point0", 2.0, None)
    ]


def test_exported_series_round_trips_through_csv(spark, awkward_folder, tmp_path):
    points_df = sensor.normalize_series(spark, awkward_folder, str(tmp_path)).rows
    exported_df = read_published_csv(
        spark, f"{tmp_path}/wave_series", sensor.EXPORT_SCHEMA
    )
    assert_same_rows(
        exported_df,
        points_df.selectExpr(
            "site_id", "metric", "time_key AS time", "reading AS value"
        ),
    )
