"""Check that set-based queries match applying the equivalent steps sequentially."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from millrace.functions.clock import MINUTE
from millrace.jobs import sensor as sensor_jobs
from millrace.queries import forecasts, sensor
from tests.compare import to_local_time, table, to_pandas
from tests.tables import make_height_lines, collect_rows, utc, write_tables

pytestmark = pytest.mark.concurrent


def assert_frames_match(result_df, expected: pd.DataFrame, keys: list[str]) -> None:
    actual = to_pandas(result_df)
    left, right = (
        frame[actual.columns].sort_values(keys, ignore_index=True)
        for frame in (actual, expected)
    )
    assert len(right) > 0
    pd.testing.assert_frame_equal(left, right, check_dtype=False, rtol=1e-7, atol=1e-8)


def test_import_report_matches_sequential_imports(spark, folder):
    heights_by_site = defaultdict(dict)
    for row in (
        table("wave_series_normalize", folder).query("metric == 'height'").itertuples()
    ):
        heights_by_site[row.site_id][row.measured_at] = row.reading
    spikes = table("wave_isolated_spikes", folder)[["upload_id", "pos"]]
    points = (
        table("wave_upload_points", folder)
        .merge(spikes, how="left", indicator="kind")
        .sort_values("pos")
    )

    uploads = pd.read_parquet(f"{folder}/wave_uploads.parquet")
    expected_rows = []
    for upload in uploads.sort_values(["uploaded_at", "upload_id"]).itertuples():
        parsed, heights = (
            points[points["upload_id"] == upload.upload_id],
            heights_by_site[upload.site_id],
        )
        despiked = parsed[parsed["kind"] == "left_only"]
        count_before = len(heights)
        valid = despiked.dropna(subset="measured_at")
        heights.update(zip(valid["measured_at"], valid["reading"]))
        counts = (
            len(parsed),
            len(parsed) - len(despiked),
            len(despiked) - len(valid),
            len(heights) - count_before,
            len(heights),
        )
        extremes = (
            agg_func(values, default=None)
            for values in (heights.values(), heights)
            for agg_func in (min, max)
        )
        expected_rows.append((upload.upload_id, upload.site_id, *counts, *extremes))
    report_df = sensor.wave_import_report(spark, folder)
    assert_frames_match(
        report_df, pd.DataFrame(expected_rows, columns=report_df.columns), ["upload_id"]
    )


def test_calendar_matches_sequential_import_refresh_and_spike_removal(
    spark, folder, tmp_path
):
    imported = table("wave_upload_import", folder)
    pages = (
        table("wave_page_points", folder)
        .query("metric == 'height'")
        .sort_values(["fetched_at", "page_id", "pos"])
    )
    versions = [
        imported.assign(
            origin=np.where(imported["upload_id"].isna(), "stored", "upload")
        ),
        pages.assign(origin="page"),
    ]
    merged = pd.concat(versions).drop_duplicates(
        ["site_id", "measured_at"], keep="last"
    )
    readings = merged.assign(
        line_id=0,
        metric="height",
        time_text=merged["measured_at"].dt.strftime("%Y-%m-%dT%H:%MZ"),
    )
    merged_source = write_tables(tmp_path, wave_readings=readings.to_dict("records"))
    flagged = table("wave_block_spikes", merged_source).merge(
        merged[["site_id", "measured_at", "origin"]]
    )

    def group_by_site_day(df: pd.DataFrame, time_col: str = "measured_at"):
        return df.groupby(
            ["site_id", to_local_time(df[time_col]).dt.date.rename("local_day")]
        )

    despiked = flagged.query("not spike")
    sessions = group_by_site_day(table("surf_sessions", merged_source), "start_at")
    counts = {
        f"{origin}_points": group_by_site_day(
            despiked[despiked["origin"] == origin]
        ).size()
        for origin in ("stored", "upload", "page")
    }
    counts |= {
        "sessions": sessions.size(),
        "surf_minutes": sessions["duration_minutes"].sum(),
    }
    expected = (
        group_by_site_day(flagged)["spike"]
        .sum()
        .to_frame("spikes")
        .assign(
            **counts,
            mean_cm=group_by_site_day(despiked)["reading"].mean(),
            first_start=sessions["start_at"].min(),
            last_end=sessions["end_at"].max(),
            peak_cm=sessions["peak_cm"].max(),
            mean_water_c=group_by_site_day(
                table("wave_refresh", folder).query("metric == 'temperature'")
            )["reading"].mean(),
        )
    )
    assert_frames_match(
        sensor.surf_calendar(spark, folder),
        expected.fillna(dict.fromkeys(counts, 0)).reset_index(),
        ["site_id", "local_day"],
    )


def test_calendar_accepts_custom_thresholds(spark, tmp_path):
    start = utc("2024-01-20T05:00")
    source = write_tables(
        tmp_path / "in",
        wave_readings=make_height_lines(start, [40, 40, 40, 20, 40, 20, 20, 40]),
    )
    thresholds = {
        "height_cm": 35,
        "opening_hour": 6,
        "min_minutes": 10,
        "gap_minutes": 10,
    }
    calendar_df = sensor_jobs.publish_calendar(
        spark, source, f"{tmp_path}/out", **thresholds
    ).rows
    assert collect_rows(calendar_df, "sessions", "first_start", "last_end") == [
        (1, start, start + 20 * MINUTE)
    ]
