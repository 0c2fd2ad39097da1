"""Tests for batch job output and recovery from partial failures."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace import session
from millrace.__main__ import main
from millrace.functions.clock import DAY, MINUTE
from millrace.jobs import sensor
from millrace.location import Location
from millrace.sinks.publish import publish, read_published
from tests.compare import assert_same_rows, run_sql_query
from tests.tables import make_height_lines, make_report_page, collect_rows, utc
from tests.tables import write_file, write_tables

NOW = utc("2023-10-29T12:00")
ARTIFACT_HEIGHTS = [20, 80, 80, 20]


class SimulatedCrash(BaseException):
    """Simulates the process being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def fail(*_, **__):
    raise RuntimeError("made-up failure")


def read_column_in_file_order(directory: Path, column: str) -> list:
    return [
        value
        for part in sorted(directory.rglob("part-*.parquet"))
        for value in pq.read_table(part)[column].to_pylist()
    ]


def read_csv_rows(directory: Path) -> list[list[str]]:
    [part] = directory.glob("part-*.csv")
    return list(csv.reader(part.read_text().splitlines()))


class TestPublishing:
    def test_failed_write_preserves_existing_table(self, spark, tmp_path):
        path = f"{tmp_path}/table"
        publish(spark.range(2), path)
        with pytest.raises(Exception, match="made-up"):
            publish(
                spark.range(9).selectExpr(
                    "if(id < 8, id, raise_error('made-up')) AS id"
                ),
                path,
            )
        assert collect_rows(spark.read.parquet(path)) == [(0,), (1,)]

    def test_recovers_from_crash_between_moves(self, spark, tmp_path, monkeypatch):
        path = f"{tmp_path}/table"
        original_move = Location.move_to
        publish(spark.range(1), path)
        publish(spark.range(2), path)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                Location,
                "move_to",
                lambda src, dst: (
                    stop() if "_staging" in str(src) else original_move(src, dst)
                ),
            )
            publish(spark.range(3), path)
        assert collect_rows(read_published(spark, path, "id bigint")) == [(0,), (1,)]
        assert read_published(spark, f"{tmp_path}/other", "id bigint") is None

    def test_failed_move_rolls_back_to_previous_version(
        self, spark, tmp_path, monkeypatch
    ):
        path = f"{tmp_path}/record"
        original_move = Location.move_to
        publish(spark.range(1), path, "json")
        monkeypatch.setattr(
            Location,
            "move_to",
            lambda src, dst: (
                fail() if "_staging" in str(src) else original_move(src, dst)
            ),
        )
        with pytest.raises(RuntimeError, match="made-up"):
            publish(spark.range(3), path, "json")
        assert collect_rows(spark.read.json(path)) == [(0,)]

    def test_cluster_requires_shared_checkpoint_dir(self, spark):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
            session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
        assert session.scratch_folder(spark).startswith(
            spark.conf.get(session.CHECKPOINT_DIR_KEY)
        )


class TestSensor:
    def test_old_artifacts_remain_until_full_history_is_cleaned(self, spark, tmp_path):
        lines = make_height_lines(NOW - 20 * DAY, ARTIFACT_HEIGHTS) + make_height_lines(
            utc("2023-10-29T00:50"), [30] * 4, first_id=10
        )
        source = write_tables(
            tmp_path / "in",
            wave_readings=lines,
            wave_pages=[make_report_page(1, NOW, ARTIFACT_HEIGHTS)],
        )

        def refresh_and_count_spikes(**options):
            return (
                sensor.refresh(spark, source, f"{tmp_path}/out", **options)
                .reports["dropped_spikes"]
                .count()
            )

        assert [
            refresh_and_count_spikes(),
            refresh_and_count_spikes(clean_all=True),
            refresh_and_count_spikes(),
        ] == [2, 4, 4]
        timestamps = read_column_in_file_order(
            tmp_path / "out/wave_heights/batch=0", "measured_at"
        )
        assert len(timestamps) == 12 and timestamps == sorted(timestamps)

    def test_page_boundary_is_rechecked_for_spikes_when_next_page_arrives(
        self, spark, tmp_path
    ):
        for run, page in enumerate(
            [
                make_report_page(1, NOW, ARTIFACT_HEIGHTS[:3]),
                make_report_page(2, NOW + 15 * MINUTE, [21]),
            ]
        ):
            write_file(tmp_path / f"{run}/wave_pages.parquet", "wave_pages", [page])

        def refresh_heights(run):
            series_df = sensor.refresh(
                spark, f"{tmp_path}/{run}", f"{tmp_path}/out"
            ).rows
            return [
                cm
                for _, cm in collect_rows(
                    series_df.where("metric = 'height'"), "measured_at", "reading"
                )
            ]

        assert refresh_heights(0) == [20, 80, 80]
        assert refresh_heights(1) == [20, 21]

    def test_import_uploads_is_idempotent(self, spark, tmp_path):
        entries = [
            {"time": (NOW + n * 5 * MINUTE).isoformat(), "percent": cm}
            for n, cm in enumerate([31, 70, 32, 33])
        ]
        upload = {
            "upload_id": 1,
            "site_id": 1,
            "uploaded_at": NOW,
            "file_name": "a",
            "content": json.dumps(entries),
        }
        source = write_tables(
            tmp_path / "in",
            wave_uploads=[upload],
            wave_readings=make_height_lines(NOW, [10, 11]),
        )
        for _ in range(2):
            result = sensor.import_uploads(spark, source, f"{tmp_path}/out")
            assert read_column_in_file_order(
                tmp_path / "out/wave_heights", "reading"
            ) == [31, 11, 32, 33]
            assert collect_rows(result.reports["upload_import"]) == [
                (1, 4, 1, 2, 11, 33, NOW, NOW + 15 * MINUTE)
            ]


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, awkward_folder, monkeypatch
):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    new_session = spark.newSession()
    monkeypatch.setattr(
        Location, "size", lambda _: 1000 * session.INPUT_BYTES_PER_PARTITION
    )
    session.configure_shuffle_partitions(new_session, awkward_folder)
    assert new_session.conf.get(config_key, None) is None
    new_session.conf.unset("spark.sql.shuffle.partitions")
    session.configure_shuffle_partitions(new_session, awkward_folder)
    assert new_session.conf.get(config_key) == "1000"


def test_cli_publishes_named_query(spark, awkward_folder, tmp_path, capsys):
    main(
        [
            "--show",
            "1",
            "query",
            "hourly_flow_means",
            awkward_folder,
            "--output",
            f"{tmp_path}/means",
        ],
        spark,
    )
    assert "mean_q" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/means"),
        run_sql_query("hourly_flow_means", awkward_folder),
    )
