"""Files on disk are imported exactly once, regardless of file name."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from millrace.__main__ import main
from millrace.functions.clock import MICROSECOND, MINUTE
from millrace.jobs import inbox, sensor
from millrace.sinks.store import Store
from millrace.streaming.inbox import UploadInbox
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, run_sql_query
from tests.tables import make_height_lines, collect_rows, utc, write_tables

pytestmark = pytest.mark.concurrent

NOW = utc("2024-01-20T12:00")


def save(path: Path, content: bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def make_json_entries(*heights: float) -> bytes:
    points = [
        {"time": (NOW + n * 5 * MINUTE).isoformat(), "percent": cm}
        for n, cm in enumerate(heights)
    ]
    return json.dumps(points).encode()


def test_inbox_stream_matches_batch_despite_duplicates_reordering_and_restart(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    source = write_tables(tmp_path / "in", **tables)
    uploads = tables["wave_uploads"]
    Random(0).shuffle(uploads)

    def prepare_inbox(rows, file_name):
        for row in rows:
            micros = (row["uploaded_at"] - utc("1970-01-01T00:00")) // MICROSECOND
            path = f"inbox/site_id={row['site_id']}/upload_id={row['upload_id']},uploaded_at={micros},{file_name}"
            save(Path(source) / path, row["content"].encode())
        return UploadInbox(spark, source, f"{tmp_path}/store")

    def process_batch_then_fail(batch_df, batch_id):
        UploadInbox.absorb(failing_stream, batch_df, batch_id)
        raise RuntimeError("made-up stop")

    prepare_inbox(uploads[::2], "page.html").catch_up()
    failing_stream = prepare_inbox(uploads, "copy.json.gz")
    failing_stream.absorb = process_batch_then_fail
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        failing_stream.catch_up()
    points_df = prepare_inbox([], "").catch_up()

    expected_points = run_sql_query("wave_upload_points", source).drop_columns(
        "uploaded_at"
    )
    assert_same_rows(points_df.select(expected_points.column_names), expected_points)
    heights_df = Store(spark, f"{tmp_path}/store").heights.read()
    expected_heights = run_sql_query("wave_upload_import", source).drop_columns(
        "time_key"
    )
    assert_same_rows(
        heights_df.selectExpr(
            "site_id", "measured_at", "reading", "delivery_id AS upload_id"
        ),
        expected_heights,
    )
    stored_df = points_df.where("outcome = 'stored'").select(
        expected_heights.column_names
    )
    assert_same_rows(
        stored_df, expected_heights.filter(expected_heights["upload_id"].is_valid())
    )
    assert set(collect_rows(points_df, "outcome")) == {
        ("spike",),
        ("bad_time",),
        ("stored",),
        ("replaced",),
    }


def test_manual_import_deduplicates_by_content_and_quarantines_invalid_files(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in", wave_readings=make_height_lines(NOW, [10, 11])
    )
    output = f"{tmp_path}/store"
    import_dir = tmp_path / "saved files"
    content = make_json_entries(31, 70, 32)
    for file_name in ("Größe (1)+.txt", "again.html"):
        save(import_dir / "site_id=1" / file_name, content)
    invalid_files = {
        save(import_dir / "site_id=1/nothing 100%.json", b""): "empty_file",
        save(
            import_dir / "site_id=1/photo.json", b"\xff\xd8\xff\x00"
        ): "unknown_format",
        save(import_dir / "site_id=1/cut.json", content[:-9]): "invalid_json",
        save(import_dir / "stray.json", make_json_entries(50)): "no_site",
    }
    for _ in range(2):
        result = inbox.import_files(spark, source, output, path=str(import_dir))
        assert collect_rows(result.rows, "pos", "file_bytes", "outcome") == [
            (0, len(content), "stored"),
            (1, len(content), "spike"),
            (2, len(content), "stored"),
        ]
        assert collect_rows(
            result.reports["upload_import"], "points_read", "points_added"
        ) == [(3, 1)]
    quarantined = collect_rows(
        spark.read.parquet(f"{output}/quarantine/wave_uploads"), "file_name", "reason"
    )
    assert quarantined == sorted(
        (f"file:{path}", reason) for path, reason in invalid_files.items()
    )

    main(
        [
            "--show",
            "0",
            "import-files",
            source,
            output,
            f"{import_dir}/stray.json",
            "--site-id",
            "2",
        ],
        spark,
    )
    assert collect_rows(Store(spark, output).heights.read(), "site_id", "reading") == [
        (1, 11),
        (1, 31),
        (1, 32),
        (2, 50),
    ]
    assert sensor.upload_ledger(Store(spark, output)).recorded().count() == 6
