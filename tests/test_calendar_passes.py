"""Tests that the surf calendar job avoids redundant passes over the sensor history."""

from __future__ import annotations

from millrace.jobs import sensor
from millrace.sinks.store import Store
from millrace.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.plans import executed_plans
from tests.tables import collect_rows


def test_single_update_matches_import_followed_by_refresh(
    spark, awkward_folder, tmp_path
):
    single_pass_store = Store(spark, f"{tmp_path}/at_once")
    stepwise_store = Store(spark, f"{tmp_path}/stepwise")
    sensor.publish_calendar(spark, awkward_folder, single_pass_store.folder)
    assert collect_rows(
        single_pass_store.heights.changes().select("version").distinct()
    ) == [(0,)]
    sensor.import_uploads(spark, awkward_folder, stepwise_store.folder)
    sensor.refresh(spark, awkward_folder, stepwise_store.folder, clean_all=True)
    assert_same_rows(
        single_pass_store.heights.read(), stepwise_store.heights.read().toArrow()
    )


def test_ledger_anti_join_uses_files_instead_of_rows(spark, awkward_folder, tmp_path):
    readings_df = Tables(spark, awkward_folder).with_landings("wave_readings")
    ledger = Store(spark, str(tmp_path)).landing_ledger("lines")
    ledger.record(readings_df)
    with executed_plans() as plans:
        assert ledger.pending(readings_df).isEmpty()
    [anti_join_plan] = [plan for plan in plans if "LeftAnti" in plan]
    assert "file_modification_time" not in anti_join_plan
