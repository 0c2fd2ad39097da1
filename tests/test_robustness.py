"""Check that all queries handle empty tables and extreme values and produce scalable physical plans."""

from __future__ import annotations

import re
import sys
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from millrace.queries import collector, forecasts, landed, sensor
from millrace.queries.catalog import named_queries
from tests.awkward import generate_edge_case_tables
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, executed_plans, get_physical_plan
from tests.tables import write_tables

EXTREME_VALUES = (sys.float_info.max, -sys.float_info.max, 1e200, 5e-324, -0.0)


def run_all_queries(spark, folder: str) -> dict[str, int | str]:
    """Return each query's row count, or the last 300 characters of its error message if it fails."""

    def run_query(query):
        try:
            return query(spark, folder).toArrow().num_rows
        except Exception as error:
            return str(error)[-300:]

    with ThreadPoolExecutor(6) as pool:
        return dict(zip(named_queries(), pool.map(run_query, named_queries().values())))


def test_empty_tables_give_empty_results(spark, tmp_path):
    results = run_all_queries(spark, write_tables(tmp_path, channels=[], wave_curve=[]))
    assert {name: result for name, result in results.items() if result != 0} == {}


def test_queries_handle_extreme_values_and_ids_with_scalable_plans(spark, tmp_path):
    rng = Random(3)

    def inject_extreme_value(column, value):
        if column.endswith("_id"):
            return 2**63 - 10**6 + value if value % 2 else value - 2**63
        return (
            rng.choice(EXTREME_VALUES)
            if isinstance(value, float) and rng.random() < 0.05
            else value
        )

    tables = {
        table: [
            {
                column: inject_extreme_value(column, value)
                for column, value in row.items()
            }
            for row in rows
        ]
        for table, rows in generate_edge_case_tables(seed=3).items()
    }
    with executed_plans() as plans:
        results = run_all_queries(spark, write_tables(tmp_path, **tables))
    assert [
        plan for plan in plans if re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    ] == []
    assert {
        name: result for name, result in results.items() if isinstance(result, str)
    } == {}


def test_near_forecast_prunes_scan_to_three_columns(spark, sample_folder):
    [columns] = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(forecasts.canal_near_forecast(spark, sample_folder)),
    )
    assert re.sub(r"#\w+", "", columns) == "site_id,gauge6_q_m3s,gauge6_q_time"


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (landed.rain_horizon_sums, "EqualTo(kind,hourly)"),
        (landed.page_newest_readings, "IsNull(history_days)"),
        (sensor.wave_step_quantiles_approx, "EqualTo(metric,height)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_folder, query, pushed):
    assert pushed in get_physical_plan(query(spark, sample_folder))


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (landed.page_diagnosis, "ArrowEvalPython"),
        (landed.page_history_rejects, "ArrowEvalPython"),
        (collector.hourly_flow_means, "RLIKE"),
        (sensor.wave_series_summary, "RLIKE"),
    ],
)
def test_text_columns_are_parsed_once(spark, sample_folder, query, parser):
    assert get_physical_plan(query(spark, sample_folder)).count(parser) == 1


@pytest.mark.parametrize(
    "query", [collector.observation_slots, forecasts.travel_shifted_rain]
)
def test_row_wise_queries_do_not_shuffle(spark, sample_folder, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_folder))


def test_collect_runs_scans_responses_once_and_parses_before_shuffle(
    spark, awkward_folder
):
    with executed_plans() as plans:
        collector.collect_runs(spark, awkward_folder).count()
    [parse_plan] = [plan for plan in plans if "body#" in plan]
    assert parse_plan.count("FileScan") == 1 and "Exchange" not in parse_plan
