"""The hourly stream's state does not grow with the size of its initial backlog."""

from __future__ import annotations

from millrace.functions.clock import HOUR
from millrace.streaming.stateful import HourlyFlows
from tests.compare import assert_same_rows, run_sql_query
from tests.plans import executed_plans
from tests.tables import (
    append_rows,
    format_local_time,
    make_observation,
    utc,
    write_tables,
)

START = utc("2024-01-01T00:00")


def sample(obs_id: int, hour: int) -> dict:
    ts = START + hour * HOUR
    return make_observation(
        obs_id, ts, gauge1_q_m3s=float(obs_id), gauge1_q_time=format_local_time(ts)
    )


def test_closed_windows_are_excluded_from_state_but_accept_late_data(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", observations=[sample(hour, hour) for hour in range(500)]
    )
    with executed_plans() as plans:
        (
            query := HourlyFlows(spark, source, f"{tmp_path}/store").start()
        ).awaitTermination()
    assert (
        max(
            progress["stateOperators"][0]["numRowsTotal"]
            for progress in query.recentProgress
        )
        == 25
    )
    aggregation_plans = [
        plan for plan in plans if "total_q#" in plan and "Exchange" in plan
    ]
    assert aggregation_plans and all(
        plan.startswith("AdaptiveSparkPlan") for plan in aggregation_plans
    )

    append_rows(
        source,
        "observations",
        *(sample(1000 + hour, hour) for hour in (0, 474, 475, 499, 500)),
    )
    assert_same_rows(
        HourlyFlows(spark, source, f"{tmp_path}/store").catch_up(),
        run_sql_query("hourly_flow_means", source),
    )
