"""Check that readings are shuffled by slot before aggregation, with no map-side partial aggregate."""

from __future__ import annotations

from millrace.functions.clock import MINUTE, QUARTER_HOUR
from millrace.operators.nearest import nearest_per_slot
from tests.plans import get_physical_plan
from tests.tables import collect_rows, utc


def test_readings_are_shuffled_once_before_aggregation(spark):
    midnight = utc("2024-01-15T00:00")
    points = [
        (1, midnight + minutes * MINUTE, float(minutes)) for minutes in (-7, -2, 3, 8)
    ]
    slots_df = nearest_per_slot(
        spark.createDataFrame(points, "k int, t timestamp, v double"), ["k"], "t"
    )
    _, before_shuffle = get_physical_plan(slots_df).split("Exchange")
    assert "Aggregate" not in before_shuffle
    assert collect_rows(slots_df) == [
        (1, midnight + n * QUARTER_HOUR, v)
        for n, v in ((-1, -7.0), (0, -2.0), (1, 8.0))
    ]
