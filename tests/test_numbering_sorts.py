"""Assigning row numbers within large groups requires only one sort."""

from __future__ import annotations

from pyspark.sql.functions import expr

from millrace.operators.ranking import number_rows
from tests.plans import get_physical_plan
from tests.tables import collect_rows


def test_number_rows_applies_offsets_without_a_second_sort(spark):
    df = spark.range(100).selectExpr("id % 2 AS k", "id")
    numbered_df = number_rows(df, ["k"], expr("id div 10"), ["id"])
    assert get_physical_plan(numbered_df).count("Sort [") == 1
    assert collect_rows(numbered_df, "id", "row_no", "row_total") == [
        (n, n // 2 + 1, 50) for n in range(100)
    ]
