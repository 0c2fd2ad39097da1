"""Build the measured canal flow series from the operator's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from millrace.operators.joins import shuffle_join


def build_series(validated_lines: DataFrame) -> DataFrame:
    """Return one flow reading per site and timestamp, taken from the latest valid line."""
    return merge_series(validated_lines.where("status = 'ok'"))


def merge_series(readings: DataFrame) -> DataFrame:
    """Deduplicate canal readings by site and timestamp, keeping the one with the greatest ``line_id``."""
    return readings.groupBy("site_id", "measured_at").agg(
        max_by("q_m3s", "line_id").alias("q_m3s"),
        max_by("level_m", "line_id").alias("level_m"),
        F.max("line_id").alias("line_id"),
    )


def mark_superseded(validated_lines: DataFrame) -> DataFrame:
    """Set ``status`` to superseded for valid lines that a later line corrects. The input is read twice."""
    join_keys = ["line_id", "site_id", "measured_at"]
    latest_lines = build_series(validated_lines).selectExpr(
        *join_keys, "true AS current"
    )
    status = expr("if(status = 'ok' AND current IS NULL, 'superseded', status)")
    return (
        shuffle_join(validated_lines, latest_lines, join_keys, "left")
        .withColumn("status", status)
        .drop("current")
    )
