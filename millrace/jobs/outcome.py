"""The job result type and helpers for publishing reports and quarantined records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.operators.joins import shuffle_join
from millrace.session import materialize
from millrace.sinks.publish import publish, publish_table, read_published


@dataclass(frozen=True)
class JobResult:
    """A job's main output and its full reports, keyed by name."""

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def publish_report(df: DataFrame, output: str, name: str) -> DataFrame:
    """Publish a full report to ``reports/<name>`` and return a DataFrame that reads it back."""
    return publish_table(df, f"{output}/reports/{name}")


def quarantine(
    rejected_df: DataFrame, output: str, source_name: str, key: str | None = None
) -> None:
    """Write a source's rejected records to ``quarantine/<source_name>``.

    Incremental jobs pass a ``key`` column. Records with new keys are then appended to those from earlier runs.
    """
    path = f"{output}/quarantine/{source_name}"
    existing_df = (
        read_published(rejected_df.sparkSession, path, rejected_df.schema)
        if key
        else None
    )
    if existing_df is None:
        publish(rejected_df.hint("rebalance"), path)
    elif not (
        new_df := materialize(
            shuffle_join(rejected_df, existing_df.select(key), [key], "left_anti")
        )
    ).isEmpty():
        new_df.select(rejected_df.columns).hint("rebalance").write.mode(
            "append"
        ).parquet(path)
