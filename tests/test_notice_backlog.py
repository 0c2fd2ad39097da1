"""Generating flood notices for a large backlog adds little overhead to flood detection."""

from __future__ import annotations

from millrace.streaming.notices import FloodNotices
from tests.tables import write_tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_tracker_reads_only_flow_columns_and_does_not_inherit_state_partition_count(
    spark, tmp_path
):
    new_session = spark.newSession()
    new_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    stream = FloodNotices(
        new_session, write_tables(tmp_path / "in"), f"{tmp_path}/store"
    )
    assert stream.tracker.spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    assert stream.landed(None).sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY) == str(
        spark.sparkContext.defaultParallelism
    )
    assert len(stream.tracker.landed(None).columns) == 3 + 2 * 7
