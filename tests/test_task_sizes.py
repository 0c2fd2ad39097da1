"""Check that partition sizes are capped, so larger inputs increase task count rather than task size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from millrace.sources.tables import Tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_large_scan_uses_small_partitions_even_on_one_core(spark, tmp_path):
    row_count = 1_600_000
    readings = pa.table({"reading": np.random.default_rng(1).random(row_count)})
    pq.write_table(
        readings,
        tmp_path / "wave_readings.parquet",
        row_group_size=100_000,
        use_dictionary=False,
    )
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", 1)
    partition_ids_df = Tables(new_session, str(tmp_path)).wave_readings.select(
        spark_partition_id().alias("part")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("part").count().collect()
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) <= 600_000


def test_explicit_partition_size_is_preserved_and_defaults_are_capped(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    Tables(new_session, str(tmp_path))
    assert (
        new_session.conf.get(MAX_PARTITION_BYTES_KEY),
        new_session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("1g", "16m")
