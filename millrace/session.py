"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings don't affect results; they only reduce run time and disk usage.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# The tables compress about 20x, so this much Parquet makes good use of a task's memory.
INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
MAX_PARTITIONS = 200_000

# A sensor line takes 2 bytes in Parquet but 100 in an aggregation, and grids fan out after the shuffle.
# With Spark's defaults (128 MB input partitions, 64 MB shuffle partitions), a single task would hold gigabytes.
# A Python worker retains several times the memory of its largest Arrow batch, by default 10,000 whole pages.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("millrace")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, source: str) -> None:
    """Set the initial shuffle partition count from the size of ``source``, unless already configured.

    Adaptive query execution (AQE) coalesces small partitions, but never raises Spark's default of 200.
    """
    if not any(
        spark.conf.get(key, None)
        for key in ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_KEY)
    ):
        partitions = Location(spark, source).size() // INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            _INITIAL_PARTITIONS_KEY,
            min(
                max(partitions, 2 * spark.sparkContext.defaultParallelism),
                MAX_PARTITIONS,
            ),
        )


def configure_task_sizes(spark: SparkSession) -> None:
    """Limit the amount of data per task, without overriding explicitly configured sizes.

    Larger inputs then produce more tasks instead of larger ones. The limits apply for the rest of the session.
    """
    for key, size in TASK_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def get_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a session with one state store partition per core, unless a partition count is already configured.

    Every micro-batch commits every state partition, and AQE can't coalesce them.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None):
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _get_temp_dir()
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that it can be reused without recomputation, even after executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, so that small jobs don't leave cores idle.

    Returns their results in order. If a step fails, the others still finish before its error is raised.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
