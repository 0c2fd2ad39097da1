"""Base classes and helpers for streaming jobs.

Streams must never drop late rows, so historical state is stored in tables instead of executor memory.
Each micro-batch reads the days around its rows and writes only the rows that changed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from millrace.functions.clock import DAY, WEEK, to_micros, interval_index
from millrace.operators.joins import shuffle_join
from millrace.session import materialize, get_stateful_session
from millrace.sinks.change_log import ChangeLog
from millrace.sources.tables import Tables


class EventTimeClock:
    """Tracks a stream's maximum event time. A batch advances it as its last step, so a retry sees the same value."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ticks = ChangeLog(
            spark, path, "clock timestamp", ["clock"], keep_history=True
        )

    def advance(self, df: DataFrame, time_col: str, batch_id: int) -> None:
        """Record the batch's maximum ``time_col`` value."""
        self._ticks.append(df.agg(F.max(time_col).alias("clock")).dropna(), batch_id)

    def watermark(self, delay: timedelta) -> Column:
        """Return the maximum event time minus ``delay``. Like Spark's watermark, it starts at the Unix epoch."""
        latest_micros = (
            self._ticks.changes().agg(unix_micros(F.max("clock"))).first()[0]
        )
        return timestamp_micros(lit(max((latest_micros or 0) - to_micros(delay), 0)))

    def after_first_batch(self) -> Column:
        """Return the first batch's maximum event time, or the Unix epoch if none has been recorded."""
        first_batch_micros = (
            self._ticks.changes()
            .where("version = 0")
            .agg(unix_micros(F.max("clock")))
            .first()[0]
        )
        return timestamp_micros(lit(max(first_batch_micros or 0, 0)))

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream each batch's maximum event time in the ``clock`` column."""
        return self._ticks.follow(reader)


class Stream(ABC):
    """Streams one table from the ``source`` directory and maintains its own tables in the ``store`` directory.

    ``chunk`` is the time granularity at which results are recomputed. It must be a whole number of days,
    at least two, and must not change for an existing store.
    """

    follows: str
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, source: str, store: str, chunk: timedelta = WEEK
    ) -> None:
        if chunk < 2 * DAY or chunk % DAY:
            raise ValueError("chunk must be a whole number of days, and at least two")
        self.spark = spark
        self.tables = Tables(spark, source)
        self.store = store
        self.chunk = chunk

    @cached_property
    def clock(self) -> EventTimeClock:
        """The event-time clock, for streams that maintain one."""
        return EventTimeClock(self.spark, f"{self.store}/clock")

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stream's main output table."""

    def landed(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame of input rows."""
        return self.tables.stream(self.follows, files_per_batch)

    def start(
        self,
        trigger_interval: timedelta | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a ``trigger_interval``, process all available files and stop."""
        trigger = (
            {"processingTime": format_interval(trigger_interval)}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.landed(files_per_batch)
            .writeStream.foreachBatch(self._take)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        time_col: str | None = None,
        **options: bool,
    ) -> ChangeLog:
        """Return the named table in the stream's store."""
        return ChangeLog(
            self.spark,
            f"{self.store}/{name}",
            schema,
            keys,
            time_col,
            self.chunk,
            **options,
        )

    def with_chunk(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add a ``chunk`` column with the index of each row's time chunk."""
        return df.withColumn("chunk", interval_index(time_col, self.chunk))

    def scope_of(self, df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
        """Return the distinct key and chunk combinations in ``df``."""
        return materialize(
            self.with_chunk(df, time_col).select(*keys, "chunk").distinct()
        )

    def until_calm(
        self, scope: DataFrame, table: ChangeLog, affected_range: Column
    ) -> DataFrame:
        """Expand a scope of sites and chunks until no table row within it affects a chunk outside it.

        ``affected_range`` is an array of the first and last timestamps a row affects, in its own or an adjacent chunk.
        The step size doubles on each iteration, so even long periods converge quickly.
        """
        step = 1
        while table.exists():
            endpoints = table.read(scope).select(
                "site_id", explode(affected_range).alias("instant")
            )
            chunks = self.with_chunk(endpoints, "instant").drop("instant").distinct()
            missing_chunks = materialize(
                shuffle_join(chunks, scope, chunks.columns, "left_anti")
            )
            if missing_chunks.isEmpty():
                break
            scope = materialize(
                scope.unionByName(expand_scope(missing_chunks, step)).distinct()
            )
            step = 2 * step
        return scope

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.absorb(batch, batch_id)


class StatefulStream(Stream):
    """A stream that uses Spark's state store. ``absorb`` must fully consume each batch exactly once, even on retry.

    The state store has a small, fixed number of partitions. Work that scales with batch size therefore runs in the
    ``caller`` session, where the task count grows with the row count.
    """

    def __init__(
        self, spark: SparkSession, source: str, store: str, chunk: timedelta = WEEK
    ) -> None:
        super().__init__(get_stateful_session(spark), source, store, chunk)
        self.caller = spark

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Move the batch to the caller's session: a union inherits the session of its left DataFrame.
        self.absorb(
            self.caller.createDataFrame([], batch.schema).limit(0).union(batch),
            batch_id,
        )


def format_interval(duration: timedelta) -> str:
    """Format a duration as a whole-second interval string for Spark triggers, windows and watermarks."""
    return f"{duration.total_seconds():.0f} seconds"


def expand_scope(scope: DataFrame, num_chunks: int = 1) -> DataFrame:
    """Expand a scope by ``num_chunks`` chunks in each direction."""
    return materialize(
        scope.withColumn(
            "chunk",
            expr(f"explode(sequence(chunk - {num_chunks}, chunk + {num_chunks}))"),
        ).distinct()
    )


def expand_to_full_history(scope: DataFrame) -> DataFrame:
    """Drop the chunk restriction so the scope covers the full history of its keys."""
    return scope.drop("chunk").distinct()
