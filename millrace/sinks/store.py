"""The store of incrementally maintained tables that downstream jobs read from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from millrace.functions.clock import DAY
from millrace.layout import OBSERVATION_SCHEMA
from millrace.operators.joins import LookupTable, shuffle_join
from millrace.session import materialize
from millrace.sinks.change_log import ChangeLog

# Key and schema of a sensor data point, with lineage columns for its source delivery.
POINT_KEY = ("site_id", "metric", "measured_at")
POINT_SCHEMA = (
    "site_id bigint, metric string, measured_at timestamp, reading double, "
    "origin string, delivered_at timestamp, delivery_id bigint, pos bigint"
)


class IngestionLedger:
    """Tracks the documents a job has ingested, so that its next run parses only new ones.

    A job records documents after writing their data. If it is interrupted in between, it ingests them
    again, which is safe because ingestion is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        time: str | None,
        extra_schema: str = "",
    ) -> None:
        self._key, self._time = key, time
        schema = ", ".join(
            filter(None, [f"{key} bigint", time and f"{time} timestamp", extra_schema])
        )
        self.table = ChangeLog(spark, path, schema, [key], time)

    def pending(self, documents: DataFrame) -> DataFrame:
        """Return the documents not yet ingested. The lookup reads only keys; files of older documents are skipped."""
        if not self.table.exists():
            return documents
        # Without materializing, Spark joins before deduplicating, which shuffles all lines of a file to one task.
        keys = materialize(
            documents.select(self._key, *filter(None, [self._time])).distinct()
        )
        new = LookupTable(
            shuffle_join(
                keys, self.recorded().select(self._key), [self._key], "left_anti"
            ),
            [self._key],
        )
        if not new.size:
            return documents.limit(0)
        if self._time:
            earliest = new.table.agg(unix_micros(F.min(self._time))).first()[0]
            documents = documents.where(
                col(self._time) >= timestamp_micros(lit(earliest).cast("long"))
            )
        return new.attach_to(documents, "left_semi")

    def record(self, documents: DataFrame) -> None:
        """Mark :meth:`pending` documents as ingested."""
        self.table.append(documents.select(self.table.columns).distinct())

    def recorded(self) -> DataFrame:
        """Return the entries for all ingested documents. The ledger is append-only."""
        return self.table.changes().select(self.table.columns)


@dataclass(frozen=True)
class Store:
    """A directory of maintained tables. Each incrementally ingests its corresponding landing table, if any."""

    spark: SparkSession
    folder: str

    @cached_property
    def observations(self) -> ChangeLog:
        """All collector runs, each with its ``origin``.

        The origin is stored (landed as an observation), appended (assembled from its documents), inserted (by a repair)
        or migrated (from ``line_no`` of the legacy collector's ``file_id``). ``repairs`` is a bitmask of the values
        backfilled from history, and ``repaired_slot`` is the time slot they were backfilled for.
        """
        meta = "run_at timestamp, origin string, repairs bigint, repaired_slot timestamp, file_id bigint, line_no int"
        return self._table(
            "observations", f"{OBSERVATION_SCHEMA}, {meta}", ["obs_id"], "run_at"
        )

    @cached_property
    def heights(self) -> ChangeLog:
        """Wave heights. Artifacts are soft-deleted (``dropped``) because a late-arriving neighbour may reinstate them.

        ``in_lines`` and ``in_uploads`` flag whether those sources cover the minute, even if another takes precedence.
        """
        schema = (
            f"{POINT_SCHEMA}, dropped boolean, in_lines boolean, in_uploads boolean"
        )
        return self._table("wave_heights", schema, POINT_KEY, "measured_at")

    @cached_property
    def temperatures(self) -> ChangeLog:
        """Water temperatures and any additional sensor metrics."""
        return self._table(
            "wave_temperatures",
            f"{POINT_SCHEMA}, dropped boolean",
            POINT_KEY,
            "measured_at",
        )

    @cached_property
    def canal(self) -> ChangeLog:
        """Canal flows, each with the ID of its source line."""
        schema = "site_id bigint, measured_at timestamp, q_m3s double, level_m double, line_id bigint"
        return self._table(
            "canal_series", schema, ["site_id", "measured_at"], "measured_at"
        )

    @cached_property
    def file_points(self) -> ChangeLog:
        """All data points from imported files, with a ``spike`` flag for isolated spikes."""
        schema = (
            "upload_id bigint, pos int, site_id bigint, file_bytes bigint, file_format string, "
            "measured_at timestamp, reading double, spike boolean"
        )
        return self._table("file_points", schema, ["upload_id", "pos"], "measured_at")

    @cached_property
    def gauge_history(self) -> ChangeLog:
        """Flows and levels from the history pages, each with the source page and row of its latest value."""
        schema = (
            "site_id bigint, channel string, measured_at timestamp, reading double, "
            "run_at timestamp, page_id bigint, pos int"
        )
        return self._table(
            "gauge_history",
            schema,
            ["measured_at", "site_id", "channel"],
            "measured_at",
        )

    @cached_property
    def weather_archive(self) -> ChangeLog:
        """Hourly weather archive readings, each with the source response and entry of its latest value."""
        schema = (
            "site_id bigint, point string, variable string, measured_at timestamp, reading double, "
            "run_at timestamp, response_id bigint, pos int"
        )
        return self._table(
            "weather_archive",
            schema,
            ["measured_at", "site_id", "point", "variable"],
            "measured_at",
        )

    def ledger(
        self, name: str, key: str, time: str | None, extra_schema: str = ""
    ) -> IngestionLedger:
        """Return the ledger for a source with document ID column ``key``. ``extra_schema`` is DDL for extra columns."""
        return IngestionLedger(
            self.spark, f"{self.folder}/absorbed/{name}", key, time, extra_schema
        )

    def landing_ledger(self, name: str) -> IngestionLedger:
        """Return a file-level ledger for a table with too many rows to track individually."""
        return self.ledger(name, "landing_id", "landed_at")

    def _table(
        self, name: str, schema: str, keys: Sequence[str], time: str
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, keys, time, DAY)
