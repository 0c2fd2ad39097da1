"""Watch a directory for manually saved pages and JSON files containing wave heights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import inbox
from millrace.sinks.store import Store
from millrace.sources import saved_files
from millrace.sources.tables import build_stream_reader
from millrace.streaming.base import Stream


class UploadInbox(Stream):
    """Ingests wave heights from each new file under ``folder`` into the jobs' ``store``.

    ``folder`` defaults to ``<source>/inbox``. See :mod:`millrace.sources.saved_files` for file naming conventions.
    """

    def __init__(
        self, spark: SparkSession, source: str, store: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, source, f"{store}/inbox_progress")
        self._target = Store(spark, store)
        self._folder = folder or f"{source}/inbox"

    def landed(self, files_per_batch: int | None) -> DataFrame:
        return saved_files.read_files(
            build_stream_reader(self.spark, files_per_batch), self._folder
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        inbox.ingest_files(self.tables, self._target, batch, self._folder)

    def result(self) -> DataFrame:
        return inbox.get_point_outcomes(self._target)
