"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from millrace.functions.clock import format_utc
from millrace.layout import OBSERVATION_SCHEMA, OBSERVATION_TYPES
from millrace.location import Location
from millrace.session import configure_task_sizes
from millrace.sinks.change_log import ChangeLog
from millrace.sinks.store import Store

SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "wave_readings": "line_id bigint, site_id bigint, metric string, time_text string, reading double",
    "canal_readings": (
        "line_id bigint, site_id bigint, file_name string, time_text string, level_m double, q_m3s double"
    ),
    "observation_files": "file_id bigint, site_id bigint, file_name string, content string",
    "log_lines": "line_id bigint, site_id bigint, line_text string",
    "gauge_pages": "page_id bigint, site_id bigint, run_at timestamp, channel string, history_days int, html string",
    "weather_responses": (
        "response_id bigint, site_id bigint, run_at timestamp, kind string, points array<string>, body string"
    ),
    "wave_pages": "page_id bigint, site_id bigint, fetched_at timestamp, html string",
    "wave_uploads": "upload_id bigint, site_id bigint, uploaded_at timestamp, file_name string, content string",
    "channels": "channel string, station string, kind string, scale double",
    "wave_curve": "canal_q_m3s double, height_cm double",
    "catchment_settings": (
        "site_id bigint, point string, valid_from timestamp, travel_h int, weight double, area_weight double"
    ),
    "gauge_order": "site_id bigint, valid_from timestamp, gauge int, place int",
}

# A large backlog is processed in batches of this size, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 256 * 1024**3


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader with a bounded micro-batch size that accepts files of any age."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge="36500d", **limit)


@dataclass(frozen=True)
class Tables:
    """A landing directory that holds each input table as ``<name>.parquet``, either a file or a directory.

    Tables are read with their declared schema, so columns missing from older files are null.

    Observations, sensor series and canal series are also maintained by jobs. If a maintained table exists in
    ``store``, or failing that in ``folder``, it takes precedence over the landing table.
    """

    spark: SparkSession
    folder: str
    store: str | None = None

    def __post_init__(self) -> None:
        configure_task_sizes(self.spark)

    def path(self, name: str) -> str:
        """Return the path of a landing table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a landing table exists."""
        return Location(self.spark, self.path(name)).exists()

    def maintained(self, name: str) -> ChangeLog | None:
        """Return the named :class:`Store` table, or None if no job has written to it yet."""
        tables = (
            getattr(Store(self.spark, folder), name)
            for folder in (self.store, self.folder)
            if folder
        )
        return next((table for table in tables if table.exists()), None)

    def landed(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_optional(self, name: str) -> DataFrame:
        """Read a landing table, or return an empty DataFrame if it doesn't exist."""
        if self.has(name):
            return self.landed(name)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def with_landings(self, name: str) -> DataFrame:
        """Like :meth:`read_optional`, adding each file's ``landing_id`` and ``landed_at``. Changed files get new IDs."""
        if not self.has(name):
            return self.read_optional(name).selectExpr(
                "*", "0L AS landing_id", "timestamp(NULL) AS landed_at"
            )
        metadata_cols = (
            "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
        )
        return self.landed(name).selectExpr(
            "*",
            f"xxhash64({metadata_cols}) AS landing_id",
            "_metadata.file_modification_time AS landed_at",
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream.

        For maintained observations, every ``version`` of a row is emitted once its batch is committed.
        """
        reader = build_stream_reader(self.spark, files_per_batch).schema(SCHEMAS[name])
        if name == "observations" and (table := self.maintained(name)):
            return table.follow(reader).where("change <> 'withdrawn'")
        # A plain path would have to be a directory; a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder.rstrip('/')}/{{{name}.parquet}}")

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns physically present in at least one of the table's files."""
        if name == "observations" and self.maintained(name):
            return list(OBSERVATION_TYPES)
        return self.landed_columns(name)

    def landed_columns(self, name: str) -> list[str]:
        """Return the columns in the merged schema of a landing table's files."""
        return (
            self.spark.read.option("mergeSchema", True).parquet(self.path(name)).columns
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The collector's wide table, one row per run and site."""
        table = self.maintained("observations")
        return (
            table.read().selectExpr(*OBSERVATION_TYPES)
            if table
            else self.landed("observations")
        )

    @cached_property
    def wave_readings(self) -> DataFrame:
        """Wave sensor readings, excluding dropped artifacts. Empty if the table doesn't exist."""
        lines = self.read_optional("wave_readings")
        for name, metric_filter in (
            ("heights", "metric = 'height'"),
            ("temperatures", "metric <> 'height'"),
        ):
            if table := self.maintained(name):
                points = table.read().where("NOT dropped")
                points = points.withColumns(
                    {"line_id": col("pos"), "time_text": format_utc("measured_at")}
                )
                lines = lines.where(f"NOT {metric_filter}").union(
                    points.select(lines.columns)
                )
        return lines

    @cached_property
    def canal_readings(self) -> DataFrame:
        """Readings from the canal operator's exports. Empty if the table doesn't exist."""
        if table := self.maintained("canal"):
            return (
                table.read()
                .withColumn("time_text", format_utc("measured_at"))
                .drop("measured_at")
            )
        return self.read_optional("canal_readings")

    @cached_property
    def observation_files(self) -> DataFrame:
        """Whole CSV files written by legacy and current collector versions."""
        return self.landed("observation_files")

    @cached_property
    def log_lines(self) -> DataFrame:
        """Lines of the manually maintained event log."""
        return self.landed("log_lines")

    @cached_property
    def gauge_pages(self) -> DataFrame:
        """Raw pages from the gauge portal. Rows with the same ``page_id`` are duplicates."""
        return self.landed("gauge_pages")

    @cached_property
    def weather_responses(self) -> DataFrame:
        """Raw JSON responses from the weather service. Rows with the same ``response_id`` are duplicates."""
        return self.landed("weather_responses")

    @cached_property
    def wave_pages(self) -> DataFrame:
        """Raw report pages from the wave sensor. Rows with the same ``page_id`` are duplicates."""
        return self.landed("wave_pages")

    @cached_property
    def wave_uploads(self) -> DataFrame:
        """User-uploaded wave height files."""
        return self.landed("wave_uploads")

    @cached_property
    def channels(self) -> DataFrame:
        """The catalogue of portal pages."""
        return self.landed("channels")

    @cached_property
    def wave_curve(self) -> DataFrame:
        """Manually defined knots of the curve that maps canal flow to wave height."""
        return self.landed("wave_curve")

    @cached_property
    def catchment_settings(self) -> DataFrame | None:
        """Manually maintained, effective-dated weather points for some sites. None if the table doesn't exist."""
        return (
            self.landed("catchment_settings")
            if self.has("catchment_settings")
            else None
        )

    @cached_property
    def gauge_order(self) -> DataFrame | None:
        """Manually maintained, effective-dated gauge order for some sites. None if the table doesn't exist."""
        return self.landed("gauge_order") if self.has("gauge_order") else None
