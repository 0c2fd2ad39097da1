"""Import saved pages and JSON files into a store's wave heights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from millrace.jobs import sensor
from millrace.jobs.outcome import JobResult
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.plans import waves
from millrace.session import materialize
from millrace.sinks.store import Store
from millrace.sources import saved_files, wave_uploads
from millrace.sources.tables import Tables


def import_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    path: str,
    site_id: int | None = None,
) -> JobResult:
    """Import a saved file, or all unprocessed files under a directory, and report the outcome of each data point.

    ``site_id`` is the default for files whose path doesn't identify a site.
    """
    store = Store(spark, output)
    ingest_files(
        Tables(spark, source),
        store,
        saved_files.read_files(spark.read, path, site_id),
        path,
    )
    return JobResult(
        get_point_outcomes(store),
        {"upload_import": sensor.report_imports(store, store.heights.read())},
    )


def ingest_files(tables: Tables, store: Store, files_df: DataFrame, path: str) -> None:
    """Idempotently ingest the unprocessed files in ``files_df``, which was read from ``path``.

    Files that yield no data are written to the upload quarantine with their path and a rejection reason.
    """
    deduplicated_df = materialize(
        saved_files.deduplicate_uploads(
            files_df, saved_files.list_skipped_files(tables.spark, path)
        )
    )
    pending_df = sensor.upload_ledger(store).pending(deduplicated_df)
    sanitized_df = pending_df.withColumn(
        "content", expr("if(fault IS NULL, content, '')")
    )
    parsed_df = wave_uploads.parse_uploads(sanitized_df, also=("file_bytes", "fault"))
    uploads_df = materialize(
        parsed_df.withColumn("reason", coalesce("fault", "reason"))
    )
    points_df = wave_uploads.explode_upload_points(uploads_df).withColumn(
        "spike", waves.is_isolated_spike()
    )
    store.file_points.put(
        join_lookup_table(
            points_df,
            uploads_df.select("upload_id", "file_bytes"),
            ["upload_id"],
            salts=1,
        )
    )
    sensor.ingest_uploads(tables, store, uploads_df)


def get_point_outcomes(store: Store) -> DataFrame:
    """Return every imported point with its ``outcome``: spike, bad_time, stored or replaced.

    A point is ``replaced`` when a higher-priority point exists for the same minute.
    """
    uploaded_df = store.heights.read().where("origin = 'upload'")
    stored_keys_df = uploaded_df.selectExpr(
        "delivery_id AS upload_id", "int(pos) AS pos", "true AS wins"
    )
    outcome_sql = """CASE WHEN spike THEN 'spike' WHEN measured_at IS NULL THEN 'bad_time'
                      WHEN wins THEN 'stored' ELSE 'replaced' END"""
    joined_df = shuffle_join(
        store.file_points.read(), stored_keys_df, ["upload_id", "pos"], "left"
    )
    return joined_df.withColumn("outcome", expr(outcome_sql)).drop("spike", "wins")
