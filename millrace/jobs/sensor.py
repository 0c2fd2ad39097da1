"""Jobs that maintain the stored wave series and publish surfable time slots.

Ingestion is incremental: each run parses only the lines, pages and uploads that have landed since the previous run,
and writes only changed points. Conflicting readings for the same minute are resolved independently of run order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from millrace.jobs import charts
from millrace.jobs.outcome import JobResult, quarantine, publish_report
from millrace.operators.joins import shuffle_join
from millrace.operators.merge import union_all
from millrace.operators.spikes import flag_block_spikes
from millrace.plans import imports, surfing, waves
from millrace.plans.surfing import USUAL_SURF, SurfRule
from millrace.session import materialize, run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.sinks.publish import publish, publish_table
from millrace.sinks.store import IngestionLedger, Store
from millrace.sources import wave_pages, wave_uploads
from millrace.sources.lines import validate_wave_lines
from millrace.sources.tables import Tables

# Schema of the CSV export of the normalised series.
EXPORT_SCHEMA = "site_id bigint, metric string, time string, value double"


def refresh(
    spark: SparkSession, source: str, output: str, *, clean_all: bool = False
) -> JobResult:
    """Upsert new report pages into the stored series and drop artifacts from the last 14 days.

    With ``clean_all``, artifacts are dropped from the full history of all sites.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    pages = parse_new_pages(tables, store)
    return _ingest_pages(
        tables,
        store,
        pages,
        lambda: update_heights(tables, store, pages, clean_all=clean_all),
    )


def page_ledger(store: Store) -> IngestionLedger:
    """Return the ledger of ingested report pages, with a ``reason`` for each page that yielded no data."""
    return store.ledger(
        "wave_pages", "page_id", "fetched_at", "site_id bigint, reason string"
    )


def parse_new_pages(tables: Tables, store: Store) -> DataFrame:
    """Parse the report pages that have not been ingested yet."""
    return materialize(
        wave_pages.parse_pages(page_ledger(store).pending(tables.wave_pages))
    )


def quarantine_pages(store: Store, pages: DataFrame) -> None:
    """Quarantine pages that failed to parse in full or in part."""
    quarantine(wave_pages.get_page_errors(pages), store.folder, "wave_pages", "page_id")


def update_heights(
    tables: Tables, store: Store, pages: DataFrame, *, clean_all: bool = False
) -> DataFrame:
    """Upsert heights from parsed pages and new lines, flag artifacts as ``dropped``, and return all stored heights."""
    _upsert_heights(
        tables, store, _extract_page_points(pages, "height"), pages, clean_all
    )
    return store.heights.read()


def update_temperatures(tables: Tables, store: Store, pages: DataFrame) -> DataFrame:
    """Upsert temperatures from parsed pages and new lines, and return all stored temperatures."""
    ledger, lines = _get_pending_lines(tables, store, "temperatures")
    incoming = union_all(
        _extract_page_points(pages, "temperature"),
        waves.stored_points(lines.where("metric <> 'height'")),
    )
    store.temperatures.upsert(
        incoming.withColumn("dropped", lit(False)), waves.merge_points
    )
    ledger.record(lines)
    return store.temperatures.read()


def import_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    spike_limit: float = waves.SPIKE_DEVIATION,
) -> JobResult:
    """Upsert heights from new uploads into the store, excluding isolated spikes.

    A spike deviates from its neighbours by more than ``spike_limit`` cm. An uploaded height takes precedence over
    one from a stored line, but not over one from a report page.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    ingest_uploads(tables, store, _parse_new_uploads(tables, store), spike_limit)
    heights = store.heights.read()
    return JobResult(
        heights.where("NOT dropped"), {"upload_import": report_imports(store, heights)}
    )


def upload_ledger(store: Store) -> IngestionLedger:
    """Return the ledger of ingested uploads, with point and spike counts for each."""
    metadata_schema = (
        "site_id bigint, file_name string, points_read bigint, spikes_dropped bigint"
    )
    return store.ledger("wave_uploads", "upload_id", "uploaded_at", metadata_schema)


def ingest_uploads(
    tables: Tables,
    store: Store,
    uploads: DataFrame,
    spike_limit: float = waves.SPIKE_DEVIATION,
    *,
    pages: DataFrame | None = None,
    clean_all: bool = False,
) -> None:
    """Upsert heights from parsed pending uploads and new lines, and quarantine uploads that contain no heights.

    Parsed ``pages`` can be included in the same upsert, which is equivalent to calling :func:`update_heights` next.
    """
    incoming = waves.prepare_upload_points(
        wave_uploads.explode_upload_points(uploads), spike_limit
    )
    if pages is not None:
        incoming = union_all(incoming, _extract_page_points(pages, "height"))
    upload_counts, _, _ = run_concurrently(
        tables.spark,
        lambda: materialize(imports.upload_counts(uploads, spike_limit)),
        lambda: _upsert_heights(tables, store, incoming, pages, clean_all),
        lambda: quarantine(
            wave_uploads.get_unreadable_uploads(uploads),
            store.folder,
            "wave_uploads",
            "upload_id",
        ),
    )
    upload_ledger(store).record(upload_counts)


def report_imports(store: Store, heights: DataFrame) -> DataFrame:
    """Publish the ``upload_import`` report covering all ingested uploads."""
    return publish_report(
        imports.site_report(upload_ledger(store).recorded(), heights),
        store.folder,
        "upload_import",
    )


def report_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    spike_limit: float = waves.SPIKE_DEVIATION,
) -> JobResult:
    """Publish per-upload statistics to ``reports/uploads``, as if the uploads were imported sequentially."""
    tables = Tables(spark, source)
    uploads = materialize(wave_uploads.parse_uploads(tables.wave_uploads))
    stored = waves.stored_points(
        tables.landed("wave_readings").where("metric = 'height'")
    )
    return JobResult(
        publish_report(
            imports.upload_report(uploads, stored, spike_limit), output, "uploads"
        )
    )


def publish_last_slots(
    spark: SparkSession, source: str, output: str, **thresholds: float
) -> JobResult:
    """Publish each site's latest surfable slot from refreshed heights, without updating the stored heights."""
    tables = Tables(spark, source)
    store = Store(spark, output)
    pages, (_, lines) = parse_new_pages(tables, store), _get_pending_lines(
        tables, store, "heights"
    )
    incoming = union_all(
        _extract_page_points(pages, "height"),
        waves.stored_points(lines.where("metric = 'height'")),
    )
    heights = _merge_and_flag_heights(store, incoming, pages, clean_all=False)
    if store.heights.exists():
        heights = heights.unionByName(
            shuffle_join(store.heights.read(), heights, waves.POINT_KEY, "left_anti")
        )
    return JobResult(
        write_last_slots(heights.where("NOT dropped"), output, SurfRule(**thresholds))
    )


def write_last_slots(
    heights: DataFrame, output: str, rule: SurfRule = USUAL_SURF
) -> DataFrame:
    """Write one JSON record per site to ``last_surf_slot``. Existing records are preserved on failure."""
    slots = materialize(surfing.last_slots(heights, rule))
    publish(surfing.slot_records(slots), f"{output}/last_surf_slot", "json")
    return slots


def publish_calendar(
    spark: SparkSession, source: str, output: str, **thresholds: float
) -> JobResult:
    """Ingest uploads and pages, clean the full history, and publish daily surfable times to ``surf_calendar``.

    Also refreshes the latest slots and the recent heights.
    """
    rule = SurfRule(**thresholds)
    tables = Tables(spark, source)
    store = Store(spark, output)
    uploads, pages = run_concurrently(
        spark,
        lambda: _parse_new_uploads(tables, store),
        lambda: parse_new_pages(tables, store),
    )
    refresh_result = _ingest_pages(
        tables,
        store,
        pages,
        lambda: ingest_uploads(tables, store, uploads, pages=pages, clean_all=True),
    )
    heights = store.heights.read()
    water_temps = store.temperatures.read().where("metric = 'temperature'")
    clean_heights = heights.where("NOT dropped").select(
        "site_id", "measured_at", "reading"
    )
    calendar_df, import_report, _, _ = run_concurrently(
        spark,
        lambda: publish_table(
            surfing.calendar(heights, water_temps, rule), f"{output}/surf_calendar"
        ),
        lambda: report_imports(store, heights),
        lambda: write_last_slots(clean_heights, output, rule),
        lambda: charts.store_recent_heights(clean_heights, output),
    )
    return JobResult(
        calendar_df, {"upload_import": import_report, **refresh_result.reports}
    )


def normalize_series(spark: SparkSession, source: str, output: str) -> JobResult:
    """Export the stored lines to ``wave_series`` as CSV, deduplicated to one line per canonical minute."""
    lines = Tables(spark, source, output).wave_readings
    validated = validate_wave_lines(lines).withColumn(
        "time_text", expr("if(reason IS NULL, NULL, time_text)")
    )
    validated, line_count = run_concurrently(
        spark, partial(materialize, validated), lines.count
    )

    def export_csv() -> DataFrame:
        points = materialize(waves.deduplicate_and_sort_points(validated, line_count))
        columns = ("site_id", "metric", "time_key AS time", "reading AS value")
        publish(
            waves.with_time_key(points).selectExpr(*columns),
            f"{output}/wave_series",
            "csv",
        )
        return points

    rejected_df = validated.where("reason IS NOT NULL").drop("stamped_at")
    points, _ = run_concurrently(
        spark, export_csv, lambda: quarantine(rejected_df, output, "wave_readings")
    )
    return JobResult(waves.with_time_key(points))


def clean_history(spark: SparkSession, source: str, output: str) -> JobResult:
    """Write all stored heights to ``judged_heights`` in time order, partitioned by the ``spike`` flag."""
    flagged = waves.flag_height_spikes(Tables(spark, source, output).wave_readings)
    sort_keys = ("site_id", "measured_at")
    sorted_df = flagged.repartitionByRange(*sort_keys).sortWithinPartitions(
        "spike", *sort_keys
    )
    return JobResult(publish_table(sorted_df, f"{output}/judged_heights", ["spike"]))


def _ingest_pages(
    tables: Tables, store: Store, pages: DataFrame, write_heights: Callable[[], object]
) -> JobResult:
    _, temperatures, _ = run_concurrently(
        tables.spark,
        write_heights,
        lambda: update_temperatures(tables, store, pages),
        lambda: quarantine_pages(store, pages),
    )
    page_ledger(store).record(pages)
    heights = store.heights.read()
    series = (
        heights.select(temperatures.columns).union(temperatures).where("NOT dropped")
    )
    origin = expr("if(origin = 'page', origin, 'stored')")
    return JobResult(
        series.withColumn("origin", origin),
        {"dropped_spikes": heights.where("dropped")},
    )


def _extract_page_points(pages: DataFrame, metric: str) -> DataFrame:
    return waves.prepare_page_points(wave_pages.explode_page_points(pages, [metric]))


def _parse_new_uploads(tables: Tables, store: Store) -> DataFrame:
    return materialize(
        wave_uploads.parse_uploads(upload_ledger(store).pending(tables.wave_uploads))
    )


def _get_pending_lines(
    tables: Tables, store: Store, series_name: str
) -> tuple[IngestionLedger, DataFrame]:
    ledger = store.landing_ledger(f"wave_readings_for_{series_name}")
    return ledger, ledger.pending(tables.with_landings("wave_readings"))


def _upsert_heights(
    tables: Tables,
    store: Store,
    points: DataFrame,
    pages: DataFrame | None,
    clean_all: bool,
) -> None:
    ledger, lines = _get_pending_lines(tables, store, "heights")
    incoming = union_all(points, waves.stored_points(lines.where("metric = 'height'")))
    store.heights.put(_merge_and_flag_heights(store, incoming, pages, clean_all))
    ledger.record(lines)


def _merge_and_flag_heights(
    store: Store, incoming: DataFrame, pages: DataFrame | None, clean_all: bool
) -> DataFrame:
    """Merge ``incoming`` heights with the stored heights they may affect, and flag artifacts as ``dropped``.

    Stored points are re-evaluated because an artifact at the end of a page can only be detected once the next page
    supplies its neighbours. The 14-day cleaning window ends at the latest fetch among ingested and new ``pages``.
    """
    heights = store.heights
    ledger = page_ledger(store)
    incoming = materialize(incoming) if heights.exists() else incoming
    if pages is None and not ledger.table.exists():
        return waves.merge_heights(heights.read_keys(incoming), incoming)
    last_fetches = waves.last_fetches(
        ledger.recorded() if pages is None else union_all(pages, ledger.recorded())
    )
    if clean_all or not heights.exists():
        stored = heights.read()
    else:
        last_fetches = last_fetches.join(
            incoming.select("site_id").distinct(), "site_id"
        )
        stored = _get_recent_heights(heights, incoming, last_fetches)
    merged = materialize(waves.merge_heights(stored, incoming))
    flagged = flag_block_spikes(merged, ["site_id"], "measured_at", "reading")
    if clean_all:
        return flagged.withColumn("dropped", col("spike")).drop("spike")
    return waves.mark_dropped(flagged, last_fetches)


def _get_recent_heights(
    heights: ChangeLog, incoming: DataFrame, last_fetches: DataFrame
) -> DataFrame:
    """Read each affected site's last 14 days plus a margin, or its full history if the sensor flapped throughout it."""
    read_bounds = materialize(waves.incremental_read_bounds(incoming, last_fetches))
    recent = heights.read_since(read_bounds.select("site_id", "since"))
    full_scan_sites = materialize(
        waves.sites_needing_longer_lookback(recent, read_bounds)
    )
    if full_scan_sites.isEmpty():
        return recent
    return recent.join(full_scan_sites, "site_id", "left_anti").unionByName(
        heights.read(full_scan_sites)
    )
