"""Backfill an existing store from legacy collector files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, struct

from millrace import layout
from millrace.jobs import analysis, intake
from millrace.jobs.outcome import JobResult, quarantine, publish_report
from millrace.operators.joins import skew_join, shuffle_join
from millrace.operators.merge import union_all
from millrace.plans import collection, floods
from millrace.plans.collection import RUN
from millrace.plans.floods import GAUGE_KEY
from millrace.plans.observations import flows_by_gauge
from millrace.session import materialize, run_concurrently
from millrace.sinks.store import Store
from millrace.sources import observation_files
from millrace.sources.tables import Tables


def analyse_new_observations(
    spark: SparkSession, source: str, output: str
) -> JobResult:
    """Ingest observations that have landed since the last run and publish the store's flood analysis."""
    intake.absorb_observations(Tables(spark, source), Store(spark, output))
    result, readings_df = analysis.floods_and_readings(spark, source, output)
    counts_df = _aggregate_by_gauge(readings_df, "count(*) AS readings")
    return JobResult(result.rows, {**result.reports, "readings_per_gauge": counts_df})


def merge_older_history(
    spark: SparkSession, source: str, output: str, *, before: JobResult | None = None
) -> JobResult:
    """Ingest new collector files and observations into a store and publish the flood analysis of the merged history.

    Returns the ``older_history`` report, which is also published: reading and flood event counts per site and gauge,
    without and with the migrated rows. Pass ``before`` to reuse an up-to-date analysis that excludes those rows.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    intake.absorb_observations(tables, store)
    merged_df = ingest_files(tables, store)
    baseline_df = merged_df.where("origin <> 'migrated'")

    def count_events_before() -> DataFrame:
        if before:
            return materialize(
                before.reports["events_per_gauge"].selectExpr(
                    *GAUGE_KEY, "event_count AS events_before"
                )
            )
        events_df = floods.detect_flood_events(
            floods.segments_from_observations(baseline_df)
        )
        return events_df.groupBy(*GAUGE_KEY).agg(count("*").alias("events_before"))

    def count_readings_before() -> DataFrame:
        if before and "readings_per_gauge" in before.reports:
            return materialize(
                before.reports["readings_per_gauge"].withColumnRenamed(
                    "readings", "readings_before"
                )
            )
        return materialize(
            _aggregate_by_gauge(
                floods.flow_readings(baseline_df), "count(*) AS readings_before"
            )
        )

    events_before_df = count_events_before()
    (after, readings_df), readings_before_df = run_concurrently(
        spark,
        lambda: analysis.floods_and_readings(spark, source, output),
        count_readings_before,
    )
    readings_after_df = _aggregate_by_gauge(
        readings_df,
        "count(*) AS readings_after",
        "min(measured_at) AS first_at",
        "avg(q) AS mean_q",
    )
    reading_stats_dfs = (readings_before_df, readings_after_df)
    events_after_df = after.reports["events_per_gauge"].selectExpr(
        *GAUGE_KEY, "event_count AS events_after"
    )
    row_counts_df = merged_df.groupBy("site_id").agg(
        expr("count_if(origin <> 'migrated') AS stored_rows"),
        expr("count_if(origin = 'migrated') AS added_rows"),
    )
    gauges_df = row_counts_df.withColumn("gauge", explode(lit(list(layout.GAUGES))))
    count_cols = [
        "stored_rows",
        "added_rows",
        "readings_before",
        "readings_after",
        "events_before",
        "events_after",
    ]
    joined_df = reduce(
        lambda left, right: shuffle_join(left, right, GAUGE_KEY, "left"),
        [*reading_stats_dfs, events_before_df, events_after_df],
        gauges_df,
    )
    summary_df = publish_report(
        joined_df.select(*GAUGE_KEY, *count_cols, "first_at", "mean_q").fillna(
            0, count_cols
        ),
        output,
        "older_history",
    )
    return JobResult(summary_df, {"older_history": summary_df, **after.reports})


def ingest_files(tables: Tables, store: Store) -> DataFrame:
    """Append runs from unprocessed collector files and return a scan of the full observations table.

    Existing rows take precedence and are never modified. A line is quarantined if it can't be parsed safely, has an
    invalid timestamp (``bad_time``), is ``superseded`` by a later line or file, or matches an existing run's site and
    start time (``already_stored``).
    """
    table = store.observations
    ledger = store.ledger("observation_files", "file_id", None)
    pending_df = ledger.pending(tables.read_optional("observation_files"))
    parsed_df = materialize(observation_files.parse_files(pending_df, strict=True))
    incoming_df = materialize(
        collection.with_origin(observation_files.migrated_rows(parsed_df), "migrated")
    )
    existing_df = table.read_around(incoming_df)

    # Compare file ID and line number so a line written by an interrupted job isn't rejected as its own duplicate.
    line_key = struct("file_id", "line_no")
    line_keys_df = union_all(
        incoming_df.select(*RUN, line_key.alias("last")),
        existing_df.select(*RUN, line_key.alias("held")),
    )
    runs_df = line_keys_df.groupBy(*RUN).agg(
        F.max("last").alias("last"), F.max("held").alias("held")
    )
    reason_sql = """CASE WHEN run_at IS NULL THEN 'bad_time'
                     WHEN last <> (file_id, line_no) THEN 'superseded'
                     WHEN held <> (file_id, line_no) THEN 'already_stored' END"""
    classified_df = materialize(
        skew_join(incoming_df, runs_df, RUN, "left").withColumn(
            "reason", expr(reason_sql)
        )
    )

    raw_lines_df = parsed_df.selectExpr(
        *observation_files.FILE_COLUMNS, "inline(lines)"
    ).drop("cells")
    skipped_df = classified_df.where("reason IS NOT NULL").select(
        "file_id", "line_no", "reason"
    )
    rejected_df = observation_files.rejected_lines(parsed_df).unionByName(
        shuffle_join(raw_lines_df, skipped_df, ["file_id", "line_no"])
    )
    run_concurrently(
        tables.spark,
        lambda: quarantine(rejected_df, store.folder, "older_history", "file_id"),
        lambda: table.append(
            collection.with_ids(
                classified_df.where("reason IS NULL AND held IS NULL"),
                "migrated",
                existing_df,
            )
        ),
    )
    ledger.record(parsed_df)
    return table.read()


def _aggregate_by_gauge(readings_df: DataFrame, *agg_exprs: str) -> DataFrame:
    return flows_by_gauge(readings_df).groupBy(*GAUGE_KEY).agg(*map(expr, agg_exprs))
