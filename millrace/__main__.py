"""Command-line interface: ``python -m millrace <job> SOURCE OUTPUT [options]``; see ``--help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import SparkSession

from millrace.jobs import (
    analysis,
    backfill,
    charts,
    cycle,
    history,
    inbox,
    live,
    loads,
    sensor,
    settings,
    upkeep,
)
from millrace.jobs.outcome import JobResult, publish_report
from millrace.plans.surfing import USUAL_SURF
from millrace.queries import landed
from millrace.queries.catalog import named_queries
from millrace.session import build_session, configure_shuffle_partitions
from millrace.sinks.publish import publish_table
from millrace.streaming.inbox import UploadInbox
from millrace.streaming.landings import (
    ArchiveFill,
    CollectedRuns,
    PageReadings,
    SourceHealth,
)
from millrace.streaming.notices import FloodNotices, SessionNotices
from millrace.streaming.river import FloodAlerts, FloodChains, NearForecast
from millrace.streaming.sensor import SurfSessions, WaveRefresh, WaveSlots
from millrace.streaming.stateful import (
    FirstSightings,
    HourlyFlows,
    MissingSources,
    SensorCoverage,
)

STREAMING_JOBS = {
    "collect-runs": CollectedRuns,
    "page-readings": PageReadings,
    "source-health": SourceHealth,
    "archive-fill": ArchiveFill,
    "wave-refresh": WaveRefresh,
    "wave-slots": WaveSlots,
    "surf-sessions": SurfSessions,
    "near-forecast": NearForecast,
    "flood-alerts": FloodAlerts,
    "flood-chains": FloodChains,
    "flood-notices": FloodNotices,
    "session-notices": SessionNotices,
    "missing-sources": MissingSources,
    "first-sightings": FirstSightings,
    "hourly-flows": HourlyFlows,
    "sensor-coverage": SensorCoverage,
    "upload-inbox": UploadInbox,
}


def diagnose(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    station: str | None = None,
) -> JobResult:
    """List the tables on landed gauge pages and which one is parsed; write all to ``reports`` if an output is given."""
    diagnostics_df = landed.page_diagnosis(spark, source, station)
    return JobResult(
        publish_report(diagnostics_df, output, "page_diagnosis")
        if output
        else diagnostics_df
    )


def run_query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> JobResult:
    """Run a named query, and publish its result as Parquet if an output is given."""
    result_df = named_queries()[name](spark, source)
    return JobResult(publish_table(result_df, output) if output else result_df)


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    every: int = 0,
    files_per_batch: int | None = None,
) -> JobResult:
    """Run a streaming job until all available data is processed, or indefinitely with a trigger interval in seconds."""
    stream = STREAMING_JOBS[name](spark, source, output)
    if not every:
        return JobResult(stream.catch_up(files_per_batch))
    stream.start(timedelta(seconds=every), files_per_batch)
    stream.spark.streams.awaitAnyTermination()
    return JobResult(stream.result())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the job function's defaults."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Spark jobs for river gauge networks."
    )
    parser.add_argument("--master", help="Spark master; local by default")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to preview of each result and report",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *, names: Sequence[str] = (), output: str = "output"
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        subparser.add_argument("source", help="folder of the input tables")
        subparser.add_argument(output, help="folder to write to")
        return subparser

    add_command("cycle", cycle.run_cycle)
    add_command("upkeep", upkeep.collect_repair_analyse)
    add_command("merge-history", history.merge_older_history)
    import_parser = add_command("import-files", inbox.import_files)
    import_parser.add_argument(
        "path", help="a saved page or JSON file, or a folder of them"
    )
    import_parser.add_argument(
        "--site-id", type=int, help="the site of files whose path names none"
    )
    add_command("refresh-waves", sensor.refresh).add_argument(
        "--clean-all", action="store_true"
    )
    for upload_parser in (
        add_command("import-uploads", sensor.import_uploads),
        add_command("report-uploads", sensor.report_uploads),
    ):
        upload_parser.add_argument("--spike-limit", type=float, metavar="CM")
    for surf_parser in (
        add_command("last-slot", sensor.publish_last_slots),
        add_command("surf-calendar", sensor.publish_calendar),
    ):
        for name, default in asdict(USUAL_SURF).items():
            surf_parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                help=f"{default:g} by default",
            )
    add_command("clean-history", sensor.clean_history)
    add_command("normalize-waves", sensor.normalize_series)

    gauge_parser = add_command(
        "backfill-gauges", backfill.backfill_gauges, output="--output"
    )
    gauge_parser.add_argument("--gauges", type=int, nargs="+")
    gauge_parser.add_argument("--days", type=int)
    gauge_parser.add_argument("--no-insert", dest="insert", action="store_false")
    weather_parser = add_command(
        "backfill-weather", backfill.backfill_weather, output="--output"
    )
    weather_parser.add_argument("--start", type=date.fromisoformat)
    weather_parser.add_argument("--end", type=date.fromisoformat)
    for backfill_parser in (gauge_parser, weather_parser):
        backfill_parser.add_argument("--dry-run", action="store_true")
        backfill_parser.add_argument(
            "--replace",
            action="store_true",
            help="repair the table itself, keeping a backup",
        )
        backfill_parser.add_argument(
            "--report-to",
            metavar="FOLDER",
            help="where the full report goes, also in a dry run",
        )

    add_command("floods", analysis.analyse_floods).add_argument(
        "--min-rise", type=float
    )
    add_command("drains", analysis.report_drains)
    add_command("retune-catchments", settings.retune_catchments)
    add_command("rain-outlooks", settings.publish_rain_outlooks).add_argument(
        "--retune", action="store_true"
    )
    add_command("fit-travel-times", analysis.fit_travel_times)
    add_command("fit-canal-curves", analysis.fit_canal_curves)
    add_command("fit-wave-curves", analysis.fit_wave_curves)
    add_command("recalibrate-canal", analysis.recalibrate_canal).add_argument(
        "--no-refit", dest="refit", action="store_false"
    )
    add_command("live-forecast", live.publish_live_forecast).add_argument(
        "--refit", action="store_true"
    )
    add_command("backtest", live.backtest_live_model)
    forecast_parser = add_command("canal-forecast", charts.publish_canal_forecast)
    forecast_parser.add_argument("--look-back-h", type=int)
    forecast_parser.add_argument("--look-ahead-h", type=int)
    forecast_parser.add_argument("--exports", metavar="FOLDER")
    add_command("extracts", charts.publish_extracts)

    add_command("load-canal", loads.load_canal_exports).add_argument(
        "--exports", metavar="FOLDER"
    )
    add_command("load-event-log", loads.load_event_log)
    add_command("migrate-files", loads.migrate_observation_files)
    add_command("import-csv", loads.import_csv_files)
    add_command("channel-series", loads.publish_channel_series)
    add_command("align", loads.publish_aligned_sources)
    add_command("diagnose", diagnose, output="--output").add_argument(
        "--station", help="for example gauge6"
    )

    add_command("query", run_query, names=list(named_queries()), output="--output")
    stream_parser = add_command("stream", run_stream, names=list(STREAMING_JOBS))
    stream_parser.add_argument("--every", type=int, metavar="SECONDS")
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command and preview its reports, or its result if it has none. The jobs write both in full."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    master = options.pop("master")
    preview_limit = options.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = spark or build_session(master, spark_conf)
    configure_shuffle_partitions(spark, options["source"])
    result = job(spark, **options)
    for name, df in (
        (result.reports or {"result": result.rows}).items() if preview_limit else ()
    ):
        print(name)
        df.show(preview_limit, truncate=False)


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    main()
