"""Stateful streams that keep recent data in Spark's state store without dropping late rows.

A watermark bounds the state, and Spark's stateful operators drop older rows. Each stream therefore sends its sink
the union of the input rows and the operator's output. Rows handled by the operator need no lookup in the stored
tables; only the remaining rows are reconciled against them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    session_window,
    struct,
    window,
)

from millrace.functions.clock import DAY, HOUR, QUARTER_HOUR, floor_to, shift
from millrace.operators.joins import shuffle_join
from millrace.operators.merge import union_all
from millrace.operators.runs import merge_spans
from millrace.plans import deliveries
from millrace.plans.collection import RUN
from millrace.plans.deliveries import RUN_SOURCE_KEY
from millrace.plans.floods import GAUGE_KEY
from millrace.plans.observations import (
    FLOW_TIME_COLUMNS,
    split_by_timestamp,
    flows_by_gauge,
    with_run_start,
)
from millrace.plans.waves import POINT_KEY
from millrace.session import materialize, run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.sources import wave_pages
from millrace.sources.lines import validate_wave_lines
from millrace.streaming.base import StatefulStream, format_interval


class HourlyFlows(StatefulStream):
    """Computes the hourly mean flow per gauge, available as soon as the hour's first sample arrives.

    An event-time window in update mode keeps totals for the last ``OPEN_FOR``. Samples for older hours are merged
    into the stored totals instead. In both cases a batch writes only the hours it changes.

    Spark advances the watermark only after a batch, so the initial backfill would enter the state store all at once.
    To avoid that, its end time is persisted once up front, and hours already closed by then bypass the state store.
    """

    follows = "observations"
    output_mode = "update"

    OPEN_FOR = DAY

    @cached_property
    def hours(self) -> ChangeLog:
        """One row per site, gauge and hour. Consumers propagate its change feed downstream."""
        schema = "site_id bigint, gauge int, hour_start timestamp, samples bigint, sum_q double"
        return self.table("hours", schema, [*GAUGE_KEY, "hour_start"], "hour_start")

    def landed(self, files_per_batch: int | None) -> DataFrame:
        if self.tables.maintained(self.follows):
            raise ValueError(
                "hourly flows count rows as they land, so they can't follow a store that revises its rows"
            )
        samples = flows_by_gauge(
            split_by_timestamp(super().landed(files_per_batch), FLOW_TIME_COLUMNS)
        )
        self.clock.advance(
            with_run_start(self.tables.read_optional(self.follows)), "run_at", 0
        )
        totals = (
            samples.where(
                col("measured_at")
                >= floor_to(self.clock.watermark(self.OPEN_FOR), HOUR)
            )
            .withWatermark("measured_at", format_interval(self.OPEN_FOR))
            .groupBy(*GAUGE_KEY, window("measured_at", format_interval(HOUR)))
            .agg(
                struct(count("*").alias("samples"), F.sum("q").alias("sum_q")).alias(
                    "total"
                )
            )
            .select(*GAUGE_KEY, col("window.start").alias("hour_start"), "total")
        )
        return union_all(
            totals,
            samples.select(
                *GAUGE_KEY, floor_to("measured_at", HOUR).alias("hour_start"), "q"
            ),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = self.hours.keys
        agg_exprs = (
            "count(q) AS samples",
            "sum(q) AS sum_q",
            "max(total.samples) AS n",
            "max(total.sum_q) AS total_q",
        )
        batch_totals = materialize(
            batch_df.groupBy(*key_columns).agg(*map(expr, agg_exprs))
        )
        changes = batch_totals.where("n IS NOT NULL").selectExpr(
            *key_columns,
            "n AS samples",
            "total_q AS sum_q",
            "if(n = samples, 'added', 'corrected') AS change",
        )
        if not (
            late_totals := batch_totals.where("n IS NULL").select(self.hours.columns)
        ).isEmpty():
            merge_exprs = (
                "sum(samples)",
                "sum(sum_q)",
                "if(count(*) = 1, 'added', 'corrected')",
            )
            combined_totals = late_totals.unionByName(self.hours.read_keys(late_totals))
            changes = changes.union(
                combined_totals.groupBy(*key_columns).agg(*map(expr, merge_exprs))
            )
        self.hours.append(changes, batch_id)

    def result(self) -> DataFrame:
        return (
            self.hours.read()
            .withColumn("mean_q", expr("sum_q / samples"))
            .drop("sum_q")
        )


class SensorCoverage(StatefulStream):
    """Tracks coverage intervals per sensor series and UTC day, splitting on gaps longer than ``GAP``.

    A session window keeps an interval in state until the watermark passes it. Later readings can still extend or
    merge stored intervals. The result includes only days that are entirely behind the watermark.
    """

    follows = "wave_readings"

    GAP = QUARTER_HOUR
    OPEN_FOR = HOUR
    _DAY = ("site_id", "metric", "day_start")

    @cached_property
    def stretches(self) -> ChangeLog:
        """Closed coverage intervals. The change feed shows when a sensor has stopped reporting."""
        schema = "site_id bigint, metric string, day_start timestamp, start_at timestamp, end_at timestamp"
        return self.table(
            "stretches",
            schema,
            [*self._DAY, "start_at"],
            "day_start",
            keep_history=True,
        )

    def landed(self, files_per_batch: int | None) -> DataFrame:
        valid_lines = validate_wave_lines(super().landed(files_per_batch)).where(
            "reason IS NULL"
        )
        readings = valid_lines.withColumn(
            "day_start", floor_to("stamped_at", DAY)
        ).select(*self._DAY, "stamped_at")
        closed_intervals = (
            readings.withWatermark("stamped_at", format_interval(self.OPEN_FOR))
            .groupBy(
                *self._DAY, session_window("stamped_at", format_interval(self.GAP))
            )
            .agg(
                F.min("stamped_at").alias("start_at"),
                F.max("stamped_at").alias("end_at"),
            )
        )
        return union_all(readings, closed_intervals.drop("session_window"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize(batch_df)
        late_readings = rows.where(
            col("stamped_at") <= self.clock.watermark(self.OPEN_FOR)
        )
        late_intervals = late_readings.selectExpr(
            *self._DAY, "stamped_at AS start_at", "stamped_at AS end_at"
        ).distinct()
        new_intervals = late_intervals.union(
            rows.where("stamped_at IS NULL").select(late_intervals.columns)
        )
        if not (
            day_scope := self.scope_of(new_intervals, self._DAY, "day_start")
        ).isEmpty():
            merged_intervals = merge_spans(
                new_intervals.union(self.stretches.read(day_scope)), self._DAY, self.GAP
            )
            self.stretches.replace(merged_intervals, day_scope, batch_id)
        self.clock.advance(rows, "stamped_at", batch_id)

    def result(self) -> DataFrame:
        return self.stretches.read().where(
            shift("day_start", DAY + self.GAP) <= self.clock.watermark(self.OPEN_FOR)
        )


class FirstSightings(StatefulStream):
    """Deduplicates measurements across report pages, keeping the first; late points go to a separate table.

    Pages repeat the last ``REPEATED_FOR`` of data, so Spark deduplicates within that watermark and then evicts state.
    """

    follows = "wave_pages"

    REPEATED_FOR = 72 * HOUR
    # A chart label can be up to a day after its page's fetch time, plus an hour across a DST transition.
    _LABELS_AHEAD = DAY + HOUR
    _SCHEMA = (
        "page_id bigint, metric string, pos int, site_id bigint, "
        "measured_at timestamp, fetched_at timestamp, reading double, late boolean"
    )

    @cached_property
    def feed(self) -> ChangeLog:
        """Append-only table with one row per site, metric and minute."""
        return self.table("feed", self._SCHEMA, POINT_KEY, "measured_at")

    @cached_property
    def late(self) -> ChangeLog:
        """Points that were older than ``REPEATED_FOR`` when their page was fetched."""
        return self.table(
            "late", self._SCHEMA, ["page_id", "metric", "pos"], "fetched_at"
        )

    def landed(self, files_per_batch: int | None) -> DataFrame:
        points = wave_pages.explode_page_points(
            wave_pages.parse_charts(super().landed(files_per_batch))
        )
        flagged_points = points.withColumn(
            "late", col("measured_at") < shift("fetched_at", -self.REPEATED_FOR)
        )
        unseen_keys = (
            flagged_points.where("NOT late")
            .select(*POINT_KEY, "fetched_at")
            .withWatermark("fetched_at", format_interval(self.REPEATED_FOR))
            .dropDuplicatesWithinWatermark(list(POINT_KEY))
        )
        return union_all(
            flagged_points,
            unseen_keys.selectExpr(*POINT_KEY, "false AS late", "true AS unseen"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.feed.append(self._news(rows.where("NOT late")), batch_id),
            lambda: self.late.put(rows.where("late").distinct(), batch_id),
        )
        self.clock.advance(rows, "fetched_at", batch_id)

    def result(self) -> DataFrame:
        return self.feed.read().union(self.late.read())

    def _news(self, on_time_points: DataFrame) -> DataFrame:
        """Return the first occurrence of each point that is not yet in the feed.

        Spark identifies unseen keys, but would keep an arbitrary duplicate within a batch. It emits nothing for pages
        behind the watermark, and may have evicted their keys from state. Those keys are looked up in the feed.
        """
        first_occurrence = expr(
            "min(struct(fetched_at, page_id, pos, reading, late)) FILTER (WHERE unseen IS NULL) AS first"
        )
        deduplicated = on_time_points.groupBy(*POINT_KEY).agg(
            first_occurrence, bool_or("unseen").alias("unseen")
        )
        watermark = self.clock.watermark(self.REPEATED_FOR)
        new_points = deduplicated.where(
            col("unseen") | (col("first.fetched_at") <= watermark)
        ).select(*POINT_KEY, "first.*")
        if not self.feed.exists():
            return new_points
        new_points = materialize(new_points)
        stored_points = self.feed.read_keys(
            new_points.where(col("measured_at") <= shift(watermark, self._LABELS_AHEAD))
        )
        return shuffle_join(
            new_points, stored_points.select(*POINT_KEY), POINT_KEY, "left_anti"
        )


class MissingSources(StatefulStream):
    """Reports the pages and weather points missing from each collector run once its ``DEADLINE`` has passed.

    A stream-stream outer join matches expected sources to deliveries. It keeps an expected source in state until the
    watermark passes its run, then emits it if unmatched. Late documents retract or correct the report.
    """

    follows = "gauge_pages"

    DEADLINE = QUARTER_HOUR
    _SOURCE = "site_id bigint, run_at timestamp, kind string, source string"

    @cached_property
    def attempts(self) -> ChangeLog:
        """Fetch attempts per source and document, and whether each delivered data."""
        schema = f"{self._SOURCE}, document_id bigint, delivered boolean"
        return self.table(
            "attempts", schema, [*RUN_SOURCE_KEY, "document_id"], "run_at"
        )

    @cached_property
    def lacking(self) -> ChangeLog:
        """Sources currently missing from each run, including runs still within their deadline."""
        return self.table(
            "lacking", f"{self._SOURCE}, fetches bigint", RUN_SOURCE_KEY, "run_at"
        )

    @cached_property
    def reports(self) -> ChangeLog:
        """Sources still missing after the run's deadline. The change feed carries reports and retractions."""
        return self.table(
            "reports",
            f"{self._SOURCE}, fetches bigint",
            RUN_SOURCE_KEY,
            "run_at",
            keep_history=True,
        )

    @cached_property
    def _channel_names(self) -> list[str]:
        """Channel names. Safe to collect: the catalogue has one row per page of a site, regardless of data volume."""
        return [row.channel for row in self.tables.channels.select("channel").collect()]

    def landed(self, files_per_batch: int | None) -> DataFrame:
        pages = super().landed(files_per_batch)
        responses = self.tables.stream("weather_responses", files_per_batch)
        runs = deliveries.run_starts(pages, responses, self.tables.channels)
        attempts = deliveries.attempts(pages, responses, self.tables.channels)
        expected = deliveries.expected_sources(
            self._until_deadline(runs).dropDuplicates(), self._channel_names
        )
        # Failed attempts never match, but stay in the stream so the watermark advances even if every source is down.
        outcomes = attempts.withColumn(
            "source", expr("if(delivered, source, '')")
        ).select(*RUN_SOURCE_KEY, "delivered")
        joined = expected.join(
            self._until_deadline(outcomes), list(RUN_SOURCE_KEY), "left_outer"
        )
        return union_all(
            attempts,
            joined.where("delivered IS NULL").selectExpr(*RUN, "true AS overdue"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize(
            batch_df.groupBy(*self.attempts.keys, "overdue").agg(
                bool_or("delivered").alias("delivered")
            )
        )
        if not (attempts := rows.where("overdue IS NULL")).isEmpty():
            self.attempts.put(attempts, batch_id)
            run_scope = self.scope_of(attempts, RUN, "run_at")
            missing_sources = deliveries.lacking(
                self.attempts.read(run_scope), self._channel_names
            )
            self.lacking.replace(missing_sources, run_scope, batch_id)
        past_deadline = col("overdue") | (
            col("run_at") <= self.clock.watermark(self.DEADLINE)
        )
        if not (
            overdue_scope := self.scope_of(rows.where(past_deadline), RUN, "run_at")
        ).isEmpty():
            self.reports.replace(
                self.lacking.read(overdue_scope), overdue_scope, batch_id
            )
        self.clock.advance(attempts, "run_at", batch_id)

    def result(self) -> DataFrame:
        return self.lacking.read()

    def _until_deadline(self, df: DataFrame) -> DataFrame:
        return df.withWatermark("run_at", format_interval(self.DEADLINE))
