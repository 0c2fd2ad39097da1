"""Streaming jobs for wave sensor readings and report pages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from millrace.functions.clock import shift
from millrace.operators.merge import union_all
from millrace.operators.spikes import (
    SENSOR_RULE,
    find_candidate_blocks,
    flag_blocks,
    select_non_overlapping_blocks,
)
from millrace.plans import surfing, waves
from millrace.session import materialize, run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.sinks.store import POINT_SCHEMA
from millrace.sources import wave_pages
from millrace.streaming.base import Stream, expand_to_full_history, expand_scope

SITE_KEY = ("site_id",)
BLOCK_KEY = ("site_id", "jump_at", "return_at")

_SESSION_SCHEMA = "site_id bigint, start_at timestamp, end_at timestamp, peak_cm double"


class WaveSlots(Stream):
    """Aggregates raw sensor readings into 15-minute tumbling windows."""

    follows = "wave_readings"

    @cached_property
    def windows(self) -> ChangeLog:
        """One row per site, metric and window. Stores a sum so that late readings can be merged in."""
        schema = (
            "site_id bigint, metric string, window_start timestamp, "
            "line_count bigint, sum_reading double, min_reading double, max_reading double"
        )
        return self.table(
            "windows", schema, ["site_id", "metric", "window_start"], "window_start"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_totals(totals: DataFrame) -> DataFrame:
            return totals.groupBy("site_id", "metric", "window_start").agg(
                F.sum("line_count").alias("line_count"),
                F.sum("sum_reading").alias("sum_reading"),
                F.min("min_reading").alias("min_reading"),
                F.max("max_reading").alias("max_reading"),
            )

        self.windows.upsert(
            materialize(waves.quarter_hour_totals(batch_df)), merge_totals, batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "site_id",
            "metric",
            "window_start",
            "line_count",
            "sum_reading / line_count AS mean_reading",
            "min_reading",
            "max_reading",
        )


class _ArtifactFlaggedSeries(Stream):
    """Base stream that stores merged points and their artifact blocks in separate tables.

    Points are never deleted, because a late-arriving neighbour may unflag them. Each batch detects jumps only
    near its own points, then resolves overlaps again across the whole chain of overlapping blocks.
    """

    @cached_property
    def points(self) -> ChangeLog:
        """Deduplicated points, with the highest-priority version of each."""
        return self.table("points", POINT_SCHEMA, waves.POINT_KEY, "measured_at")

    @cached_property
    def blocks(self) -> ChangeLog:
        """Candidate blocks (a jump and its return). ``settled`` marks those selected as artifacts."""
        schema = (
            "site_id bigint, jump_at timestamp, return_at timestamp, settled boolean"
        )
        return self.table("blocks", schema, BLOCK_KEY, "jump_at")

    def _merge(
        self, new_points: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Upsert new points. Return their scope, the scope in which ``blocks`` may change, and its updated blocks."""
        # The first batch is the full history and the table holds nothing else, so avoid materializing a second copy.
        is_first_batch = batch_id == 0
        new_points = new_points if is_first_batch else materialize(new_points)
        self.points.upsert(new_points, waves.merge_points, batch_id)
        point_scope = self.scope_of(
            self.points.read() if is_first_batch else new_points,
            SITE_KEY,
            "measured_at",
        )
        detection_scope = expand_scope(point_scope)
        context_scope = expand_scope(detection_scope)
        heights = self.points.read(None if is_first_batch else context_scope).where(
            "metric = 'height'"
        )
        detected_blocks = find_candidate_blocks(
            heights, SITE_KEY, "measured_at", "reading", chunk=self.chunk
        )
        new_blocks = self.with_chunk(detected_blocks, "jump_at").join(
            detection_scope, detection_scope.columns, "left_semi"
        )
        overlap_bounds = array(
            shift("jump_at", -SENSOR_RULE.longest_block), "return_at"
        )
        block_scope = self.until_calm(context_scope, self.blocks, overlap_bounds)
        stored_blocks = self.with_chunk(self.blocks.read(block_scope), "jump_at").join(
            detection_scope, detection_scope.columns, "left_anti"
        )
        candidates = materialize(
            union_all(new_blocks, stored_blocks).select(*BLOCK_KEY)
        )
        artifacts = select_non_overlapping_blocks(
            candidates, SITE_KEY, chunk=self.chunk
        ).withColumn("settled", lit(True))
        blocks = (
            union_all(candidates, artifacts)
            .groupBy(*BLOCK_KEY)
            .agg(expr("count(settled) > 0 AS settled"))
        )
        return point_scope, block_scope, blocks


class WaveRefresh(_ArtifactFlaggedSeries):
    """Incrementally updates the sensor series from overlapping report pages."""

    follows = "wave_pages"

    @cached_property
    def fetches(self) -> ChangeLog:
        """The latest usable fetch per site, which anchors the 14-day cleaning window."""
        return self.table("fetches", "site_id bigint, last_fetch timestamp", SITE_KEY)

    @cached_property
    def quarantine(self) -> ChangeLog:
        """Pages that produced no points, with the rejection reason."""
        schema = "page_id bigint, site_id bigint, fetched_at timestamp, reason string"
        return self.table("quarantine", schema, ["page_id"], "fetched_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = materialize(wave_pages.parse_pages(batch_df))
        new_points = waves.prepare_page_points(wave_pages.explode_page_points(pages))
        if batch_id == 0:
            new_points = union_all(new_points, self._stored_at_start())
        rejected_pages = pages.where("reason IS NOT NULL").select(
            "page_id", "site_id", "fetched_at", "reason"
        )

        def get_latest_fetches(fetches: DataFrame) -> DataFrame:
            return fetches.groupBy("site_id").agg(
                F.max("last_fetch").alias("last_fetch")
            )

        def store_points() -> None:
            _, block_scope, blocks = self._merge(new_points, batch_id)
            self.blocks.replace(blocks, block_scope, batch_id)

        run_concurrently(
            self.spark,
            store_points,
            lambda: self.fetches.upsert(
                waves.last_fetches(pages), get_latest_fetches, batch_id
            ),
            lambda: self.quarantine.upsert(
                rejected_pages, DataFrame.distinct, batch_id
            ),
        )

    def result(self) -> DataFrame:
        points = (
            self.points.read()
            if self.points.has_batch(0)
            else waves.merge_points(self._stored_at_start())
        )
        artifacts = (
            self.blocks.read().where("settled").withColumn("metric", lit("height"))
        )
        flagged_points = flag_blocks(
            points, artifacts, ["site_id", "metric"], "measured_at"
        )
        return waves.mark_dropped(flagged_points, self.fetches.read()).where(
            "NOT dropped"
        )

    def _stored_at_start(self) -> DataFrame:
        return waves.stored_points(self.tables.read_optional("wave_readings"))


class SurfSessions(_ArtifactFlaggedSeries):
    """Maintains surf sessions and the latest session per site as sensor readings arrive."""

    follows = "wave_readings"

    @cached_property
    def sessions(self) -> ChangeLog:
        """All sessions, including open ones."""
        return self.table(
            "sessions", _SESSION_SCHEMA, ["site_id", "start_at"], "start_at"
        )

    @cached_property
    def last_slots(self) -> ChangeLog:
        """Each site's latest session."""
        return self.table("last_slots", _SESSION_SCHEMA, SITE_KEY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        point_scope, block_scope, blocks = self._merge(
            waves.stored_points(batch_df.where("metric = 'height'")), batch_id
        )
        blocks, site_scope = materialize(blocks), expand_to_full_history(point_scope)
        artifacts = blocks.where("settled")
        previous_artifacts = self.blocks.read(block_scope).where("settled")

        # A late reading can reclassify distant blocks. The diff needs the stored blocks, so they are replaced last.
        changed_blocks = (
            union_all(artifacts, previous_artifacts)
            .groupBy(*BLOCK_KEY)
            .count()
            .where("count = 1")
        )
        endpoints = changed_blocks.selectExpr(
            "site_id", "explode(array(jump_at, return_at)) AS instant"
        )
        stale_scope = materialize(
            union_all(
                point_scope, self.with_chunk(endpoints, "instant").drop("instant")
            ).distinct()
        )

        # Chunks start at midnight UTC, outside opening hours, so no session crosses a chunk boundary.
        heights = flag_blocks(
            self.points.read(stale_scope), artifacts, SITE_KEY, "measured_at"
        ).where("NOT spike")
        self._store_sessions(heights, stale_scope, batch_id)
        run_concurrently(
            self.spark,
            lambda: self.last_slots.replace(
                surfing.last_sessions(self.sessions.read(site_scope)),
                site_scope,
                batch_id,
            ),
            lambda: self.blocks.replace(blocks, block_scope, batch_id),
        )

    def result(self) -> DataFrame:
        latest_sessions = self.last_slots.read().selectExpr(
            "site_id", "start_at", "true AS latest"
        )
        return (
            self.sessions.read()
            .join(latest_sessions, ["site_id", "start_at"], "left")
            .fillna(False, ["latest"])
        )

    def _store_sessions(
        self, heights: DataFrame, scope: DataFrame, batch_id: int
    ) -> None:
        self.sessions.replace(surfing.sessions(heights), scope, batch_id)
