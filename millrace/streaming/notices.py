"""Emit a single notice when a flood wave or surf session ends.

Each pipeline chains two streams. The first, the *tracker*, maintains the waves or sessions, their end times and an
event-time clock, and stays exact with arbitrarily late data. The second consumes the end times and the clock. It keeps
each open wave or session in Spark's keyed state with an event-time timeout, so the notice is emitted and the state
evicted even if the site stops reporting. Anything that has already ended in the tracker's first batch, usually years
of history, bypasses the state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.clock import MINUTE, ceil_to, shift
from millrace.operators.merge import keep_max_per_key, union_all
from millrace.plans import floods, surfing
from millrace.plans.observations import with_run_start
from millrace.session import materialize, run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.streaming.base import StatefulStream
from millrace.streaming.river import FloodChains
from millrace.streaming.sensor import SurfSessions

_UTC_OPTIONS = {"timeZone": "UTC"}
_MILLISECOND = timedelta(milliseconds=1)


class WaveTracker(FloodChains):
    """Tracks a summary of each flood wave and its close time, after which no peak can be added."""

    @cached_property
    def endings(self) -> ChangeLog:
        """Table of each wave's notice and its due time."""
        schema = f"{FloodNotices.schema}, due_at timestamp"
        return self.table(
            "endings", schema, floods.WAVE_KEY, FloodNotices.time, keep_history=True
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        super().absorb(batch, batch_id)
        self.clock.advance(with_run_start(batch), "run_at", batch_id)

    def _store_waves(
        self, chains: DataFrame, scope: DataFrame | None, batch_id: int
    ) -> None:
        chains = materialize(chains)
        self.endings.replace(
            floods.wave_close_times(chains).withColumn("due_at", col("closed_at")),
            scope,
            batch_id,
        )
        super()._store_waves(chains, scope, batch_id)


class SessionTracker(SurfSessions):
    """Tracks each surf session's end reason and its close time, after which no height reading can extend it."""

    @cached_property
    def endings(self) -> ChangeLog:
        """Table of each session's notice and its due time."""
        schema = f"{SessionNotices.schema}, due_at timestamp"
        return self.table(
            "endings",
            schema,
            self.sessions.keys,
            SessionNotices.time,
            keep_history=True,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        super().absorb(batch, batch_id)
        self.clock.advance(
            self.points.changes(after=batch_id - 1), "measured_at", batch_id
        )

    def _store_sessions(
        self, heights: DataFrame, scope: DataFrame, batch_id: int
    ) -> None:
        sessions = materialize(surfing.sessions(heights))
        due_at = shift("end_at", surfing.USUAL_SURF.gap_minutes * MINUTE)
        endings = surfing.with_end_reason(sessions, heights).withColumn(
            "due_at", due_at
        )
        run_concurrently(
            self.spark,
            lambda: self.endings.replace(endings, scope, batch_id),
            lambda: self.sessions.replace(sessions, scope, batch_id),
        )


class _NoticeStream(StatefulStream):
    """Emits a notice for each row in a tracker's ``endings`` once the tracker's clock passes its due time."""

    tracked_by: type[WaveTracker | SessionTracker]
    schema: str
    time: str

    @cached_property
    def tracker(self) -> WaveTracker | SessionTracker:
        """The upstream job that reads the source rows."""
        return self.tracked_by(
            self.caller, self.tables.folder, f"{self.store}/tracker", self.chunk
        )

    @cached_property
    def notices(self) -> ChangeLog:
        """Table of currently valid notices. Its change feed records each addition, correction and withdrawal."""
        return self.table(
            "notices",
            self.schema,
            self.tracker.endings.keys,
            self.time,
            keep_history=True,
        )

    def start(
        self,
        trigger_interval: timedelta | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        tracker_query = self.tracker.start(trigger_interval, files_per_batch)
        if trigger_interval is None:
            tracker_query.awaitTermination()
        return super().start(trigger_interval)

    def landed(self, files_per_batch: int | None) -> DataFrame:
        # Watermarks and due times both have millisecond precision.
        clock_updates = self.tracker.clock.follow(self.spark.readStream).select(
            ceil_to("clock", _MILLISECOND).alias("clock")
        )
        versions = self.tracker.endings.follow(self.spark.readStream).select(
            to_json(struct(*self.notices.keys), _UTC_OPTIONS).alias("key"),
            to_json(struct(*self.notices.columns), _UTC_OPTIONS).alias("notice"),
            unix_millis("due_at").alias("due_ms"),
            "change",
            "version",
        )
        first_batch_time = ceil_to(self.tracker.clock.after_first_batch(), _MILLISECOND)
        is_already_due = (col("version") == 0) & (
            col("due_ms") < unix_millis(first_batch_time)
        )
        # Only clock updates have an event time, so they advance the watermark and no version is dropped as late.
        watermarked = (
            union_all(clock_updates, versions.where(~is_already_due))
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
        )
        stateful_output = watermarked.groupBy("key").applyInPandasWithState(
            _update_notice_state,
            "notice string, due boolean",
            "notice string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return union_all(
            stateful_output.selectExpr("*", "true AS held"),
            versions.where(is_already_due).selectExpr("notice", "true AS due"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn(
            "notice", from_json("notice", self.schema, _UTC_OPTIONS)
        )
        keyed = parsed.withColumn(
            "key", struct(*(f"notice.{name}" for name in self.notices.keys))
        )
        # Only initial versions bypass the state store, so rows from the stateful operator are newer and take precedence.
        latest_updates = materialize(keep_max_per_key(keyed, ["key"], ["held"]))
        due_notices, retractions = (
            latest_updates.where(condition).select("notice.*")
            for condition in ("due", "NOT due")
        )
        if self.notices.exists() or not due_notices.isEmpty():
            self.notices.put(
                due_notices, batch_id, withdrawn=self.notices.read_keys(retractions)
            )

    def result(self) -> DataFrame:
        return self.notices.read()


class FloodNotices(_NoticeStream):
    """Emits a notice per flood wave once the latest run at any site is over 30 hours past the wave's last peak."""

    follows = "observations"
    tracked_by = WaveTracker
    time = "started_at"
    schema = (
        "site_id bigint, first_gauge int, started_at timestamp, closed_at timestamp, "
        "gauges array<int>, peak_flows array<double>, span_h double, suspicious boolean"
    )


class SessionNotices(_NoticeStream):
    """Emits a notice per surf session once the latest height reading at any site is over 15 minutes past its end."""

    follows = "wave_readings"
    tracked_by = SessionTracker
    time = "start_at"
    schema = "site_id bigint, start_at timestamp, end_at timestamp, duration_minutes bigint, peak_cm double, reason string"


def _update_notice_state(
    _: tuple, versions: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a key's state and emit its latest notice with a ``due`` flag. A false flag retracts any earlier notice."""
    if state.hasTimedOut:
        (notice,), is_due, is_pending = state.get, True, False
    else:
        latest = max(
            (row for pdf in versions for row in pdf.to_dict("records")),
            key=lambda row: row["version"],
        )
        is_valid = latest["change"] != "withdrawn"
        is_past_due = latest["due_ms"] < state.getCurrentWatermarkMs()
        notice = latest["notice"]
        is_due = is_valid and is_past_due
        is_pending = is_valid and not is_past_due
    if is_pending:
        state.update((notice,))
        state.setTimeoutTimestamp(max(latest["due_ms"], 1))
    else:
        state.remove()
    yield pd.DataFrame({"notice": [notice], "due": [is_due]})
