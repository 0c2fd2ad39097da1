"""Streaming jobs over observations: the short-term canal forecast, flood alerts and flood waves.

When the source is a store, they consume the observations that its jobs collect and repair. A row that the store
later updates is processed again as new input: it can revise readings but never deletes them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lag,
    lit,
    when,
)

from millrace import layout
from millrace.functions.clock import shift, interval_start
from millrace.functions.stamps import add_utc_suffix
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.operators.merge import keep_max_per_key, union_all
from millrace.plans import canal_forecast, floods
from millrace.plans.floods import GAUGE_KEY
from millrace.plans.observations import (
    FLOW_TIME_COLUMNS,
    split_by_timestamp,
    flows_by_gauge,
)
from millrace.session import materialize, run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.streaming.base import Stream, expand_scope

# A gauge's readings use the run start time until the gauge reports its first timestamp, after which only
# gauge timestamps are used. ``stamped`` distinguishes the two series.
SERIES_KEY = (*GAUGE_KEY, "stamped")


class NearForecast(Stream):
    """Maintains the canal forecast from the main gauge's sliding-window peak."""

    follows = "observations"

    @cached_property
    def forecast(self) -> ChangeLog:
        """Table with one row per site and slot. A maximum can only increase, so raw samples need not be stored."""
        schema = "site_id bigint, slot timestamp, peak_q double, forecast_q double"
        return self.table("forecast", schema, ["site_id", "slot"], "slot")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        def merge_peaks(df: DataFrame) -> DataFrame:
            return canal_forecast.with_forecast(
                df.groupBy("site_id", "slot").agg(F.max("peak_q").alias("peak_q"))
            )

        self.forecast.upsert(
            materialize(canal_forecast.near_forecast(_get_latest_versions(batch))),
            merge_peaks,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.forecast.read()


class _FlowGridStream(Stream):
    """Stores gauge readings and incrementally rebuilds the flow grid around each batch's readings."""

    follows = "observations"

    @cached_property
    def readings(self) -> ChangeLog:
        """Table of each gauge's last appended flow and its source row, per site and timestamp.

        ``last_batch`` is the latest batch that contributed a flow.
        """
        flow_fields = ", ".join(
            f"{name} double, {name}_row bigint" for name in FLOW_TIME_COLUMNS
        )
        schema = f"site_id bigint, stamped boolean, measured_at timestamp, {flow_fields}, last_batch bigint"
        return self.table(
            "readings", schema, ["site_id", "stamped", "measured_at"], "measured_at"
        )

    @cached_property
    def occupied(self) -> ChangeLog:
        """Index of each series' non-empty chunks, with the first and last batch that contributed readings.

        A row with a null chunk records that a gauge's time column was populated but produced no usable readings.
        """
        schema = (
            "site_id bigint, gauge int, stamped boolean, chunk bigint, chunk_at timestamp, "
            "first_batch bigint, last_batch bigint"
        )
        return self.table("occupied", schema, [*SERIES_KEY, "chunk"], "chunk_at")

    def landed(self, files_per_batch: int | None) -> DataFrame:
        # Project early: unused columns aren't pruned from a micro-batch's scan, and each batch is read several times.
        observations = super().landed(files_per_batch)
        required_cols = {
            "obs_id",
            "site_id",
            "collected_at",
            "version",
            *FLOW_TIME_COLUMNS,
            *FLOW_TIME_COLUMNS.values(),
        }
        return observations.select(
            *(name for name in observations.columns if name in required_cols)
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch's readings, and return the stale scope and the baseline segments that cover it."""
        readings = _deduplicate_readings(
            _extract_flow_readings(_get_latest_versions(batch))
        )
        readings = materialize(
            readings.withColumn("last_batch", lit(batch_id).cast("long"))
        )
        batch_chunks = self.with_chunk(flows_by_gauge(readings), "measured_at").select(
            *SERIES_KEY, "chunk"
        )
        unusable_series = shuffle_join(
            _get_timestamped_gauges(batch),
            batch_chunks.select(*SERIES_KEY).distinct(),
            SERIES_KEY,
            "left_anti",
        )
        chunks = (
            union_all(batch_chunks, unusable_series)
            .distinct()
            .withColumn("chunk_at", interval_start("chunk", self.chunk))
        )
        chunk_updates = chunks.selectExpr(
            "*", f"{batch_id}L AS first_batch", f"{batch_id}L AS last_batch"
        )
        merge_fn = _merge_readings if self.readings.exists() else lambda df: df
        run_concurrently(
            self.spark,
            lambda: self.readings.upsert(readings, merge_fn, batch_id),
            lambda: self.occupied.upsert(
                materialize(chunk_updates), _aggregate_batch_ranges, batch_id
            ),
        )
        occupied = self.occupied.read()
        stale_scope, input_scope = _find_affected_scopes(occupied, batch_id)
        input_readings = self.readings.read(input_scope).drop("last_batch")
        return stale_scope, floods.build_baseline_segments(
            _mask_superseded_flows(input_readings, occupied), chunk=self.chunk
        )


class FloodAlerts(_FlowGridStream):
    """Emits an alert for every slot in which a gauge is above its rolling baseline."""

    @cached_property
    def alerts(self) -> ChangeLog:
        """Table of currently valid alerts. Alerts invalidated by late data are withdrawn."""
        schema = "site_id bigint, gauge int, slot timestamp, q double, baseline_q double, threshold_q double"
        return self.table("alerts", schema, [*GAUGE_KEY, "slot"], "slot")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stale_scope, segments = self._merge(batch, batch_id)
        self.alerts.replace(
            floods.baselines(segments).where("elevated").drop("elevated"),
            stale_scope,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FloodChains(_FlowGridStream):
    """Tracks flood waves as they move downriver, including those still in progress."""

    @cached_property
    def pieces(self) -> ChangeLog:
        """Table of partial events per gauge and chunk, plus one row for each with its ``grid_values`` count.

        There are only a few rows per week, so events and waves are cheap to rebuild from it.
        """
        schema = (
            "site_id bigint, gauge int, start_at timestamp, end_at timestamp, peak_q double, "
            "crest array<struct<slot: timestamp, q: double, baseline_q: double>>, grid_values bigint"
        )
        return self.table(
            "pieces", schema, [*GAUGE_KEY, "start_at", "end_at"], "start_at"
        )

    @cached_property
    def waves(self) -> ChangeLog:
        """Table with one row per wave and gauge."""
        schema = (
            "site_id bigint, first_gauge int, started_at timestamp, gauge int, "
            "peak_at timestamp, peak_q double, lag_h double, suspicious boolean"
        )
        return self.table("waves", schema, [*floods.WAVE_KEY, "gauge"], "started_at")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stale_scope, segments = self._merge(batch, batch_id)
        segments = materialize(segments)
        new_partials = union_all(
            floods.find_partial_events(segments), floods.value_counts(segments)
        )
        self.pieces.replace(new_partials, stale_scope, batch_id)

        rebuild_scope = self.spells_around(stale_scope) if self.waves.exists() else None
        partials = self.pieces.read(rebuild_scope)
        events = floods.merge_partial_events(
            partials.where("end_at IS NOT NULL"), partials, self.chunk
        )
        self._store_waves(
            floods.build_wave_chains(events, self.tables.gauge_order),
            rebuild_scope,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.waves.read()

    def spells_around(self, stale_scope: DataFrame) -> DataFrame:
        """Return the sites and chunks whose waves must be rebuilt after partial events in ``stale_scope`` change.

        No event or wave spans an event-free gap longer than the maximum travel time, and the scope starts and ends
        with such a gap. Its boundary chunks are never stale, so no stored wave crosses its boundaries either.
        """
        affected_range = array(
            shift("start_at", -floods.MAX_TRAVEL), shift("end_at", floods.MAX_TRAVEL)
        )
        scope = self.until_calm(
            expand_scope(stale_scope.drop("gauge")),
            self.pieces,
            when(col("end_at").isNotNull(), affected_range),
        )
        if (sparse_sites := self._unsettled_sites(scope, stale_scope)).isEmpty():
            return scope
        history_scope = self.scope_of(
            self.pieces.read(sparse_sites), ["site_id"], "start_at"
        )
        return materialize(scope.unionByName(history_scope).distinct())

    def _store_waves(
        self, chains: DataFrame, scope: DataFrame | None, batch_id: int
    ) -> None:
        self.waves.replace(chains, scope, batch_id)

    def _unsettled_sites(self, scope: DataFrame, stale_scope: DataFrame) -> DataFrame:
        """Return sites where a gauge has too few unchanged values in ``scope`` to confirm it was and still is active.

        Such a gauge may gain or lose events anywhere in the site's history.
        """
        partials = self.with_chunk(self.pieces.read(scope), "start_at")
        unchanged = shuffle_join(
            partials, stale_scope, stale_scope.columns, "left_anti"
        ).select(*GAUGE_KEY, "grid_values")
        value_counts = (
            union_all(unchanged, stale_scope.select(*GAUGE_KEY))
            .groupBy(*GAUGE_KEY)
            .agg(F.sum("grid_values").alias("values"))
        )
        sparse_gauges = value_counts.where(
            f"coalesce(values, 0) < {floods.ACTIVE_MIN_VALUES}"
        )
        return materialize(sparse_gauges.select("site_id").distinct())


def _get_latest_versions(batch: DataFrame) -> DataFrame:
    """Return the flows from the latest version of each stored observation. Unversioned input is returned unchanged."""
    if "version" not in batch.columns:
        return batch
    key_cols = ["obs_id", "site_id", "collected_at"]
    flows = batch.select(
        *key_cols, "version", *FLOW_TIME_COLUMNS, *FLOW_TIME_COLUMNS.values()
    )
    return materialize(keep_max_per_key(flows, key_cols, ["version"]))


def _extract_flow_readings(batch: DataFrame) -> DataFrame:
    untimestamped = batch.withColumns(
        {
            name: expr(f"if({time_col} <> '', NULL, {name})")
            for name, time_col in FLOW_TIME_COLUMNS.items()
        }
    )
    runs = untimestamped.dropna("all", subset=list(FLOW_TIME_COLUMNS)).withColumn(
        "run_stamp", add_utc_suffix("collected_at")
    )
    by_run_time = split_by_timestamp(
        runs, dict.fromkeys(FLOW_TIME_COLUMNS, "run_stamp")
    ).withColumn("stamped", lit(False))
    by_gauge_time = split_by_timestamp(batch, FLOW_TIME_COLUMNS).withColumn(
        "stamped", lit(True)
    )
    source_row_cols = {
        f"{name}_row": expr(f"if({name} IS NULL, NULL, appended)")
        for name in FLOW_TIME_COLUMNS
    }
    return by_gauge_time.unionByName(by_run_time).withColumns(source_row_cols)


def _mask_superseded_flows(readings: DataFrame, occupied: DataFrame) -> DataFrame:
    """Null out flows keyed by run start time for gauges that now report their own timestamps."""
    timestamped_gauges = (
        occupied.where("stamped")
        .groupBy("site_id")
        .agg(collect_set("gauge").alias("stamped_gauges"))
    )
    masked_flows = {
        name: expr(
            f"if(NOT stamped AND array_contains(stamped_gauges, {gauge}), NULL, {name})"
        )
        for gauge, name in layout.FLOW_COLUMNS.items()
    }
    return join_lookup_table(
        readings, timestamped_gauges, ["site_id"], "left"
    ).withColumns(masked_flows)


def _get_timestamped_gauges(batch: DataFrame) -> DataFrame:
    map_args = ", ".join(
        f"{gauge}, bool_or({FLOW_TIME_COLUMNS[name]} <> '')"
        for gauge, name in layout.FLOW_COLUMNS.items()
    )
    sites = batch.groupBy("site_id").agg(expr(f"map({map_args}) AS used"))
    return sites.selectExpr("site_id", "explode_outer(used) AS (gauge, stamped)").where(
        "stamped"
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    agg_exprs = (
        expr(agg_sql)
        for name in FLOW_TIME_COLUMNS
        for agg_sql in (
            f"max_by({name}, {name}_row) AS {name}",
            f"max({name}_row) AS {name}_row",
        )
    )
    return readings.groupBy("site_id", "stamped", "measured_at").agg(*agg_exprs)


def _merge_readings(readings: DataFrame) -> DataFrame:
    """Merge stored and new flows per timestamp, keeping the last appended row and breaking ties by latest batch."""

    def latest_value_sql(column: str) -> str:
        return f"max_by({column}, coalesce(last_batch, -1))"

    agg_exprs = (
        expr(agg_sql)
        for name in FLOW_TIME_COLUMNS
        for agg_sql in (
            f"if({latest_value_sql(f'{name}_row')} = max({name}_row), {latest_value_sql(name)}, max_by({name}, {name}_row)) AS {name}",
            f"max({name}_row) AS {name}_row",
        )
    )
    return readings.groupBy("site_id", "stamped", "measured_at").agg(
        *agg_exprs, F.max("last_batch").alias("last_batch")
    )


def _aggregate_batch_ranges(occupied: DataFrame) -> DataFrame:
    return occupied.groupBy(*SERIES_KEY, "chunk", "chunk_at").agg(
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


def _find_affected_scopes(
    occupied: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks whose results a batch may change, and the input chunks needed to recompute them.

    A new reading affects the slots just after the previous reading, however old that is, and the
    baselines for a day after either reading. Neighbours are therefore taken from the non-empty chunks.
    A gauge's first timestamp invalidates everything derived from its run start times.
    """
    stamped_since = F.min(expr("if(stamped, first_batch, NULL)")).over(
        Window.partitionBy(*GAUGE_KEY)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("chunk")
    changed_chunks = materialize(
        occupied.withColumn("stamped_since", stamped_since)
        .where("chunk IS NOT NULL")
        .withColumns(
            {
                "in_force": expr("stamped = (stamped_since IS NOT NULL)"),
                "previous": coalesce(lag("chunk").over(series_window), "chunk"),
                "around": collect_list("chunk").over(series_window.rowsBetween(-3, 3)),
            }
        )
        .where(f"if(in_force, last_batch, stamped_since) = {batch_id}")
    )
    stale_scope = changed_chunks.selectExpr(
        *GAUGE_KEY,
        "explode(array(previous - 1, previous, previous + 1, chunk, chunk + 1)) AS chunk",
    )
    input_scope = changed_chunks.where("in_force").selectExpr(
        "site_id", "explode(around) AS chunk"
    )
    return stale_scope.distinct(), input_scope.distinct()
