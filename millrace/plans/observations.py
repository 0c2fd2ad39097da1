"""Transform the collector's wide rows into clean time series and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from millrace import layout
from millrace.functions.clock import HOUR, MINUTE, elapsed_rounded, floor_to
from millrace.functions.numbers import is_finite_sql
from millrace.functions.stamps import add_utc_suffix, with_parsed_timestamp
from millrace.operators.joins import LookupTable
from millrace.operators.merge import union_all

# The reservoir's operating range in metres above sea level.
RESERVOIR_EMPTY_M = 875.50
RESERVOIR_FULL_M = 876.50

# Later rows supersede earlier ones. Backfilled rows have lower ids, or none yet, so they have the lowest precedence.
APPEND_ORDER_SQL = f"coalesce(obs_id, {-(2**63)}L)"

FLOW_TIME_COLUMNS = {
    name: layout.TIME_COLUMN_BY_CHANNEL[name] for name in layout.FLOW_COLUMNS.values()
}

_STATION_CHANNELS = layout.station_channels(*layout.STATIONS)
_CHANNELS_PER_GROUP = 16


def with_run_start(observations: DataFrame) -> DataFrame:
    """Add ``run_at``, the start of the row's run; null if ``collected_at`` is invalid."""
    return with_parsed_timestamp(observations, "collected_at", "run_at", utc=True)


def latest_run_per_site(observations: DataFrame) -> DataFrame:
    """Return the start time of each site's latest run as ``now_at``, omitting sites with no valid start time."""
    valid_runs = with_run_start(observations).where("run_at IS NOT NULL")
    return valid_runs.groupBy("site_id").agg(F.max("run_at").alias("now_at"))


def split_by_timestamp(
    observations: DataFrame, time_column_by_channel: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per distinct valid timestamp (``measured_at``), with its finite channel values.

    ``time_column_by_channel`` maps each requested channel to its time column. Most values in a row share a
    timestamp, so this yields two or three rows where a full unpivot would yield, parse and shuffle dozens.
    """
    time_columns_sql = ", ".join(dict.fromkeys(time_column_by_channel.values()))
    value_exprs = (
        f"if({time_column} = stamp AND {is_finite_sql(name)}, {name}, NULL) AS {name}"
        for name, time_column in time_column_by_channel.items()
    )
    exploded = observations.withColumn(
        "stamp", expr(f"explode(array_distinct(array({time_columns_sql})))")
    )
    return (
        with_parsed_timestamp(exploded, "stamp", "measured_at")
        .where("measured_at IS NOT NULL")
        .selectExpr(
            "site_id", f"{APPEND_ORDER_SQL} AS appended", "measured_at", *value_exprs
        )
    )


def readings_by_instant(observations: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Deduplicate readings to one row per site and ``measured_at``, keeping each channel's last appended value.

    Each channel uses its own time column, falling back to the run start time if it has none or the site
    never populated it. Channels missing from an older schema are skipped.
    """
    return _readings_by_channel_group(observations, [channels])[0]


def all_readings(observations: DataFrame) -> list[DataFrame]:
    """Return :func:`readings_by_instant` for all channels, as one DataFrame per group of related channels.

    Each DataFrame scans only its own columns. A single one would be mostly nulls, and too wide for the
    JVM to compile its generated code.
    """
    sorted_channels = sorted(
        layout.CHANNELS,
        key=lambda name: (
            name in layout.TIME_COLUMN_BY_CHANNEL,
            name in _STATION_CHANNELS,
        ),
    )
    groups = [
        sorted_channels[max(end - _CHANNELS_PER_GROUP, 0) : end]
        for end in range(len(sorted_channels), 0, -_CHANNELS_PER_GROUP)
    ]
    return _readings_by_channel_group(observations, groups)


def channel_series(observations: DataFrame) -> DataFrame:
    """Unpivot :func:`all_readings` to long format: site_id, channel, measured_at and reading."""
    long_dfs = (
        df.unpivot(["site_id", "measured_at"], None, "channel", "reading")
        for df in all_readings(observations)
    )
    return (
        union_all(*long_dfs)
        .where("reading IS NOT NULL")
        .select("site_id", "channel", "measured_at", "reading")
    )


def flows_by_gauge(wide_df: DataFrame) -> DataFrame:
    """Unpivot the flow columns into one row per non-null flow, with ``gauge`` and ``q``."""
    flow_columns = {
        gauge: name
        for gauge, name in layout.FLOW_COLUMNS.items()
        if name in wide_df.columns
    }
    id_columns = [name for name in wide_df.columns if name not in flow_columns.values()]
    stack_args = ", ".join(f"{gauge}, {name}" for gauge, name in flow_columns.items())
    return wide_df.selectExpr(
        *id_columns, f"stack({len(flow_columns)}, {stack_args}) AS (gauge, q)"
    ).where("q IS NOT NULL")


def channel_summary(observations: DataFrame) -> DataFrame:
    """Summarize each site and channel: missing and present counts, and the value and time ranges of its readings."""
    map_args = ", ".join(
        f"'{name}', count_if({is_finite_sql(name)})" for name in layout.CHANNELS
    )
    cell_counts = (
        observations.groupBy("site_id")
        .agg(count("*").alias("cells"), expr(f"map({map_args}) AS counts"))
        .selectExpr(
            "site_id", "cells", "explode_outer(counts) AS (channel, present_cells)"
        )
    )
    reading_stats = (
        channel_series(observations)
        .groupBy("site_id", "channel")
        .agg(
            count("*").alias("readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
        )
    )
    return cell_counts.join(reading_stats, ["site_id", "channel"], "left").selectExpr(
        "site_id",
        "channel",
        "cells - present_cells AS missing_cells",
        "present_cells",
        "coalesce(readings, 0) AS readings",
        "min_reading",
        "max_reading",
        "first_at",
        "last_at",
    )


def latest_readings(
    observations: DataFrame, channels: Sequence[str] = _STATION_CHANNELS
) -> DataFrame:
    """Return each channel's last appended value, with its timestamp and its age as of the site's latest run."""
    map_args = ", ".join(
        f"""'{name}', max(struct(obs_id, {name} AS reading, {layout.TIME_COLUMN_BY_CHANNEL[name]} AS stamp))
                      FILTER (WHERE {is_finite_sql(name)})"""
        for name in channels
    )
    latest_values = (
        with_run_start(observations)
        .groupBy("site_id")
        .agg(F.max("run_at").alias("now_at"), expr(f"map({map_args}) AS newest"))
        .selectExpr("site_id", "now_at", "explode_outer(newest) AS (channel, cell)")
        .where("cell IS NOT NULL")
    )
    age = elapsed_rounded("measured_at", "now_at", MINUTE).alias("age_minutes")
    parsed = with_parsed_timestamp(latest_values, "cell.stamp", "measured_at")
    return parsed.select(
        "site_id", "channel", "cell.obs_id", "cell.reading", "measured_at", age
    )


def hourly_flow_means(observations: DataFrame) -> DataFrame:
    """Compute the mean flow per site, gauge and hour over all timestamped samples, including duplicates."""
    return (
        flows_by_gauge(split_by_timestamp(observations, FLOW_TIME_COLUMNS))
        .groupBy("site_id", "gauge", floor_to("measured_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("samples"), avg("q").alias("mean_q"))
    )


def relative_speed(observations: DataFrame) -> DataFrame:
    """Divide flow by water level wherever a station has both at the same timestamp.

    The river bed's cross-section is unknown, so this only shows trends within one station.
    """
    stack_args = ", ".join(
        f"'{name}', {name}_q_m3s, {name}_w_cm" for name in layout.STATIONS
    )
    return (
        readings_by_instant(observations, layout.station_channels(*layout.STATIONS))
        .selectExpr(
            "site_id",
            "measured_at",
            f"stack({len(layout.STATIONS)}, {stack_args}) AS (station, q_m3s, w_cm)",
        )
        .where("q_m3s IS NOT NULL AND w_cm IS NOT NULL")
        .selectExpr(
            "site_id",
            "station",
            "measured_at",
            "q_m3s",
            "w_cm",
            "try_divide(q_m3s, w_cm) AS speed",
        )
    )


def reservoir_fill(observations: DataFrame) -> DataFrame:
    """Return the reservoir level as an unclipped percentage of its operating range."""
    level = col("reservoir_w_m")
    return (
        readings_by_instant(observations, ["reservoir_w_m"])
        .where(level.isNotNull())
        .select(
            "site_id",
            "measured_at",
            level.alias("level_m"),
            (
                (level - RESERVOIR_EMPTY_M)
                / (RESERVOIR_FULL_M - RESERVOIR_EMPTY_M)
                * 100
            ).alias("fill_percent"),
            when(level < RESERVOIR_EMPTY_M, "below")
            .when(level > RESERVOIR_FULL_M, "above")
            .otherwise("within")
            .alias("band"),
        )
    )


def _readings_by_channel_group(
    observations: DataFrame, groups: Sequence[Sequence[str]]
) -> list[DataFrame]:
    input_columns = set(observations.columns)
    groups = [
        available
        for group in groups
        if (available := [name for name in group if name in input_columns])
    ]
    time_column_by_channel = {
        name: column
        for group in groups
        for name in group
        if (column := layout.TIME_COLUMN_BY_CHANNEL.get(name)) in input_columns
    }
    usage_flags = [
        expr(f"bool_or({column} <> '') AS {column}_used")
        for column in dict.fromkeys(time_column_by_channel.values())
    ]
    usage_lookup = (
        LookupTable(observations.groupBy("site_id").agg(*usage_flags), ["site_id"])
        if usage_flags
        else None
    )

    def build_readings(channels: Sequence[str]) -> DataFrame:
        time_columns = dict.fromkeys(
            time_column_by_channel[name]
            for name in channels
            if name in time_column_by_channel
        )
        df = observations.selectExpr(
            "obs_id", "site_id", "collected_at", *channels, *time_columns
        )
        df = df.withColumn("run_stamp", add_utc_suffix("collected_at"))
        if time_columns:
            timestamp_exprs = {
                column: expr(f"if({column}_used, {column}, run_stamp)")
                for column in time_columns
            }
            df = usage_lookup.attach_to(df).withColumns(timestamp_exprs)
        exploded = split_by_timestamp(
            df,
            {name: time_column_by_channel.get(name, "run_stamp") for name in channels},
        )
        last_values = (
            expr(f"max_by({name}, if({name} IS NULL, NULL, appended)) AS {name}")
            for name in channels
        )
        return exploded.groupBy("site_id", "measured_at").agg(*last_values)

    return [build_readings(group) for group in groups]
