"""Wave sensor time series: merge all deliveries, deduplicate to one point per minute and remove artifacts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    min_by,
    percentile_approx,
    substring,
    when,
)

from millrace.functions.clock import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    floor_to,
    format_with_offset,
    local_date,
    round_to,
    shift,
)
from millrace.functions.numbers import TOLERANCE
from millrace.operators.chunks import in_own_chunk, overlapping_chunks
from millrace.operators.joins import join_lookup_table
from millrace.operators.merge import keep_max_per_key, union_all
from millrace.operators.quantiles import quantiles_of_tallies, tally
from millrace.operators.spikes import (
    SENSOR_RULE,
    find_candidate_blocks,
    flag_block_spikes,
)
from millrace.session import MAX_PARTITIONS, materialize
from millrace.sources.lines import validate_wave_lines

POINT_KEY = ("site_id", "metric", "measured_at")

# Origins in increasing order of precedence. Ties are broken by latest delivery, then by highest position.
ORIGINS = ("stored", "upload", "page")
DELIVERY_ORDER = ("delivered_at", "delivery_id", "pos")

# A routine refresh only cleans within the horizon, but reads an extra margin to detect artifacts that began earlier.
CLEANING_HORIZON = 14 * DAY
CLEANING_MARGIN = DAY

# Isolated spike thresholds (cm): minimum deviation from the neighbours' mean, and maximum difference between them.
SPIKE_DEVIATION = 15.0
SPIKE_NEIGHBOUR_GAP = 5.0

STEP_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}

# Approximate bounds on the lines per sort task. Below the minimum, an extra task isn't worth the overhead.
MOST_LINES_PER_TASK = 400_000
MIN_LINES_PER_TASK = 20_000


def deduplicate_points(validated_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by site, metric and minute, keeping the reading with the lowest ``line_id``."""
    return _keep_first_per_point(_usable_by_minute(validated_lines))


def deduplicate_and_sort_points(
    validated_lines: DataFrame, line_count: int
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_points` and sort by site, metric and minute.

    The partition count is derived from ``line_count`` to bound task size. Duplicates are rare, so a map-side
    aggregation would buffer a whole input split without reducing it. Range partitioning first lets the
    aggregation and the sort share a single shuffle.
    """
    cores = validated_lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        max(
            line_count // MOST_LINES_PER_TASK,
            min(line_count // MIN_LINES_PER_TASK, cores - 1),
        )
        + 1
    )
    partitioned = _usable_by_minute(validated_lines).repartitionByRange(
        min(num_partitions, MAX_PARTITIONS), *POINT_KEY
    )
    return _keep_first_per_point(partitioned).sortWithinPartitions(*POINT_KEY)


def metric_series(wave_readings: DataFrame, metric: str) -> DataFrame:
    """Return one metric's deduplicated points as ``site_id``, ``measured_at`` and ``reading``."""
    lines = validate_wave_lines(wave_readings.where(col("metric") == metric))
    return deduplicate_points(lines).select("site_id", "measured_at", "reading")


def with_time_key(points: DataFrame) -> DataFrame:
    """Add ``time_key``, the canonical string representation of ``measured_at``."""
    return points.withColumn("time_key", format_with_offset("measured_at"))


def series_summary(wave_readings: DataFrame) -> DataFrame:
    """Return line, rejection, duplicate and point counts, plus value and time ranges, per site and metric."""
    minute = when(col("reason").isNull(), round_to("stamped_at", MINUTE))
    per_minute = (
        validate_wave_lines(wave_readings)
        .groupBy("site_id", "metric", minute.alias("measured_at"))
        .agg(
            count("*").alias("lines"),
            expr("min_by(reading, line_id) FILTER (WHERE reason IS NULL) AS reading"),
        )
    )
    return per_minute.groupBy("site_id", "metric").agg(
        F.sum("lines").alias("line_count"),
        expr("sum(if(measured_at IS NULL, lines, 0)) AS rejected"),
        expr("sum(if(measured_at IS NULL, 0, lines - 1)) AS collapsed"),
        count("measured_at").alias("point_count"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
    )


def quarter_hour_totals(wave_readings: DataFrame) -> DataFrame:
    """Compute the count, sum, min and max of valid readings per site, metric and 15-minute window."""
    return (
        validate_wave_lines(wave_readings)
        .where("reason IS NULL")
        .groupBy(
            "site_id",
            "metric",
            floor_to("stamped_at", QUARTER_HOUR).alias("window_start"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum("reading").alias("sum_reading"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
        )
    )


def flag_height_spikes(wave_readings: DataFrame) -> DataFrame:
    """Return deduplicated heights with a ``spike`` flag for points inside a block artifact."""
    return flag_block_spikes(
        materialize(metric_series(wave_readings, "height")),
        ["site_id"],
        "measured_at",
        "reading",
    )


def clean_heights(wave_readings: DataFrame) -> DataFrame:
    """Return deduplicated heights with block artifacts removed."""
    return flag_height_spikes(wave_readings).where("NOT spike").drop("spike")


def is_isolated_spike(threshold: float = SPIKE_DEVIATION) -> Column:
    """Check whether an uploaded point deviates by more than ``threshold`` from the mean of two similar neighbours."""
    return expr(
        f"""coalesce(abs(reading - (previous_reading + next_reading) / 2) > {threshold + TOLERANCE}D
                     AND abs(previous_reading - next_reading) < {SPIKE_NEIGHBOUR_GAP - TOLERANCE}D, false)"""
    )


def height_steps(heights: DataFrame) -> DataFrame:
    """Compute ``step``, the absolute difference between consecutive heights, skipping pairs that span a time gap."""
    window = Window.partitionBy("chunk", "site_id").orderBy("measured_at")
    within_max_gap = shift(
        lag("measured_at").over(window), SENSOR_RULE.longest_step
    ) >= col("measured_at")
    return (
        overlapping_chunks(heights, "measured_at", before=SENSOR_RULE.longest_step)
        .withColumn(
            "step",
            when(within_max_gap, F.abs(col("reading") - lag("reading").over(window))),
        )
        .where(in_own_chunk("measured_at") & col("step").isNotNull())
        .select("site_id", "measured_at", "step")
    )


def step_quantiles(steps: DataFrame) -> DataFrame:
    """Compute each site's exact step quantiles and the number of steps above the jump threshold."""
    value_counts = tally(steps, ["site_id"], "step")
    jump_stats = value_counts.groupBy("site_id").agg(
        F.max("step").alias("max_step"),
        expr(f"sum(if(step > {SENSOR_RULE.jump + TOLERANCE}D, copies, 0)) AS jumps"),
    )
    quantiles = quantiles_of_tallies(value_counts, ["site_id"], "step", STEP_QUANTILES)
    return quantiles.withColumnRenamed("n", "step_count").join(jump_stats, "site_id")


def monthly_step_quantiles(steps: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute approximate step quantiles across all sites, per local month and overall (period ``all``)."""
    month = substring(local_date("measured_at").cast("string"), 1, 7)
    quantiles = percentile_approx(
        "step", list(STEP_QUANTILES.values()), round(2 / rank_error)
    )
    return (
        steps.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("period")
        .agg(
            count("*").alias("step_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(STEP_QUANTILES)),
        )
    )


def stored_points(wave_readings: DataFrame) -> DataFrame:
    """Prepare valid stored lines as the lowest-precedence delivery, inverting ``pos`` so the first line is kept."""
    valid_lines = validate_wave_lines(wave_readings).where("reason IS NULL")
    return valid_lines.withColumn(
        "measured_at", round_to("stamped_at", MINUTE)
    ).selectExpr(
        *POINT_KEY,
        "reading",
        "'stored' AS origin",
        "timestamp(NULL) AS delivered_at",
        "bigint(NULL) AS delivery_id",
        "~line_id AS pos",
    )


def prepare_page_points(page_points: DataFrame) -> DataFrame:
    """Project report page points to the schema expected by :func:`merge_points`."""
    return page_points.selectExpr(
        *POINT_KEY,
        "reading",
        "'page' AS origin",
        "fetched_at AS delivered_at",
        "page_id AS delivery_id",
        "bigint(pos) AS pos",
    )


def prepare_upload_points(
    upload_points: DataFrame, spike_limit: float = SPIKE_DEVIATION
) -> DataFrame:
    """Prepare uploaded heights for :func:`merge_points`, dropping null timestamps and isolated spikes."""
    return upload_points.where(
        col("measured_at").isNotNull() & ~is_isolated_spike(spike_limit)
    ).selectExpr(
        "site_id",
        "'height' AS metric",
        "measured_at",
        "reading",
        "'upload' AS origin",
        "uploaded_at AS delivered_at",
        "upload_id AS delivery_id",
        "bigint(pos) AS pos",
    )


def merge_points(*deliveries: DataFrame, **pooled: Column) -> DataFrame:
    """Keep the highest-precedence version of each point; see :func:`keep_max_per_key` for ``pooled``.

    Pages override uploads and uploads override stored lines, regardless of arrival time, because fetch and
    upload timestamps are not comparable. Each point retains its delivery metadata, so the merge is
    idempotent and order-independent.
    """
    versions = union_all(*deliveries).withColumn(
        "rank", array_position(lit(list(ORIGINS)), col("origin"))
    )
    merged = keep_max_per_key(
        versions,
        ["measured_at", "site_id", "metric"],
        ["rank", *DELIVERY_ORDER],
        **pooled,
    )
    return merged.drop("rank")


def merge_heights(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming heights with :func:`merge_points`, tracking which sources contain each minute."""
    flag_exprs = (
        "false AS dropped",
        "origin = 'stored' AS in_lines",
        "origin = 'upload' AS in_uploads",
    )
    source_aggs = {name: bool_or(name) for name in ("in_lines", "in_uploads")}
    return merge_points(stored, incoming.selectExpr("*", *flag_exprs), **source_aggs)


def mark_dropped(
    flagged: DataFrame, fetches: DataFrame, horizon: timedelta = CLEANING_HORIZON
) -> DataFrame:
    """Set ``dropped`` from ``spike`` for points at or after each site's ``last_fetch`` minus ``horizon``.

    Older points, and points from sites without a fetch, keep their existing flag.
    """
    was_dropped = (
        coalesce("dropped", lit(False)) if "dropped" in flagged.columns else lit(False)
    )
    is_recent = col("measured_at") >= shift("last_fetch", -horizon)
    return (
        join_lookup_table(flagged, fetches, ["site_id"], "left")
        .withColumn("dropped", when(is_recent, col("spike")).otherwise(was_dropped))
        .drop("spike", "last_fetch")
    )


def last_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Return each site's ``last_fetch``, the latest fetch time of a page that yielded points."""
    return (
        parsed_pages.where("reason IS NULL")
        .groupBy("site_id")
        .agg(F.max("fetched_at").alias("last_fetch"))
    )


def incremental_read_bounds(incoming: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each site's cleaning ``horizon`` and ``since``, the earliest time needed to merge and clean new heights."""
    horizons = fetches.select(
        "site_id", shift("last_fetch", -CLEANING_HORIZON).alias("horizon")
    )
    required_times = union_all(
        horizons.withColumn("measured_at", shift("horizon", -CLEANING_MARGIN)), incoming
    )
    return required_times.groupBy("site_id").agg(
        F.max("horizon").alias("horizon"), F.min("measured_at").alias("since")
    )


def sites_needing_longer_lookback(
    heights: DataFrame, read_bounds: DataFrame
) -> DataFrame:
    """Find sites with so many jumps in the lookback margin that earlier jumps could affect spike detection."""
    margin_heights = join_lookup_table(heights, read_bounds, ["site_id"]).where(
        col("measured_at").between(shift("horizon", -CLEANING_MARGIN), col("horizon"))
    )
    block_counts = (
        find_candidate_blocks(margin_heights, ["site_id"], "measured_at", "reading")
        .groupBy("site_id")
        .count()
    )
    # Minimum number of blocks needed to span the margin, allowing for blocks truncated at its boundaries.
    return block_counts.where(
        col("count") >= CLEANING_MARGIN // SENSOR_RULE.longest_block - 3
    ).select("site_id")


def _usable_by_minute(validated_lines: DataFrame) -> DataFrame:
    minute = round_to("stamped_at", MINUTE).alias("measured_at")
    return validated_lines.where("reason IS NULL").select(
        "site_id", "metric", minute, "reading", "line_id"
    )


def _keep_first_per_point(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*POINT_KEY).agg(
        min_by("reading", "line_id").alias("reading"), count("*").alias("line_count")
    )
