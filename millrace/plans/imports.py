"""Reports on how uploaded files change the stored heights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag, lead, lit, max_by

from millrace.functions.clock import WEEK, interval_index
from millrace.operators.intervals import aggregate_covering_intervals
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.operators.merge import union_all
from millrace.operators.ranking import number_rows
from millrace.plans.waves import SPIKE_DEVIATION, is_isolated_spike
from millrace.session import materialize
from millrace.sources.wave_uploads import explode_upload_points


def upload_counts(
    uploads: DataFrame, spike_limit: float = SPIKE_DEVIATION
) -> DataFrame:
    """Replace each parsed upload's points with the counts ``points_read`` and ``spikes_dropped``."""
    counts = (
        explode_upload_points(uploads)
        .groupBy("upload_id")
        .agg(
            count("*").alias("points_read"),
            count_if(is_isolated_spike(spike_limit)).alias("spikes_dropped"),
        )
    )
    return shuffle_join(uploads.drop("points"), counts, ["upload_id"], "left").fillna(
        0, counts.columns
    )


def site_report(counted_uploads: DataFrame, heights: DataFrame) -> DataFrame:
    """Report each site's total :func:`upload_counts`, the minutes added by uploads, and the range of its heights."""
    upload_totals = counted_uploads.groupBy("site_id").agg(
        F.sum("points_read").alias("points_read"),
        F.sum("spikes_dropped").alias("spikes_dropped"),
    )
    range_exprs = {"min_reading": "min(reading)", "max_reading": "max(reading)"}
    range_exprs |= {"first_at": "min(measured_at)", "last_at": "max(measured_at)"}
    series_stats = heights.groupBy("site_id").agg(
        expr("count_if(in_uploads AND NOT in_lines) AS points_added"),
        *(
            expr(f"{agg_sql} FILTER (WHERE NOT dropped) AS {name}")
            for name, agg_sql in range_exprs.items()
        ),
    )
    return (
        upload_totals.where("points_read > 0")
        .join(series_stats, "site_id", "full")
        .fillna(0, [*upload_totals.columns, "points_added"])
    )


def upload_report(
    uploads: DataFrame, stored_heights: DataFrame, spike_limit: float = SPIKE_DEVIATION
) -> DataFrame:
    """Report each parsed upload's point counts and the site's series statistics after it, as if imported in order.

    Imports are not replayed. ``turn`` is an upload's sequence number, and each version of a minute's reading is
    valid from its own ``turn`` until the next version's. Each row aggregates the versions valid at its ``turn``.
    """
    upload_keys = uploads.select("upload_id", "site_id", "uploaded_at")
    numbered = number_rows(
        upload_keys,
        ["site_id"],
        interval_index("uploaded_at", WEEK),
        ["uploaded_at", "upload_id"],
    )
    upload_order = materialize(
        numbered.selectExpr("upload_id", "site_id", "row_no AS turn")
    )
    points = explode_upload_points(uploads).withColumn(
        "spike", is_isolated_spike(spike_limit)
    )
    valid_points = join_lookup_table(
        points.where("measured_at IS NOT NULL AND NOT spike"),
        upload_order.drop("site_id"),
        ["upload_id"],
        salts=1,
    )

    version_window = Window.partitionBy("site_id", "measured_at").orderBy("turn")
    validity_intervals = materialize(
        union_all(valid_points, stored_heights.withColumn("turn", lit(0)))
        .groupBy("site_id", "measured_at", "turn")
        .agg(max_by("reading", "pos").alias("reading"))
        .withColumns(
            {
                "until": lead("turn").over(version_window),
                "added": lag("turn").over(version_window).isNull(),
            }
        )
        .groupBy("site_id", "turn", "until")
        .agg(
            count_if("added").alias("added"),
            count("*").alias("series_points"),
            F.min("reading").alias("min_cm"),
            F.max("reading").alias("max_cm"),
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
        )
    )
    aggregations = {
        "series_points": F.sum,
        "min_cm": F.min,
        "max_cm": F.max,
        "first_at": F.min,
        "last_at": F.max,
    }
    series_stats = aggregate_covering_intervals(
        upload_order, validity_intervals, ["site_id"], "turn", "until", aggregations
    )
    added_counts = validity_intervals.groupBy("site_id", "turn").agg(
        F.sum("added").alias("points_added")
    )
    counts = points.groupBy("upload_id").agg(
        count("*").alias("points_read"),
        count_if("spike").alias("spikes_dropped"),
        expr("count_if(measured_at IS NULL AND NOT spike) AS bad_times"),
    )
    count_cols = ["points_read", "spikes_dropped", "bad_times", "points_added"]
    joined = shuffle_join(
        shuffle_join(series_stats, added_counts, ["site_id", "turn"], "left"),
        counts,
        ["upload_id"],
        "left",
    )
    return joined.select("upload_id", "site_id", *count_cols, *aggregations).fillna(
        0, [*count_cols, "series_points"]
    )
