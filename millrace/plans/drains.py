"""Canal drain periods and the surfable time lost to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from millrace.functions.clock import QUARTER_HOUR, WEEK, ceil_to, shift, interval_index
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.operators.ranking import number_all
from millrace.plans.surfing import USUAL_SURF
from millrace.session import materialize

START, END = "drain_start", "drain_end"

_ENTRY_KEY = ("site_id", "event_at", "line_id")


def drain_entries(log_entries: DataFrame) -> DataFrame:
    """Return drain start and end log entries, flagging those that don't change the canal's state as ``ignored``."""
    entries = log_entries.where(
        (col("status") == "ok") & col("event").isin(START, END)
    ).select(*_ENTRY_KEY, "event")
    with_previous = _with_neighbour(entries, -1, "event")
    return with_previous.select(
        *entries.columns,
        (col("event") == coalesce("neighbour", lit(END))).alias("ignored"),
    )


def build_drain_periods(entries: DataFrame) -> DataFrame:
    """Pair :func:`drain_entries` into periods keyed by the start's ``line_id``. Open periods have a null ``end_at``."""
    starts = _with_neighbour(entries.where("NOT ignored"), 1, "event_at").where(
        col("event") == START
    )
    return starts.selectExpr(
        "line_id", "site_id", "event_at AS start_at", "neighbour AS end_at"
    )


def compute_drain_losses(
    drain_periods: DataFrame, forecast: DataFrame, aligned: DataFrame
) -> DataFrame:
    """Add mean measured and forecast canal flow and the number of lost surfable slots to :func:`build_drain_periods`.

    The range join to quarter-hour slots is binned by week. Periods don't overlap, so a week has at most one per slot.
    """
    slots = materialize(shuffle_join(forecast, aligned, ["site_id", "slot"]))
    slot_ranges = slots.groupBy("site_id").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    bounds = {
        "first": greatest("first", ceil_to("start_at", QUARTER_HOUR)),
        "last": least("last", shift(ceil_to("end_at", QUARTER_HOUR), -QUARTER_HOUR)),
    }
    weeks = explode(
        sequence(interval_index("first", WEEK), interval_index("last", WEEK))
    )
    period_weeks = (
        join_lookup_table(drain_periods, slot_ranges, ["site_id"])
        .withColumns(bounds)
        .where("first <= last")
        .withColumn("week", weeks)
    )
    metrics = (
        shuffle_join(
            slots.withColumn("week", interval_index("slot", WEEK)),
            period_weeks,
            ["site_id", "week"],
        )
        .where("slot BETWEEN first AND last")
        .withColumn("compared", expr("canal_q IS NOT NULL AND forecast_q IS NOT NULL"))
        .groupBy("line_id")
        .agg(
            count_if("compared").alias("compared_slots"),
            *(
                expr(f"avg({name}) FILTER (WHERE compared) AS mean_{name}")
                for name in ("canal_q", "forecast_q")
            ),
            count_if(col("surfable") & (col("height_cm") < USUAL_SURF.height_cm)).alias(
                "lost_slots"
            ),
        )
    )
    return shuffle_join(drain_periods, metrics, ["line_id"], "left").fillna(
        0, ["compared_slots", "lost_slots"]
    )


def _with_neighbour(entries: DataFrame, offset: int, column: str) -> DataFrame:
    """Add the per-site lead or lag of ``column`` as ``neighbour``. A self-join avoids a window over a whole site."""
    numbered = number_all(materialize(entries), _ENTRY_KEY)
    neighbours = numbered.select(
        "site_id",
        (col("row_no") - offset).alias("row_no"),
        col(column).alias("neighbour"),
    )
    return shuffle_join(numbered, neighbours, ["site_id", "row_no"], "left")
