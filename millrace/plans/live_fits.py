"""Fitted parameters for the live model: one row per site and ``period``, the as-of timestamp of the fit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from millrace.functions.clock import WEEK, ceil_to, shift
from millrace.functions.curves import Knots, interpolate_fixed, interpolate_per_row
from millrace.functions.numbers import TOLERANCE, present
from millrace.functions.statistics import MIN_PAIRS
from millrace.layout import MAIN_GAUGE
from millrace.operators.isotonic import isotonic_fit
from millrace.operators.joins import shuffle_join
from millrace.operators.merge import union_all
from millrace.plans import calibration, travel_times
from millrace.plans.calibration import thousandths
from millrace.plans.canal_forecast import TRANSFER_KNOTS
from millrace.plans.rain import CANAL_LAG
from millrace.plans.wave_forecast import UPSTREAM_GAUGE

PERIOD_KEY = ("site_id", "period")


def constants(fits: DataFrame, wave_knots: Knots) -> DataFrame:
    """Aggregate the unioned rows of ``fits`` into one row per site and period.

    Each input row holds a section's power law (``up_gauge``, ``t10_h``, ``b``), a canal curve knot (``knot_flow_q``,
    ``fitted_q``), a wave curve knot (``knot_canal_q``, ``fitted_cm``), or the :func:`river_constants`. A site's knots
    are stored as offsets from the default curve (``canal_bend``, ``wave_bend``), so the curve keeps its default shape
    outside the fitted range.
    """

    def collect_offsets(default_knots: Knots, x: str, y: str) -> Column:
        offset = present(
            col(y) - coalesce(interpolate_fixed(default_knots, x), lit(0.0))
        )
        knot = when(
            offset.isNotNull() & present(x).isNotNull(),
            struct(col(x).alias("x"), offset.alias("y")),
        )
        return sort_array(collect_list(knot))

    power_law = when(
        present("t10_h").isNotNull() & present("b").isNotNull(), struct("t10_h", "b")
    )
    sections = range(UPSTREAM_GAUGE, MAIN_GAUGE + 1)
    period_fits = fits.groupBy(*PERIOD_KEY).agg(
        *(
            F.max(when(col("up_gauge") == section, power_law)).alias(f"law{section}")
            for section in sections
        ),
        collect_offsets(TRANSFER_KNOTS, "knot_flow_q", "fitted_q").alias("canal_bend"),
        collect_offsets(wave_knots, "knot_canal_q", "fitted_cm").alias("wave_bend"),
        *(
            F.max(name).alias(name)
            for name in ("base_q", "flow_ratio", "last_at", "last_q")
        ),
    )
    adjusted_flows = (
        y + coalesce(interpolate_per_row("canal_bend", f"{x}D"), lit(0.0))
        for x, y in TRANSFER_KNOTS
    )
    return period_fits.withColumn("capacity_q", greatest(*adjusted_flows))


def river_constants(river: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute river statistics per period from all slots with ``known_at`` at or before the period start.

    Returns the main gauge's latest reading, its ``base_q`` (the mean of its weekly minimums) and its ``flow_ratio``
    to the upstream gauge.
    """
    has_both_flows = expr("main_q IS NOT NULL AND upstream_q > 0")
    weekly_stats = (
        river.where("main_q IS NOT NULL")
        .groupBy("site_id", "known_at")
        .agg(
            F.min(thousandths("main_q")).alias("low"),
            *(
                F.sum(when(has_both_flows, thousandths(name))).alias(name)
                for name in ("main_q", "upstream_q")
            ),
            F.max(struct("slot", "main_q")).alias("last"),
        )
    )
    return totals_as_of(
        weekly_stats, periods, [], low=avg, main_q=F.sum, upstream_q=F.sum, last=F.max
    ).selectExpr(
        *PERIOD_KEY,
        "low / 1000 AS base_q",
        "try_divide(main_q, upstream_q) AS flow_ratio",
        "last.slot AS last_at",
        "last.main_q AS last_q",
    )


def power_laws_as_of(hops: DataFrame, periods: DataFrame) -> DataFrame:
    """Fit a power law per section and period, using running sums over hops with ``known_at`` up to the period start."""
    terms = {"n": "1L", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    points = travel_times.log_hops(hops, ["site_id", "known_at"]).withColumns(
        {
            name: expr(term)
            for name, term in {
                **terms,
                "least_q": "up_peak_q",
                "most_q": "up_peak_q",
            }.items()
        }
    )
    sums = totals_as_of(
        points,
        periods,
        ["up_gauge"],
        **dict.fromkeys(terms, F.sum),
        least_q=F.min,
        most_q=F.max,
    )
    return (
        sums.where(f"n >= {MIN_PAIRS} AND most_q - least_q > {TOLERANCE}")
        .withColumn("b", expr("try_divide(x * y - n * xy, n * xx - x * x)"))
        .selectExpr(*PERIOD_KEY, "up_gauge", "exp((y + b * x) / n) AS t10_h", "b")
    )


def curves_as_of(aligned: DataFrame, periods: DataFrame) -> DataFrame:
    """Fit the canal and wave curve knots for each period, using running sums per bin."""

    def fit_knots(pairs: DataFrame, bin_no: Column, x: str, y: str) -> DataFrame:
        weekly_sums = pairs.groupBy(
            "site_id", bin_no.alias("bin_no"), ceil_to("slot", WEEK).alias("known_at")
        ).agg(
            count("*").alias("n"),
            F.sum(thousandths(x)).alias("x"),
            F.sum(thousandths(y)).alias("y"),
        )
        sums = totals_as_of(weekly_sums, periods, ["bin_no"], n=F.sum, x=F.sum, y=F.sum)
        means = sums.withColumns({name: expr(f"{name} / n / 1000") for name in "xy"})
        return isotonic_fit(means, PERIOD_KEY, "bin_no", "y", "n")

    lagged_flows = aligned.select(
        "site_id", shift("slot", CANAL_LAG).alias("slot"), "flow_q"
    ).dropna()
    canal_pairs = shuffle_join(
        lagged_flows,
        aligned.select("site_id", "slot", "canal_q").dropna(),
        ["site_id", "slot"],
    )
    wave_pairs = aligned.where("canal_q IS NOT NULL AND height_cm IS NOT NULL")
    canal_knots = fit_knots(canal_pairs, calibration.flow_bin(), "flow_q", "canal_q")
    wave_knots = fit_knots(wave_pairs, calibration.wave_bin(), "canal_q", "height_cm")
    return union_all(
        canal_knots.selectExpr(*PERIOD_KEY, "x AS knot_flow_q", "fitted AS fitted_q"),
        wave_knots.selectExpr(*PERIOD_KEY, "x AS knot_canal_q", "fitted AS fitted_cm"),
    )


def totals_as_of(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``df`` per site, ``keys`` and ``period``, over rows with ``known_at`` at or before the period.

    Groups with no such rows are omitted. Period rows are unioned with the data and pick up the running aggregates
    from a window ordered by ``known_at``, so the work is linear in both inputs.
    """
    period_rows = shuffle_join(
        periods.select(*PERIOD_KEY), df.select("site_id", *keys).distinct(), ["site_id"]
    )
    combined = union_all(df, period_rows.withColumn("known_at", col("period")))
    window = Window.partitionBy("site_id", *keys).orderBy("known_at")
    running_aggs = {
        name: agg_func(name).over(window) for name, agg_func in aggregations.items()
    }
    aggregated = combined.withColumns(
        {**running_aggs, "has_parts": bool_or(isnull("period")).over(window)}
    )
    return aggregated.where("period IS NOT NULL AND has_parts").select(
        *PERIOD_KEY, *keys, *aggregations
    )
