"""Per-site calibration of the river-to-canal lag and transfer curve, and the resulting canal flow estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, var_pop, when

from millrace.functions.clock import MINUTE, shift
from millrace.functions.curves import interpolate_monotonic
from millrace.functions.statistics import varies
from millrace.operators.joins import BROADCAST_CELLS, LookupTable
from millrace.plans import calibration
from millrace.plans.canal_forecast import river_to_canal_flow
from millrace.plans.rain import CANAL_LAG

CALIBRATION_SCHEMA = (
    "site_id bigint, lag_minutes int, knots array<struct<x: double, y: double>>"
)

_DEFAULT_LAG_MINUTES = CANAL_LAG // MINUTE


def calibrate_sites(aligned: DataFrame) -> DataFrame:
    """Fit each site's best lag, and monotonic curve ``knots`` at that lag, from aligned ``flow_q`` and ``canal_q``.

    Sites without a best lag fall back to the default. ``aligned`` is scanned three times.
    """
    best_lags = (
        calibration.lag_correlations(aligned)
        .where("best")
        .select("site_id", "lag_minutes")
    )
    sites = aligned.select("site_id").distinct().join(best_lags, "site_id", "left")
    lag_lookup = LookupTable(
        sites.fillna(_DEFAULT_LAG_MINUTES, ["lag_minutes"]), ["site_id"]
    )
    pairs = _shift_flow_by_lag(lag_lookup.attach_to(aligned)).where(
        "flow_q IS NOT NULL AND canal_q IS NOT NULL"
    )
    knots = (
        calibration.monotone_curve(calibration.curve_knots(pairs))
        .groupBy("site_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(knot_flow_q AS x, fitted_q AS y))) AS knots"
            )
        )
    )
    return lag_lookup.table.join(knots, "site_id", "left")


def estimate_canal(aligned: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return the measured canal flow and its estimate from the lagged river flow for each slot.

    Sites that are missing from ``calibrations`` or have fewer than two knots use the default curve,
    with ``fitted`` set to false.
    """
    lookup = LookupTable(
        calibrations,
        ["site_id"],
        broadcast_cells=BROADCAST_CELLS // len(calibration.FLOW_BIN_EDGES),
    )

    def with_calibration(df: DataFrame) -> DataFrame:
        return lookup.attach_to(df, "left").fillna(
            _DEFAULT_LAG_MINUTES, ["lag_minutes"]
        )

    is_fitted = expr("coalesce(array_size(knots) >= 2, false)")
    estimate = when(is_fitted, interpolate_monotonic("knots", "flow_q")).otherwise(
        river_to_canal_flow("flow_q")
    )
    return with_calibration(_shift_flow_by_lag(with_calibration(aligned))).select(
        "site_id",
        "slot",
        "lag_minutes",
        is_fitted.alias("fitted"),
        col("flow_q").alias("lagged_flow_q"),
        col("canal_q").alias("measured_q"),
        when(col("flow_q").isNotNull(), estimate).alias("estimate_q"),
    )


def fit_report(estimates: DataFrame) -> DataFrame:
    """Compute R-squared and mean absolute error of the fitted and default curves, both at the site's own lag.

    Sites with no paired measurement and estimate are omitted.
    """
    errors = {
        "own": expr("estimate_q - measured_q"),
        "usual": river_to_canal_flow("lagged_flow_q") - col("measured_q"),
    }
    metrics = [count("*").alias("pairs")]
    for curve in errors:
        unexplained_fraction = try_divide(
            avg(col(curve) * col(curve)), var_pop("measured_q")
        )
        metrics += [
            when(varies("measured_q"), 1 - unexplained_fraction).alias(f"{curve}_r2"),
            avg(F.abs(curve)).alias(f"{curve}_mae"),
        ]
    pairs = estimates.where("measured_q IS NOT NULL AND estimate_q IS NOT NULL")
    return pairs.withColumns(errors).groupBy("site_id").agg(*metrics)


def _shift_flow_by_lag(aligned: DataFrame) -> DataFrame:
    """Shift each ``flow_q`` forward in time by its row's ``lag_minutes``."""
    stacked = aligned.withColumn(
        "due", shift("slot", MINUTE, "lag_minutes")
    ).selectExpr(
        "site_id",
        "stack(2, due, flow_q, double(NULL), slot, NULL, canal_q) AS (slot, flow_q, canal_q)",
    )
    return (
        stacked.where("coalesce(flow_q, canal_q) IS NOT NULL")
        .groupBy("site_id", "slot")
        .agg(F.max("flow_q").alias("flow_q"), F.max("canal_q").alias("canal_q"))
    )
