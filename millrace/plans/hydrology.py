"""Diagnostics relating rainfall, soil moisture and groundwater to river flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    when,
)

from millrace.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    ceil_to,
    floor_to,
    local_date,
    shift,
    interval_index,
)
from millrace.functions.numbers import TOLERANCE
from millrace.functions.statistics import pearson, slope, supports_fit
from millrace.layout import MAIN_FLOW, MAIN_GAUGE, RAIN_GAUGE_POINTS
from millrace.operators.joins import shuffle_join
from millrace.operators.quantiles import exact_quantiles
from millrace.plans.observations import readings_by_instant
from millrace.session import materialize

HEADWATER_RAIN = "ground_rain1_mm"
HEADWATER_MOISTURE = "soil_moist_point1_7_to_28cm"

# A peak is attributed to the rain in the preceding two days; soil moisture comes from the day before that window.
RAIN_WINDOW = 2 * DAY
MOISTURE_WINDOW = DAY
MOISTURE_CLASSES_PER_UNIT = 50


def runoff_by_moisture(events: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the main gauge's median flow rise per mm of rain, by antecedent soil moisture class.

    All sites are pooled because each has few events.
    """
    moisture_at_sql = f"if({HEADWATER_MOISTURE} IS NULL, NULL, measured_at)"
    slot_readings = (
        readings_by_instant(observations, [HEADWATER_RAIN, HEADWATER_MOISTURE])
        .groupBy("site_id", ceil_to("measured_at", QUARTER_HOUR).alias("until"))
        .agg(
            F.sum(HEADWATER_RAIN).alias("rain"),
            expr(f"max({moisture_at_sql}) AS moisture_at"),
            expr(f"max_by({HEADWATER_MOISTURE}, {moisture_at_sql}) AS moisture"),
        )
        .withColumn("day", interval_index("until", DAY))
    )
    event_days = (
        events.where(f"gauge = {MAIN_GAUGE} AND base_q IS NOT NULL")
        .withColumns(
            {
                "rain_from": shift("peak_at", -RAIN_WINDOW),
                "soil_from": shift("peak_at", -RAIN_WINDOW - MOISTURE_WINDOW),
            }
        )
        .withColumn(
            "day",
            explode(
                sequence(
                    interval_index("soil_from", DAY), interval_index("peak_at", DAY)
                )
            ),
        )
    )
    event_responses = materialize(
        shuffle_join(event_days, slot_readings, ["site_id", "day"])
        .groupBy("site_id", "peak_at", "peak_q", "base_q")
        .agg(
            expr(
                "sum(rain) FILTER (WHERE until > rain_from AND until <= peak_at) AS rain"
            ),
            expr(
                "max_by(moisture, moisture_at) FILTER (WHERE moisture_at BETWEEN soil_from AND rain_from) AS moisture"
            ),
        )
        .where("rain > 0 AND moisture BETWEEN 0 AND 1")
        .selectExpr(
            "site_id",
            f"int(floor(moisture * {MOISTURE_CLASSES_PER_UNIT} + {TOLERANCE})) AS moisture_class",
            "rain",
            "(peak_q - base_q) / rain AS response",
        )
    )
    metrics = event_responses.groupBy("moisture_class").agg(
        count("*").alias("event_count"),
        count_distinct("site_id").alias("sites"),
        avg("rain").alias("mean_rain_mm"),
    )
    medians = exact_quantiles(
        event_responses, ["moisture_class"], "response", {"median_response": 0.5}
    )
    return metrics.join(medians.drop("n"), "moisture_class")


def model_versus_ground_rain(observations: DataFrame) -> DataFrame:
    """Compare daily rainfall at each ground gauge with the model's. A large ``factor`` indicates a missed shower.

    Every run repeats the model's amount for the current hour, so model values are averaged per hour.
    """
    column_pairs = {
        gauge: (f"ground_rain{gauge}_mm", f"rain_{point}_mm")
        for gauge, point in RAIN_GAUGE_POINTS.items()
    }
    stack_args = ", ".join(
        f"{gauge}, {ground_col}, {model_col}"
        for gauge, (ground_col, model_col) in column_pairs.items()
    )
    ground_cols, model_cols = zip(*column_pairs.values())
    # Unpivot the gauges after the daily sum, so the aggregations have a third as many grouping keys.
    return (
        readings_by_instant(observations, [*ground_cols, *model_cols])
        .groupBy("site_id", floor_to("measured_at", HOUR).alias("hour"))
        .agg(
            *(F.sum(name).alias(name) for name in ground_cols),
            *(avg(name).alias(name) for name in model_cols),
        )
        .groupBy("site_id", local_date("hour").alias("local_day"))
        .agg(*(F.sum(name).alias(name) for name in (*ground_cols, *model_cols)))
        .selectExpr(
            "site_id",
            "local_day",
            f"stack({len(column_pairs)}, {stack_args}) AS (rain_gauge, ground_mm, model_mm)",
        )
        .select("site_id", "rain_gauge", "local_day", "ground_mm", "model_mm")
        .where("ground_mm IS NOT NULL AND model_mm IS NOT NULL")
        .selectExpr("*", "if(model_mm > 0, ground_mm / model_mm, NULL) AS factor")
    )


def baseflow_fit(observations: DataFrame) -> DataFrame:
    """Fit a per-site linear regression of the main gauge's daily minimum flow on groundwater level, using dry days."""
    level_col = "groundwater_level_m"
    dry_days = (
        readings_by_instant(observations, [HEADWATER_RAIN, MAIN_FLOW, level_col])
        .groupBy("site_id", local_date("measured_at").alias("local_day"))
        .agg(
            expr(f"bool_and({HEADWATER_RAIN} = 0) AS dry"),
            F.min(MAIN_FLOW).alias("base_q"),
            expr(
                f"max_by({level_col}, if({level_col} IS NULL, NULL, measured_at)) AS level"
            ),
        )
        .where("dry AND base_q IS NOT NULL AND level IS NOT NULL")
    )
    return dry_days.groupBy("site_id").agg(
        count("*").alias("dry_days"),
        avg("base_q").alias("mean_base_q"),
        when(supports_fit("level", "base_q"), slope("level", "base_q")).alias("slope"),
        pearson("level", "base_q").alias("r"),
    )
