"""Estimate the water arriving downstream from catchment rain forecasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    transform,
    when,
    zip_with,
)

from millrace.functions.clock import HOUR, at_local_hour, interval_index, interval_start
from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.numbers import TOLERANCE, is_finite_sql, present
from millrace.functions.stamps import (
    parse_date,
    parse_timestamp_sql,
    with_parsed_timestamp,
)
from millrace.layout import AREA_RAIN_COLUMNS, AREA_RAIN_START
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.operators.merge import keep_max_per_key
from millrace.plans.catchments import CATCHMENT, USUAL_CATCHMENTS, Catchments
from millrace.plans.observations import with_run_start
from millrace.plans.surfing import USUAL_SURF
from millrace.sources.weather import explode_series, extract_variable_arrays

# Travel time from the main gauge to the canal.
CANAL_LAG = 4.5 * HOUR

# Relative weights that spread one hour of rain over seven arrival hours.
ARRIVAL_KERNEL = (1, 2, 3, 4, 3, 2, 1)

# The chance of a surfable wave rises linearly from 0 at the threshold rain index to 1 at threshold + range.
CHANCE_THRESHOLD = 8
CHANCE_RANGE = 40

# Index points per mm of area rain on the same day, the day before, and so on.
DAILY_RESPONSE = (0.3, 1.5, 0.9, 0.5, 0.3, 0.15, 0.1, 0.05)

_RESPONSE_KEY = ("response_id", "site_id", "run_at")


def surf_chance(rain_index: ColumnOrName) -> Column:
    """Return the probability, from 0 to 1, that arriving rain makes the wave surfable."""
    chance = (as_column(rain_index) - CHANCE_THRESHOLD) / CHANCE_RANGE
    return when(chance < TOLERANCE, 0.0).otherwise(least(chance, lit(1.0)))


def arrival_index(
    responses: DataFrame, catchments: Catchments = USUAL_CATCHMENTS
) -> DataFrame:
    """Compute the weighted rain reaching the canal per outlook response and ``arrival_at`` hour."""
    first_tap = math.ceil(CANAL_LAG / HOUR) - len(ARRIVAL_KERNEL) // 2
    # Repartition by response before exploding the arrays, so the hourly rows need no further shuffle.
    exploded = explode_series(
        _outlook_arrays(responses, catchments).repartition("response_id"),
        "travel_h",
        "weight",
    )
    first_arrival = interval_index("instant", HOUR) + col("travel_h") + first_tap
    hourly_rain = (
        with_parsed_timestamp(exploded, "time_text", "instant", utc=True)
        .where("instant IS NOT NULL")
        .groupBy(*_RESPONSE_KEY, "point", "weight", first_arrival.alias("hour"))
        .agg(expr("coalesce(max_by(reading, pos), 0D) AS rain"))
    )
    return (
        hourly_rain.select(
            "*", posexplode(lit(list(ARRIVAL_KERNEL))).alias("tap", "factor")
        )
        .groupBy(
            *_RESPONSE_KEY, interval_start(expr("hour + tap"), HOUR).alias("arrival_at")
        )
        .agg(expr(f"sum(weight * factor * rain / {sum(ARRIVAL_KERNEL)}) AS rain_index"))
        .select("response_id", "arrival_at", "site_id", "run_at", "rain_index")
    )


def versioned_arrivals(responses: DataFrame, catchments: Catchments) -> DataFrame:
    """Join :func:`arrival_index` with each response's catchment settings: ``valid_from`` and per-point ``travel_h``."""
    outlooks = catchments.attach_to(
        responses.where("kind = 'outlook'").select(*_RESPONSE_KEY).distinct()
    )
    settings = outlooks.selectExpr(
        "response_id", "valid_from", "map_values(catchment).travel_h AS travel_h"
    )
    return shuffle_join(
        arrival_index(responses, catchments), settings, ["response_id"]
    ).select(
        "response_id",
        "arrival_at",
        "site_id",
        "run_at",
        "valid_from",
        "travel_h",
        "rain_index",
    )


def latest_arrivals(
    responses: DataFrame, catchments: Catchments = USUAL_CATCHMENTS
) -> DataFrame:
    """Compute :func:`arrival_index` for each site's latest valid outlook; other outlooks are only validated."""
    has_valid_time = (
        f"exists(times, text -> {parse_timestamp_sql('text', utc=True)} IS NOT NULL)"
    )
    valid_outlooks = (
        _outlook_arrays(responses, catchments)
        .where(has_valid_time)
        .select(*_RESPONSE_KEY)
    )
    latest_ids = keep_max_per_key(
        valid_outlooks, ["site_id"], ["run_at", "response_id"]
    ).select("response_id")
    return arrival_index(
        join_lookup_table(responses, latest_ids, ["response_id"], "left_semi", salts=1),
        catchments,
    )


def travel_shifted_rain(
    observations: DataFrame, catchments: Catchments = USUAL_CATCHMENTS
) -> DataFrame:
    """Compute, per run, the weighted forecast rain that arrives on each of the next three days.

    A point's 6-hour amount is spread evenly over the first 6 hours, and the rest of its 24-hour amount over
    the next 18. Both are delayed by the point's travel time, which makes each day a linear sum.
    """

    def build_weight_sql(point: str, day: int, start_h: int, end_h: int) -> str:
        travel_h = f"double(catchment['{point}'].travel_h)"
        overlap_h = f"least({travel_h} + {end_h}, {24 * day}) - greatest({travel_h} + {start_h}, {24 * (day - 1)})"
        return f"catchment['{point}'].weight * (greatest({overlap_h}, 0) / {end_h - start_h})"

    amount_exprs = []
    terms_by_day = {1: [], 2: [], 3: []}
    for name in CATCHMENT:
        rain_6h = f"forecast_rain_{name}_6h_mm"
        rain_24h = f"forecast_rain_{name}_24h_mm"
        setting = f"catchment['{name}']"
        is_valid = f"{is_finite_sql(rain_6h)} AND {is_finite_sql(rain_24h)} AND {setting} IS NOT NULL"
        amount_exprs += [
            f"int(coalesce({is_valid}, false)) AS {name}_used",
            f"if({is_valid}, {rain_6h}, 0) AS {name}_early",
            f"if({is_valid} AND {rain_24h} > {rain_6h}, {rain_24h} - {rain_6h}, 0) AS {name}_rest",
        ]
        for day, terms in terms_by_day.items():
            weights = {
                "early": build_weight_sql(name, day, 0, 6),
                "rest": build_weight_sql(name, day, 6, 24),
            }
            terms += [
                f"if({weight} <> 0, {weight} * {name}_{period}, 0)"
                for period, weight in weights.items()
            ]
    daily_sums = (
        f"if(points_used > 0, {' + '.join(terms)}, NULL) AS day{day}_mm"
        for day, terms in terms_by_day.items()
    )
    return (
        catchments.attach_to(
            with_run_start(observations) if catchments.are_dated else observations
        )
        .selectExpr("obs_id", "site_id", "catchment", *amount_exprs)
        .withColumn(
            "points_used", expr(" + ".join(f"{name}_used" for name in CATCHMENT))
        )
        .selectExpr("obs_id", "site_id", "points_used", *daily_sums)
    )


def seven_day_outlook(observations: DataFrame) -> DataFrame:
    """Return each site's latest daily rain forecast, with the ``chance`` of surfing on each day.

    Most of a day's rain reaches the wave on the next day and then recedes, so a day's index weights its
    own and earlier rain by :data:`DAILY_RESPONSE`. The chance is 0 for days already past closing time when issued.
    """
    forecasts = (
        with_run_start(observations)
        .withColumn("start", parse_date(AREA_RAIN_START))
        .selectExpr(
            "site_id", "obs_id", "run_at AS issued_at", "start", *AREA_RAIN_COLUMNS
        )
        .where("issued_at IS NOT NULL AND start IS NOT NULL")
    )

    def compute_daily_chance(_: Column, day: Column) -> Column:
        reversed_rain = reverse(F.slice("rain", 1, day + 1))
        weighted_rain = zip_with(
            reversed_rain,
            lit(list(DAILY_RESPONSE)),
            lambda mm, weight: greatest(mm, lit(0)) * weight,
        )
        is_before_closing = at_local_hour(
            date_add("start", day), USUAL_SURF.closing_hour
        ) > col("issued_at")
        return when(
            is_before_closing,
            surf_chance(aggregate(weighted_rain, lit(0.0), lambda acc, x: acc + x)),
        ).otherwise(0.0)

    return (
        keep_max_per_key(forecasts, ["site_id"], ["issued_at", "obs_id"])
        .withColumn("rain", transform(array(*AREA_RAIN_COLUMNS), present))
        .withColumn("chances", transform("rain", compute_daily_chance))
        .selectExpr("*", "posexplode_outer(chances) AS (day_index, chance)")
        .selectExpr(
            "site_id",
            "day_index",
            "issued_at",
            "date_add(start, day_index) AS forecast_date",
            "rain[day_index] AS rain_mm",
            "chance",
            "chance > 0 AND NOT exists(slice(chances, 1, day_index), earlier -> earlier > 0) AS earliest_possible",
            "chance > 0 AND array_position(chances, array_max(chances)) = day_index + 1 AS most_likely",
        )
    )


def _outlook_arrays(responses: DataFrame, catchments: Catchments) -> DataFrame:
    arrays = extract_variable_arrays(
        responses.where("kind = 'outlook'"), ["precipitation"]
    )
    return catchments.attach_to_points(arrays).where(
        "travel_h IS NOT NULL AND weight IS NOT NULL"
    )
