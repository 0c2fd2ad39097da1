"""Parse weather service JSON responses: a single location or a list of locations, with parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, posexplode, when

from millrace.functions.json_values import parse_json
from millrace.layout import SOIL_LAYERS
from millrace.operators.joins import join_lookup_table, repartition_if_small
from millrace.session import materialize

SOIL_VARIABLES = tuple(f"soil_moisture_{layer}" for layer in SOIL_LAYERS)
VARIABLES = ("precipitation", "precipitation_sum", "temperature_2m", *SOIL_VARIABLES)

RESPONSE_COLUMNS = ("response_id", "site_id", "run_at", "kind")
CURRENT_SCHEMA = "struct<precipitation: double, temperature_2m: double>"

_BLOCK_SCHEMA = f"struct<time: array<string>, {', '.join(f'{name}: array<double>' for name in VARIABLES)}>"
LOCATION_SCHEMA = f"struct<current: {CURRENT_SCHEMA}, hourly: {_BLOCK_SCHEMA}, daily: {_BLOCK_SCHEMA}>"


def parse_locations(responses: DataFrame, schema: str) -> DataFrame:
    """Return one row per response and ``point``, with ``location`` parsed using the struct ``schema``.

    Locations are unnamed, so they are matched to the requested points by position (``point_no``). Null
    point names and repeats of an earlier name are skipped. The caller should deduplicate responses
    once the rows are smaller. Output of :func:`parse_full_locations` is returned unchanged.
    """
    if "location" in responses.columns:
        return responses
    json_array = expr(r"if(body RLIKE r'^\s*+\[', body, '[' || body || ']')")
    locations = parse_json("listed", f"array<{schema}>")
    # Reject comma-separated objects that are only valid JSON because of the added brackets.
    is_single_value = expr("listed = body OR json_array_length(listed) = 1")
    return (
        repartition_if_small(responses)
        .withColumn("listed", json_array)
        .select(
            *RESPONSE_COLUMNS,
            "points",
            posexplode(when(is_single_value, locations)).alias("point_no", "location"),
        )
        .selectExpr(
            *RESPONSE_COLUMNS,
            "points",
            "get(points, point_no) AS point",
            "point_no",
            "location",
        )
        .where("array_position(points, point) = point_no + 1")
        .drop("points")
    )


def parse_full_locations(responses: DataFrame) -> DataFrame:
    """Run :func:`parse_locations` with a schema covering all response kinds, and materialize the result for reuse."""
    return materialize(parse_locations(responses, LOCATION_SCHEMA))


def extract_variable_arrays(
    responses: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one row per response, point and ``variable``, with ``times`` and ``readings`` arrays.

    Locations without timestamps are dropped. The two arrays may differ in length.
    """
    block_schema = _build_block_schema(variables)
    stack_args = ", ".join(f"'{name}', block.{name}" for name in variables)
    return (
        parse_locations(
            responses.where("kind <> 'current'"),
            f"struct<hourly: {block_schema}, daily: {block_schema}>",
        )
        .withColumn(
            "block", expr("if(kind = 'daily', location.daily, location.hourly)")
        )
        .selectExpr(
            *RESPONSE_COLUMNS,
            "point",
            "point_no",
            "block.time AS times",
            f"stack({len(variables)}, {stack_args}) AS (variable, readings)",
        )
        .where("size(times) > 0 AND readings IS NOT NULL")
    )


def explode_series(arrays: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode :func:`extract_variable_arrays` output into one row per time entry, passing through ``extra_cols``."""
    return arrays.selectExpr("*", "posexplode(times) AS (pos, time_text)").selectExpr(
        "response_id",
        "point",
        "variable",
        "pos",
        "site_id",
        "run_at",
        "kind",
        "time_text",
        "get(readings, pos) AS reading",
        "size(readings) AS array_length",
        *extra_cols,
    )


def find_responses_without_series(responses: DataFrame, arrays: DataFrame) -> DataFrame:
    """Return time series responses that have no :func:`extract_variable_arrays` output, with a ``reason``."""
    series_responses = responses.where("kind <> 'current'")
    missing_ids = series_responses.select("response_id").subtract(
        arrays.select("response_id")
    )
    failed_responses = join_lookup_table(
        series_responses, missing_ids, ["response_id"], "left_semi", salts=1
    ).dropDuplicates(["response_id"])
    reason = (
        when(isnull("body"), "request_failed")
        .when(parse_json("body", "string").isNull(), "invalid_json")
        .when(parse_json("body", "struct<error: boolean>")["error"], "service_error")
        .otherwise("no_series")
    )
    return failed_responses.withColumn("reason", reason)


def _build_block_schema(variables: Sequence[str]) -> str:
    return f"struct<time: array<string>, {', '.join(f'{name}: array<double>' for name in variables)}>"
