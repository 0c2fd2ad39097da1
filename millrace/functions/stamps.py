"""Strict parsers for the sources' date and timestamp formats.

Strings that don't match the format exactly, or hold an invalid date or time, parse to null. Ambiguous local
times in the autumn DST overlap resolve to summer time; times in the spring DST gap resolve to 03:00.

A *wall-clock* time is a local date and time stored in a timestamp as if it were UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from millrace.functions.clock import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    local_hour,
    to_micros,
    shift,
)
from millrace.functions.columns import ColumnOrName, as_column, let_sql

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP = rf"^ *{_DATE}[T ]\d\d:\d\d(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:{_OFFSET})? *\z"

# The gauge portal uses "dd.MM.yyyy HH:mm"; the sensor's chart labels use "dd.MM. HH:mm".
PORTAL_TIME_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}\s+[0-9]{2}:[0-9]{2}"
_CHART_LABEL = r"^\d\d\.\d\d\. (?:[01]\d|2[0-3]):\d\d\z"


def with_parsed_timestamp(
    df: DataFrame, text: str, output_col: str, *, utc: bool = False
) -> DataFrame:
    """Add a timestamp column parsed from ``yyyy-MM-ddTHH:mm[:ss[.ffffff]][Z|+HH:MM|-HH:MM]`` strings.

    Values without an offset are interpreted as local time, or as UTC if ``utc`` is set.

    Each step is a separate projection. A single expression would duplicate subexpressions and
    exceed the JVM's method size limit for compilation.
    """
    steps = _timestamp_parse_steps(text)
    for step, expression in steps.items():
        df = df.withColumn(step, expr(expression))
    return df.withColumn(
        output_col, expr(f"explode(array({_resolve_timestamp_sql(utc)}))")
    ).drop(*steps)


def parse_timestamp_sql(text: str, *, utc: bool = False) -> str:
    """Build a slower, single-expression SQL equivalent of :func:`with_parsed_timestamp` for strings inside arrays."""
    expression = _resolve_timestamp_sql(utc)
    for step, value in reversed(_timestamp_parse_steps(text).items()):
        expression = let_sql(step, value, expression)
    return expression


def classify_timestamp(text: str, timestamp: str) -> Column:
    """Classify a string and its parsed timestamp as invalid, offset, skipped, ambiguous or local."""
    hour = local_hour(timestamp)
    return (
        when(isnull(timestamp), "invalid")
        .when(expr(f"{_offset_length(f'trim({text})')} > 0"), "offset")
        .when(hour != expr(f"int(substr(trim({text}), 12, 2))"), "skipped")
        .when(hour == local_hour(shift(timestamp, HOUR)), "ambiguous")
        .otherwise("local")
    )


def add_utc_suffix(text: str) -> Column:
    """Append ``Z`` to implicitly UTC timestamp strings with no offset, so they can be parsed alongside local ones."""
    return expr(
        f"if({_offset_length(f'trim({text})')} > 0, {text}, trim({text}) || 'Z')"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def with_local_time(df: DataFrame, wall_clock_sql: str, output_col: str) -> DataFrame:
    """Add a column that converts the local wall-clock time in ``wall_clock_sql`` to a UTC timestamp."""
    wall_clock_df = df.withColumn("_shown", expr(f"unix_micros({wall_clock_sql})"))
    return wall_clock_df.withColumn(
        output_col, expr(f"explode(array({_local_to_utc_sql('_shown')}))")
    ).drop("_shown")


def portal_time_sql(text: str) -> str:
    """Build SQL that parses the gauge portal's ``dd.MM.yyyy HH:mm`` format as a wall-clock time."""
    iso_text = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), left({text}, 2)) || ' ' || substr({text}, -5)"
    matches_format = rf"{text} RLIKE r'(?U)^(?!.{{6}}0000){PORTAL_TIME_PATTERN}\z'"
    return f"if({matches_format}, timestamp_seconds(to_unix_timestamp(try_cast({iso_text} AS timestamp_ntz))), NULL)"


def parse_chart_labels(labels: str, observed_at: str) -> Column:
    """Parse an array of ``dd.MM. HH:mm`` labels as wall-clock times, inferring the missing year.

    Use the local year of ``observed_at``, or the previous year if the result would be more than a day
    after ``observed_at``, as happens around New Year.
    """

    def parse_label_sql(year: str, label: str) -> str:
        return (
            f"try_to_timestamp({year} || ' ' || {label} || 'Z', 'yyyy dd.MM. HH:mmX')"
        )

    wall_clock_micros = (
        f"unix_micros(from_utc_timestamp({observed_at}, '{LOCAL_ZONE}'))"
    )
    year = (
        f"year(date_from_unix_date(int(floor({wall_clock_micros} / {to_micros(DAY)}))))"
    )
    reference_sql = f"named_struct('year', string({year}), 'year_before', string({year} - 1), 'limit', {wall_clock_micros} + {to_micros(DAY)})"
    candidate_sql = f"if(label RLIKE r'{_CHART_LABEL}', {parse_label_sql('seen.year', 'label')}, NULL)"
    resolved_sql = f"if(unix_micros(tried) > seen.limit, {parse_label_sql('seen.year_before', f'{labels}[k]')}, tried)"
    timestamps_sql = f"transform(transform({labels}, label -> {candidate_sql}), (tried, k) -> {resolved_sql})"
    return expr(let_sql("seen", reference_sql, timestamps_sql))


def _offset_length(text: str) -> str:
    return f"CASE WHEN endswith({text}, 'Z') THEN 1 WHEN substr({text}, -6, 1) IN ('+', '-') THEN 6 ELSE 0 END"


def _timestamp_parse_steps(text: str) -> dict[str, str]:
    wall_clock_text = "left(_stamp, length(_stamp) - _offset)"
    fraction_micros = f"if(length(_stamp) - _offset > 20, try_cast(rpad(substr({wall_clock_text}, 21), 6, '0') AS int), 0)"
    return {
        "_stamp": f"if({text} RLIKE r'{_TIMESTAMP}', trim({text}), NULL)",
        "_offset": _offset_length("_stamp"),
        "_shown": f"to_unix_timestamp(try_cast(left({wall_clock_text}, 19) AS timestamp_ntz)) * 1000000 + {fraction_micros}",
    }


def _resolve_timestamp_sql(utc: bool) -> str:
    offset_minutes = "try_cast(substr(_stamp, -5, 2) AS bigint) * 60 + try_cast(substr(_stamp, -2) AS bigint)"
    offset_micros = f"({offset_minutes}) * if(substr(_stamp, -6, 1) = '-', -{to_micros(MINUTE)}, {to_micros(MINUTE)})"
    as_utc = "timestamp_micros(_shown)"
    return f"""CASE _offset WHEN 0 THEN {as_utc if utc else _local_to_utc_sql("_shown")}
                            WHEN 1 THEN {as_utc}
                            ELSE timestamp_micros(_shown - {offset_micros}) END"""


def _local_to_utc_sql(wall_clock_micros: str) -> str:
    # Spark resolves 02:30 in the DST gap to 03:30. Any time outside the gap precedes its next full hour, so the
    # earlier of the two timestamps is always correct.
    next_hour = f"{wall_clock_micros} - pmod({wall_clock_micros}, {to_micros(HOUR)}) + {to_micros(HOUR)}"
    candidates = (
        f"to_utc_timestamp(timestamp_micros({micros}), '{LOCAL_ZONE}')"
        for micros in (wall_clock_micros, next_hour)
    )
    return f"least({', '.join(candidates)})"
