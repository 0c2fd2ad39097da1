"""Validation for line-based sources: sensor series, canal exports and the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    substring,
    trim,
    when,
)

from millrace.functions.clock import at_local_hour
from millrace.functions.numbers import present
from millrace.functions.stamps import parse_date, with_parsed_timestamp

LOG_HEADER = "time,event,note"

# A CSV field is either quoted from its first character, with "" as an escaped quote, or unquoted text.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LOG_LINE_PATTERN = rf"^{_FIELD_PATTERN},{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?\z"


def validate_wave_lines(wave_readings: DataFrame) -> DataFrame:
    """Add the unrounded timestamp ``stamped_at``, and a rejection ``reason`` for invalid sensor lines."""
    parsed = with_parsed_timestamp(wave_readings, "time_text", "stamped_at")
    reason = when(col("stamped_at").isNull(), "bad_time").when(
        present("reading").isNull(), "bad_reading"
    )
    return parsed.withColumn("reason", reason)


def validate_canal_lines(canal_readings: DataFrame) -> DataFrame:
    """Add ``measured_at`` and a ``status`` of bad_time, bad_flow or ok. A missing level is allowed."""
    parsed = with_parsed_timestamp(canal_readings, "time_text", "measured_at")
    status = expr(
        "CASE WHEN measured_at IS NULL THEN 'bad_time' WHEN q_m3s IS NULL THEN 'bad_flow' ELSE 'ok' END"
    )
    return parsed.withColumns(
        {name: present(name) for name in ("q_m3s", "level_m")}
    ).withColumn("status", status)


def parse_event_log(log_lines: DataFrame) -> DataFrame:
    """Split the log's ``time,event,note`` lines, skipping headers and blank lines.

    The time is a stamp or, for a ``whole_day`` entry, a date. A line with the wrong number of fields
    or a stray quote has the ``status`` bad_fields, one with an unreadable time bad_time.
    """
    entries = log_lines.where(~trim("line_text").isin("", LOG_HEADER))
    fields = struct(
        col("line_text").rlike(_LOG_LINE_PATTERN).alias("well_formed"),
        *(
            _extract_field(index).alias(name)
            for index, name in enumerate(LOG_HEADER.split(","), start=1)
        ),
    )
    extracted = entries.select("line_id", "site_id", "line_text", inline(array(fields)))
    parsed = (
        with_parsed_timestamp(extracted, "time", "stamped_at")
        .withColumn("day", parse_date("time"))
        .withColumn("event_at", coalesce("stamped_at", at_local_hour("day", 0)))
    )
    return parsed.selectExpr(
        "line_id",
        "site_id",
        "CASE WHEN NOT well_formed THEN 'bad_fields' WHEN event_at IS NULL THEN 'bad_time' ELSE 'ok' END AS status",
        "event_at",
        "if(event_at IS NULL, NULL, day IS NOT NULL) AS whole_day",
        "if(event_at IS NULL, NULL, nullif(event, '')) AS event",
        "if(event_at IS NULL, NULL, nullif(note, '')) AS note",
        "line_text",
    )


def _extract_field(group_index: int) -> Column:
    field = regexp_extract("line_text", _LOG_LINE_PATTERN, group_index)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unquoted).otherwise(field))
