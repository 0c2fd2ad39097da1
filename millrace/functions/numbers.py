"""Strict numeric parsing and rounding. Invalid values parse to null rather than being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, replace, when

from millrace.functions.columns import ColumnOrName, as_column

# Readings have few decimal places, so a difference this small is floating-point error and is treated as equality.
TOLERANCE = 1e-9

# Numbers on the gauge portal have a decimal comma and no thousands separator.
_DECIMAL_COMMA = r"^-?\d+(?:,\d+)?\z"
_DECIMAL_POINT = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_finite_sql(col_name: str) -> str:
    """Build a SQL predicate checking that a column is not null, NaN or infinite, for use in wide projections."""
    return f"abs({col_name}) < double('Infinity')"


def present(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def is_decimal_comma(text: ColumnOrName) -> Column:
    """Check whether a string matches the gauge portal's decimal-comma format."""
    return as_column(text).rlike(_DECIMAL_COMMA)


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse ``0,60`` as 0.6. Return null for other formats, such as ``1.234,5`` or ``< 0,1``."""
    return when(
        is_decimal_comma(text), replace(text, lit(","), lit(".")).try_cast("double")
    )


def parse_decimal_point(text: ColumnOrName) -> Column:
    """Parse a finite number in the decimal-point format used by CSV files; return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_POINT), present(text.try_cast("double")))


def round_half_up(number: ColumnOrName, decimals: int) -> Column:
    """Round with ties toward positive infinity, including values just below a tie due to floating-point error."""
    scale = 10**decimals
    rounded = floor((as_column(number) + TOLERANCE) * scale + 0.5) / scale
    return when(F.abs(number) < 2**52 / scale, rounded).otherwise(as_column(number))


def clip(number: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a number to ``[lower, upper]``, preserving nulls."""
    number = as_column(number)
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)
