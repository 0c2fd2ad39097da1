"""Piecewise linear interpolation between knots, with constant extrapolation at both ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, least, lit, size, try_divide

from millrace.functions.columns import let_sql

Knots = Sequence[tuple[float, float]]


def interpolate_fixed(knots: Knots, column: str) -> Column:
    """Interpolate all rows on the same curve; return null if the input is null or there are no knots.

    The knots must be sorted by ascending x. They are compiled into a binary search of nested
    conditionals, which avoids both a join and a linear scan of the segments.
    """
    if not knots:
        return lit(None).cast("double")

    def build_search_sql(low: int, high: int) -> str:
        (x0, y0), (x1, y1) = knots[low], knots[high]
        if low == high:
            return _double_literal(y0)
        if high - low == 1:
            return f"{_double_literal(y0)} + {_double_literal(y1 - y0)} * ({column} - {_double_literal(x0)}) / {_double_literal(x1 - x0)}"
        mid = (low + high) // 2
        return f"if({column} < {_double_literal(knots[mid][0])}, {build_search_sql(low, mid)}, {build_search_sql(mid, high)})"

    (first_x, first_y), (last_x, last_y) = knots[0], knots[-1]
    return expr(
        f"""CASE WHEN {column} <= {_double_literal(first_x)} THEN {_double_literal(first_y)}
                 WHEN {column} >= {_double_literal(last_x)} THEN {_double_literal(last_y)}
                 WHEN {column} IS NOT NULL THEN {build_search_sql(0, len(knots) - 1)} END"""
    )


def interpolate_monotonic(knots: str, column: str) -> Column:
    """Interpolate using per-row knots, a sorted array of ``struct<x, y>`` with non-decreasing ``y``.

    The result is also non-decreasing, even with floating-point rounding error at a knot.
    """
    x = col(column)
    insertion_index = size(F.filter(knots, lambda knot: knot["x"] <= x))
    left = get(knots, greatest(insertion_index - 1, lit(0)))
    right = get(knots, least(insertion_index, size(knots) - 1))
    fraction = try_divide(x - left["x"], right["x"] - left["x"])
    return least(left["y"] + (right["y"] - left["y"]) * fraction, right["y"])


def interpolate_per_row(knots: str, x: str) -> Column:
    """Interpolate using per-row knots, a sorted array of ``struct<x, y>``; return null if there are no knots."""
    left = f"get({knots}, greatest(passed - 1, 0))"
    right = f"get({knots}, least(passed, size({knots}) - 1))"
    fraction = f"coalesce(try_divide({x} - {left}.x, {right}.x - {left}.x), 0 * {x})"
    insertion_index = f"size(filter({knots}, knot -> knot.x <= {x}))"
    return expr(
        let_sql(
            "passed", insertion_index, f"{left}.y + ({right}.y - {left}.y) * {fraction}"
        )
    )


def _double_literal(number: float) -> str:
    return f"double('{float(number)!r}')"
