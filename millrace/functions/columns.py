"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, explode, lit, try_element_at

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through an expensive expression so that downstream filters reuse its value.

    Catalyst pushes a filter below a plain projection by inlining the projected expression,
    which would reparse every string for each predicate. Generator output is never inlined.
    """
    return explode(array(column))


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small literal map; return null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, as_column(key))
