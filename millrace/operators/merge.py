"""Union and deduplication helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Unlike ``row_number``, an aggregate is partially computed before the shuffle, so each task emits one row
    even for a key with millions of duplicates. Columns named in ``aggregates`` are computed over all rows
    of the key instead of being taken from the retained row.
    """
    payload_cols = [
        name for name in df.columns if name not in (*keys, *order, *aggregates)
    ]
    max_row = expr(f"max(struct({', '.join([*order, *payload_cols])})) AS winner")
    deduped_df = df.groupBy(*keys).agg(
        max_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return deduped_df.selectExpr(
        *(
            name if name in (*keys, *aggregates) else f"winner.{name}"
            for name in df.columns
        )
    )
