"""Aggregate the intervals that cover each point without using a range join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from millrace.operators.joins import skew_join


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position_col: str,
    end_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct point, add ``aggregations`` over the intervals that share its keys and cover its position.

    Positions are non-negative integers. An interval runs from ``position_col`` (inclusive) to ``end_col``
    (exclusive), and is unbounded if ``end_col`` is null. Each aggregation must support partial aggregation,
    as sum and min do. ``points`` is scanned several times.

    As in a segment tree, each interval is decomposed into aligned power-of-two blocks, at most two of each
    size. A position falls in exactly one block of each size, so the two sides can be matched with an equi-join.
    """
    max_level = (points.agg(F.max(position_col)).first()[0] or 0).bit_length()
    level = explode(sequence(lit(0), lit(max_level)))
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    interval_blocks = (
        intervals.withColumn("level", level)
        .withColumn("low", expr(f"shiftright({position_col} - 1, level) + 1"))
        .withColumn(
            "high", expr(f"shiftright(coalesce({end_col}, {2**max_level}), level)")
        )
        .where("low < high")
        .withColumn(
            "block",
            expr(
                "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
            ),
        )
        .where("block IS NOT NULL")
        .groupBy(*keys, "level", "block")
        .agg(*agg_exprs)
    )
    point_blocks = points.withColumn("level", level).withColumn(
        "block", expr(f"shiftright({position_col}, level)")
    )
    return (
        skew_join(point_blocks, interval_blocks, [*keys, "level", "block"], "left")
        .groupBy(*points.columns)
        .agg(*agg_exprs)
    )
