"""Isotonic regression: the least-squares fit of a non-decreasing sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, struct


def isotonic_fit(
    bins: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    weight_col: str,
) -> DataFrame:
    """Add ``fitted``, the non-decreasing weighted least-squares fit of ``value_col``.

    Intended for groups already aggregated to a fixed number of bins. For each bin, take the maximum weighted
    mean of any contiguous range ending there; the fit is the minimum of these over that bin and all later ones.
    """
    asc_window = Window.partitionBy(*keys).orderBy(order_col)
    desc_window = Window.partitionBy(*keys).orderBy(desc(order_col))
    max_trailing_mean = expr(f"""aggregate(
              reverse(so_far),
              named_struct('total', 0D, 'weight', 0D, 'best', double('-Infinity')),
              (pool, bin) -> named_struct(
                'total', pool.total + bin.{value_col} * bin.{weight_col},
                'weight', pool.weight + bin.{weight_col},
                'best', greatest(pool.best, (pool.total + bin.{value_col} * bin.{weight_col}) / (pool.weight + bin.{weight_col}))),
              pool -> pool.best)""")
    return (
        bins.withColumn(
            "so_far", collect_list(struct(value_col, weight_col)).over(asc_window)
        )
        .withColumn("fitted", F.min(max_trailing_mean).over(desc_window))
        .drop("so_far")
    )
