"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from millrace.operators.joins import skew_join
from millrace.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between integers ``a`` and ``b``, map each ``node`` to its component's smallest node (``root``).

    Roots themselves are omitted. The edge count never grows, the number of iterations is logarithmic in
    component size, and the edges of high-degree nodes are salted to handle skew.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.where(col("high") != col("low")).distinct())
        nodes = materialize(_min_neighbours(edges))
        if nodes.where(col("parent").isNotNull() & (col("count") > 1)).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = step(edges, nodes)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's degree (``count``) and minimum neighbour (``parent``, null if no neighbour is smaller)."""
    endpoints = array(
        struct(col("high").alias("node"), col("low").alias("below")),
        struct(col("low").alias("node"), lit(None).alias("below")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.min("below").alias("parent"), count("*").alias("count"))
    )


def _with_parent(edges: DataFrame, endpoint_col: str, nodes: DataFrame) -> DataFrame:
    parents = nodes.where(col("parent").isNotNull()).select("node", "parent")
    return skew_join(
        edges.withColumn("node", col(endpoint_col)),
        parents,
        ["node"],
        "left",
        counts=nodes,
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    return _with_parent(edges, "low", nodes).select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its remaining smaller neighbours to its parent."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return _with_parent(edges, "high", nodes).select(
        child.alias("high"), col("parent").alias("low")
    )
