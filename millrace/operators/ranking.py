"""Row numbering and top-N selection that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
)

from millrace.operators.joins import SALTS, join_lookup_table
from millrace.session import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, sorted by ``order_cols``, and the group size as ``row_total``.

    ``bucket`` is a coarse, non-null version of the sort key, such as the week of a timestamp. Rows are
    numbered within their bucket and offset by the sizes of the preceding buckets. ``df`` is read
    twice, so materialize it if it is expensive to compute.
    """
    bucketed_df = df.withColumn("bucket", bucket)
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sizes = bucketed_df.groupBy(*keys, "bucket").agg(count("*").alias("size"))
    offsets = bucket_sizes.select(
        *keys,
        "bucket",
        (F.sum("size").over(running_window) - col("size")).alias("rows_before"),
        F.sum("size").over(full_window).alias("row_total"),
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(*order_cols)
    )
    return (
        join_lookup_table(bucketed_df, offsets, [*keys, "bucket"], salts=1)
        .withColumn("row_no", col("rows_before") + bucket_row_number)
        .drop("bucket", "rows_before")
    )


def number_all(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a global 1-based ``row_no`` sorted by ``order_cols``. Only partition sizes are collected to the driver."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = materialize(
        sorted_df.withColumn("row_no", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(row_no, {_ROW_BITS}))"
    sizes = dict(
        map(tuple, indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return indexed_df.withColumn(
        "row_no", expr(f"{offset_sql} + row_no % {2**_ROW_BITS}")
    )


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int, salt_source: Column
) -> DataFrame:
    """Keep the ``n`` rows with the greatest ``order_col`` per group, numbered in ascending order as ``pos`` from 1.

    Each group is first reduced to its top N per salt. ``salt_source`` is a number shared by co-located
    rows, such as their month. Salting by it lets each task drop most of its rows before the shuffle.
    """

    def keep_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        )
        return input_df.withColumn("rank", rank).where(col("rank") <= n).drop("rank")

    candidates = keep_top_n(
        df.withColumn("salt", pmod(salt_source, SALTS)), *keys, "salt"
    ).drop("salt")
    return keep_top_n(candidates, *keys).withColumn(
        "pos", row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    )
