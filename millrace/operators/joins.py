"""Join and partitioning helpers that are robust to key skew and inaccurate size estimates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from millrace.session import materialize

BROADCAST_CELLS = 4_000_000
SALTS = 64
ROWS_PER_SALT = 20_000

# Spark's minimum split size, and the input size that justifies a task. The latter is much smaller
# because documents compress about 40x.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
DOCUMENT_TASK_BYTES = 64 * 1024


class LookupTable:
    """A reusable lookup table with one row per key, such as a per-site metric.

    The table is materialized and counted once. If it has at most ``broadcast_cells`` cells, it is broadcast
    to avoid a shuffle. Otherwise, a salted join spreads each key's rows over ``salts`` partitions.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        salts: int = SALTS,
        broadcast_cells: int = BROADCAST_CELLS,
    ) -> None:
        self.table = materialize(table)
        self._keys = list(keys)
        self._salts = salts
        self.size = self.table.count()
        self._small = self.size * len(table.columns) <= broadcast_cells

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is inner, left, left_semi or left_anti."""
        if self._small:
            return df.join(broadcast(self.table), self._keys, how)
        return _join_salted(df, self.table, self._keys, how, lit(self._salts))

    def patch(self, df: DataFrame, needs_lookup: Column) -> DataFrame:
        """Left-join the lookup table to ``df``. If a shuffle is required, join only rows matching ``needs_lookup``."""
        if self._small:
            return self.attach_to(df, "left")
        joined_df = skew_join(df.where(needs_lookup), self.table, self._keys, "left")
        return joined_df.unionByName(df.where(~needs_lookup), allowMissingColumns=True)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    **limits: int,
) -> DataFrame:
    """Build a single-use :class:`LookupTable` and join it to ``df``."""
    return LookupTable(lookup_df, keys, **limits).attach_to(df, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input and have only a few rows per key.

    Spark estimates the size of parsed documents from their compressed files and might broadcast millions
    of rows. Forcing a sort-merge join prevents this.
    """
    return left.join(right.hint("merge"), list(keys), how)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large lookup table with one row per key to ``df``, whose join keys may be skewed.

    Only hot keys are salted, in proportion to their row count. They are identified from ``counts``, which
    holds the keys and a ``count`` column. If it is omitted, ``df`` is read twice.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    # Match on a hash of the keys so that hot keys containing nulls are also detected.
    key_hash = xxhash64(*keys).alias("key_hash")
    salts = F.max(ceil(col("count") / ROWS_PER_SALT)).cast("int").alias("salts")
    hot_keys = LookupTable(
        counts.where(col("count") > ROWS_PER_SALT).groupBy(key_hash).agg(salts),
        ["key_hash"],
    )
    if not hot_keys.size:
        return shuffle_join(df, lookup_df, keys, how)
    left, right = (
        hot_keys.attach_to(side.select("*", key_hash), "left").drop("key_hash")
        for side in (df, lookup_df)
    )
    return _join_salted(left, right, keys, how, coalesce("salts", lit(1)))


def repartition_if_small(documents: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition a small input to parallelize expensive work. Large or streaming inputs are returned unchanged."""
    if documents.isStreaming:
        return documents
    cores = documents.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_splits = size_bytes // SMALLEST_SPLIT_BYTES + 1
    num_partitions = min(cores, size_bytes // DOCUMENT_TASK_BYTES)
    return (
        documents.repartition(num_partitions, *partition_cols)
        if num_partitions >= 2 * num_splits
        else documents
    )


def _join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salts: Column
) -> DataFrame:
    hashable_cols = (
        field.name
        for field in df.schema
        if not re.search("map<|variant", field.dataType.simpleString())
    )
    row_hash = F.hash(*(f"`{name.replace('`', '``')}`" for name in hashable_cols))
    salted_df = df.withColumn("salt", pmod(row_hash, salts)).drop("salts")
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), salts - 1))
    ).drop("salts")
    return shuffle_join(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")
