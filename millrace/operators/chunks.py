"""Partition time series into time chunks.

The data is skewed (one site may hold a third of all rows), so nothing is partitioned by series alone.
Windows and aggregations use series and chunk instead. When a row depends on neighbouring rows, chunks
overlap by exactly the lookback and lookahead that the rule needs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from millrace.functions.clock import WEEK, shift, interval_index

NO_MARGIN = timedelta(0)


def overlapping_chunks(
    df: DataFrame,
    time_col: str,
    *,
    before: timedelta = NO_MARGIN,
    after: timedelta = NO_MARGIN,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Add a ``chunk`` index, replicating rows so that each chunk includes its ``before`` and ``after`` margins."""
    first_chunk = interval_index(shift(time_col, -after), chunk)
    last_chunk = interval_index(shift(time_col, before), chunk)
    return df.withColumn("chunk", explode(sequence(first_chunk, last_chunk)))


def in_own_chunk(time_col: str, chunk: timedelta = WEEK) -> Column:
    """Return a predicate that is true for original rows and false for replicas in another chunk's margin."""
    return col("chunk") == interval_index(time_col, chunk)
