"""As-of lookups for values that have variable delays and may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, when


def with_latest_arrival(
    df: DataFrame,
    keys: Sequence[str],
    payload_col: str,
    output_col: str,
    predicate: str = "true",
) -> DataFrame:
    """Add ``output_col``, the most recently emitted payload that has arrived by each row's ``step``.

    ``payload_col`` is a nullable struct whose first field is the emission step and whose ``due`` field is the
    arrival step. Arrival events are interleaved with the rows, so a running maximum replaces a range join. Only
    rows matching the SQL expression ``predicate`` are returned.
    """
    events_sql = f"array(if({payload_col}.due IS NULL, NULL, true), if({predicate}, false, NULL))"
    window = Window.partitionBy(*keys).orderBy("event_step", desc("arrives"))
    latest = F.max(when(col("arrives"), col(payload_col))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("arrives", explode(expr(events_sql)))
        .where("arrives IS NOT NULL")
        .withColumn("event_step", expr(f"if(arrives, {payload_col}.due, step)"))
        .withColumn(output_col, latest)
        .where("NOT arrives")
        .drop("arrives", "event_step")
    )
