"""Point-in-time joins against a slowly changing dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lead,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
)

from millrace.functions.clock import WEEK, to_micros
from millrace.operators.joins import BROADCAST_CELLS, LookupTable
from millrace.operators.merge import keep_max_per_key, union_all
from millrace.session import materialize

# A key's time bins are widened to stay within this many per revision, which a date in 9999 would otherwise exceed.
MAX_STEPS_PER_REVISION = 64

_GRID_COLUMNS = ("grid_start", "grid_end", "grid_step")


class VersionedDimension:
    """A dimension in which all entries for a key, such as a site's weather points, are versioned together.

    ``entries`` contains the ``keys``, ``valid_from``, the entry's ``name`` and its values. Entries with the same keys
    and date form one *revision*, valid until the next. Duplicates within a revision are resolved by keeping the
    greatest values. Entries with a null key, date or name are dropped.

    The range from a key's first revision to its last is split into time bins of length ``step``, and rows are joined
    on key and bin. Each row is therefore compared only with nearby revisions, regardless of history length.

    Revisions are broadcast only if they fit in ``broadcast_cells``, assuming each is the size of the largest.
    """

    def __init__(
        self,
        entries: DataFrame,
        keys: Sequence[str],
        name: str,
        broadcast_cells: int = BROADCAST_CELLS,
        step: timedelta = WEEK,
    ) -> None:
        primary_key = [*keys, "valid_from", name]
        value_cols = [column for column in entries.columns if column not in primary_key]
        values_by_name = map_from_entries(
            sort_array(collect_list(struct(name, struct(*value_cols))))
        )
        revisions = materialize(
            keep_max_per_key(
                entries.dropna(subset=primary_key), primary_key, value_cols
            )
            .groupBy(*keys, "valid_from")
            .agg(values_by_name.alias("revision"))
        )
        start = "unix_micros(min(valid_from))"
        end = "unix_micros(max(valid_from))"
        bin_size = f"greatest({to_micros(step)}, ({end} - {start}) div ({MAX_STEPS_PER_REVISION} * count(*)) + 1)"
        grids = (
            revisions.groupBy(*keys)
            .agg(*map(expr, (start, end, bin_size)))
            .toDF(*keys, *_GRID_COLUMNS)
        )
        self._grids = LookupTable(grids, keys, broadcast_cells=broadcast_cells)

        # Add a null revision before each key's first, so that exactly one validity interval covers any timestamp.
        intervals = union_all(revisions, revisions.select(*keys).distinct())
        valid_until = lead("valid_from").over(
            Window.partitionBy(*keys).orderBy("valid_from")
        )
        last_valid_micros = "coalesce(unix_micros(valid_until) - 1, grid_end)"
        bins = explode(
            sequence(
                _grid_step_index("unix_micros(valid_from)"),
                _grid_step_index(last_valid_micros),
            )
        )
        binned_intervals = (
            self._grids.attach_to(intervals.withColumn("valid_until", valid_until))
            .withColumn("step_no", bins)
            .drop(*_GRID_COLUMNS)
        )
        max_revision_size = revisions.agg(F.max(size("revision"))).first()[0] or 1
        self._spans = LookupTable(
            binned_intervals,
            [*keys, "step_no"],
            broadcast_cells=broadcast_cells // max_revision_size,
        )

    def attach_to(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the ``revision`` (a map by name) valid at ``time_col`` and its ``valid_from``, or nulls if none is."""
        has_started = isnull("valid_from") | (col("valid_from") <= col(time_col))
        has_expired = coalesce(col("valid_until") <= col(time_col), lit(False))
        return (
            self.candidates(df, time_col)
            .where(has_started & ~has_expired)
            .drop("valid_until")
        )

    def candidates(self, df: DataFrame, time_col: str) -> DataFrame:
        """Join each row to every validity interval (``valid_from`` to ``valid_until``) that overlaps its time bin."""
        binned_df = self._grids.attach_to(df, "left").withColumn(
            "step_no", _grid_step_index(f"unix_micros({time_col})")
        )
        return self._spans.attach_to(binned_df.drop(*_GRID_COLUMNS), "left").drop(
            "step_no"
        )


def _grid_step_index(micros_expr: str) -> Column:
    """Return a timestamp's bin index, clamped to the grid's range. Null maps to the first bin."""
    return expr(
        f"(least(greatest({micros_expr}, grid_start), grid_end) - grid_start) div grid_step"
    )
