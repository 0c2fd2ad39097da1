"""A keyed merge-on-read table in plain partitioned Parquet. Each batch appends only its changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, min_by, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.functions.clock import DAY, WEEK, interval_index
from millrace.location import Location, ManagedFolders
from millrace.operators.joins import LookupTable, join_lookup_table, shuffle_join
from millrace.operators.merge import keep_max_per_key
from millrace.session import materialize

# One day of 15-minute batches.
COMPACTION_INTERVAL = 96
PERIOD_DAYS = 28


class ChangeLog:
    """Row versions partitioned by ``batch=<id>/period=<four-week period>`` and resolved to the latest on read.

    Each stored row has the ``version`` (batch) that wrote it and a ``change`` type: added, corrected or withdrawn. All
    versions of a key must have the same ``time``, which determines the period and is used for partition pruning.

    A batch is staged and then committed by a rename, so a retry either finds its directory and is a no-op, or
    starts from the same table state. An update without a ``batch_id`` must be idempotent.

    To limit small files, every ``compaction_interval``-th batch compacts the batches since the previous compaction,
    whose directories later move to ``_backups``. Compaction drops superseded versions unless ``keep_history`` is set.

    A *scope* is a DataFrame of distinct keys, such as ``site_id``, and ``chunk`` indexes (time buckets) that selects a
    subset of the table. Without a ``chunk`` column it selects the full time range of its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = None,
        chunk: timedelta = WEEK,
        *,
        keep_history: bool = False,
        compaction_interval: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._logged = f"{schema}, change string, version bigint"
        self._time, self._chunk = time, chunk
        self._keep_history = keep_history
        self._fold_every = compaction_interval
        self.columns = self._schema.names
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches())

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed."""
        return batch_id is not None and max(self._batches(), default=-1) >= batch_id

    def changes(self, after: int = -1) -> DataFrame:
        """Return all change records newer than version ``after``, with their ``change`` and ``version`` columns."""
        return (
            self._scan()
            .where(f"batch > {after} AND version > {after}")
            .drop("batch", "period", "day")
        )

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Read :meth:`changes` as a stream. Compaction re-emits rows with their original ``version``."""
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            "maxFileAge": "36500d",
        }
        return (
            reader.schema(self._logged)
            .options(**options)
            .parquet(f"{self._root}/batch=*")
        )

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``scope``."""
        if scope is None or not self.exists():
            return self._current()
        if "chunk" not in scope.columns:
            return self._select(self._current(), scope)
        n_days = self._chunk // DAY
        days = [
            chunk * n_days + day
            for chunk in _collect_distinct(scope, col("chunk"))
            for day in range(n_days)
        ]
        return self._select(self._current(_build_day_filter(days)), scope)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return the current rows for every UTC day that occurs in ``df``."""
        return self._current(
            _build_day_filter(_collect_distinct(df, self._day()))
            if self.exists()
            else None
        )

    def read_since(self, starts: DataFrame) -> DataFrame:
        """Return the current rows for each site in ``starts``, at or after that site's ``since`` timestamp."""
        day = starts.agg(F.min(interval_index("since", DAY))).first()[0]
        recent = self._current(
            "false"
            if day is None
            else f"period >= {day // PERIOD_DAYS} AND day >= {day}"
        )
        return (
            join_lookup_table(recent, starts, ["site_id"])
            .where(col(self._time) >= col("since"))
            .drop("since")
        )

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys occur in ``df``."""
        existing = self.read_around(df).select("*", self._key())
        return shuffle_join(
            existing, df.select(self._key()).distinct(), ["key"], "left_semi"
        ).drop("key")

    def read_few(self, df: DataFrame) -> DataFrame:
        """Like :meth:`read_keys`, for a small subset of non-null keys. Avoids shuffling the other rows."""
        return self._current(
            wanted=LookupTable(df.select(*self.keys), self.keys, salts=1)
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` without checking existing rows. It must have a ``change`` column or contain only new keys."""
        if not self.has_batch(batch_id):
            self._commit(
                df if "change" in df.columns else df.withColumn("change", lit("added")),
                batch_id,
            )

    def put(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Insert or overwrite the rows of ``df`` by key, and delete the existing rows given in ``withdrawn``."""
        if not self.exists():
            self.append(df.selectExpr(*self.columns), batch_id)
        elif not self.has_batch(batch_id):
            df = materialize(df.to(self._schema))
            changes = self._differences(df, self.read_around(df), "left")
            if withdrawn is not None:
                changes = changes.union(
                    withdrawn.selectExpr(*self.columns, "'withdrawn'")
                )
            self._commit(changes, batch_id)

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, which is read several times. ``merge_fn`` reduces existing and new rows to one per key."""
        if not self.exists():
            self.append(merge_fn(df), batch_id)
        elif not self.has_batch(batch_id):
            existing = materialize(self.read_keys(df))
            self._commit(
                self._differences(merge_fn(existing.unionByName(df)), existing, "left"),
                batch_id,
            )

    def replace(
        self, df: DataFrame, scope: DataFrame | None, batch_id: int | None = None
    ) -> None:
        """Overwrite everything in ``scope`` with the in-scope rows of ``df``. None overwrites the whole table."""
        if not self.has_batch(batch_id):
            df = (df if scope is None else self._select(df, scope)).to(self._schema)
            self.append(
                (
                    self._differences(df, self.read(scope), "full")
                    if self.exists()
                    else df
                ),
                batch_id,
            )

    def _key(self) -> Column:
        """Build a null-safe join key: structs treat null fields as equal."""
        return struct(*self.keys).alias("key")

    def _day(self) -> Column:
        return (
            coalesce(interval_index(self._time, DAY), lit(0))
            if self._time
            else lit(0).cast("long")
        )

    def _batches(self) -> list[int]:
        names = self._root.child_names() if self._root.exists() else []
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def _last_fold(self, batches: Sequence[int]) -> int:
        return max(
            (batch for batch in batches if batch % self._fold_every == 0), default=-1
        )

    def _scan(self) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._logged}, day bigint, batch bigint, period bigint"
        )
        if not (batches := self._batches()):
            return reader.parquet().limit(0)
        last_compaction = self._last_fold(batches)
        active_batches = (
            batch
            for batch in batches
            if batch > last_compaction or batch % self._fold_every == 0
        )
        return reader.option("basePath", str(self._root)).parquet(
            *(f"{self._root}/batch={n}" for n in active_batches)
        )

    def _current(
        self, day_filter: str | None = None, wanted: LookupTable | None = None
    ) -> DataFrame:
        """Return the current snapshot. Only revised keys are aggregated, so a full scan needn't shuffle every row."""
        df = self._scan().where(day_filter or "true")
        if wanted is not None:
            df = wanted.attach_to(df, "left_semi")
        if len(self._batches()) > 1:
            df = df.select("*", self._key())
            revised = (
                df.where("change <> 'added'")
                .groupBy("key")
                .agg(F.max("version").alias("revised_in"))
            )
            if day_filter:
                df = shuffle_join(df, revised, ["key"], "left")
            else:
                df = join_lookup_table(df, revised, ["key"], "left", salts=1)
            df = df.where(
                "revised_in IS NULL OR version >= revised_in AND change <> 'withdrawn'"
            )
        return df.selectExpr(*self.columns)

    def _select(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        chunked = (
            df.withColumn("chunk", interval_index(self._time, self._chunk))
            if "chunk" in scope.columns
            else df
        )
        return chunked.join(scope, scope.columns, "left_semi").selectExpr(*df.columns)

    def _differences(
        self, incoming: DataFrame, existing: DataFrame, how: str
    ) -> DataFrame:
        row_struct = expr(f"struct({', '.join(self.columns)})")
        new = incoming.to(self._schema).select(self._key(), row_struct.alias("new"))
        old = existing.select(self._key(), row_struct.alias("old"))
        change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change"
        diff = shuffle_join(new, old, ["key"], how).where("NOT new <=> old")
        return diff.selectExpr("coalesce(new, old) AS row", change).select(
            "row.*", "change"
        )

    def _commit(self, changes: DataFrame, batch_id: int | None) -> None:
        batches = self._batches()
        staging = ManagedFolders(self._root / "_staging")
        version = max(batches, default=-1) + 1 if batch_id is None else batch_id
        versioned = changes.withColumn("version", lit(version)).to(
            StructType.fromDDL(self._logged)
        )
        should_compact = bool(batches) and version % self._fold_every == 0
        last_compaction = self._last_fold(batches)
        if should_compact:
            versioned = self._folded(
                versioned.union(self.changes(after=last_compaction))
            )

        staged = staging.new("batch")
        df = versioned.withColumn("day", self._day()).withColumn(
            "period", floor(col("day") / PERIOD_DAYS)
        )
        sort_cols = [
            name
            for name in ("period", "day", "site_id", self._time)
            if name in df.columns
        ]
        # Unlike repartitioning, rebalancing splits a skewed period that holds nearly all rows.
        df.hint("rebalance", "period").sortWithinPartitions(
            *sort_cols
        ).write.partitionBy("period").parquet(str(staged))
        if batches and batch_id is None and staged.last_child("period=*") is None:
            return staging.discard(staged.name)
        staged.move_to(self._root / f"batch={version}")

        # Readers may still be scanning the batches just compacted, so archive only those from the previous compaction.
        for stale_batch in (
            n
            for n in batches
            if should_compact and n < last_compaction and n % self._fold_every
        ):
            (self._root / f"batch={stale_batch}").move_to(
                self._root / f"_backups/{stale_batch:012d}"
            )

    def _folded(self, versions: DataFrame) -> DataFrame:
        if self._keep_history:
            return versions
        flagged = versions.withColumn("is_new", col("change") == "added")
        latest = keep_max_per_key(
            flagged, self.keys, ["version"], is_new=min_by("is_new", "version")
        )
        change = expr(
            "CASE WHEN is_new THEN 'added' WHEN change = 'withdrawn' THEN change ELSE 'corrected' END"
        )
        return (
            latest.where("NOT (is_new AND change = 'withdrawn')")
            .withColumn("change", change)
            .drop("is_new")
        )


def _collect_distinct(df: DataFrame, index_col: Column) -> list[int]:
    """Collect the distinct day or chunk indexes. The result size is bounded by the date range, not the data volume."""
    return [row[0] for row in df.select(index_col).distinct().collect()]


def _build_day_filter(days: Collection[int]) -> str:
    periods = {day // PERIOD_DAYS for day in days}
    return (
        f"period IN ({', '.join(map(str, periods))}) AND day IN ({', '.join(map(str, days))})"
        if days
        else "false"
    )
