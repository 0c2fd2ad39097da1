"""An incremental index of sorted suffixes, stored in levels using the logarithmic method (Bentley and Saxe, 1980).

The suffix arrays are sparse. For each *window* of ``match_bytes`` bytes, one suffix starting in that window is
selected based only on the window's content (a minimizer; Roberts et al., 2004). Identical windows select suffixes
with the same first ``prefix_bytes`` bytes, which are adjacent in sort order. Every repeated window is therefore
found, even though only about one suffix in 85 is stored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lit,
    struct,
    xxhash64,
)

from millrace.llm import batches
from millrace.llm.frames import ROW_KEY, row_key, shuffle_partitions, text_or_empty
from millrace.location import Location, ManagedFolders

MAX_SHARDS = 100_000

# ``windows`` counts the consecutive windows that selected a suffix. The first begins at ``start``, ``lead`` bytes
# before the suffix. ``run`` also includes the windows of any back-to-back repeats of that span.
POSITION_COLUMNS = ("start", "lead", "windows", "run")
_ENTRY_COLUMNS = (*ROW_KEY, *POSITION_COLUMNS)
_ENTRY_SCHEMA = "key_id long, key_text int, start int, lead int, windows int, run int"
_MATCH_SCHEMA = f"prefix_hash long, {_ENTRY_SCHEMA}"
# Suffixes with the same prefix are all marked ``shared``. All but one are duplicates, marked ``spare`` and salted.
_LEVEL_SCHEMA = (
    f"prefix binary, salt int, {_ENTRY_SCHEMA}, shared boolean, spare boolean"
)
_SORT_KEY = ["prefix", "salt"]

_SORT_BYTES = 8 * 1024 * 1024
_BLOCK_SIZE = 32_768
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class SuffixIndex:
    """A suffix index over all documents added so far, stored in a folder shared by all executors.

    A level of rank *r* holds 2^*r* batches, and there is at most one level per rank. Each batch is therefore
    compared with O(log n) levels, and each suffix is rewritten O(log n) times. All levels are sorted within
    the same ``shards`` buckets, so scanning and merging them requires no shuffle.

    If the folder already contains an index, it is resumed with its original settings. A batch is committed
    when its manifest is written, so an interrupted ``add`` can be retried. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        match_bytes: int = 200,
        prefix_bytes: int = 32,
        shards: int = 0,
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)
        self._own = ManagedFolders(self._folder)
        latest_manifest = (self._folder / "manifests").last_child()
        self._state = (
            json.loads(latest_manifest.read_text())
            if latest_manifest
            else {
                "match_bytes": match_bytes,
                "prefix_bytes": min(prefix_bytes, match_bytes),
                "shards": shards or min(shuffle_partitions(spark), MAX_SHARDS),
                "levels": [],
                "matches": [],
            }
        )

    @property
    def match_bytes(self) -> int:
        """The minimum length of a repeated substring that the index is guaranteed to find."""
        return self._state["match_bytes"]

    @property
    def ranks(self) -> list[int]:
        """The ranks of the levels, oldest first."""
        return [rank for rank, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch, record matches within it and against existing levels, and merge levels of equal rank."""
        levels = list(self._state["levels"])
        new_level = self._write_level(self._suffix_array(docs))
        matches_path = self._own.new("matches")
        self._scan(new_level, [name for _, name in levels]).write.parquet(
            str(matches_path), compression="zstd"
        )

        rank, merged_levels = 0, []
        while levels and levels[-1][0] == rank:
            merged_levels += [levels.pop()[1], new_level]
            rank = rank + 1
            new_level = self._write_level(self._merge(*merged_levels[-2:]))
        self._commit(
            levels=[*levels, (rank, new_level)],
            matches=[*self._state["matches"], matches_path.name],
        )
        for name in merged_levels:
            self._own.discard(name)

    def matches(self) -> DataFrame:
        """Return the prefix hash, row key and ``POSITION_COLUMNS`` of each suffix that shares a prefix with another.

        A suffix appears again for each later batch that matches it.
        """
        reader = self._spark.read.schema(_MATCH_SCHEMA)
        return reader.parquet(
            *(str(self._folder / name) for name in self._state["matches"])
        )

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        """Build a batch's suffix array, sorting map-side so a hot prefix sends its shard only one row per sort."""
        sort_suffixes = partial(
            _sorted_suffixes,
            fields=batches.to_arrow_struct(_LEVEL_SCHEMA),
            match_bytes=self.match_bytes,
            prefix_bytes=self._state["prefix_bytes"],
        )
        # A deterministic order makes a retried task mark the same duplicates and send them to the same shards.
        texts = docs.select(
            *row_key(), text_or_empty().alias("text")
        ).sortWithinPartitions(*ROW_KEY)
        suffixes = texts.mapInArrow(sort_suffixes, _LEVEL_SCHEMA)
        prefix_window = Window.partitionBy(*_SORT_KEY).orderBy(*ROW_KEY, "start")
        has_previous, has_next = (
            offset_fn("start").over(prefix_window).isNotNull()
            for offset_fn in (lag, F.lead)
        )
        return suffixes.repartition(self._state["shards"], *_SORT_KEY).withColumns(
            {
                "shared": col("shared") | has_previous | has_next,
                "spare": col("spare") | has_previous,
            }
        )

    def _scan(self, batch_level: str, levels: list[str]) -> DataFrame:
        match_dfs = [
            self._read_level(batch_level)
            .where("shared")
            .select("prefix", *_ENTRY_COLUMNS)
        ]
        for level in levels:
            match_dfs.append(
                self._side_by_side(level, batch_level, "inner").select(
                    "prefix", inline(array("old", "new"))
                )
            )
        return reduce(DataFrame.union, match_dfs).select(
            xxhash64("prefix").alias("prefix_hash"), *_ENTRY_COLUMNS
        )

    def _merge(self, old_level: str, new_level: str) -> DataFrame:
        """Merge two levels, keeping one suffix per prefix. The others are already recorded as matches."""
        merged = self._side_by_side(old_level, new_level, "full").withColumn(
            "entry", coalesce("old", "new")
        )
        return merged.select(
            *_SORT_KEY, "entry.*", lit(False).alias("shared"), lit(False).alias("spare")
        )

    def _side_by_side(self, old_level: str, new_level: str, how: str) -> DataFrame:
        old_df, new_df = (
            self._read_level(name)
            .where(~col("spare"))
            .select(*_SORT_KEY, struct(*_ENTRY_COLUMNS).alias(side))
            for name, side in ((old_level, "old"), (new_level, "new"))
        )
        return old_df.join(new_df.hint("merge"), _SORT_KEY, how)

    def _write_level(self, suffixes: DataFrame) -> str:
        level = self._own.new("level")
        table = _unique_table_name()
        writer = suffixes.write.bucketBy(self._state["shards"], *_SORT_KEY).sortBy(
            *_SORT_KEY
        )
        writer.saveAsTable(table, format="parquet", path=str(level), compression="zstd")
        self._spark.sql(f"DROP TABLE {table}")
        return level.name

    def _read_level(self, name: str) -> DataFrame:
        """Read a level via a short-lived external table, since Spark only gets bucketing metadata from its catalog."""
        table = _unique_table_name()
        sort_key = ", ".join(_SORT_KEY)
        self._spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY ({sort_key}) SORTED BY ({sort_key}) "
            f"INTO {self._state['shards']} BUCKETS LOCATION {str(self._folder / name)!r}"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _commit(self, **changes: list) -> None:
        state = {**self._state, **changes}
        staged_manifest = self._own.new("manifest")
        staged_manifest.write_text(json.dumps(state))
        staged_manifest.move_to(
            self._folder / "manifests" / f"{len(state['matches']):010d}.json"
        )
        self._state = state


def _unique_table_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"


def _sorted_suffixes(
    docs: Iterator[pa.RecordBatch],
    fields: pa.StructType,
    match_bytes: int,
    prefix_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in docs:
        for chunk in batches.iter_chunks(batch["text"], _SORT_BYTES):
            data, offsets = batches.raw_bytes(batch["text"][chunk])
            if np.diff(offsets).max() < match_bytes:
                continue
            data = np.append(data, np.zeros(2 * match_bytes + 8, np.uint8))
            row, start, lead, windows, run = _select_suffixes(
                data, offsets, match_bytes, prefix_bytes
            )
            prefixes = (
                sliding_window_view(data, prefix_bytes)[start + lead]
                .view(f"S{prefix_bytes}")
                .ravel()
            )
            order = np.argsort(prefixes, kind="stable")
            prefixes = prefixes[order]
            is_duplicate = np.append(False, prefixes[1:] == prefixes[:-1])
            entries = {
                name: batches.to_numpy(batch[name][chunk])[row[order]]
                for name in ROW_KEY
            }
            entries |= {
                name: values[order]
                for name, values in zip(
                    POSITION_COLUMNS, (start - offsets[row], lead, windows, run)
                )
            }
            entries |= {
                "prefix": pa.Array.from_buffers(
                    pa.binary(prefix_bytes), len(order), [None, pa.py_buffer(prefixes)]
                ),
                "salt": is_duplicate
                * (1 + (entries["key_id"] ^ entries["start"]) % MAX_SHARDS),
                "shared": is_duplicate
                | np.append(is_duplicate[1:], False)
                | (entries["run"] > entries["windows"]),
                "spare": is_duplicate,
            }
            yield batches.build_record_batch(fields, entries)


def _select_suffixes(
    data: np.ndarray, offsets: np.ndarray, match_bytes: int, prefix_bytes: int
) -> list[np.ndarray]:
    """Return the text index and ``POSITION_COLUMNS``, relative to ``data``, of each suffix selected as a minimizer."""
    minimizers = _minimizers(
        data,
        offsets[-1] - match_bytes + 1,
        match_bytes - prefix_bytes + 1,
        min(prefix_bytes, 8),
    )
    is_first = np.append(True, minimizers[1:] != minimizers[:-1])
    is_first[offsets[offsets < len(minimizers)]] = True
    start = np.flatnonzero(is_first)
    row = np.searchsorted(offsets, start, "right") - 1
    windows = (
        np.minimum(
            np.append(start[1:], len(minimizers)), offsets[row + 1] - match_bytes + 1
        )
        - start
    )
    row, start, windows = (values[windows > 0] for values in (row, start, windows))
    lead = minimizers[start] - start

    # Periodic text yields a suffix in every period. Collapse consecutive repeats into the first suffix's run.
    is_repeat = np.append(
        False, (np.diff(row) == 0) & (np.diff(lead) == 0) & (np.diff(windows) == 0)
    )
    spans = sliding_window_view(data, 2 * match_bytes)
    candidates = np.flatnonzero(is_repeat)
    for block in np.split(candidates, range(_BLOCK_SIZE, len(candidates), _BLOCK_SIZE)):
        mismatches = spans[start[block]] != spans[start[block - 1]]
        mismatches[:, -1] = True
        is_repeat[block] = mismatches.argmax(axis=1) >= windows[block] + match_bytes - 1
    run_starts = np.flatnonzero(~is_repeat)
    return [
        row[run_starts],
        start[run_starts],
        lead[run_starts],
        windows[run_starts],
        np.add.reduceat(windows, run_starts),
    ]


def _minimizers(
    data: np.ndarray, n_windows: int, n_candidates: int, ngram_bytes: int
) -> np.ndarray:
    """Return the position of the lowest-hashing n-gram among each window's ``n_candidates``, leftmost on ties."""
    positions = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, _BLOCK_SIZE):
        size = min(_BLOCK_SIZE, n_windows - start) + n_candidates - 1
        ngrams = np.ndarray(size, "<u8", data, start, (1,)) << np.uint64(
            64 - 8 * ngram_bytes
        )
        packed_keys = (ngrams * _GOLDEN_RATIO) & np.uint64(
            0xFFFFFFFF << 32
        ) | np.arange(start, start + size, dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
            width += step
        positions[start : start + len(packed_keys)] = packed_keys
    return positions
