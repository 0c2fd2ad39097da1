"""Exact substring deduplication: remove long repeated substrings from a corpus using a suffix index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from millrace.llm import batches
from millrace.llm.frames import ROW_KEY, row_key, text_or_empty, new_work_folder
from millrace.llm.suffix_index import POSITION_COLUMNS, SuffixIndex
from millrace.operators.joins import LookupTable, shuffle_join

# Maximum number of suffixes sharing a prefix that are compared in a single task.
GROUP_LIMIT = 4096

# A context is the byte range covered by a suffix's windows. ``copied`` marks contexts known to be duplicates.
_CONTEXT_SCHEMA = "prefix_hash long, lead int, context binary, copied boolean, key_id long, key_text int, start int"
_UNIQUE_WINDOW_SCHEMA = "key_id long, key_text int, start int, end int"
_CUT_SCHEMA = "spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = 200,
    n_batches: int = 4,
    prefix_bytes: int = 32,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Build a :class:`SuffixIndex` over ``docs`` in ``n_batches`` batches, then apply :func:`cut_repeats`.

    Of the tuning parameters, only ``match_bytes`` affects the result.
    """
    index = SuffixIndex(
        docs.sparkSession, new_work_folder(docs.sparkSession), match_bytes, prefix_bytes
    )
    for batch_id in range(n_batches):
        index.add(docs.where(pmod(xxhash64(row_key()[0]), lit(n_batches)) == batch_id))
    return cut_repeats(docs, index, group_limit)


def cut_repeats(
    docs: DataFrame, index: SuffixIndex, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every byte covered by a window of ``index.match_bytes`` bytes that occurs more than once in ``docs``.

    ``docs`` must be the documents added to ``index``. All occurrences are removed, including the first, even if
    they overlap or are in the same document. Returns one row per input row with ``doc_id``, ``n_bytes`` (UTF-8
    length of the text), the maximal removed ``spans`` (byte offsets, end exclusive), ``kept_bytes``, and their
    decoded form ``kept_text``, in which a partially removed character becomes U+FFFD.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicate rows count as repeats
    of each other, and long texts are not truncated. IDs may be null or duplicated. Other columns are ignored, so
    their names cannot conflict. Empty input produces empty output.

    The index identifies suffixes that share a prefix. Their windows are compared byte by byte, in groups of at
    most ``group_limit``. To avoid skew, windows of more frequent prefixes are distributed across all tasks and
    counted by their SHA-256 hash, truncated to 128 bits.
    """
    texts = docs.select(
        *row_key(), "doc_id", text_or_empty().cast("binary").alias("bytes")
    )
    matches = index.matches()
    hot_prefixes = LookupTable(
        matches.groupBy("prefix_hash").count().where(col("count") > group_limit),
        ["prefix_hash"],
    )

    def build_contexts(how: str) -> DataFrame:
        positions = _collect_by_row_key(
            hot_prefixes.attach_to(matches, how),
            struct("prefix_hash", *POSITION_COLUMNS),
            "places",
        )
        extract_fn = partial(
            _extract_contexts,
            fields=batches.to_arrow_struct(_CONTEXT_SCHEMA),
            match_bytes=index.match_bytes,
        )
        return shuffle_join(texts, positions, ROW_KEY).mapInArrow(
            extract_fn, _CONTEXT_SCHEMA
        )

    compare_fn = partial(
        _compare_groups,
        fields=batches.to_arrow_struct(_UNIQUE_WINDOW_SCHEMA),
        match_bytes=index.match_bytes,
    )
    sorted_contexts = (
        build_contexts("left_anti")
        .repartition("prefix_hash")
        .sortWithinPartitions("prefix_hash")
    )
    unique_windows = sorted_contexts.mapInArrow(compare_fn, _UNIQUE_WINDOW_SCHEMA)
    if hot_prefixes.size:
        unique_windows = unique_windows.union(
            _count_windows(build_contexts("left_semi"), index.match_bytes)
        )

    candidate_runs = _collect_by_row_key(
        matches, array("start", col("start") + col("run")), "suspected"
    )
    unique_runs = _collect_by_row_key(unique_windows, array("start", "end"), "cleared")
    texts_with_runs = shuffle_join(
        shuffle_join(texts, candidate_runs, ROW_KEY, "left"),
        unique_runs,
        ROW_KEY,
        "left",
    )
    boundaries = concat(
        *(coalesce(flatten(name), array()) for name in ("suspected", "cleared"))
    )
    return texts_with_runs.select(
        "doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        inline(array(_remove_spans(col("bytes"), boundaries, index.match_bytes))),
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def _collect_by_row_key(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    return df.groupBy(*ROW_KEY).agg(collect_set(value).alias(output_col))


def _extract_contexts(
    docs: Iterator[pa.RecordBatch], fields: pa.StructType, match_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the context of each matched suffix, deduplicated within each chunk of texts."""
    for batch in docs:
        for chunk in batches.iter_chunks(batch["bytes"], 4 * batches.CHUNK_BYTES):
            data, offsets = batches.raw_bytes(batch["bytes"][chunk])
            positions = batches.TokenBatch.of(batch["places"][chunk])
            columns = {
                name: batches.to_numpy(positions.values.field(name))
                for name in ("prefix_hash", *POSITION_COLUMNS)
            }
            columns |= {
                name: batches.to_numpy(batch[name][chunk])[positions.owner]
                for name in ROW_KEY
            }
            starts, text = offsets[positions.owner] + columns["start"], data.tobytes()
            ends = starts + columns["windows"] + match_bytes - 1
            contexts = pa.array(
                [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.binary(),
            )
            _, first_indices, counts = np.unique(
                batches.factorize(contexts), return_index=True, return_counts=True
            )
            columns = {name: values[first_indices] for name, values in columns.items()}
            is_duplicate = (counts > 1) | (columns["run"] > columns["windows"])
            yield batches.build_record_batch(
                fields,
                {
                    **columns,
                    "context": contexts.take(first_indices),
                    "copied": is_duplicate,
                },
            )


def _compare_groups(
    contexts: Iterator[pa.RecordBatch], fields: pa.StructType, match_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of unique windows. Each batch's last prefix group is buffered, as it may continue in the next."""
    buffered = []
    for batch in contexts:
        rows = pa.concat_batches([*buffered, batch])
        prefix_hashes = batches.to_numpy(rows["prefix_hash"])
        last_group_start = int(np.searchsorted(prefix_hashes, prefix_hashes[-1]))
        buffered = [rows.slice(last_group_start)]
        if last_group_start:
            yield batches.build_record_batch(
                fields,
                _find_unique_windows(rows.slice(0, last_group_start), match_bytes),
            )
    for rows in buffered:
        yield batches.build_record_batch(
            fields, _find_unique_windows(rows, match_bytes)
        )


def _find_unique_windows(
    batch: pa.RecordBatch, match_bytes: int
) -> dict[str, np.ndarray]:
    """Find runs of unique windows. Two windows are equal if their bytes match before and after the suffix start."""
    data, offsets = batches.raw_bytes(batch["context"])
    lead = batches.to_numpy(batch["lead"])
    n_windows = np.diff(offsets) - match_bytes + 1
    windows = sliding_window_view(np.pad(data, match_bytes), match_bytes)
    forward_rank, forward_lcp = _compute_ranks_and_lcp(
        windows[offsets[:-1] + lead + match_bytes]
    )
    backward_rank, backward_lcp = _compute_ranks_and_lcp(
        windows[offsets[:-1] + lead, ::-1]
    )

    is_unique = np.zeros((len(batch), n_windows.max() + 2), np.int8)
    for lookback in range(lead.max() + 1):
        active_rows = np.flatnonzero((lookback <= lead) & (lead - lookback < n_windows))
        backward_group = np.cumsum(backward_lcp < lookback)[backward_rank[active_rows]]
        forward_group = np.cumsum(forward_lcp < match_bytes - lookback)[
            forward_rank[active_rows]
        ]
        group_ids = batches.factorize(backward_group * (len(batch) + 1) + forward_group)
        unique_rows = active_rows[np.bincount(group_ids)[group_ids] == 1]
        is_unique[unique_rows, lead[unique_rows] - lookback + 1] = 1
    is_unique[batches.to_numpy(batch["copied"])] = 0

    row_indices, boundaries = np.nonzero(np.diff(is_unique))
    boundaries += batches.to_numpy(batch["start"])[row_indices]
    return {
        **{name: batches.to_numpy(batch[name])[row_indices[::2]] for name in ROW_KEY},
        "start": boundaries[::2],
        "end": boundaries[1::2],
    }


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, indexed by rank, its longest common prefix length with the previous row."""
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
    mismatches = strings[order[1:]] != strings[order[:-1]]
    return np.argsort(order), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    )


def _count_windows(contexts: DataFrame, match_bytes: int) -> DataFrame:
    """Find unique windows using partial aggregation. The ``min`` values are only used for single-row groups."""
    aggregations = [
        (bool_or("copied") | (count("*") > 1)).alias("copied"),
        *(F.min(name).alias(name) for name in (*ROW_KEY, "start")),
    ]
    window = col("context").substr(col("shift") + 1, lit(match_bytes))
    return (
        contexts.groupBy("context")
        .agg(*aggregations)
        .withColumn(
            "shift", explode(sequence(lit(0), octet_length("context") - match_bytes))
        )
        .withColumn("start", col("start") + col("shift"))
        .groupBy(unhex(left(sha2(window, 256), lit(32))))
        .agg(*aggregations)
        .where(~col("copied"))
        .select(*ROW_KEY, "start", (col("start") + 1).alias("end"))
    )


def _remove_spans(text: Column, boundaries: Column, match_bytes: int) -> Column:
    fields = batches.to_arrow_struct(_CUT_SCHEMA)

    @arrow_udf(_CUT_SCHEMA)
    def cut_spans(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        kept_bytes, spans = texts.to_pylist(), []
        for row, row_boundaries in enumerate(boundary_lists):
            spans.append(
                _removed_spans(row_boundaries.values.to_numpy(), match_bytes)
                if len(row_boundaries)
                else []
            )
            kept_bounds = [0, *(offset for span in spans[-1] for offset in span), None]
            kept_bytes[row] = b"".join(
                kept_bytes[row][start:end]
                for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
            )
        return batches.build_record_batch(
            fields, {"spans": spans, "kept_bytes": kept_bytes}
        ).to_struct_array()

    return cut_spans(text, boundaries)


def _removed_spans(boundaries: np.ndarray, match_bytes: int) -> list[tuple[int, int]]:
    """Return the merged byte spans of duplicate windows, given the boundaries of candidate and unique runs.

    Unique runs are contained in candidate runs, so the offsets that occur an odd number of times bound the duplicates.
    """
    boundaries, counts = np.unique(boundaries, return_counts=True)
    boundaries = boundaries[counts % 2 == 1].astype(np.int64)
    starts = boundaries[::2]
    ends = boundaries[1::2] + match_bytes - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return list(
        zip(
            np.delete(starts, merge_indices + 1).tolist(),
            np.delete(ends, merge_indices).tolist(),
        )
    )
