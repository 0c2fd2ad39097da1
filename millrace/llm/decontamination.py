"""Detect benchmark items in a corpus using SimHash over item-length sliding windows.

Texts are compared by their shingles, ignoring case and punctuation. A window is a candidate if its fingerprint is
within the Hamming radius of an item's. The closest fingerprint isn't necessarily the most similar window, so every
window overlapping a candidate is verified. A window is a leak if its exact weighted Jaccard similarity to the item
meets the threshold. A shingle of the item that occurs in *n* items has weight 1 / (1 + ln *n*), which downweights
common instructions; all other shingles have weight 1.

In both item and window fingerprints, a shingle's SimHash vote is the square root of its weight. The angle between two
vectors then depends only on their weighted similarity, so one radius works for items with and without an instruction.
An item with fewer words than a shingle becomes one shorter shingle and is compared with windows of its own length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lit,
    log,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm import batches
from millrace.llm.frames import (
    ROW_KEY,
    stash_columns,
    row_key,
    text_or_empty,
    restore_columns,
)
from millrace.llm.window_search import (
    HammingIndex,
    HashedWords,
    simhash,
    window_fingerprints,
)
from millrace.operators.joins import LookupTable, skew_join
from millrace.session import materialize

# Approximate number of shingles and distinct item lengths per benchmark block. Each block takes one corpus scan.
BLOCK_SHINGLES = 500_000
BLOCK_LENGTHS = 128

_WINDOW_BATCH_SIZE = 16_384
# Weights are summed as fixed-point integers so that sliding sums don't accumulate rounding error.
_WEIGHT_SCALE = 2**40
_VOTE_SCALE = 16
_LEAK_SCHEMA = "doc_id long, key_id long, key_text int, item_id long, first_word int, n_words int, distance int, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size in words, Hamming radius for candidates, and similarity threshold for leaks.

    Every window within ``radius`` bits is a candidate, as are most windows within an additional ``margin`` bits.
    """

    shingle_words: int = 5
    radius: int = 11
    similarity: float = 0.8
    margin: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find the best-matching window for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    Returns ``doc_id``, the row key, ``item_id``, and the window's ``first_word`` (zero-based), ``n_words``, Hamming
    ``distance`` and ``similarity``. Ties go to the earliest window. A text shorter than an item is compared as a whole.
    Exact copies are always found, even of single-word items. An edited copy is missed if its Hamming distance is too
    large, most often when the item just cycles through two or four shingles.

    Null texts, and texts or items with no words, never match. Every window is searched regardless of text length.
    Duplicate rows produce one result, and ids may be null. Other columns are ignored, so their names can't conflict.
    The result is empty if either input is empty. The corpus isn't shuffled.
    """
    items = _build_weighted_shingles(benchmark, matching.shingle_words)
    length = F.size("shingles")
    n_shingles, n_lengths = items.agg(
        coalesce(F.sum(length), lit(0)), count_distinct(length)
    ).first()
    n_blocks = math.ceil(max(1, n_shingles / block_shingles, n_lengths / BLOCK_LENGTHS))
    # Items of equal length share window fingerprints, so salt them only as much as the block size requires.
    salt = pmod("item", lit(1 + 4 * n_shingles // block_shingles))
    texts = docs.select(
        col("doc_id").cast("long"),
        *row_key(),
        make_valid_utf8(text_or_empty()).alias("text"),
    )

    def search_block(block: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64(length, salt), lit(n_blocks)) == block
        ).toArrow()
        search = partial(
            _search_partition,
            items=block_items,
            matching=matching,
            fields=batches.to_arrow_struct(_LEAK_SCHEMA),
        )
        return materialize(texts.mapInArrow(search, _LEAK_SCHEMA))

    return reduce(DataFrame.union, map(search_block, range(n_blocks))).distinct()


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and maximum ``similarity``."""
    leaks_per_row = leaks.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return skew_join(
        materialize(docs.select("doc_id", *row_key())), leaks_per_row, ROW_KEY, "left"
    ).select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged."""
    return restore_columns(
        LookupTable(leaks.select(*ROW_KEY).distinct(), ROW_KEY).attach_to(
            stash_columns(docs, *row_key()), "left_anti"
        )
    )


def _build_weighted_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's hashed ``shingles`` of ``width`` words, including duplicates, and their ``weights``."""

    def hash_shingles(texts: pa.Array) -> dict[str, list]:
        words = HashedWords(texts)
        widths = np.clip(words.counts, 1, shingle_words).tolist()
        shingled = {width: words.shingles(width) for width in set(widths)}
        hashes_by_width = {
            width: np.split(hashes.view(np.int64), offsets[1:])
            for width, (hashes, offsets) in shingled.items()
        }
        return {
            "width": widths,
            "hashes": [
                hashes_by_width[width][text_idx]
                for text_idx, width in enumerate(widths)
            ],
        }

    distinct = benchmark.select(col("item_id").cast("long"), "text").distinct()
    hashed = distinct.withColumn(
        "hashed", batches.apply_text_udf(hash_shingles, "width int, hashes array<long>")
    )
    item_key = xxhash64("item_id", "text").alias("item")
    shingles = materialize(
        hashed.select(
            item_key,
            "item_id",
            "hashed.width",
            explode("hashed.hashes").alias("shingle"),
        )
    )
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + log(count_distinct("item")))).alias("weight")
    )
    return materialize(
        skew_join(shingles, weights, ["shingle"])
        .groupBy("item", "item_id", "width")
        .agg(collect_list(struct("shingle", "weight")).alias("parts"))
        .selectExpr(
            "item",
            "item_id",
            "width",
            "parts.shingle AS shingles",
            "parts.weight AS weights",
        )
    )


class _BenchmarkItem:
    """A task-local benchmark item with its shingles, weights and fingerprint."""

    def __init__(
        self, item_id: int | None, shingles: np.ndarray, weights: np.ndarray
    ) -> None:
        self.id = item_id
        self.shingles = shingles.view(np.uint64)
        self.votes = np.rint(np.sqrt(weights) * _VOTE_SCALE).astype(np.int64)
        self.fingerprint = simhash(self.shingles, self.votes)
        self._weights = np.rint(weights * _WEIGHT_SCALE).astype(np.int64)

    @cached_property
    def counts(self) -> Counter[int]:
        """The number of occurrences of each shingle in the item."""
        return Counter(self.shingles.tolist())

    def similarities(self, hashes: list[int], size: int) -> Iterator[float]:
        """Yield the weighted Jaccard similarity of each sliding window of ``size`` shingles, updated incrementally."""
        weights = dict(zip(self.shingles.tolist(), self._weights.tolist()))
        unmatched = self.counts.copy()
        intersection = 0
        union = sum(weights[shingle] * count for shingle, count in unmatched.items())
        for start, incoming in enumerate(hashes, 1 - size):
            if unmatched[incoming] > 0:
                intersection += weights[incoming]
            else:
                union += weights.get(incoming, _WEIGHT_SCALE)
            unmatched[incoming] -= 1
            if start >= 0:
                yield intersection / union
                outgoing = hashes[start]
                unmatched[outgoing] += 1
                if unmatched[outgoing] > 0:
                    intersection -= weights[outgoing]
                else:
                    union -= weights.get(outgoing, _WEIGHT_SCALE)


class _BenchmarkIndex:
    """Indexes a block's items of one shingle ``width``, with a Hamming multi-index per item length."""

    def __init__(self, items: pa.Table, width: int, matching: MatchConfig) -> None:
        self._width, self._matching = width, matching
        shingles, weights = (items[name].to_numpy() for name in ("shingles", "weights"))
        self._items = list(
            map(_BenchmarkItem, items["item_id"].to_pylist(), shingles, weights)
        )
        self._members: dict[int, list[_BenchmarkItem]] = {}
        for item in self._items:
            self._members.setdefault(len(item.shingles), []).append(item)

        hashes, votes = (
            np.concatenate(arrays)
            for arrays in zip(*((item.shingles, item.votes) for item in self._items))
        )
        self._shared, first_indices = np.unique(
            hashes[votes < _VOTE_SCALE], return_index=True
        )
        self._shared_votes = votes[votes < _VOTE_SCALE][first_indices]
        self._may_be_shared = np.bincount(
            self._shared.astype(np.uint16), minlength=2**16
        ).astype(bool)
        self._indexes = {
            size: self._index(members) for size, members in self._members.items()
        }
        self._any_size = self._index(self._items)

    def leaks(self, words: HashedWords) -> list[tuple]:
        """Return (text index, item id, first word, word count, distance, similarity) for each leak."""
        hashes, offsets = words.shingles(self._width)
        best: dict[tuple[int, _BenchmarkItem], tuple] = {}
        for text_idx, item, starts, size in self._surroundings(hashes, offsets):
            best_similarity = (
                best[text_idx, item][-1] if (text_idx, item) in best else 0
            )
            if best_similarity == 1:
                continue
            similarities = item.similarities(
                hashes[starts[0] : starts[-1] + size].tolist(), size
            )
            similarity, start = max(zip(similarities, starts), key=itemgetter(0))
            if similarity >= self._matching.similarity and similarity > best_similarity:
                distance = int(
                    self._fingerprint(hashes[start : start + size]) ^ item.fingerprint
                ).bit_count()
                first_word = start - int(offsets[text_idx])
                n_words = size + self._width - 1
                best[text_idx, item] = (
                    text_idx,
                    item.id,
                    first_word,
                    n_words,
                    distance,
                    similarity,
                )
        return list(best.values())

    def _index(self, items: list[_BenchmarkItem]) -> HammingIndex:
        fingerprints = np.array([item.fingerprint for item in items], np.uint64)
        return HammingIndex(fingerprints, self._matching.radius, self._matching.margin)

    def _votes(self, hashes: np.ndarray) -> np.ndarray | None:
        """Return each shingle's SimHash vote, or None if votes are uniform because none is shared between items."""
        candidates = np.flatnonzero(self._may_be_shared.take(hashes.astype(np.uint16)))
        positions = np.searchsorted(self._shared[:-1], hashes[candidates])
        if not (is_shared := self._shared[positions] == hashes[candidates]).any():
            return None
        votes = np.full(len(hashes), _VOTE_SCALE)
        votes[candidates[is_shared]] = self._shared_votes[positions[is_shared]]
        return votes

    def _fingerprint(self, hashes: np.ndarray) -> np.uint64:
        return simhash(hashes, self._votes(hashes))

    def _surroundings(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _BenchmarkItem, range, int]]:
        """Yield (text index, item, starts, size) for windows overlapping a candidate, each window once per item.

        Candidates that share no shingles with the item are false positives and are skipped.
        """
        bounds, next_start = offsets.tolist(), {}
        for first, last, size, item in self._candidates(hashes, offsets):
            end = min(last + size, len(hashes))
            if item.counts.keys().isdisjoint(hashes[first:end].tolist()):
                continue
            for text_idx in range(
                bisect_right(bounds, first) - 1, bisect_left(bounds, end)
            ):
                begin = max(
                    first - size + 1, next_start.get((text_idx, item), bounds[text_idx])
                )
                if starts := range(begin, min(end, bounds[text_idx + 1] - size + 1)):
                    next_start[text_idx, item] = starts.stop
                    yield text_idx, item, starts, size

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, _BenchmarkItem]]:
        """Yield (first start, last start, size, item) for each run of candidate windows, in order per item.

        In repetitive text every window may be a candidate. Merging them into a run lets them be verified in one pass.
        """
        max_item_size = max(self._indexes)
        max_text_size = np.diff(offsets).max()
        sizes = [size for size in self._indexes if size <= max_text_size]
        stride = _WINDOW_BATCH_SIZE + max_item_size
        for offset in range(0, len(hashes) if sizes else 0, _WINDOW_BATCH_SIZE):
            n_starts = min(_WINDOW_BATCH_SIZE, len(hashes) - offset)
            batch_hashes = hashes[offset : offset + n_starts + max(sizes)]
            for size, fingerprints in window_fingerprints(
                batch_hashes, n_starts, sizes, self._votes(batch_hashes)
            ):
                starts, item_indices = self._indexes[size].search(fingerprints)
                for first, last in _group_into_ranges(
                    item_indices * stride + starts, size
                ):
                    yield offset + first % stride, offset + last % stride, size, self._members[
                        size
                    ][
                        first // stride
                    ]

        short_spans = [
            (low, high)
            for low, high in zip(offsets.tolist(), offsets[1:].tolist())
            if 0 < high - low < max_item_size
        ]
        text_fingerprints = np.array(
            [self._fingerprint(hashes[low:high]) for low, high in short_spans],
            np.uint64,
        )
        for span_idx, item_idx in zip(*self._any_size.search(text_fingerprints)):
            (low, high), item = short_spans[span_idx], self._items[item_idx]
            if high - low < len(item.shingles):
                yield low, low, high - low, item


def _group_into_ranges(values: np.ndarray, max_gap: int) -> Iterator[tuple[int, int]]:
    """Sort ``values`` and yield (min, max) for each run whose adjacent values differ by at most ``max_gap``."""
    if len(values):
        values = np.sort(values)
        breaks = values[1:] - values[:-1] > max_gap
        lowest, highest = int(values[0]), int(values[-1])
        yield from zip(
            [lowest, *values[1:][breaks].tolist()],
            [*values[:-1][breaks].tolist(), highest],
        )


def _search_partition(
    docs: Iterator[pa.RecordBatch],
    items: pa.Table,
    matching: MatchConfig,
    fields: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    widths = items["width"].unique().to_pylist()
    indexes = [
        _BenchmarkIndex(items.filter(pc.field("width") == width), width, matching)
        for width in widths
    ]
    for batch in docs:
        for chunk in batches.iter_chunks(batch["text"]):
            words = HashedWords(batch["text"][chunk])
            if leaks := [leak for index in indexes for leak in index.leaks(words)]:
                row_indices, *leak_columns = map(list, zip(*leaks))
                keys = [
                    batch[name][chunk].take(row_indices)
                    for name in ("doc_id", *ROW_KEY)
                ]
                yield batches.build_record_batch(
                    fields, dict(zip(fields.names, [*keys, *leak_columns]))
                )
