"""Near-duplicate detection using an exact, tiled comparison of SimHash fingerprints.

Flipping one bit changes a fingerprint's popcount by one. Distinct fingerprints are therefore bucketed into tiles
by popcount, and only tiles whose popcounts are within the Hamming radius are compared. For a large corpus, the
64 bits are split into several parts, whose absolute popcount differences must sum to at most the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm import batches
from millrace.llm.components import connected_components
from millrace.llm.frames import (
    ROW_KEY,
    stash_columns,
    row_key,
    shuffle_partitions,
    restore_columns,
)
from millrace.operators.joins import skew_join, shuffle_join
from millrace.session import materialize

HASH_SEED = 42
TILE_SIZE = 32_768
MAX_PARTS = 8

# Dimensions of the block that a task compares at once, sized to fit the CPU cache.
_BLOCK_ROWS, _BLOCK_COLUMNS = 16, 4096
_MAX_PENDING_EDGES = 200_000
_SHINGLE_BATCH_SIZE = 65_536


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of the ``text`` column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the shingles, including duplicates. Words are split on
    ASCII whitespace and only A to Z are lowercased. A short text forms one shingle; a text with no words hashes to 0.
    """
    return batches.apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bits long"
    )["bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest ID) and
    ``component_size``. The search is exact; ``tile_size`` only controls how much a task compares at once.

    Null, empty and blank texts have fingerprint 0 and form one group. Duplicate rows are all returned and counted.
    ``component_id`` is null only if every ID in the group is null. Long texts are not truncated, and tied bits are
    set to 0. Other columns are ignored, so their names cannot conflict. Empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, tile_size)
    return groups.select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Keep exactly one row with the smallest ID from each group found by :func:`find_near_duplicate_groups`."""
    representatives = _assign_duplicate_groups(
        docs, shingle_words, radius, tile_size
    ).where(struct(*ROW_KEY) == struct(*(f"leader.{name}" for name in ROW_KEY)))
    deduplicated = stash_columns(docs, *row_key()).dropDuplicates(list(ROW_KEY))
    return restore_columns(
        shuffle_join(
            deduplicated,
            representatives.select(*ROW_KEY).distinct(),
            ROW_KEY,
            "left_semi",
        )
    )


def candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Bucket distinct fingerprints into tiles and return the tile pairs (``left``, ``right``) that may contain matches.

    A *cell* is a bucket keyed by per-part popcounts. Each cell is hash-partitioned into tiles of about ``tile_size``,
    and neighbouring cells are found with an equi-join. ``right`` is null when a tile is paired with itself.
    """
    widths = _part_widths(fingerprints.count(), tile_size)
    bucketed = fingerprints.select(
        "fingerprint", _popcount_key(col("fingerprint"), widths).alias("cell")
    )
    cell_counts = materialize(bucketed.groupBy("cell").count())
    tile_id = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size)).alias(
        "tile"
    )
    tiles = materialize(
        skew_join(bucketed, cell_counts, ["cell"], counts=cell_counts)
        .groupBy(struct("cell", tile_id).alias("address"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    tile_keys = tiles.select("address")
    offsets = [
        list(offset)
        for offset in _steps(len(widths), radius)
        if offset >= (0,) * len(widths)
    ]
    neighbour_cells = tile_keys.withColumn(
        "step", explode(from_json(lit(str(offsets)), "array<array<int>>"))
    ).select(
        col("address").alias("origin"),
        zip_with("address.cell", "step", lambda a, b: a + b).alias("cell"),
    )
    pairs = shuffle_join(
        neighbour_cells, tile_keys.withColumn("cell", col("address.cell")), ["cell"]
    )
    pairs = shuffle_join(
        pairs.where("origin <= address"), tiles.toDF("origin", "left"), ["origin"]
    )
    # Tile pairs are small relative to their compute cost, so AQE must not coalesce their partitions.
    return (
        shuffle_join(pairs, tiles, ["address"])
        .repartition(shuffle_partitions(fingerprints.sparkSession), "origin", "address")
        .select(
            "left", when(col("origin") != col("address"), col("members")).alias("right")
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key, ID and fingerprint, with its group's size and representative (``leader``)."""
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", *row_key(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    fingerprint_stats = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("count")
        )
    )

    edges = candidate_tile_pairs(fingerprint_stats, radius, tile_size).mapInArrow(
        partial(_compute_spanning_edges, radius=radius), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        shuffle_join(fingerprint_stats, roots, ["fingerprint"], "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    component_stats = members.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("count").alias("component_size")
    )
    assignments = skew_join(
        members.select("fingerprint", "root"), component_stats, ["root"]
    )
    return skew_join(
        doc_fingerprints, assignments, ["fingerprint"], counts=fingerprint_stats
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                ),
            )
            digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
            bit_counts = 0
            while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
                bit_counts += (
                    np.unpackbits(np.frombuffer(digest_batch, np.uint8))
                    .reshape(-1, 64)
                    .sum(axis=0, dtype=np.uint32)
                )
            majority_bits[row] = (
                bit_counts > max(len(words) - shingle_words + 1, 1) // 2
            )
    return {"bits": np.packbits(majority_bits).view(">i8").astype(np.int64)}


def _part_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return the widths of the finest split of the 64 bits whose largest cell is still expected to fill a tile."""
    for n_parts in range(MAX_PARTS, 1, -1):
        widths = [
            high - low
            for low, high in pairwise(
                64 * part // n_parts for part in range(n_parts + 1)
            )
        ]
        if (
            n_fingerprints
            * math.prod(math.comb(width, width // 2) / 2**width for width in widths)
            >= tile_size
        ):
            return widths
    return [64]


def _popcount_key(bits: Column, widths: list[int]) -> Column:
    parts = (
        shiftrightunsigned(shiftleft(bits, sum(widths[:i])), 64 - width)
        for i, width in enumerate(widths)
    )
    return array(*map(bit_count, parts))


def _steps(n_parts: int, radius: int) -> list[tuple[int, ...]]:
    """Return all integer offset vectors of length ``n_parts`` with an L1 norm of at most ``radius``."""
    if not n_parts:
        return [()]
    return [
        (offset, *rest)
        for offset in range(-radius, radius + 1)
        for rest in _steps(n_parts - 1, radius - abs(offset))
    ]


def _compute_spanning_edges(
    pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile pair's matches, emitting at most one edge per fingerprint."""
    for batch in pairs:
        for left, right in zip(batch["left"], batch["right"]):
            fingerprints = np.concatenate(
                [tile.values.to_numpy() for tile in (left, right) if tile.is_valid]
            )
            roots = np.arange(len(fingerprints))
            for edges in _find_close_pairs(
                fingerprints.view(np.uint64), len(left), radius
            ):
                roots = _union_components(roots, edges)
            has_parent = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, n_left: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs within ``radius``, comparing the first ``n_left`` with the rest, or with each other if none remain."""
    pending, n_pending = [], 0
    for row_start in range(0, n_left, _BLOCK_ROWS):
        row_block = fingerprints[row_start : min(row_start + _BLOCK_ROWS, n_left), None]
        for column_start in range(
            n_left if n_left < len(fingerprints) else row_start,
            len(fingerprints),
            _BLOCK_COLUMNS,
        ):
            distances = np.bitwise_count(
                row_block ^ fingerprints[column_start : column_start + _BLOCK_COLUMNS]
            )
            if distances.min() <= radius:
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), distances.shape[1]
                )
                pending.append(
                    np.column_stack([rows + row_start, columns + column_start])
                )
                n_pending += len(rows)
        if pending and (
            n_pending > _MAX_PENDING_EDGES or row_start + _BLOCK_ROWS >= n_left
        ):
            yield np.concatenate(pending)
            pending, n_pending = [], 0


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``edges`` in a union-find forest with full path compression."""
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
