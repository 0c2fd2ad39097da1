"""Sliding-window SimHash and Hamming distance search using multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm import batches

NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_OWN_BLOCK_BITS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class HashedWords:
    """A flat array of word hashes for a batch of texts, ignoring case and punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        words = batches.tokenize_alphanumeric(texts)
        encoded = pc.dictionary_encode(words.values)
        vocabulary = batches.to_numpy(encoded.dictionary.cast(pa.large_binary()))
        self._hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            batches.to_numpy(encoded.indices)
        ]
        self._owner = words.owner
        self.counts = words.total()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and each text's start offset plus the final end offset."""
        shingles = np.zeros(max(len(self._hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            shingles = (
                shingles + self._hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(29)
        text_ids = self._owner[: len(shingles)]
        within_text = text_ids == self._owner[width - 1 :]
        return shingles[within_text], np.searchsorted(
            text_ids[within_text], np.arange(len(self.counts) + 1)
        )


def simhash(hashes: np.ndarray, weights: np.ndarray | None = None) -> np.uint64:
    """Compute the SimHash, setting each bit that has more than half of the total weight. Weights default to 1."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_weights, total = (
        (bits.sum(axis=0), len(hashes))
        if weights is None
        else (np.einsum("i,ij", weights, bits), weights.sum())
    )
    return np.packbits(bit_weights > total // 2).view(np.uint64)[0]


def window_fingerprints(
    hashes: np.ndarray,
    n_starts: int,
    sizes: Collection[int],
    weights: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the :func:`simhash` of the first ``n_starts`` windows, zero-padding ``hashes`` as needed.

    Each of the 64 bits has a prefix sum that adds a hash's weight if the bit is 0 and subtracts it if it is 1.
    A window's totals are differences of two prefix sums, and their sign bits form its fingerprint. The sums are
    bit-sliced, so each size costs one subtraction of a few word operations, regardless of window length.
    The output buffer is reused, so each yielded array is only valid until the next iteration.
    """
    padding = (0, max(0, n_starts + max(sizes) - len(hashes)))
    weights = np.int64(1) if weights is None else np.pad(weights, padding)
    prefix_sums = _running_balances(
        np.pad(hashes, padding),
        weights,
        int(max(sizes) * weights.max()).bit_length() + 1,
    )
    borrow, diff_bits, scratch = np.empty((3, n_starts), np.uint64)
    for size in sorted(sizes):
        n_bits = int(size * weights.max()).bit_length()
        ends = prefix_sums[:, size : size + n_starts]
        starts = prefix_sums[:, :n_starts]
        np.bitwise_and(np.invert(ends[0], out=borrow), starts[0], out=borrow)
        for end, start in zip(ends[1:n_bits], starts[1:n_bits]):
            np.bitwise_xor(end, start, out=diff_bits)
            np.bitwise_xor(start, borrow, out=scratch)
            borrow ^= np.bitwise_and(diff_bits, scratch, out=scratch)
        borrow ^= ends[n_bits]
        borrow ^= starts[n_bits]
        yield size, borrow


def _running_balances(
    hashes: np.ndarray, weights: np.ndarray, n_planes: int
) -> np.ndarray:
    """Return the 64 two's complement prefix sums before each hash and after the last, with bit *k* in plane *k*."""
    planes = np.zeros((n_planes, len(hashes) + 1), np.uint64)
    carry = np.uint64(0)
    for bit, plane in enumerate(planes):
        if_unset, if_set = (
            (-(signed >> bit & 1)).view(np.uint64) for signed in (weights, -weights)
        )
        addend = if_unset ^ (hashes & (if_unset ^ if_set))
        flips = addend ^ carry
        np.bitwise_xor.accumulate(flips, out=plane[1:])
        carry = (addend & carry) | (flips & plane[:-1])
    return planes


class HammingIndex:
    """An index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Any match differs by at most ``radius // NUM_BLOCKS`` bits in at least one 16-bit block. Each block is indexed
    under every value within that distance, so a search needs one table lookup per block. The lookups also find
    most fingerprints just outside the radius; those within an extra ``margin`` bits are returned too.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, margin: int = 0) -> None:
        self._farthest = radius + margin
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // NUM_BLOCKS]
        blocks = fingerprints.view(np.uint16).reshape(-1, 1, NUM_BLOCKS)
        buckets = (
            (blocks ^ flip_masks[:, None]).astype(np.intp) * NUM_BLOCKS
            + np.arange(NUM_BLOCKS)
        ).ravel()
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        self._numbers = order // (len(flip_masks) * NUM_BLOCKS)
        self._entries = fingerprints[self._numbers]
        self._has_next = np.append(buckets[1:] == buckets[:-1], False)
        used_buckets, bucket_starts = np.unique(buckets, return_index=True)
        self._firsts = np.zeros(
            _BLOCK_VALUES * NUM_BLOCKS, np.min_scalar_type(len(buckets))
        )
        self._firsts[used_buckets] = bucket_starts
        # The occupancy bitmap uses one byte per value and one bit per block, small enough to stay in the CPU cache.
        self._occupied = np.bincount(
            used_buckets // NUM_BLOCKS, 1 << used_buckets % NUM_BLOCKS, _BLOCK_VALUES
        ).astype(np.uint8)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matching pairs, once per block that finds the pair."""
        keys = queries.view(np.uint16)
        flags = self._occupied.take(keys, mode="wrap")
        np.bitwise_and(
            flags.view(np.uint32), _OWN_BLOCK_BITS, out=flags.view(np.uint32)
        )
        hits = np.flatnonzero(flags != 0)
        query_idx, block = hits >> 2, hits & 3
        entry_idx = self._firsts.take(
            keys.take(hits).astype(np.intp) * NUM_BLOCKS + block
        ).astype(np.intp)
        matched_queries = [query_idx[:0]]
        matched_entries = [entry_idx[:0]]
        while len(query_idx):
            distance = np.bitwise_count(
                queries.take(query_idx) ^ self._entries.take(entry_idx)
            )
            if distance.min() <= self._farthest:
                matches = np.flatnonzero(distance <= self._farthest)
                matched_queries.append(query_idx[matches])
                matched_entries.append(entry_idx[matches])
            has_next = self._has_next.take(entry_idx)
            query_idx = query_idx[has_next]
            entry_idx = entry_idx[has_next] + 1
        return (
            np.concatenate(matched_queries),
            self._numbers[np.concatenate(matched_entries)],
        )
