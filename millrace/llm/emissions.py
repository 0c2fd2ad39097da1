"""Emission statistics for a hidden Markov model whose vocabulary is too large to fit in a task's memory.

Each token has one row in a distributed table. The most frequent rows are also shipped to every task as a lookup table.
The remaining tokens are resolved with a join, so the frequency cutoff affects the query plan but never a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from millrace.llm import batches, markov
from millrace.llm.frames import write_intermediate
from millrace.operators.joins import skew_join, shuffle_join

# Fixed-point scale: each token occurrence is split across the states into this many integer shares.
SHARE_SCALE = 128
# Additive smoothing for the count of every known token, plus one entry for all out-of-vocabulary tokens.
SMOOTHING = 0.1
# An extra fraction of each token's count, spread evenly across states so that no state rules the token out.
BACKGROUND = 0.01

# Maximum row count and token length of the frequent-token lookup table shipped to every task.
LOOKUP_TOKENS = 262_144
LOOKUP_TOKEN_BYTES = 64

_TEXT_CHUNK_BYTES = 2 * batches.CHUNK_BYTES


@dataclass(frozen=True)
class Emissions:
    """The emission ``table`` (``token``, count ``n``, per-state ``shares``), its ``frequent`` rows and its totals."""

    table: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int
    masses: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, states: int, lookup_tokens: int) -> Emissions:
        """Aggregate a materialized table and collect the top log-scale count bins that fully fit the lookup table."""
        is_short = octet_length("token") <= LOOKUP_TOKEN_BYTES
        share_sums = (F.sum(col("shares")[state]) for state in range(states))
        by_bin = table.groupBy(floor(8 * log2("n")))
        histogram = by_bin.agg(
            F.min("n"), count_if(is_short), count("*"), F.sum("n"), *share_sums
        )
        bins = np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(
            -1, len(histogram.columns)
        )
        cutoffs = (
            min_count
            for min_count, total in zip(bins[:, 1], accumulate(bins[:, 2]))
            if total <= lookup_tokens
        )
        frequent = table.where(
            is_short & (col("n") >= int(min(cutoffs, default=2**63 - 1)))
        ).toArrow()
        n_distinct, n_tokens, *shares = bins[:, 3:].sum(axis=0).tolist()
        masses = (
            np.array(shares) / SHARE_SCALE
            + (SMOOTHING * (n_distinct + 1) + BACKGROUND * n_tokens) / states
        )
        return cls(
            table,
            frequent.sort_by([("n", "descending")]).combine_chunks(),
            n_tokens,
            n_distinct,
            masses,
        )

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with the columns :class:`Decoder` needs, and sort each partition by sequence length.

        ``symbols`` holds indices into the frequent tokens followed by the text's distinct rare tokens (``others``).
        ``found`` holds the emission rows of the rare tokens that are in the vocabulary.
        """
        encode_fn = partial(
            _encode_tokens, frequent=self.frequent["token"].combine_chunks()
        )
        encoded_col = batches.apply_text_udf(
            encode_fn, "symbols binary, others array<string>", _TEXT_CHUNK_BYTES
        )
        encoded_df = texts.select("*", inline(array(encoded_col))).drop("text")
        encoded_df = write_intermediate(
            encoded_df.withColumn("row", monotonically_increasing_id())
        )
        rare_tokens_df = encoded_df.select(
            "row", posexplode("others").alias("place", "token")
        )
        matched_df = skew_join(rare_tokens_df, self.table, ["token"])
        # A flat numeric array is much smaller to shuffle than an array of structs with nested arrays.
        token_stats = concat(array("place", "n"), "shares")
        stats_df = matched_df.groupBy("row").agg(
            flatten(collect_list(token_stats)).alias("found")
        )
        return cluster_by_length(
            shuffle_join(encoded_df, stats_df, ["row"], "left").drop("row"), "symbols"
        )


@dataclass(frozen=True)
class Sequences:
    """Texts as concatenated ``symbols``, with each symbol's count ``n`` and per-state emission probability."""

    symbols: np.ndarray
    lengths: np.ndarray
    n: np.ndarray
    emission: np.ndarray
    tokens: pa.Array | None


class Decoder:
    """Decodes the output of :meth:`Emissions.encode` within a task."""

    def __init__(self, emissions: Emissions) -> None:
        self._masses = emissions.masses
        self._tokens = emissions.frequent["token"].combine_chunks()
        shares = batches.to_numpy(
            emissions.frequent["shares"].combine_chunks().flatten()
        )
        self._n = emissions.frequent["n"].to_numpy()
        self._emission = self._probabilities(
            self._n, shares.reshape(-1, len(self._masses))
        )

    def __call__(self, batch: pa.RecordBatch) -> Iterator[Sequences]:
        """Decode a batch in chunks. ``tokens`` is populated only if the batch still has the ``others`` column."""
        for rows in (
            batch[chunk]
            for chunk in batches.iter_chunks(
                batch["symbols"], 4 * markov.TRELLIS_SYMBOLS
            )
        ):
            data, offsets = batches.raw_bytes(rows["symbols"])
            indices = data.view("<u4").astype(np.int64)
            lengths = np.diff(offsets) // 4
            n_rare = np.maximum(
                np.maximum.reduceat(indices, offsets[:-1] // 4) + 1 - len(self._n), 0
            )
            rare_offsets = np.cumsum(n_rare) - n_rare
            indices += np.repeat(rare_offsets, lengths) * (indices >= len(self._n))

            matched = batches.TokenBatch.of(rows["found"])
            matched_stats = batches.to_numpy(matched.values).reshape(
                -1, 2 + len(self._masses)
            )
            rare_stats = np.zeros((n_rare.sum(), matched_stats.shape[1]), np.int64)
            rare_stats[
                rare_offsets[matched.owner[:: matched_stats.shape[1]]]
                + matched_stats[:, 0]
            ] = matched_stats

            is_used = np.zeros(len(self._n) + len(rare_stats), bool)
            is_used[indices] = True
            frequent = np.flatnonzero(is_used[: len(self._n)])
            tokens = None
            if "others" in rows.column_names:
                tokens = pa.concat_arrays(
                    [self._tokens.take(frequent), rows["others"].flatten()]
                )
            emission = np.vstack(
                [
                    self._emission[frequent],
                    self._probabilities(rare_stats[:, 1], rare_stats[:, 2:]),
                ]
            )
            counts = np.append(self._n[frequent], rare_stats[:, 1])
            yield Sequences(
                np.cumsum(is_used)[indices] - 1, lengths, counts, emission, tokens
            )

    def _probabilities(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return (
            shares / SHARE_SCALE
            + (SMOOTHING + BACKGROUND * counts[:, None]) / len(self._masses)
        ) / self._masses


def tokenize_texts(texts: pa.Array) -> batches.TokenBatch:
    """Lowercase and split on whitespace (ASCII only). An appended space yields an empty end-of-text token."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    tokens = batches.TokenBatch.of(
        pc.ascii_split_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
        )
    )
    is_last = np.append(tokens.owner[1:] != tokens.owner[:-1], True)
    return tokens.where(
        is_last | (batches.to_numpy(pc.binary_length(tokens.values)) > 0)
    )


def cluster_by_length(df: DataFrame, column: str) -> DataFrame:
    """Sort each partition by length, because a trellis takes as many steps as its longest sequence."""
    return df.sortWithinPartitions(octet_length(column))


def pack_symbols(tokens: batches.TokenBatch, symbols: np.ndarray) -> pa.Array:
    """Pack each text's symbols into a single binary value."""
    offsets = symbols.itemsize * np.append(0, np.cumsum(tokens.total()))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
    return pa.Array.from_buffers(pa.large_binary(), tokens.n_texts, buffers)


def _encode_tokens(texts: pa.Array, frequent: pa.Array) -> dict[str, pa.Array]:
    tokens = tokenize_texts(texts)
    indices = batches.vocabulary_indices(tokens.values, frequent)
    rare_tokens = tokens.where(is_rare := indices == len(frequent))
    codes = rare_tokens.codes_per_text()
    distinct = rare_tokens.where(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)
    indices[is_rare] += codes - np.searchsorted(distinct.owner, rare_tokens.owner)
    return {
        "symbols": pack_symbols(tokens, indices.astype("<u4")),
        "others": distinct.lists(),
    }
