"""A hidden Markov language model, trained on a whole corpus by Baum-Welch.

A text is its words, split at ASCII white space and with A to Z in lower case, and then an end token. Every token of the
training texts gets its own probability in each state; see :mod:`millrace.llm.emissions`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_valid_utf8

from millrace.llm import batches, markov
from millrace.llm.emissions import BACKGROUND, LOOKUP_TOKENS, SHARE_SCALE, SMOOTHING
from millrace.llm.emissions import (
    Decoder,
    Emissions,
    Sequences,
    cluster_by_length,
    pack_symbols,
    tokenize_texts,
)
from millrace.llm.frames import intermediate_tables, write_intermediate, text_or_empty
from millrace.llm.markov import HmmParams

_BUCKETS = 2**16
_WARM_UP_TOKENS = 512
_MAX_BUFFERED_COUNTS = 750_000
_ROW_BATCH_SIZE = 16_384
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with its initial-state, transition and emission probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emissions: Emissions
    warm_up_curve: tuple[float, ...]

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training texts."""
        return self.emissions.n_tokens


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 1,
    warm_up: int = 4,
    lookup_tokens: int = LOOKUP_TOKENS,
) -> LanguageModel:
    """Fit a hidden Markov model on the full text of every document.

    In each iteration, tasks pre-aggregate the expected counts of their texts and Spark sums them by token.
    Each of the ``iterations`` after the first must join those totals back to the texts, so the model is initialized
    with cheaper ``warm_up`` iterations, which hash tokens into buckets and split long texts into short segments.
    ``warm_up_curve`` records the log10 likelihood before each warm-up iteration.

    A null text is treated as empty and still has an end-of-text token. Texts are not truncated or deduplicated.
    With empty input, the model has an empty vocabulary and assigns probability 1 to every text.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    with intermediate_tables(docs.sparkSession):
        chain, curve = _warm_up(texts, states, warm_up)
    decode_hashed = partial(_decode_hashed_sequences, emission=chain.emission)
    chain, emissions = _run_em_iteration(
        cluster_by_length(texts, "text"), decode_hashed, chain, lookup_tokens
    )
    for _ in range(iterations - 1):
        chain, emissions = _run_em_iteration(
            emissions.encode(texts), Decoder(emissions), chain, lookup_tokens
        )
    return LanguageModel(chain.initial, chain.transition, emissions, curve)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each full text.

    Each output row has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (smoothed
    unigram baseline), ``score`` (model score, marginalized over all state paths) and the model's ``perplexity``.

    A null text is treated as empty and has one token. Scores don't underflow at any length, and identical texts get
    the same score. IDs may be null or duplicated. Other columns are ignored, so their names can't conflict. Empty
    input produces empty output.
    """
    decode = Decoder(model.emissions)
    fields = batches.to_arrow_struct(_SCORE_SCHEMA)
    log_normalizer = math.log10(
        model.n_tokens + SMOOTHING * (model.emissions.n_distinct + 1)
    )
    with_emission = partial(HmmParams, model.initial, model.transition)

    def compute_metrics(texts: Sequences) -> list[np.ndarray]:
        starts = np.cumsum(texts.lengths) - texts.lengths
        unigram_stats = (
            np.minimum(texts.n, 1),
            np.log10(texts.n + SMOOTHING) - log_normalizer,
        )
        scores = markov.log10_likelihoods(
            with_emission(texts.emission), texts.symbols, texts.lengths
        )
        return [
            texts.lengths,
            *(
                np.add.reduceat(values[texts.symbols], starts)
                for values in unigram_stats
            ),
            scores,
        ]

    def score_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, partition):
            columns = [
                batch["doc_id"],
                *map(np.concatenate, zip(*map(compute_metrics, decode(batch)))),
            ]
            yield batches.build_record_batch(fields, dict(zip(fields.names, columns)))

    encoded_df = model.emissions.encode(docs.select(col("doc_id").cast("long"), "text"))
    scored_df = encoded_df.drop("others").mapInArrow(score_partition, _SCORE_SCHEMA)
    return scored_df.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


def _run_em_iteration(
    df: DataFrame,
    decode: Callable[[pa.RecordBatch], Iterator[Sequences]],
    chain: HmmParams,
    lookup_tokens: int,
) -> tuple[HmmParams, Emissions]:
    """Run one EM iteration over all tokens. Rows with a null token hold the initial-state and transition counts."""
    states = len(chain.initial)
    with_emission = partial(HmmParams, chain.initial, chain.transition)
    state_cols = [f"state{state}" for state in range(states)]

    def to_record_batch(
        tokens: pa.Array, transition_ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = dict(
            zip(["n", *state_cols], np.ascontiguousarray(counts.T, np.int64))
        )
        return pa.record_batch(
            {"token": tokens.cast(pa.string()), "move": transition_ids, **columns}
        )

    def flush_counts(
        buffer: list[tuple[pa.Array, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the buffered counts by token, draining ``buffer`` in place."""
        encoded = pc.dictionary_encode(
            pa.concat_arrays([tokens for tokens, _ in buffer])
        )
        indices = batches.to_numpy(encoded.indices)
        totals = np.zeros((len(encoded.dictionary), 1 + states), np.int64)
        while buffer:
            _, counts = buffer.pop()
            for total, column in zip(totals.T, counts.T):
                np.add.at(total, indices[-len(counts) :], column.astype(np.int64))
            indices = indices[: -len(counts)]
        for chunk in (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, len(totals), _ROW_BATCH_SIZE)
        ):
            yield to_record_batch(
                encoded.dictionary[chunk],
                np.zeros(len(totals[chunk]), np.int64),
                totals[chunk],
            )

    def run_e_step(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = np.zeros((1 + states, 1 + states))
        buffer = []
        for texts in (texts for batch in partition for texts in decode(batch)):
            if sum(len(tokens) for tokens, _ in buffer) > _MAX_BUFFERED_COUNTS:
                yield from flush_counts(buffer)
            expected, _ = markov.expected_counts(
                with_emission(texts.emission),
                texts.symbols,
                texts.lengths,
                shares=SHARE_SCALE,
            )
            transitions[:, 1:] += np.vstack([expected.initial, expected.transition])
            counts = np.column_stack([np.bincount(texts.symbols), expected.emission])
            buffer.append(
                (texts.tokens, counts.astype(np.min_scalar_type(int(counts.max()))))
            )
            pa.default_memory_pool().release_unused()
        if buffer:
            yield from flush_counts(buffer)
            yield to_record_batch(
                pa.nulls(len(transitions)),
                np.arange(len(transitions)),
                np.rint(transitions * SHARE_SCALE),
            )

    partials_df = df.mapInArrow(
        run_e_step,
        f"token string, {', '.join(f'{name} long' for name in ('move', 'n', *state_cols))}",
    )
    agg_exprs = F.sum("n").alias("n"), array(*map(F.sum, state_cols)).alias("shares")
    counts_df = write_intermediate(partials_df.groupBy("token", "move").agg(*agg_exprs))
    transitions = np.full((1 + states, states), SMOOTHING)
    for row in counts_df.where("token IS NULL").collect():
        transitions[row.move] += np.array(row.shares) / SHARE_SCALE
    transitions /= transitions.sum(axis=1, keepdims=True)
    emissions = Emissions.of(
        counts_df.where("token IS NOT NULL").drop("move"), states, lookup_tokens
    )
    return replace(chain, initial=transitions[0], transition=transitions[1:]), emissions


def _hash_tokens(
    texts: pa.Array,
) -> tuple[batches.TokenBatch, pa.DictionaryArray, np.ndarray]:
    """Return the tokens of ``texts``, their dictionary encoding and the hash bucket of each distinct token."""
    tokens = tokenize_texts(texts)
    encoded = pc.dictionary_encode(tokens.values)
    distinct = batches.to_numpy(encoded.dictionary.cast(pa.large_binary()))
    return (
        tokens,
        encoded,
        np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.uint32).astype("<u2"),
    )


def _encode_buckets(texts: pa.Array) -> dict[str, pa.Array]:
    tokens, encoded, buckets = _hash_tokens(texts)
    return {"symbols": pack_symbols(tokens, buckets[batches.to_numpy(encoded.indices)])}


def _decode_hashed_sequences(
    batch: pa.RecordBatch, emission: np.ndarray
) -> Iterator[Sequences]:
    """Yield sequences with each token's emission probabilities initialized from its hash bucket."""
    for chunk in batches.iter_chunks(batch["text"]):
        tokens, encoded, buckets = _hash_tokens(batch["text"][chunk])
        symbols = batches.to_numpy(encoded.indices)
        yield Sequences(
            symbols,
            tokens.total(),
            np.zeros(len(buckets)),
            emission[buckets],
            encoded.dictionary,
        )


def _warm_up(
    texts: DataFrame, states: int, iterations: int
) -> tuple[HmmParams, tuple[float, ...]]:
    """Estimate starting parameters by running EM on hashed tokens.

    States start with high self-transition probabilities and randomly perturbed emissions, so the iterations
    reinforce patterns that persist within a text.
    """
    buckets = batches.apply_text_udf(_encode_buckets, "symbols binary")[
        "symbols"
    ].alias("symbols")
    sequences = write_intermediate(texts.select(buckets))
    totals = _sum_over_sequences(
        sequences,
        (_BUCKETS, 1),
        lambda symbols, _: np.bincount(symbols, minlength=_BUCKETS)[:, None],
    )
    noise = np.random.default_rng(0).lognormal(0, 0.5, (_BUCKETS, states))
    chain = HmmParams(
        np.ones(states), np.eye(states) + 0.01 / states, (totals + 1 / _BUCKETS) * noise
    ).normalized()

    def run_e_step(
        symbols: np.ndarray, lengths: np.ndarray, chain: HmmParams
    ) -> np.ndarray:
        expected, log_likelihood = markov.expected_counts(chain, symbols, lengths)
        return np.vstack(
            [
                np.full(states, log_likelihood),
                expected.initial,
                expected.transition,
                expected.emission,
            ]
        )

    curve = []
    prior = (
        SMOOTHING * np.minimum(totals, 1) + BACKGROUND * totals + 1 / _BUCKETS
    ) / states
    for _ in range(iterations):
        sums = _sum_over_sequences(
            sequences, (2 + states + _BUCKETS, states), partial(run_e_step, chain=chain)
        )
        chain = HmmParams(
            sums[1] + SMOOTHING,
            sums[2 : 2 + states] + SMOOTHING,
            sums[2 + states :] + prior,
        ).normalized()
        curve.append(float(sums[0, 0]))
    return chain, tuple(curve)


def _sum_over_sequences(
    sequences: DataFrame, shape: tuple[int, int], stats_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Split sequences into short segments and sum the fixed-shape matrices from ``stats_fn(symbols, lengths)``."""
    value_cols = [f"column{index}" for index in range(shape[1])]

    def sum_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in partition:
            for chunk in batches.iter_chunks(
                batch["symbols"], 2 * markov.TRELLIS_SYMBOLS
            ):
                data, offsets = batches.raw_bytes(batch["symbols"][chunk])
                starts = [
                    np.arange(start, end, _WARM_UP_TOKENS)
                    for start, end in pairwise(offsets // 2)
                ]
                matrix += stats_fn(
                    data.view("<u2"),
                    np.diff(np.concatenate(starts), append=len(data) // 2),
                )
        nonzero = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero,
                **{name: matrix[nonzero, i] for i, name in enumerate(value_cols)},
            }
        )

    partials_df = sequences.mapInArrow(
        sum_partition,
        ", ".join(["row long", *(f"{name} double" for name in value_cols)]),
    )
    sums = (
        partials_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["row"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in value_cols]
    )
    return total
