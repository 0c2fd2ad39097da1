"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Maximum segment length (longer sequences are split), and approximate number of symbols per trellis.
SEGMENT_SYMBOLS = 16_384
TRELLIS_SYMBOLS = 200_000


@dataclass(frozen=True)
class HmmParams:
    """HMM probabilities or counts: ``initial[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalized(self) -> HmmParams:
        """Normalise positive counts to probabilities."""
        return HmmParams(
            self.initial / self.initial.sum(),
            self.transition / self.transition.sum(axis=1, keepdims=True),
            self.emission / self.emission.sum(axis=0),
        )


def log10_likelihoods(
    chain: HmmParams,
    symbols: np.ndarray,
    lengths: np.ndarray,
    segment_size: int = SEGMENT_SYMBOLS,
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalised over all state paths.

    ``symbols`` holds the concatenated sequences, each of which must be non-empty.
    """
    log_probs = np.concatenate(
        [
            trellis.log10_likelihoods()
            for trellis in _build_trellises(chain, symbols, lengths, segment_size)
        ]
    )
    return np.bincount(
        np.repeat(np.arange(len(lengths)), -(-lengths // segment_size)), log_probs
    )


def expected_counts(
    chain: HmmParams,
    symbols: np.ndarray,
    lengths: np.ndarray,
    segment_size: int = SEGMENT_SYMBOLS,
    shares: int | None = None,
) -> tuple[HmmParams, float]:
    """Return the expected initial-state, transition and emission counts (the E-step), and the total log10 likelihood.

    If ``shares`` is set, emission posteriors are scaled by it and rounded to integers, so sums are order-independent.
    """
    totals, log_likelihood = [0, 0, 0], 0.0
    for trellis in _build_trellises(chain, symbols, lengths, segment_size):
        totals = [
            total + counts
            for total, counts in zip(totals, trellis.expected_counts(shares))
        ]
        log_likelihood += trellis.log10_likelihoods().sum()
    return HmmParams(*totals), log_likelihood


class _Segments(NamedTuple):
    """Sequence segments and their boundary conditions.

    ``entering`` is the state distribution at the start of each segment. ``rest`` is proportional to the likelihood
    of the remaining sequence, given the state that follows the segment.
    """

    lengths: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    rest: np.ndarray


def _build_trellises(
    chain: HmmParams, symbols: np.ndarray, lengths: np.ndarray, segment_size: int
) -> Iterator[_Trellis]:
    """Split sequences into segments with exact boundary conditions, and yield one trellis per batch of segments."""
    n_segments = -(-lengths // segment_size)
    positions = np.arange(n_segments.sum()) - np.repeat(
        np.cumsum(n_segments) - n_segments, n_segments
    )
    sizes = np.minimum(
        np.repeat(lengths, n_segments) - positions * segment_size, segment_size
    )
    offsets = np.append(0, np.cumsum(sizes))
    is_first = positions == 0
    is_last = np.append(positions[1:] == 0, True)

    priors = np.tile(chain.initial, (len(sizes), 1))
    suffix_probs = np.ones((len(sizes), len(chain.initial)))
    split_ids = np.flatnonzero(~(is_first & is_last))
    transfers = dict(
        zip(
            split_ids,
            _transfer_matrices(
                chain, [symbols[offsets[i] : offsets[i + 1]] for i in split_ids]
            ),
        )
    )
    for i in np.flatnonzero(~is_first):
        priors[i] = _normalize(priors[i - 1] @ transfers[i - 1])
    for i in np.flatnonzero(~is_last)[::-1]:
        suffix_probs[i] = _normalize(transfers[i + 1] @ suffix_probs[i + 1])

    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // TRELLIS_SYMBOLS)) + 1
    for start, end in pairwise([0, *batch_starts, len(sizes)]):
        segments = _Segments(
            *(
                values[start:end]
                for values in (sizes, is_first, is_last, priors, suffix_probs)
            )
        )
        yield _Trellis(chain, symbols[offsets[start] : offsets[end]], segments)


def _transfer_matrices(chain: HmmParams, segments: list[np.ndarray]) -> np.ndarray:
    """Compute P(symbols, next state | first state) for each segment, up to a scale factor."""
    if not segments:
        return np.empty(0)
    # Pad short segments with a symbol that has emission probability 1 in every state.
    emission = np.vstack([chain.emission, np.ones_like(chain.initial)])
    padded = np.full(
        (max(map(len, segments)), len(segments)), len(chain.emission), np.int32
    )
    for column, symbols in zip(padded.T, segments):
        column[: len(symbols)] = symbols
    transfers = np.tile(np.eye(len(chain.initial)), (len(segments), 1, 1))
    for step_symbols in padded:
        transfers *= emission[step_symbols, None, :]
        transfers = (
            transfers / transfers.sum(axis=(1, 2), keepdims=True) @ chain.transition
        )
    return transfers


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


class _Trellis:
    """The forward pass over a batch of segments concatenated in ``symbols``.

    Symbols are packed in time-major order, longest segment first, so one matrix product advances all
    active segments. Each time step is scaled to sum to 1 to avoid underflow on long sequences.
    """

    def __init__(
        self, chain: HmmParams, symbols: np.ndarray, segments: _Segments
    ) -> None:
        self._chain = chain
        self._segments = segments
        lengths = segments.lengths
        self._starts = np.cumsum(lengths) - lengths
        time_steps = np.arange(len(symbols)) - np.repeat(self._starts, lengths)
        offsets = np.append(0, np.cumsum(np.bincount(time_steps)))
        longest_first = np.argsort(-lengths)
        self._places = offsets[time_steps] + np.repeat(
            np.argsort(longest_first), lengths
        )
        self._steps = list(pairwise(offsets.tolist()))
        self._symbols = np.empty(len(symbols), np.int64)
        self._symbols[self._places] = symbols

        self._forward = chain.emission.take(self._symbols, axis=0)
        self._scales = np.empty((len(symbols), 1))
        priors = segments.entering[longest_first]
        ones = np.ones((len(chain.initial), 1))
        for start, end in self._steps:
            alpha = self._forward[start:end]
            alpha *= priors[: end - start]
            alpha /= np.dot(alpha, ones, out=self._scales[start:end])
            priors = np.dot(alpha, chain.transition)

    def log10_likelihoods(self) -> np.ndarray:
        """Return the log10 likelihood of each segment, conditioned on the preceding segments of its sequence."""
        return np.add.reduceat(np.log10(self._scales[self._places, 0]), self._starts)

    def expected_counts(
        self, shares: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the backward pass and return the expected initial-state, transition and emission counts."""
        chain, segments = self._chain, self._segments
        scaled_emission = chain.emission.take(self._symbols, axis=0)
        scaled_emission /= self._scales
        backward = np.empty_like(scaled_emission)
        transition_t = chain.transition.T.copy()

        ends = self._places[self._starts + segments.lengths - 1]
        suffix_probs = segments.rest / (
            self._forward[ends] @ chain.transition * segments.rest
        ).sum(axis=1, keepdims=True)
        backward[ends] = suffix_probs @ transition_t
        transition_weights = (
            self._forward[ends[~segments.is_last]].T @ suffix_probs[~segments.is_last]
        )
        for (start, end), (prev_start, _) in pairwise(reversed(self._steps)):
            prev_step = slice(prev_start, prev_start + end - start)
            weighted_backward = scaled_emission[start:end] * backward[start:end]
            np.dot(weighted_backward, transition_t, out=backward[prev_step])
            transition_weights += np.dot(self._forward[prev_step].T, weighted_backward)
        posterior = np.multiply(backward, self._forward, out=backward)
        initial = posterior[self._places[self._starts[segments.is_first]]].sum(axis=0)
        if shares:
            np.rint(np.multiply(posterior, shares, out=posterior), out=posterior)
        emission = np.column_stack(
            [
                np.bincount(self._symbols, weights, len(chain.emission))
                for weights in posterior.T
            ]
        )
        return initial, transition_weights * chain.transition, emission
