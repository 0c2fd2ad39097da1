"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def tokenize_lowercase(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's byte spans covered by repeated ``length``-byte substrings, and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def count_tokens(texts: Iterable[str | None]) -> Counter:
    return Counter(token for text in texts for token in [*tokenize_lowercase(text), ""])


def unigram_score(
    text: str | None, counts: Counter, n_tokens: int
) -> tuple[int, int, float]:
    """Return the token count, known token count and log10 probability under a smoothed unigram model."""
    tokens = [*tokenize_lowercase(text), ""]
    smoothed_total = n_tokens + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = (
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bitwise_majority(hashes: Sequence[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def fingerprint(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    return bitwise_majority(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def find_best_window(text: str, item: str) -> tuple[float, int]:
    """Return the Jaccard similarity (five-word shingles) and word offset of the window most similar to ``item``."""
    text_shingles, item_shingles = (
        list(zip(*(value.split()[offset:] for offset in range(5))))
        for value in (text, item)
    )
    windows = (
        Counter(text_shingles[i : i + len(item_shingles)])
        for i in range(max(len(text_shingles) - len(item_shingles), 0) + 1)
    )
    similarities = [
        (window & Counter(item_shingles)).total()
        / (window | Counter(item_shingles)).total()
        for window in windows
    ]
    return max(similarities), similarities.index(max(similarities))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def group_by_hamming_distance(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius),
    )
