"""Measure term distribution divergence between the sources of a language, and find each source's overused terms.

A *group* is a (language, source) pair. The divergence of two groups is the triangular discrimination of their smoothed
term distributions, the sum of (p - q)**2 / (p + q), in integer parts per billion. The group x group x term space is
partitioned into *cells* of two group blocks and one term block. Tasks process one cell at a time, so neither all
sources nor the full vocabulary has to fit in one task. The cells' partial sums are then aggregated over term blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
)

from millrace.llm import batches
from millrace.llm.frames import write_intermediate
from millrace.operators.joins import LookupTable, join_lookup_table
from millrace.operators.merge import union_all

GROUP_COLUMNS = ("lang", "source")

# Probabilities are fixed-point integers in units of 1 / SCALE. SMOOTHING is added to every count.
SCALE = 1_000_000_000
SMOOTHING = 2

# Each cell covers about 2 * BLOCK_GROUPS groups by BLOCK_TERMS terms.
BLOCK_GROUPS = 16
BLOCK_TERMS = 32_768

_TEXT_CHUNK_BYTES = 4 * batches.CHUNK_BYTES
_MAX_BUFFERED_COUNTS = 1_500_000
_COUNT_SCHEMA = "lang string, source string, term string, n long, documents long"
_PARTIAL_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class TermProfiles:
    """The term distributions of all groups.

    ``terms`` has one row per group and vocabulary ``term`` it uses, with the term's probability in the group (``p``)
    and in the whole language (``q``). ``groups`` has one row per group, with the probability ``p_unused`` of any
    vocabulary term it doesn't use, and its language's ``n_terms`` and ``n_groups``.
    """

    terms: DataFrame
    groups: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    block_groups: int = BLOCK_GROUPS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Report pairwise divergences and the ``top_terms`` most overused terms for each ``lang`` and ``source``.

    Where ``part`` is "pair", ``item`` is the other source and ``value`` is their divergence. Where it is "term",
    ``item`` is the term and ``value`` is its contribution to the divergence from the whole language. ``rank`` starts
    at 1 and orders by descending value, breaking ties by the item's UTF-8 byte order.

    Null texts, languages and sources are treated as empty. Texts are never truncated, and rows aren't deduplicated.
    Groups with no terms are still compared, and a language with an empty vocabulary gets all zeros. Other columns are
    ignored, so their names can't conflict. Empty input produces empty output.
    """
    profiles = build_term_profiles(docs, min_documents)
    pairs = _rank_items(
        compute_pair_divergences(profiles, block_groups, block_terms), "pair"
    )
    return pairs.union(
        _rank_items(find_overused_terms(profiles), "term").where(
            col("rank") <= top_terms
        )
    )


def build_term_profiles(docs: DataFrame, min_documents: int = 10) -> TermProfiles:
    """Build term distributions in one pass, keeping terms found in at least ``min_documents`` documents of a language.

    A term is a run of lowercased ASCII letters and non-ASCII characters.
    """
    texts = docs.select(
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in (*GROUP_COLUMNS, "text")
        )
    )
    counts = (
        texts.mapInArrow(_count_terms, _COUNT_SCHEMA)
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    # After aggregation each term has one row per source, so frequent terms don't skew the window.
    term_window = Window.partitionBy("term", "lang")
    vocab_counts = write_intermediate(
        counts.withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "documents": F.sum("documents").over(term_window),
            }
        )
        .where(isnull("term") | (col("documents") >= min_documents))
        .drop("documents")
    )
    lang_stats = vocab_counts.groupBy("lang").agg(
        F.sum("n").alias("lang_total"),
        count_distinct("term").alias("n_terms"),
        count_if(isnull("term")).alias("n_groups"),
    )
    groups = LookupTable(
        join_lookup_table(
            vocab_counts.groupBy(*GROUP_COLUMNS).agg(F.sum("n").alias("total")),
            lang_stats,
            ["lang"],
        ),
        GROUP_COLUMNS,
    )
    probs = (
        _probability("n", "total").alias("p"),
        _probability("lang_n", "lang_total").alias("q"),
    )
    return TermProfiles(
        groups.attach_to(vocab_counts.where("term IS NOT NULL")).select(
            *GROUP_COLUMNS, "term", *probs
        ),
        groups.table.select(
            *GROUP_COLUMNS,
            _probability("0", "total").alias("p_unused"),
            "n_terms",
            "n_groups",
        ),
    )


def compute_pair_divergences(
    profiles: TermProfiles,
    block_groups: int = BLOCK_GROUPS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Compute the divergence (``value``) between each group and every other source (``item``) in its language.

    A *slice* holds one group's entries for one term block. It is replicated to every cell of that term block that
    includes its group block. Divergence is symmetric, so only the upper triangle of cells is computed, and each cell
    emits both directions of a pair.
    """
    groups = profiles.groups.withColumns(
        {
            "term_blocks": greatest(ceil(col("n_terms") / block_terms), lit(1)),
            "group_blocks": ceil(col("n_groups") / block_groups),
        }
    )
    used_terms = join_lookup_table(profiles.terms, groups, GROUP_COLUMNS).withColumn(
        "term_block", expr("pmod(xxhash64(term), term_blocks)")
    )
    placeholders = groups.withColumn(
        "term_block", expr("explode(sequence(0, term_blocks - 1))")
    )
    slices = (
        union_all(used_terms, placeholders)
        .groupBy(*GROUP_COLUMNS, "term_block", "p_unused", "n_terms", "group_blocks")
        .agg(expr("collect_list(if(term IS NULL, NULL, (term, p))) AS entries"))
    )
    replicated = slices.selectExpr(
        "*",
        "pmod(xxhash64(source), group_blocks) AS own",
        "explode(sequence(0, group_blocks - 1)) AS other",
    )
    cells = replicated.selectExpr(
        "*", "least(own, other) AS low", "greatest(own, other) AS high"
    )
    partial_sums = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _cell_divergences, _PARTIAL_SCHEMA
    )
    return partial_sums.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def find_overused_terms(profiles: TermProfiles) -> DataFrame:
    """Return terms (``item``) more probable in a group than in its language, with their contribution (``value``)."""
    return profiles.terms.where("p > q").selectExpr(
        *GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _probability(count: str, total: str) -> Column:
    """Return the smoothed, scaled probability. Uses decimal, as a long overflows at about nine billion occurrences."""
    scaled = f"cast({count} + {SMOOTHING} AS decimal(20)) * {SCALE}"
    return expr(f"1 + {scaled} div greatest({total} + {SMOOTHING} * n_terms, 1)")


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _cell_divergences(slices: pa.Table) -> pa.Table:
    """Compute the partial divergence of each pair of groups in a cell.

    The first term block adds a baseline for each pair that assumes neither group uses any term. Each cell then adds a
    correction for its own terms, so it doesn't need the terms that none of its groups uses.
    """
    entries = batches.TokenBatch.of(slices["entries"].combine_chunks())
    term_ids = batches.factorize(entries.values.field("term"))
    p_unused = slices["p_unused"].to_numpy()
    probs = np.repeat(p_unused[:, None], term_ids.max(initial=-1) + 1, axis=1)
    probs[entries.owner, term_ids] = batches.to_numpy(entries.values.field("p"))
    cell = (
        slices.select(["low", "high", "term_block", "n_terms"])
        .slice(0, 1)
        .to_pylist()[0]
    )
    n_baseline_terms = (
        cell["n_terms"] if cell["term_block"] == 0 else 0
    ) - probs.shape[1]

    blocks = slices["own"].to_numpy()
    pair_mask = np.triu((blocks[:, None] != blocks) | (cell["low"] == cell["high"]), 1)
    divergences = n_baseline_terms * _triangular_discrimination(
        p_unused[:, None], p_unused
    )
    for group, row_mask in enumerate(pair_mask):
        divergences[group, row_mask] += _triangular_discrimination(
            probs[group], probs[row_mask]
        ).sum(axis=1)
    left, right = np.nonzero(pair_mask)
    source_indices = np.append(left, right)
    item_indices = np.append(right, left)
    keys = {name: slices[name].take(source_indices) for name in GROUP_COLUMNS}
    return pa.table(
        {
            **keys,
            "item": slices["source"].take(item_indices),
            "value": np.tile(divergences[pair_mask], 2),
        }
    )


def _count_terms(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts per group and term, plus null-term sentinel rows so that no group is lost."""

    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            [*GROUP_COLUMNS, "term"], use_threads=False
        )
        totals = grouped.aggregate([("n", "sum"), ("documents", "sum")])
        return totals.rename_columns(fields.names).to_batches(65_536)

    fields, buffer = _count_fields(), []
    for batch in docs:
        for chunk in batches.iter_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            buffer.append(
                batches.build_record_batch(fields, _count_chunk(batch[chunk]))
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from sum_counts(buffer)
                buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _count_fields() -> pa.StructType:
    return pa.struct(
        {
            **dict.fromkeys([*GROUP_COLUMNS, "term"], pa.string()),
            "n": pa.int64(),
            "documents": pa.int64(),
        }
    )


def _count_chunk(docs: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
    group_ids = batches.factorize(
        batches.factorize(docs["lang"]) * len(docs) + batches.factorize(docs["source"])
    )
    doc_order = np.argsort(group_ids, kind="stable")
    terms = batches.tokenize_letters(docs["text"])
    encoded = pc.dictionary_encode(terms.values)

    # Sort by term, group and document so that each (term, document) and (term, group) forms a contiguous run.
    occurrences = np.sort(
        batches.to_numpy(encoded.indices) * np.int64(len(docs))
        + np.argsort(doc_order)[terms.owner]
    )
    doc_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
    term_ids, doc_ranks = np.divmod(occurrences[doc_starts], len(docs))
    group_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1)
        | np.diff(group_ids[doc_order][doc_ranks], prepend=-1)
    )

    sentinel_rows = np.unique(group_ids, return_index=True)[1]
    row_indices = np.append(doc_order[doc_ranks[group_starts]], sentinel_rows)
    zero_counts = np.zeros(len(sentinel_rows), np.int64)
    return {
        **{name: docs[name].take(row_indices) for name in GROUP_COLUMNS},
        "term": pa.concat_arrays(
            [
                encoded.dictionary.take(term_ids[group_starts]),
                pa.nulls(len(sentinel_rows), terms.values.type),
            ]
        ),
        "n": np.append(
            np.diff(doc_starts[group_starts], append=len(occurrences)), zero_counts
        ),
        "documents": np.append(
            np.diff(group_starts, append=len(doc_starts)), zero_counts
        ),
    }
