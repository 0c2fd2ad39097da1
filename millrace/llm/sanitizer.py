"""Information-theoretic sanitisation (Sánchez and Batet, 2016) using only built-in Spark functions.

Masking an identifier is not enough if the surrounding terms allow re-identification. Corpus statistics are used
to estimate each term's *disclosure risk* for each protected entity: their pointwise mutual information (PMI)
divided by the entity's information content (IC). The risk is 1 for a term that occurs only with the entity, and 0
for one that is independent of it.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    get,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from millrace.functions.columns import with_pushdown_barrier
from millrace.llm.frames import write_intermediate, text_or_empty
from millrace.llm.identifiers import (
    DETECTORS,
    Detector,
    find_match_spans,
    build_name_detector,
)
from millrace.operators.joins import ROWS_PER_SALT, skew_join, shuffle_join
from millrace.session import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_MASK = "[TERM]"

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Spark's substring scans from the start of the string, so repeated slicing uses blocks of this many characters.
_BLOCK_CHARS = 1024
# Generating this many pairs costs about as much as shuffling one row. Determines the salt buckets per document.
_PAIRS_PER_ROW = 16


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and when to redact related terms.

    Entities are all e-mail addresses, IP addresses, card and phone numbers, and the given ``names``. A term
    co-occurs with an entity in every document that contains both, regardless of distance. It is risky if they
    co-occur in at least ``min_texts`` distinct texts and its disclosure risk reaches ``threshold``. A risky term is
    generalised to its first ``stem_length`` characters plus an asterisk, or fully masked if that stem is risky for
    any entity in the document. By default one text is sufficient, so a rare name next to an address is also redacted.
    """

    names: Sequence[str] = ()
    threshold: float = 0.9
    min_texts: int = 1
    stem_length: int = 3

    @property
    def detectors(self) -> tuple[Detector, ...]:
        """The detectors for all protected entity types."""
        return (
            (*DETECTORS, build_name_detector(self.names))
            if any(self.names)
            else DETECTORS
        )


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Mask every protected entity, along with the terms in the same document that risk disclosing it.

    Returns one row per input row with ``doc_id``, the ``sanitized`` text and the replaced ``spans`` (kind, start
    and end in code points), ordered by kind (email, ip, card, phone, name, term) and start. Spans of different
    kinds may overlap, in which case they share one mask; a term inside an entity gets no separate span.

    Documents without entities are neither changed nor shuffled. Null text is treated as empty. Duplicate rows
    count as separate documents but not as distinct texts. IDs may be null or duplicated. Long texts are not
    truncated. Other columns are ignored, so their names cannot conflict. Empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    has_entity = reduce(
        operator.or_, (detector.occurs_in(col("text")) for detector in policy.detectors)
    )
    pii_docs = write_intermediate(
        texts.where(has_entity).withColumn("id", monotonically_increasing_id())
    )
    mentions = materialize(_detect_entity_mentions(pii_docs, policy.detectors))

    masks = mentions.select(
        "id", "kind", "start", "end", format_string("[%s]", upper("kind")).alias("mask")
    )
    masks = masks.unionByName(
        _build_term_masks(
            pii_docs, _find_risky_terms(texts, pii_docs, mentions, policy), policy
        )
    )
    kinds = [*(detector.kind for detector in policy.detectors), "term"]
    unchanged_docs = texts.where(~has_entity).select(
        "doc_id", "text", array().cast(_SPANS_SCHEMA)
    )
    return _apply_masks(pii_docs, masks, kinds).union(unchanged_docs)


def disclosure_risk(
    joint_doc_freq: Column,
    term_doc_freq: Column,
    entity_doc_freq: Column,
    n_documents: int,
) -> Column:
    """Compute PMI(entity; term) / IC(entity) from document frequencies. Null if the entity is in every document."""
    information_content = log(n_documents / entity_doc_freq)
    return 1 + try_divide(log(joint_doc_freq / term_doc_freq), information_content)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _vocabulary(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercased terms and their stems."""
    lowercased = transform(array_distinct(terms), lambda term: lower(term))
    return array_distinct(
        flatten(transform(lowercased, lambda term: array(term, _stem(term, policy))))
    )


def _split_into_blocks(text: Column) -> Column:
    """Split the text into the ``blocks`` array column read by :func:`_substring_from_blocks`."""
    return with_pushdown_barrier(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    ).alias("blocks")


def _substring_from_blocks(start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)``, scanning only the blocks that cover it."""
    block_indices = sequence(
        (start / _BLOCK_CHARS).cast("int"), (end / _BLOCK_CHARS).cast("int")
    )
    covering_text = array_join(transform(block_indices, lambda i: get("blocks", i)), "")
    return covering_text.substr(start % _BLOCK_CHARS + 1, end - start)


def _detect_entity_mentions(
    pii_docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the valid detector matches, each with an ``entity`` key made of its kind and canonical form."""
    matches = find_match_spans(
        pii_docs, {detector.kind: detector.pattern for detector in detectors}
    )
    match = col("match")
    canonical_form = coalesce(
        *(
            when(
                (col("kind") == detector.kind) & detector.valid(match),
                detector.canonical(match),
            )
            for detector in detectors
        )
    )
    entities = matches.withColumn("entity", concat("kind", lit(":"), canonical_form))
    return entities.where(col("entity").isNotNull()).drop("match")


def _find_risky_terms(
    texts: DataFrame, pii_docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return (``id``, ``term``) for each term or stem that is risky for any entity in its document.

    For a sufficiently rare term, one co-occurrence with the document's rarest entity already meets the threshold.
    Co-occurrences are only counted for the remaining terms, and only with entities found in multiple documents.
    """
    n_documents = texts.count()

    def meets_threshold(joint_doc_freq: Column, entity_freq_col: str) -> Column:
        risk = disclosure_risk(
            joint_doc_freq, col("with_term"), col(entity_freq_col), n_documents
        )
        return coalesce(risk >= policy.threshold, lit(False))

    doc_entities = _document_entity_stats(mentions, n_documents, policy)
    rare_terms = _find_rare_terms(texts, pii_docs, doc_entities, policy)
    is_trivially_risky = meets_threshold(lit(1), "rarest") & lit(policy.min_texts <= 1)
    recurring_entities = doc_entities.where("with_entity > 1")
    candidates = rare_terms.where(
        ~is_trivially_risky & expr("with_term > 1 AND recurs")
    )
    risky_terms = rare_terms.where(is_trivially_risky).select("id", "term")
    if candidates.isEmpty():
        return risky_terms

    candidate_freqs = materialize(
        candidates.groupBy("term").agg(F.max("with_term").alias("count"))
    )
    occurrences = write_intermediate(
        skew_join(
            rare_terms.where("recurs"),
            candidate_freqs.drop("count"),
            ["term"],
            counts=candidate_freqs,
        )
    )
    pairs = _count_co_occurrences(occurrences, recurring_entities).where(
        col("n_texts") >= policy.min_texts
    )
    risky_pairs = materialize(
        pairs.where(meets_threshold(col("together"), "with_entity")).select(
            "entity", "term", "with_term"
        )
    )
    # Each disclosed entity occurs in a sizeable share of the term's documents, so this join is no larger than the previous one.
    size_estimates = risky_pairs.groupBy("term").agg(
        (F.max("with_term") * least(count("*"), lit(ROWS_PER_SALT))).alias("count")
    )
    candidate_pairs = skew_join(
        candidates.select("id", "term"),
        risky_pairs.drop("with_term"),
        ["term"],
        counts=size_estimates,
    )
    return risky_terms.union(
        shuffle_join(candidate_pairs, recurring_entities, ["id", "entity"], "left_semi")
        .select("id", "term")
        .distinct()
    )


def _document_entity_stats(
    mentions: DataFrame, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each document's distinct entities with their document frequency (``with_entity``) and related statistics.

    ``most`` bounds the document frequency of a risky term: a more frequent term stays below the threshold even if it
    occurs in all of the entity's documents. ``busiest`` is the one of those documents with the most entities. Entities
    with identical document sets (compared by 128-bit digest) produce the same masks, so only one of them is kept.
    """
    distinct_mentions = mentions.select("id", "entity").distinct()
    doc_entities = materialize(
        distinct_mentions.withColumn(
            "n_entities", count("*").over(Window.partitionBy("id"))
        )
    )
    digest = struct(*(bit_xor(xxhash64(lit(seed), "id")) for seed in range(2)))
    entity_stats = materialize(
        doc_entities.groupBy("entity")
        .agg(
            count("*").alias("count"),
            digest.alias("documents"),
            expr("max_by(id, (n_entities, id)) AS busiest"),
        )
        .where(col("count") >= policy.min_texts)
        .groupBy("count", "documents", "busiest")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    max_doc_freq = ceil(
        col("count") * F.pow(n_documents / col("count"), 1 - policy.threshold)
    )
    with_stats = skew_join(
        doc_entities, entity_stats, ["entity"], counts=entity_stats
    ).withColumn("most", max_doc_freq)
    return materialize(
        with_stats.selectExpr("id", "entity", "count AS with_entity", "most", "busiest")
    )


def _find_rare_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    doc_entities: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each document's terms and stems that are rare enough to be risky, with their document frequency (``with_term``).

    Also includes the text hash (``version``), the lowest entity frequency (``rarest``) and whether any entity ``recurs``.
    """
    term = explode(_vocabulary(_extract_terms(col("text")), policy)).alias("term")
    doc_freqs = write_intermediate(
        texts.select(term)
        .groupBy("term")
        .count()
        .where(col("count") >= policy.min_texts)
    )
    doc_limits = doc_entities.groupBy("id").agg(
        F.max("most").alias("most"),
        F.min("with_entity").alias("rarest"),
        (F.max("with_entity") > 1).alias("recurs"),
    )
    hashed_docs = shuffle_join(pii_docs, doc_limits, ["id"]).withColumn(
        "version", xxhash64("text")
    )
    doc_terms = hashed_docs.select("id", "version", "most", "rarest", "recurs", term)
    rare_terms = skew_join(doc_terms, doc_freqs, ["term"], counts=doc_freqs).where(
        col("count") <= col("most")
    )
    return write_intermediate(
        rare_terms.withColumnRenamed("count", "with_term").drop("most")
    )


def _count_co_occurrences(doc_terms: DataFrame, doc_entities: DataFrame) -> DataFrame:
    """Count documents (``together``) and distinct texts for each entity-term pair found in at least two documents.

    Such a pair must occur outside the entity's ``busiest`` document. Pairs are therefore generated only from its other
    documents and looked up in that one, so a directory listing thousands of entities adds almost no cost. The
    remaining join is salted to spread a large document's terms across tasks.
    """
    non_busiest = doc_entities.where("id <> busiest")
    doc_counts = (
        df.groupBy("id").agg(count("*").alias(name))
        for df, name in ((doc_terms, "forms"), (non_busiest, "named"))
    )
    size_estimates = shuffle_join(*doc_counts, ["id"]).selectExpr(
        "id", f"forms * named div {_PAIRS_PER_ROW} AS count"
    )
    pair_cols = ["entity", "with_entity", "busiest", "term", "with_term"]
    pairs = skew_join(doc_terms, non_busiest, ["id"], counts=size_estimates).where(
        "with_term <= most"
    )
    pair_counts = materialize(pairs.groupBy(*pair_cols, "version").count())
    lookup_keys = pair_counts.select(*pair_cols, col("busiest").alias("id")).distinct()
    busiest_counts = shuffle_join(
        lookup_keys, doc_terms.select("id", "term", "version"), ["id", "term"]
    ).select(*pair_cols, "version", lit(1))
    aggregations = (
        F.sum("count").alias("together"),
        count_distinct("version").alias("n_texts"),
    )
    return (
        pair_counts.union(busiest_counts)
        .groupBy(*pair_cols)
        .agg(*aggregations)
        .where("together > 1")
    )


def _build_term_masks(
    pii_docs: DataFrame, risky_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the span and ``mask`` of each risky term: its stem if that is safe, otherwise ``TERM_MASK``."""
    is_stem = col("term").endswith("*")
    is_stem_safe = ~bool_or(is_stem).over(Window.partitionBy("id", "stem")) & (
        length("term") > policy.stem_length
    )
    with_stems = risky_terms.withColumn(
        "stem", when(is_stem, col("term")).otherwise(_stem(col("term"), policy))
    )
    term_masks = write_intermediate(
        with_stems.select(
            "id",
            "term",
            when(is_stem_safe, col("stem")).otherwise(TERM_MASK).alias("mask"),
        )
    )
    term_spans = find_match_spans(
        shuffle_join(pii_docs, term_masks.select("id").distinct(), ["id"], "left_semi"),
        {"term": TERM_PATTERN},
    )
    masked_spans = shuffle_join(
        term_spans.withColumn("term", lower("match")), term_masks, ["id", "term"]
    )
    return masked_spans.select("id", "kind", "start", "end", "mask")


def _apply_masks(pii_docs: DataFrame, masks: DataFrame, kinds: list[str]) -> DataFrame:
    """Rebuild each text with its spans replaced by masks. Overlapping spans use the first span's mask."""
    rank = array_position(lit(kinds), col("kind"))
    span_window = Window.partitionBy("id").orderBy("start", desc("end"), "rank")
    previous_max_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    span = struct("rank", struct("kind", "start", "end").alias("span"))
    replacement = when(
        col("start") >= col("reached"), struct("start", "reached", "mask")
    )
    spans_by_doc = (
        masks.withColumn("rank", rank)
        .withColumn("reached", previous_max_end)
        .where((col("kind") != "term") | (col("end") > col("reached")))
        .groupBy("id")
        .agg(
            sort_array(collect_list(span)).alias("found"),
            sort_array(collect_list(replacement)).alias("cuts"),
            F.max("end").alias("last"),
        )
    )
    segments = transform(
        "cuts", lambda x: concat(_substring_from_blocks(x.reached, x.start), x["mask"])
    )
    sanitized = concat(
        array_join(segments, ""),
        _substring_from_blocks(col("last"), size("blocks").cast("long") * _BLOCK_CHARS),
    )
    return (
        shuffle_join(pii_docs, spans_by_doc, ["id"])
        .select("doc_id", "found", "cuts", "last", _split_into_blocks(col("text")))
        .select(
            "doc_id", sanitized.alias("sanitized"), col("found.span").alias("spans")
        )
    )
