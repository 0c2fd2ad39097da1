"""Queries that run each corpus operator with its production settings on a full table from a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from millrace.llm import (
    decontamination,
    divergence,
    language_model,
    licenses,
    line_rules,
    mixing,
    repeats,
)
from millrace.llm import rule_ensemble, sanitizer, simhash, site_lines
from millrace.llm.frames import write_intermediate
from millrace.llm.identifiers import DETECTORS
from millrace.operators.joins import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Documents are hashed into this many folds, one of which is held out for model evaluation.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def held_out(n_folds: int) -> Column:
    """Return a boolean column that is true for documents in the holdout fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def fit_quality_model(docs: DataFrame, folder: str) -> rule_ensemble.RuleEnsemble:
    """Train the quality rule ensemble on the labels in ``folder``, excluding the holdout fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return rule_ensemble.fit_quality_rules(docs, labels.where(~held_out(QUALITY_FOLDS)))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text and drop lines that appear on more than 10% of its host's pages."""
    pages = repartition_if_small(read_table(spark, folder, "pages")).select(
        "page_id",
        site_lines.extract_host(col("url")).alias("host"),
        site_lines.extract_visible_text(col("html")).alias("text"),
    )
    return site_lines.drop_site_boilerplate(write_intermediate(pages), col("host"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality under the rule ensemble, with a holdout flag."""
    docs = _read_documents(spark, folder)
    scored = rule_ensemble.score_quality(docs, fit_quality_model(docs, folder))
    return scored.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence and the paragraphs that contain licence notices."""
    docs = _read_documents(spark, folder)
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs)).drop("text")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, returning per-document counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the token-count baseline and the HMM, with a holdout flag."""
    docs = _read_documents(spark, folder)
    model = language_model.fit_language_model(
        docs.where(~held_out(LANGUAGE_MODEL_FOLDS))
    )
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def line_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, repetition and failed-line counts, and whether it passes the quality rules."""
    return line_rules.clean_lines(_read_documents(spark, folder)).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's PII identifiers by kind, and list all redacted spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [detector.kind for detector in DETECTORS]
    return sanitizer.sanitize(_read_documents(spark, folder)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitized",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    docs = _read_documents(spark, folder)
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's word distribution divergence from other sources in its language, and its top ten terms."""
    return divergence.audit_sources(
        repartition_if_small(read_table(spark, folder, "documents"))
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents")).select(
        "doc_id", "text"
    )
