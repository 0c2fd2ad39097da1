"""End-to-end tests for the pipeline and queries on a corpus with injected data quality issues."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from millrace.llm import queries
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, junk, prose, write_corpus

ITEM = prose("item", 30)
FOOTER = "Thank you for reading this made-up page."
CLEAN = {n: prose(n, 60 + n) for n in range(120)}
JUNK = {200 + n: junk(n, 80) for n in range(40)}
TEXTS = {
    **{
        doc_id: f"{text}\n{FOOTER}" if doc_id % 3 == 0 else text
        for doc_id, text in CLEAN.items()
    },
    **JUNK,
    300: CLEAN[3],
    301: prose("twins", 4000),
    302: prose("twins", 4000) + " More.",
    303: f"{prose('leak', 90)} {ITEM}",
    304: f"{prose('contact', 70)} Write to nobody@example.org or 10.0.0.1.",
}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the test corpus. Held-out labels are deliberately flipped, which only affects a model trained on them."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", "rare" if doc_id % 30 == 7 else "web", len(text))
            for doc_id, text in TEXTS.items()
        ],
        labels=[
            (doc_id, int((doc_id not in JUNK) == (assign_fold(doc_id, 5) > 0)))
            for doc_id in TEXTS
        ],
        benchmark=[(1, ITEM)],
        pages=[
            (n, f"https://example.org/{n}", f"<nav>Menu</nav><p>Page {n}</p>")
            for n in range(20)
        ],
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    query_names = (
        "quality_scores",
        "suffix_array_dedup",
        "language_model_scores",
        "personal_data_spans",
        "simhash_groups",
    )
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                query_names,
                pool.map(
                    lambda name: collect_sorted_by_id(
                        getattr(queries, name)(spark, folder)
                    ),
                    query_names,
                ),
            )
        )


def test_each_stage_removes_only_its_targeted_defects(spark, folder, tmp_path):
    mixed = corpus_pipeline.run(spark, folder, str(tmp_path)).toArrow()
    stage_outputs = [
        {
            row["doc_id"]: row["text"]
            for row in pq.read_table(tmp_path / name).to_pylist()
        }
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        before.keys() - after.keys()
        for before, after in zip([TEXTS, *stage_outputs], stage_outputs[:4])
    ] == [set(JUNK), set(), {300, 302}, {303}]
    assert {doc_id: stage_outputs[1][doc_id] for doc_id in CLEAN} == CLEAN
    assert (
        stage_outputs[4].items() <= stage_outputs[3].items()
        and mixed["source"].to_pylist().count("rare") > 8
    )
    assert mixed["n_chars"].to_pylist() == [
        len(text) for text in mixed["text"].to_pylist()
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, stage

    failing_condition = "if(doc_id = 100, raise_error('made-up failure'), true)"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_filter_stage("first", "doc_id < 200"),
            make_filter_stage("second", failing_condition),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_filter_stage("second", "source = 'rare'")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    corpus_pipeline.main([folder, str(tmp_path), "--resume"], spark)

    assert started_stages == ["first", "second", "second"]
    stage_sizes = sorted(
        tuple(row.values())
        for row in pq.read_table(tmp_path / "reports/stage_sizes").to_pylist()
    )
    assert [row[:4] for row in stage_sizes] == [
        (0, "input", "rare", 5),
        (0, "input", "web", 160),
        (1, "first", "rare", 4),
        (1, "first", "web", 116),
        (2, "second", "rare", 4),
    ]
    assert stage_sizes[-1][-1] == sum(
        len(CLEAN[doc_id].encode()) for doc_id in (7, 37, 67, 97)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed.isEmpty() and mixed.columns[:5] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]


def test_site_line_dedup_removes_menu_shared_within_host(spark, folder):
    pages = queries.site_line_dedup(spark, folder).collect()
    assert sorted((page.page_id, page.host, page.text) for page in pages) == [
        (n, "example.org", f"Page {n}") for n in range(20)
    ]


def test_models_are_fit_on_training_folds_only(results):
    assert [
        (row["held_out"], row["predicted"]) for row in results["quality_scores"]
    ] == [(assign_fold(doc_id, 5) == 0, doc_id not in JUNK) for doc_id in TEXTS]
    token_counts = plain.count_tokens(
        text for doc_id, text in TEXTS.items() if assign_fold(doc_id, 10)
    )
    for (doc_id, text), row in zip(
        TEXTS.items(), results["language_model_scores"], strict=True
    ):
        assert (row["held_out"], row["train_tokens"]) == (
            assign_fold(doc_id, 10) == 0,
            token_counts.total(),
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            plain.unigram_score(text, token_counts, token_counts.total())
        )


def test_output_digests_match_reference(results):
    texts = list(TEXTS.values())
    assert [
        (row["n_removed"], row["n_spans"], row["kept_sha256"])
        for row in results["suffix_array_dedup"]
    ] == [
        (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for spans, kept_bytes in plain.find_repeated_spans(texts, 200)
    ]
    serialized_spans = [
        ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in plain.find_identifier_spans(text)
        )
        for text in texts
    ]
    # "Write" and "to" occur only in the document with an email address, so they count as quasi-identifiers.
    term_spans = ",term:410:415,term:416:418"
    assert [
        (row["n_email"], row["spans"], row["base_sha256"])
        for row in results["personal_data_spans"]
    ] == [
        (
            spans.count("email"),
            spans and spans + term_spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for spans in serialized_spans
    ]
    assert [row["fingerprint"] for row in results["simhash_groups"]] == [
        f"{plain.fingerprint(text):016x}" for text in texts
    ]
