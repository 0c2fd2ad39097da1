"""Edge cases for all operators and stages: nulls, empty or long texts, duplicates, column conflicts, empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from corpus_pipeline import STAGES
from millrace.llm import (
    decontamination,
    language_model,
    licenses,
    line_rules,
    mixing,
    repeats,
)
from millrace.llm import rule_ensemble, sanitizer, simhash, site_lines
from millrace.llm.queries import read_table
from tests.llm.corpus import collect_sorted_by_id, prose, write_corpus
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, executed_plans

# The email address is synthetic.
ITEM = prose("item", 30)
COPIED = f"{prose('copied', 80)} Write to a@example.org."
LONG = prose("long", 200_000)
ROWS = [
    (None, f"{prose('no id', 60)} {ITEM}", None, "a", None),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t\n", "en", None, 4),
    *[(4, COPIED, "en", "a", len(COPIED))] * 2,
    (5, prose("one", 70), "en", "b", 1),
    (5, prose("other", 70), "en", "b", 1),
    (6, f"{LONG} {ITEM}\nAll rights reserved.", "en", "b", len(LONG)),
]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
IDS = [row[0] for row in ROWS]

# Names that collide with intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key_id",
    "key_text",
    "site",
    "lines",
    "count",
    "salt",
    "draw",
    "cdf",
    "statistics",
    "fingerprint",
    "bytes",
    "symbols",
    "spans",
    "score",
    "Kept",
    "license",
    "n_lines",
    "copy",
    "a.b `c`",
)


def leaks(docs, data_dir):
    return decontamination.find_leaks(
        docs, read_table(docs.sparkSession, data_dir, "benchmark")
    )


STEPS = {
    "site lines": lambda docs, _: site_lines.drop_site_boilerplate(docs, col("source")),
    "quality": lambda docs, data_dir: rule_ensemble.score_quality(
        docs,
        rule_ensemble.fit_quality_rules(
            docs, read_table(docs.sparkSession, data_dir, "labels")
        ),
    ),
    "licences": lambda docs, _: licenses.scan_licenses(
        docs, licenses.fit_license_model(docs)
    ),
    "repeats": lambda docs, _: repeats.remove_repeats(docs, n_batches=2),
    "language model": lambda docs, _: language_model.score_texts(
        docs, language_model.fit_language_model(docs, warm_up=1)
    ),
    "line rules": lambda docs, _: line_rules.clean_lines(docs),
    "sanitizer": lambda docs, _: sanitizer.sanitize(
        docs, sanitizer.RedactionPolicy(min_texts=2)
    ),
    "strict sanitizer": lambda docs, _: sanitizer.sanitize(docs).withColumn(
        "masks", size("spans") > 1
    ),
    "simhash": lambda docs, _: simhash.find_near_duplicate_groups(docs),
    "mixing": lambda docs, _: mixing.mix_sources(docs, exponent=1, epochs=12),
    "decontamination": lambda docs, data_dir: decontamination.flag_contaminated(
        docs, leaks(docs, data_dir)
    ),
    **{
        name: lambda docs, data_dir, stage=stage: stage(
            docs.sparkSession, docs, data_dir
        )
        for name, stage in STAGES
    },
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run each step on the edge-case and empty tables, and return the result futures and executed plans."""
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        labels=[(4, 1), (4, 0), (None, 1), (5, None)],
        benchmark=[(None, ITEM), (1, None)],
    )
    column_values = {
        **dict(zip(COLUMNS, zip(*ROWS))),
        **dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(ROWS)),
    }
    edge_case_df = spark.createDataFrame(
        pa.table({name: list(values) for name, values in column_values.items()})
    ).checkpoint()
    tables = {"odd": edge_case_df, "empty": read_table(spark, data_dir, "documents")}
    with executed_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {
            (name, kind): pool.submit(
                lambda step, docs: collect_sorted_by_id(step(docs, data_dir)),
                step,
                docs,
            )
            for name, step in STEPS.items()
            for kind, docs in tables.items()
        }
    return {**futures, "plans": plans}


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows(outcomes, name):
    assert outcomes[name, "empty"].result() == []


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(outcomes):
    assert len(outcomes["plans"]) > 100 and not re.search(
        UNSCALABLE_OPERATOR_PATTERN, "".join(outcomes["plans"])
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("site lines", "n_lines", [1, 0, 1, 3, 1, 1, 1, 1, 2]),
        ("quality", "score", [0.5] * 9),
        ("licences", "license", ["unknown"] * 8 + ["proprietary"]),
        ("repeats", "n_bytes", [len((row[1] or "").encode()) for row in ROWS[:6]]),
        ("language model", "n_known", [91, 1, 1, 1, 84, 84, 71, 71, 200_034]),
        (
            "line rules",
            "kept",
            [True, False, False, False, True, True, True, True, True],
        ),
        (
            "sanitizer",
            "sanitized",
            [
                ROWS[0][1],
                "",
                "",
                ROWS[3][1],
                *[COPIED.replace("a@example.org", "[EMAIL]")] * 2,
            ],
        ),
        ("strict sanitizer", "masks", [False] * 4 + [True] * 2 + [False] * 3),
        ("simhash", "component_id", [None, 1, 1, 1, 4, 4, 5, 5, 6]),
        ("simhash", "component_size", [1, 3, 3, 3, 2, 2, 1, 1, 1]),
        ("decontamination", "contaminated", [True, *[False] * 7, True]),
        (
            "line_dedup",
            "n_chars",
            [
                row[1] and len(row[1]) or (None if row[1] is None else 0)
                for row in ROWS[:6]
            ],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_edge_case_rows_produce_expected_values(outcomes, name, column, expected):
    rows = outcomes[name, "odd"].result()
    assert [row["doc_id"] for row in rows] == IDS
    assert [row[column] for row in rows[: len(expected)]] == expected


def test_duplicate_rows_are_treated_as_separate_copies(outcomes):
    assert [row["kept_text"] for row in outcomes["repeats", "odd"].result()[1:6]] == [
        "",
        "",
        ROWS[3][1],
        "",
        "",
    ]
    mixed = outcomes["mixing", "odd"].result()
    assert {row["doc_id"] for row in mixed} == set(IDS)
    assert [row["copy"] for row in mixed if row["doc_id"] == 4].count(0) == 2


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_classifier", IDS),
        ("line_dedup", IDS),
        ("simhash_near_dedup", [None, 1, 4, 5, 5, 6]),
        ("benchmark_decontamination", IDS[1:-1]),
    ],
)
def test_stage_preserves_input_columns(outcomes, name, ids):
    rows = outcomes[name, "odd"].result()
    assert [row["doc_id"] for row in rows] == ids
    assert all(
        tuple(row) == (*COLUMNS, *CONFLICTING_COLUMNS)
        and {row[column] for column in CONFLICTING_COLUMNS} == {"mine"}
        for row in rows
    )


@pytest.mark.parametrize(
    ("name", "replaced"),
    [
        ("site lines", "n_lines"),
        ("quality", "score"),
        ("licences", "license"),
        ("line rules", "Kept"),
        ("mixing", "copy"),
        ("source_mixing", "copy"),
    ],
)
def test_overwrites_only_columns_matching_output_names(outcomes, name, replaced):
    row = outcomes[name, "odd"].result()[0]
    assert [column for column in CONFLICTING_COLUMNS if row.get(column) != "mine"] == [
        replaced
    ]
