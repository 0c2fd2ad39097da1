"""Tests for redacting identifiers and quasi-identifiers. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from millrace.llm.sanitizer import RedactionPolicy, sanitize
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose
from tests.plans import executed_plans

pytestmark = pytest.mark.concurrent


def spans(row: dict, *kinds: str) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"] if span["kind"] in kinds]


def test_identifier_spans_match_reference(spark):
    rng = Random(4)
    fragments = [
        *(
            "a.b@example.org",
            "x@y",
            "@",
            "10.0.0.1",
            "256.1.1.1",
            "0255.1.1.01",
            "4111 1111 1111 1111",
            "4111-1111",
        ),
        *(
            "4111111111111112",
            "+1 (555) 010-9999",
            "+12",
            "😀",
            "é",
            ".",
            ".",
            "-",
            " ",
            " ",
            " ",
            "\n",
            "7",
            "00",
            "word",
        ),
    ]
    texts = [
        "a@b.c%d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)),
    ]
    rows = collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    expected = [plain.find_identifier_spans(text) for text in texts]
    assert [spans(row, "email", "ip", "card", "phone") for row in rows] == expected
    assert {kind for doc_spans in expected for kind, _, _ in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_generalises_or_redacts_quasi_identifiers_without_python_udfs(spark):
    pii_sentence = "The Zorblaxian quillmaker Ann Example is at ann@example.org"
    texts = [
        *(f"{prose(n, 5)} {pii_sentence}. {prose(-n, 5)}" for n in range(1, 9)),
        f"Zorblaxian. {prose(9, 300)} Write to ANN@example.org",
        *(f"The quiet {prose(n, 30)} is at home." for n in range(10, 400)),
        *["The sesquipedalian is at 10.0.0.1"] * 5,
        "+4111 1111 111@example.org",
    ]
    with executed_plans() as plans:
        rows = collect_sorted_by_id(
            sanitize(
                make_documents(spark, texts),
                RedactionPolicy(names=["ann example"], min_texts=2),
            )
        )
    assert not re.search("Python|Pandas|Arrow", "".join(plans))

    assert all(
        "The [TERM] qui* [NAME] is at [EMAIL]. " in row["sanitized"] for row in rows[:8]
    )
    assert [texts[0][start:end] for _, start, end in spans(rows[0], "term")] == [
        "Zorblaxian",
        "quillmaker",
    ]
    assert rows[8]["sanitized"] == f"[TERM]. {prose(9, 300)} Write to [EMAIL]"
    assert [(row["sanitized"], row["spans"]) for row in rows[9:-6]] == [
        (text, []) for text in texts[9:-6]
    ]
    assert [row["sanitized"] for row in rows[-2:]] == [
        "The sesquipedalian is at [IP]",
        "[PHONE]",
    ]


def test_masks_quasi_identifiers_regardless_of_distance_from_entity(spark):
    # The documents and email addresses are synthetic.
    body = "and so on " * 200
    pii_texts = [
        *(f"Zorblax {body}a{n} ann@example.org" for n in range(3)),
        *(f"Quillon {body}b{n} bob@example.org" for n in range(8)),
        *(f"{body}c{n} Quillon bob@example.org" for n in range(2)),
    ]
    rows = collect_sorted_by_id(
        sanitize(
            make_documents(spark, [*pii_texts, *["and so on"] * 100]),
            RedactionPolicy(min_texts=2),
        )
    )
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Zorblax|Quillon", "[TERM]", text))
        for text in pii_texts
    ]
    assert [row["sanitized"] for row in rows[: len(pii_texts)]] == expected


def test_masks_most_frequent_term_that_can_reach_threshold(spark):
    # The email address is synthetic. It is in 2 of 32 documents, so a co-occurring term in 8 scores exactly 0.5.
    texts = [
        *(f"ab cd {n} ann@example.org" for n in range(2)),
        *["ab cd"] * 6,
        "cd",
        *["other"] * 23,
    ]
    rows = collect_sorted_by_id(
        sanitize(
            make_documents(spark, texts), RedactionPolicy(threshold=0.5, min_texts=2)
        )
    )
    assert [row["sanitized"] for row in rows] == [
        "[TERM] cd 0 [EMAIL]",
        "[TERM] cd 1 [EMAIL]",
        *texts[2:],
    ]


def test_long_repetitive_inputs_run_in_linear_time(spark):
    texts = [
        "a" * 500_000 + " @ b@example.org",
        "1 " * 300_000 + "x.1",
        "b@" + "c." * 200_000 + "d",
    ]
    assert [
        row["sanitized"][-9:]
        for row in collect_sorted_by_id(
            sanitize(make_documents(spark, texts), RedactionPolicy(min_texts=2))
        )
    ] == ["@ [EMAIL]", "1 1 1 x.1", "[EMAIL]"]


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(threshold=0.7, min_texts=2)]
)
def test_masks_match_brute_force_cooccurrence_reference(spark, policy):
    rng = Random(8)

    def make_random_text() -> str:
        words = prose(rng.random(), rng.randrange(20, 700)).replace("ré", "😀").split()
        for person in rng.sample(range(12), rng.randrange(3)):
            attributes = [
                f"p{person}x",
                f"quill{person // 2}",
                f"{'ka' * 20}{person}",
                f"p{person}@example.org",
            ]
            words.insert(rng.randrange(len(words)), " ".join(rng.sample(attributes, 3)))
        return " ".join(words)

    def get_term_forms(term: re.Match) -> tuple[str, str]:
        return term[0].lower(), f"{term[0].lower()[:3]}*"

    texts = [make_random_text() for _ in range(150)]
    terms = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    mentions = [
        [
            (start, end, text[start:end])
            for _, start, end in plain.find_identifier_spans(text)
        ]
        for text in texts
    ]
    term_doc_freq = Counter(
        form
        for doc_terms in terms
        for form in {form for term in doc_terms for form in get_term_forms(term)}
    )
    entity_doc_freq = Counter(
        entity
        for doc_mentions in mentions
        for entity in {entity for _, _, entity in doc_mentions}
    )
    cooccurrences = defaultdict(set)
    for doc_id, doc_mentions in enumerate(mentions):
        for _, _, entity in doc_mentions:
            for term in terms[doc_id]:
                for form in get_term_forms(term):
                    cooccurrences[entity, form].add(doc_id)
    risky_pairs = {
        (entity, form)
        for (entity, form), doc_ids in cooccurrences.items()
        if len(doc_ids) >= policy.min_texts
        and 1
        + math.log(len(doc_ids) / term_doc_freq[form])
        / math.log(len(texts) / entity_doc_freq[entity])
        >= policy.threshold
    }

    def compute_expected(doc_id: int) -> str:
        masks = [(start, end, "[EMAIL]") for start, end, _ in mentions[doc_id]]
        for term in terms[doc_id]:
            word, stem = get_term_forms(term)
            disclosed_entities = [
                entity
                for _, _, entity in mentions[doc_id]
                if (entity, word) in risky_pairs
            ]
            if disclosed_entities and not any(
                start <= term.start() < end for start, end, _ in mentions[doc_id]
            ):
                is_stem_safe = len(word) > 3 and not any(
                    (entity, stem) in risky_pairs for _, _, entity in mentions[doc_id]
                )
                masks.append((*term.span(), stem if is_stem_safe else "[TERM]"))
        result = texts[doc_id]
        for start, end, mask in sorted(masks, reverse=True):
            result = result[:start] + mask + result[end:]
        return result

    expected = list(map(compute_expected, range(len(texts))))
    assert [
        row["sanitized"]
        for row in collect_sorted_by_id(sanitize(make_documents(spark, texts), policy))
    ] == expected
    assert "[TERM]" in "".join(expected) and "*" in "".join(expected)


def test_masks_long_logs_sharing_thousands_of_ip_addresses(spark):
    logs = [
        " ".join(f"é{day} zorblax 10.0.{n % 200}.{n % 11}" for n in range(10_000))
        for day in (1, 2)
    ]
    rows = collect_sorted_by_id(
        sanitize(
            make_documents(spark, [*logs, "Nothing here."]),
            RedactionPolicy(min_texts=2),
        )
    )
    assert [row["sanitized"] for row in rows[:2]] == [
        " ".join([f"é{day} [TERM] [IP]"] * 10_000) for day in (1, 2)
    ]


def test_masks_name_next_to_single_occurrence_email(spark):
    texts = [
        "Write to Zorblax Quillon at zq@example.org",
        *["Write to the quiet people at home"] * 9,
        None,
    ]
    actual = [
        row["sanitized"]
        for row in collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    ]
    assert actual == ["Write to [TERM] qui* at [EMAIL]", *texts[1:-1], ""]


def test_large_member_directory_avoids_entity_term_pair_explosion(spark):
    entries = [f"member{n} at p{n}@example.org" for n in range(4000)]
    texts = [" ".join(entries), *entries, *(f"member{n} at home" for n in range(4000))]
    actual = [
        row["sanitized"]
        for row in collect_sorted_by_id(sanitize(make_documents(spark, texts)))
    ]
    assert actual == [
        " ".join(["mem* at [EMAIL]"] * 4000),
        *["mem* at [EMAIL]"] * 4000,
        *texts[4001:],
    ]
