"""Tests that SimHash tiling finds every near-duplicate pair and that groups are full connected components."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from millrace.llm import simhash
from millrace.llm.components import connected_components
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_documents, prose
from tests.tables import collect_rows

pytestmark = pytest.mark.concurrent


def make_near_duplicate_chains() -> list[str | None]:
    """Build chains of texts that differ by one word per step, plus exact duplicates and short or blank texts."""
    rng = Random(5)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É a",
        "é a",
        "a b c d",
        "a b c d e",
        "a\xa0b c d e",
    ]
    for chain in range(6):
        words = prose(chain, 250).split()
        for step in range(25):
            words[rng.randrange(len(words))] = f"new{step}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts + texts[:20]


def test_groups_match_all_pairs_reference(spark):
    texts = make_near_duplicate_chains()
    rows = collect_sorted_by_id(
        simhash.find_near_duplicate_groups(make_documents(spark, texts), tile_size=2)
    )
    fingerprints = dict(enumerate(map(plain.fingerprint, texts)))
    assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in rows} == fingerprints
    groups = plain.group_by_hamming_distance(fingerprints, 4)
    assert {row["doc_id"]: row["component_id"] for row in rows} == groups
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 4
        for doc_id, root_id in groups.items()
    )
    deduplicated_df = simhash.drop_near_duplicates(make_documents(spark, texts))
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        set(groups.values())
    )


@pytest.mark.parametrize(("tile_size", "compared_share"), [(500, 0.65), (2, 0.25)])
def test_candidate_tiles_cover_all_close_pairs_and_prune_comparisons(
    spark, tile_size, compared_share
):
    rng = Random(6)
    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *base_fingerprints,
        *(
            value ^ sum(1 << bit for bit in rng.sample(range(64), 4))
            for value in base_fingerprints
        ),
    }
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    candidate_pairs = [
        frozenset((a % 2**64, b % 2**64))
        for left, right in simhash.candidate_tile_pairs(
            fingerprints_df, 4, tile_size
        ).collect()
        for a, b in (
            combinations(left, 2)
            if right is None
            else ((a, b) for a in left for b in right)
        )
    ]
    assert {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    } <= set(candidate_pairs)
    assert (
        len(candidate_pairs)
        == len(set(candidate_pairs))
        < compared_share * len(fingerprints) ** 2 / 2
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = Random(7).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
