"""Tests for source mixing: Poisson sampling at per-source rates, followed by a global shuffle."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from millrace.llm import mixing
from millrace.llm.mixing import mix_sources
from tests.llm.corpus import make_documents
from tests.plans import executed_plans

SOURCES = (
    ["web"] * 4000 + ["books"] * 500 + [None] * 100 + ["rare"] * 2 + ["unwanted"] * 50
)
WEIGHTS = {"web": 2, "books": 3, None: 1, "rare": 4, "absent": 9}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        [f"{n:06d}" * (1 + (source == "books")) for n, source in enumerate(SOURCES)],
        source=SOURCES,
    )


def poisson_quantile(probability: float, rate: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_target_weights(docs):
    with executed_plans() as plans:
        mixed = mix_sources(docs, WEIGHTS).toArrow().to_pylist()
    assert not re.search("Python|Pandas|Arrow", "".join(plans))

    rates = {row["source"]: row["rate"] for row in mixed}
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(0), "doc_id", "text")
    ).collect()
    expected_counts = {
        doc_id: poisson_quantile(row_hash % 2**64 / 2**64, rates[source])
        for doc_id, source, row_hash in hashed_rows
        if source in rates
    }
    assert sorted((row["doc_id"], row["copy"]) for row in mixed) == [
        (doc_id, k)
        for doc_id in sorted(expected_counts)
        for k in range(expected_counts[doc_id])
    ]
    assert rates["rare"] > 1000

    source_sizes = Counter()
    for row in mixed:
        source_sizes[row["source"]] += len(row["text"])
    assert source_sizes.total() == pytest.approx(6 * (len(SOURCES) + 500), rel=0.05)
    assert {
        source: size / source_sizes.total() for source, size in source_sizes.items()
    } == pytest.approx({"web": 0.2, "books": 0.3, None: 0.1, "rare": 0.4}, abs=0.025)


def test_order_is_globally_shuffled_and_depends_only_on_seed(docs):
    def collect_mixed_ids(df, **options):
        return mix_sources(df, **options).toArrow()["doc_id"].to_pylist()

    ids = collect_mixed_ids(docs)
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.05
    assert (
        ids
        == collect_mixed_ids(docs.repartition(7), broadcast_cells=0)
        != collect_mixed_ids(docs, seed=1)
    )


def test_range_partitions_are_balanced_and_scale_with_output_size(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BYTES_PER_PARTITION", 5000)
    mixed = (
        mix_sources(docs, epochs=2)
        .withColumn("partition", spark_partition_id())
        .toArrow()
    )
    shuffle_keys = mixed["shuffle_key"].to_pylist()
    partition_sizes = Counter(mixed["partition"].to_pylist())
    assert shuffle_keys == sorted(shuffle_keys)
    assert len(partition_sizes) == math.ceil(2 * 6 * (len(SOURCES) + 500) / 5000)
    assert max(partition_sizes.values()) < 1.3 * min(partition_sizes.values())


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
