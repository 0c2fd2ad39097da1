"""Tests that the rule ensemble tolerates label noise, stays sparse and compiles to an equivalent Spark expression."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest

from millrace.llm.rule_ensemble import (
    _evaluate_rule,
    _tree_paths,
    fit_quality_rules,
    lasso_logistic,
    score_quality,
)
from millrace.llm.statistics import STATISTICS, text_statistics
from tests.llm.corpus import collect_sorted_by_id, make_documents, junk, prose

QUALITY_LABELS = [n % 5 > 0 for n in range(900)]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        [
            (prose if label else junk)(n, 20 + n % 170)
            for n, label in enumerate(QUALITY_LABELS)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for the first 600 documents, with one in 41 deliberately flipped."""
    rows = [(n, int(QUALITY_LABELS[n] != (n % 41 == 0))) for n in range(600)] + [
        (None, 0),
        (700, None),
        (701, 7),
        (10**6, 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_rules(docs, labels)


def test_classifies_held_out_documents(docs, model):
    held_out_rows = collect_sorted_by_id(score_quality(docs, model))[600:]
    assert (
        np.mean(
            [
                row["predicted"] == label
                for row, label in zip(held_out_rows, QUALITY_LABELS[600:])
            ]
        )
        >= 0.99
    )
    assert 0 < len(model.weights) < 40 and " if " in str(model)


def test_compiled_expression_matches_rules(docs, model):
    for row in collect_sorted_by_id(
        score_quality(docs, model).withColumn("statistics", text_statistics())
    ):
        matched_weights = (
            weight
            for rule, weight in model.weights.items()
            if all(
                condition.test(row["statistics"][condition.statistic])
                for condition in rule
            )
        )
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )


def test_capped_sample_is_independent_of_partitioning_and_duplicates(docs, labels):
    model_from_duplicates = fit_quality_rules(
        docs.union(docs).repartition(5), labels.union(labels), max_rows=200, trees=4
    )
    assert model_from_duplicates == fit_quality_rules(
        docs, labels, max_rows=200, trees=4
    )


def test_single_class_labels_produce_no_rules(docs, labels):
    model = fit_quality_rules(docs, labels.where("quality = 1"))
    assert not model.weights and model.intercept > 5


def fit_reference_tree(
    features, residual, rows: list[int], depth: int, min_leaf: int
) -> list[tuple[list[int], bool]]:
    """Fit a regression tree by exhaustive squared-error split search and return (row indices, is_leaf) per node."""
    splits = [
        (
            [row for row in rows if column[row] <= low],
            [row for row in rows if column[row] >= high],
        )
        for column in features.T
        for low, high in pairwise(sorted(set(column[rows])))
    ]
    valid_splits = [
        split for split in splits if depth and min(map(len, split)) >= min_leaf
    ]
    best_split = min(
        valid_splits,
        key=lambda split: sum(len(child) * residual[child].var() for child in split),
        default=(),
    )
    descendants = (
        node
        for child in best_split
        for node in fit_reference_tree(features, residual, child, depth - 1, min_leaf)
    )
    return [(rows, not best_split), *descendants]


@pytest.mark.parametrize("seed", range(3))
def test_tree_paths_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 9, (300, len(STATISTICS))).astype(float)
    residual = features[:, 0] + 3 * (features[:, 1] > 5) + rng.normal(size=300)
    paths = list(_tree_paths(features, residual, (), 4, 12))
    nodes = [
        (np.flatnonzero(_evaluate_rule(rule, features)).tolist(), is_leaf)
        for rule, is_leaf in paths
    ]
    assert (
        nodes == fit_reference_tree(features, residual, list(range(300)), 4, 12)
        and len(nodes) > 15
    )
    assert all(
        len({(condition.statistic, condition.above) for condition in rule}) == len(rule)
        for rule, _ in paths
    )


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.3
    target = (
        rng.random(2000) < 1 / (1 + np.exp(1 - features[:, :2] @ [3, -2]))
    ).astype(float)
    intercept, weights = lasso_logistic(features, target, 0.01)
    gradient = (
        (target - 1 / (1 + np.exp(-intercept - features @ weights))) @ features / 2000
    )
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) < 6
    assert gradient[weights != 0] == pytest.approx(
        0.01 * np.sign(weights[weights != 0]), abs=2e-4
    )
    assert (np.abs(gradient) < 0.0102).all()
