"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees generate candidate rules over text statistics, lasso regression selects a sparse subset,
and the model is compiled into a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, exp, inline, lit, xxhash64

from millrace.functions.columns import with_pushdown_barrier
from millrace.llm.frames import sample_by_hash, stash_columns, restore_columns
from millrace.llm.statistics import STATISTICS, text_statistics

ROWS_PER_TREE = 4000
LEARNING_RATE = 0.3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on one text statistic."""

    statistic: str
    above: bool
    threshold: float

    def test(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on values of its statistic."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Compile the model into an expression over a struct of statistics."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches_rule = reduce(
                operator.and_,
                (condition.test(statistics[condition.statistic]) for condition in rule),
            )
            terms.append(matches_rule.cast("double") * weight)
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f} always", *rule_lines])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents that ``labels`` (``doc_id``, ``quality``) marks as 1 (good) or 0.

    At most ``max_rows`` labelled documents are sampled by ID hash; only their statistics are collected to the
    driver. ``l1_penalty`` is the regularisation strength, and is divided by the square root of the sample size.

    Null IDs and labels other than 0 or 1 are ignored, duplicate rows count once, and conflicting labels are
    averaged. With only one class the model has no rules; with no labels it always scores 0.5.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    sampled_targets = sample_by_hash(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"),
        xxhash64("doc_id"),
        max_rows,
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_targets), "doc_id")
        .select("doc_id", "target", inline(array(text_statistics())))
        .distinct()
        .orderBy("doc_id", *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    target = sample["target"].to_numpy()
    prior_log_odds = float(np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5)))
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    rules = (
        _propose_rules(features, target, prior_log_odds, trees, max_depth)
        if len(np.unique(target)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior_log_odds, {})
    rule_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = lasso_logistic(
        rule_matrix, target, l1_penalty / np.sqrt(len(target))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty,
    and long texts are not truncated. Existing ``score`` and ``predicted`` columns are overwritten.
    Requires no shuffle. Empty input produces empty output.
    """
    with_stats = stash_columns(
        docs, with_pushdown_barrier(text_statistics()).alias("statistics")
    )
    scored = with_stats.withColumn("score", model.probability(col("statistics")))
    return restore_columns(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def lasso_logistic(
    features: np.ndarray, target: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus ``l1_penalty`` times the weights' L1 norm, and return the intercept and weights.

    Each Newton step solves its penalised quadratic by coordinate descent, which yields exact zeros.
    """
    features = features.astype(np.float32)
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        predicted = _sigmoid(intercept + features @ weights.astype(np.float32))
        curvature = (
            np.maximum(predicted * (1 - predicted), 0.01) / len(target)
        ).astype(np.float32)
        residual = ((target - predicted) / len(target)).astype(np.float32)
        weighted_mean = curvature @ features / curvature.sum()
        scaled = features - weighted_mean
        neg_gradient = (residual @ scaled).astype(float)
        scaled *= np.sqrt(curvature)[:, None]
        weight_step = (
            _coordinate_descent(
                (scaled.T @ scaled).astype(float), neg_gradient, weights, l1_penalty
            )
            - weights
        )
        intercept_step = float(
            residual.sum() / curvature.sum() - weighted_mean @ weight_step
        )
        intercept = intercept + intercept_step
        weights = weights + weight_step
        if max(abs(intercept_step), np.abs(weight_step).max()) < 1e-3:
            break
    return intercept, weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalty: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(100):
        previous_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > l1_penalty)):
            rho = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = (rho - min(max(rho, -l1_penalty), l1_penalty)) / hessian[j, j]
            neg_gradient -= hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights


def _propose_rules(
    features: np.ndarray,
    target: np.ndarray,
    prior_log_odds: float,
    trees: int,
    max_depth: int,
) -> list[Rule]:
    """Extract candidate rules from boosted tree paths, keeping the shortest of any that match the same rows."""
    rng = np.random.default_rng(0)
    logits = np.full(len(target), prior_log_odds)
    rules_by_mask: dict[bytes, Rule] = {}
    for _ in range(trees):
        sample_indices = rng.permutation(len(target))[
            : min(ROWS_PER_TREE, len(target) * 3 // 4)
        ]
        predicted = _sigmoid(logits[sample_indices])
        residual = target[sample_indices] - predicted
        for rule, is_leaf in _tree_paths(
            features[sample_indices],
            residual,
            (),
            max_depth,
            max(3, len(sample_indices) // 200),
        ):
            rule_mask = _evaluate_rule(rule, features)
            if rule:
                key = np.packbits(rule_mask).tobytes()
                rules_by_mask[key] = min(rules_by_mask.get(key, rule), rule, key=len)
            if is_leaf:
                in_leaf = rule_mask[sample_indices]
                curvature = (predicted * (1 - predicted))[in_leaf].sum()
                logits[rule_mask] += (
                    LEARNING_RATE * residual[in_leaf].sum() / (curvature + 1)
                )
    return list(rules_by_mask.values())


def _tree_paths(
    features: np.ndarray,
    residual: np.ndarray,
    path: Rule,
    max_depth: int,
    min_samples_leaf: int,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a least-squares regression tree below ``path``, yielding ``(path, is_leaf)`` for each node."""
    split = (
        _best_split(features, residual, min_samples_leaf)
        if max_depth and len(residual) >= 2 * min_samples_leaf
        else None
    )
    yield path, split is None
    if split is not None:
        feature_index, threshold = split
        for above in (False, True):
            condition = Condition(STATISTICS[feature_index], above, threshold)
            child_mask = condition.test(features[:, feature_index])
            other_conditions = (
                other
                for other in path
                if (other.statistic, other.above) != (condition.statistic, above)
            )
            child_path = tuple(sorted([*other_conditions, condition]))
            yield from _tree_paths(
                features[child_mask],
                residual[child_mask],
                child_path,
                max_depth - 1,
                min_samples_leaf,
            )


def _best_split(
    features: np.ndarray, residual: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    order = np.argsort(features, axis=0)
    sorted_features = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, len(residual))[:, None]
    n_right = len(residual) - n_left
    gain = np.cumsum((residual - residual.mean())[order], axis=0)[:-1] ** 2 / (
        n_left * n_right
    )
    gain *= (sorted_features[1:] - sorted_features[:-1] > 1e-9) & (
        np.minimum(n_left, n_right) >= min_samples_leaf
    )
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (int(column), float(sorted_features[row : row + 2, column].mean()))
        if gain[row, column] > 1e-12
        else None
    )


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    masks = (
        condition.test(features[:, STATISTICS.index(condition.statistic)])
        for condition in rule
    )
    return reduce(operator.and_, masks, np.ones(len(features), bool))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
