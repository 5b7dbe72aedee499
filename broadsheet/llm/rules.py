"""Sparse rule ensembles (RuleFit, Friedman and Popescu 2008) for binary classification.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
L1-regularized (lasso) logistic regression then fits all rule weights jointly and selects a sparse subset. The resulting
model is interpretable and compiles to a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

_THRESHOLDS_PER_FEATURE = 255
_LEARNING_RATE = 0.3
_ROW_SHARE_PER_TREE = 0.7
_LEAF_L2_PENALTY = 1.0
_LASSO_STEPS = 600


@dataclass(frozen=True, order=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def narrowed(self, condition: Condition) -> Rule:
        """Return a copy with ``condition`` added, replacing any looser one with the same feature and direction."""
        retained = (
            c
            for c in self.conditions
            if (c.feature, c.above) != (condition.feature, condition.above)
        )
        return Rule(tuple(sorted([*retained, condition])))

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Evaluate the rule on named feature arrays, or compile it to a predicate on a struct column."""
        masks = (
            (operator.gt if c.above else operator.le)(features[c.feature], c.threshold)
            for c in self.conditions
        )
        return reduce(operator.and_, masks)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds for label 1 are the ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = (f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def probability(self, features: Column) -> Column:
        """Build a native Spark expression for the probability of label 1, given a struct column of features."""
        terms = [F.lit(self.intercept)]
        terms += [
            F.when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise, since a chain of hundreds of additions is too deep for the optimizer.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + F.exp(-terms[0]))


@dataclass(frozen=True)
class RuleOptions:
    """Hyperparameters: number of ``trees``, maximum ``depth``, ``min_leaf`` rows per node and the L1 ``penalty``."""

    trees: int = 24
    depth: int = 3
    min_leaf: int = 3
    penalty: float = 1e-3


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds: midpoints between adjacent distinct values at evenly spaced quantiles."""
    distinct = np.unique(values)
    lower = np.unique(
        np.quantile(
            values, np.linspace(0, 1, _THRESHOLDS_PER_FEATURE + 1), method="lower"
        )
    )[:-1]
    return (lower + distinct[np.searchsorted(distinct, lower) + 1]) / 2


class _TreeGrower:
    """Gradient boosting with logistic loss on binned features, used only to extract the trees' decision paths."""

    def __init__(self, features: Features, labels: np.ndarray, options: RuleOptions):
        self._thresholds = {
            name: _thresholds(values) for name, values in features.items()
        }
        self._bins = {
            name: np.searchsorted(self._thresholds[name], values)
            for name, values in features.items()
        }
        self._features = features
        self._labels = labels
        self._options = options
        self._log_odds = np.full(len(labels), _prior_log_odds(labels))

    def paths(self) -> Iterator[Rule]:
        rng = np.random.default_rng(0)
        for _ in range(self._options.trees):
            probs = _logistic(self._log_odds)
            is_sampled = rng.random(len(self._labels)) < _ROW_SHARE_PER_TREE
            stats = (
                np.stack(
                    [self._labels - probs, probs * (1 - probs), np.ones(len(probs))]
                )
                * is_sampled
            )
            yield from self._grow(
                Rule(), np.arange(len(probs)), stats, self._options.depth
            )

    def _grow(
        self, path: Rule, rows: np.ndarray, stats: np.ndarray, depth: int
    ) -> Iterator[Rule]:
        """Grow a subtree and yield its paths. ``stats`` holds each row's negative gradient, Hessian and weight."""
        gain, feature, threshold = (
            max(self._splits(rows, stats[:, rows])) if depth else (0, "", 0)
        )
        if gain <= 0:
            gradient, hessian, _ = stats[:, rows].sum(axis=1)
            self._log_odds[rows] += (
                _LEARNING_RATE * gradient / (hessian + _LEAF_L2_PENALTY)
            )
            return
        for above in (False, True):
            child = path.narrowed(Condition(feature, above, threshold))
            yield child
            yield from self._grow(
                child,
                rows[(self._features[feature][rows] > threshold) == above],
                stats,
                depth - 1,
            )

    def _splits(
        self, rows: np.ndarray, stats: np.ndarray
    ) -> Iterator[tuple[float, str, float]]:
        """Yield ``(gain, feature, threshold)`` for the no-split baseline and for each feature's best split."""

        def score_leaf(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)

        yield 0.0, "", 0.0
        total = stats.sum(axis=1, keepdims=True)
        for feature, thresholds in self._thresholds.items():
            bins = self._bins[feature][rows]
            left = np.cumsum(
                [np.bincount(bins, stat, len(thresholds) + 1)[:-1] for stat in stats],
                axis=1,
            )
            is_valid = np.minimum(left[2], total[2] - left[2]) >= self._options.min_leaf
            if is_valid.any():
                gains = np.where(
                    is_valid,
                    score_leaf(left) + score_leaf(total - left) - score_leaf(total),
                    0,
                )
                yield float(gains.max()), feature, float(
                    np.median(thresholds[gains == gains.max()])
                )


def fit_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean logistic loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (FISTA, Beck and Teboulle 2009) on centred columns.
    """
    means = design_matrix.mean(axis=0, dtype=np.float32)
    centred = np.column_stack([np.ones(len(labels), np.float32), design_matrix - means])
    step = 4 * len(labels) / float(np.linalg.eigvalsh(centred.T @ centred)[-1])
    shrinkage = np.append(0, np.full(len(means), step * penalty))
    weights = lookahead = np.append(_prior_log_odds(labels), np.zeros(len(means)))
    for iteration in range(_LASSO_STEPS):
        errors = _logistic(centred @ lookahead.astype(np.float32)) - labels.astype(
            np.float32
        )
        updated = lookahead - step * (errors @ centred) / len(labels)
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return float(weights[0] - weights[1:] @ means), weights[1:]


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, options: RuleOptions = RuleOptions()
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. With fewer than two classes, return an intercept-only model."""
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(_prior_log_odds(labels), {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates = sorted(
        _TreeGrower(features, labels, options).paths(),
        key=lambda rule: -len(rule.conditions),
    )
    rules = list(
        {
            np.packbits(rule.holds(features)).tobytes(): rule for rule in candidates
        }.values()
    )
    design_matrix = (
        np.array([rule.holds(features) for rule in rules], bool)
        .reshape(-1, len(labels))
        .T
    )
    intercept, weights = fit_lasso(design_matrix, labels, options.penalty)
    selected_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept, {rules[index]: float(weights[index]) for index in selected_indices}
    )
