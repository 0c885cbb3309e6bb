"""A sparse rule ensemble classifier that Spark evaluates as a single column expression.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): the decision paths
of shallow boosted trees are the candidate rules, and a lasso selects a small subset of them.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NUM_TREES = 40
_MAX_DEPTH = 3
_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 2

# The lasso stops when no weight changes by more than the tolerance, or at the iteration limits.
_TOLERANCE = 1e-3
_MAX_NEWTON_STEPS = 25
_MAX_SWEEPS = 30

# Maximum number of rules with identical coverage that share a weight.
_MAX_EQUIVALENT_RULES = 7


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features indexed by name: a dict of arrays or a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced tree, as chaining hundreds nests too deeply for Spark's analyzer."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds of label 1 are `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct of the features used by the rules."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_pairwise_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary labels, given a matrix with one named column per feature.

    A higher `penalty` selects fewer rules. Unless both classes are present, the model has only an
    intercept: the observed log odds, smoothed with a prior of three positives and one negative.
    """
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        return RuleEnsemble(
            math.log((num_positives + 3) / (len(labels) - num_positives + 1)), {}
        )

    columns = dict(zip(feature_names, np.ascontiguousarray(features.T)))
    rules_by_mask: dict[bytes, set[Rule]] = defaultdict(set)
    for path in _boosted_paths(columns, labels, np.random.default_rng(seed)):
        rules_by_mask[_evaluate_rule(path, columns).tobytes()].add(tuple(sorted(path)))
    rule_masks = [
        np.ones(len(labels), bool),
        *(np.frombuffer(mask, bool) for mask in rules_by_mask),
    ]
    intercept, *weights = _lasso_logistic(
        np.array(rule_masks, float), labels, penalty
    ).tolist()

    # Rules with identical coverage are indistinguishable in training, and any one may fit by chance.
    # Split the weight among those with the largest margins so that none dominates on unseen data.
    rule_weights = {}
    for rules, weight in zip(rules_by_mask.values(), weights):
        if weight:
            top_rules = sorted(rules, key=lambda rule: (-_margin(rule, columns), rule))[
                :_MAX_EQUIVALENT_RULES
            ]
            rule_weights |= dict.fromkeys(top_rules, weight / len(top_rules))
    return RuleEnsemble(intercept, rule_weights)


def _margin(rule: Rule, columns: dict[str, np.ndarray]) -> float:
    """Return the closest example's distance to the rule's boundary, in standard deviations."""
    signed_distances = [
        (columns[feature] - threshold)
        * (1 if is_above else -1)
        / columns[feature].std()
        for feature, is_above, threshold in rule
    ]
    return float(np.abs(np.min(signed_distances, axis=0)).min())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _boosted_paths(
    columns: dict[str, np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the features, and yield every decision path."""
    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(_NUM_TREES):
        probs = _sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(list(columns))[
            : (len(columns) + 1) // 2
        ].tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, indices = stack.pop()
            splits = [
                (*_best_split(columns[name][indices], residuals[indices]), name)
                for name in (feature_subset if len(path) < _MAX_DEPTH else ())
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain < 1e-9:
                leaf_value = residuals[indices].sum() / (hessians[indices].sum() + 1)
                log_odds[indices] += _LEARNING_RATE * leaf_value
                continue
            for is_above in (False, True):
                condition = Condition(name, is_above, threshold)
                yield (*path, condition)
                stack.append(
                    ((*path, condition), indices[condition.holds(columns)[indices]])
                )


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain and threshold of the split that reduces squared error the most."""
    order = np.argsort(values)
    values = values[order]
    prefix_sums = np.cumsum(residuals[order] - residuals.mean())
    # Do not split between values that differ only by floating-point error.
    left_sizes = (
        np.flatnonzero(~np.isclose(values[1:], values[:-1], rtol=1e-9, atol=0)) + 1
    )
    left_sizes = left_sizes[
        np.minimum(left_sizes, len(values) - left_sizes) >= _MIN_LEAF_SIZE
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    gains = (
        prefix_sums[left_sizes - 1] ** 2
        * len(values)
        / (left_sizes * (len(values) - left_sizes))
    )
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _lasso_logistic(
    rule_masks: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-penalised logistic regression using Newton steps solved by coordinate descent.

    Returns one weight per row of `rule_masks`. The first row is the unpenalised intercept. A full
    step can overshoot when the classes are nearly separable, so it is halved until the loss falls.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = weights @ rule_masks
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.mean() + penalty * np.abs(weights[1:]).sum()

    weights = np.zeros(len(rule_masks))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(weights @ rule_masks)
        gradient = rule_masks @ (probs - labels) / len(labels)
        scaled = rule_masks * np.sqrt(np.maximum(probs * (1 - probs), 1e-3))
        hessian = scaled @ scaled.T / len(labels)
        prev_weights = weights.copy()
        for _ in range(_MAX_SWEEPS):
            for i, curvature in enumerate(hessian.diagonal()):
                raw_update = weights[i] * curvature - gradient[i]
                soft_thresholded = max(abs(raw_update) - (penalty if i else 0), 0)
                weight = (
                    math.copysign(soft_thresholded, raw_update) / curvature
                    if soft_thresholded
                    else 0.0
                )
                if weight != weights[i]:
                    gradient += (weight - weights[i]) * hessian[i]
                    weights[i] = weight
        while (
            compute_loss(weights) > compute_loss(prev_weights)
            and np.abs(weights - prev_weights).max() >= _TOLERANCE
        ):
            weights = (weights + prev_weights) / 2
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
