"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

MAX_RULES = 30
MAX_CONDITIONS = 4
MIN_SUPPORT = 2


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered rule list that classifies each row by its first matching rule, falling back to `default`."""

    rules: Sequence[Rule]
    default: bool

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the `verdict` and the matching `rule` as text (null if none matches)."""

        def build_result(verdict: bool, rule_text: str | None) -> Column:
            return struct(
                lit(verdict).alias("verdict"),
                lit(rule_text).cast("string").alias("rule"),
            )

        fallback = build_result(self.default, None)
        case_expr = when(lit(False), fallback)
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.covers(features), build_result(rule.verdict, str(rule))
            )
        return case_expr.otherwise(fallback)

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"if {rule}: {rule.verdict}" for rule in self.rules),
                f"otherwise: {self.default}",
            ]
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    default: bool,
    error_cost: float = 1.0,
) -> DecisionList:
    """Learn rules for rows whose label isn't `default`. A false positive costs `error_cost` false negatives.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third. Training stops early
    when three consecutive grow/prune splits yield no rule whose gain outweighs its cost.
    """
    is_positive = labels != default
    weights = np.where(is_positive, 1.0, -error_cost)
    uncovered = np.ones(len(labels), bool)
    rules: list[Rule] = []
    failures = 0
    while len(rules) < MAX_RULES and failures < 3 and (is_positive & uncovered).any():
        rank_in_class = np.where(
            is_positive,
            np.cumsum(is_positive & uncovered),
            np.cumsum(~is_positive & uncovered),
        )
        prune_mask = uncovered & (rank_in_class % 3 == failures)
        conditions = _grow_rule(features, weights, uncovered & ~prune_mask)
        candidates = [
            Rule(conditions[:length], not default)
            for length in range(1, len(conditions) + 1)
        ]
        rule = _prune_rule(candidates, features, weights, prune_mask, uncovered)
        if rule is None:
            failures += 1
        else:
            rules.append(rule)
            uncovered &= ~rule.covers(features)
            failures = 0
    return DecisionList(tuple(rules), default)


def _grow_rule(
    features: Mapping[str, np.ndarray], weights: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers only rows with positive `weights`."""
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS
        and (weights[mask] > 0).any()
        and (weights[mask] < 0).any()
    ):
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], weights[mask])
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[:2])[2])
        mask = mask & conditions[-1].holds(features)
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, normalized margin, condition) for the split with the highest FOIL gain in each direction."""
    unique_values, value_indexes = np.unique(values, return_inverse=True)
    positives, totals = (
        np.cumsum(np.bincount(value_indexes, w))
        for w in (weights.clip(0), np.abs(weights))
    )
    sides = {
        False: (positives[:-1], totals[:-1]),
        True: (positives[-1] - positives[:-1], totals[-1] - totals[:-1]),
    }
    splits = []
    for above, (side_positives, side_totals) in sides.items():
        gains = side_positives * np.log(
            np.maximum(side_positives, 1) / side_totals * totals[-1] / positives[-1]
        )
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() : gains.argmax() + 2]
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Condition(feature, above, float(low + high) / 2),
                )
            )
    return splits


def _prune_rule(
    candidates: list[Rule],
    features: Mapping[str, np.ndarray],
    weights: np.ndarray,
    prune_mask: np.ndarray,
    mask: np.ndarray,
) -> Rule | None:
    """Return the best candidate on `prune_mask`, or None if it scores too low.

    Ties are broken by the score on all rows in `mask`, then by shortest rule.
    """

    def score_rule(rule: Rule) -> tuple[float, float]:
        gains = weights * rule.covers(features)
        return gains[prune_mask].sum(), gains[mask].sum()

    best_rule = max(candidates, key=score_rule, default=None)
    if best_rule is None:
        return None
    prune_score, total_score = score_rule(best_rule)
    return best_rule if prune_score >= 0 and total_score >= MIN_SUPPORT else None
