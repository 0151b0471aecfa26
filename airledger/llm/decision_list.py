"""Ordered threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time by FOIL gain, then pruned to the
prefix that scores best on the held-out third. The examples it covers are removed and the next rule
is learned from the remainder, until no reliable rule is found.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """Comparison of a statistic with a threshold: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Check whether the statistic's value satisfies the condition."""
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]
Examples = dict[str, np.ndarray]


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null if no rule matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        predicate = F.lit(True)
        for condition in rule:
            predicate &= condition.holds(F.col(condition.statistic))
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> list[Rule]:
    """Learn rules that match the examples where ``labels`` is true. Examples must be in random order.

    A rule is accepted if its precision on the holdout set is at least ``min_precision``
    and its true positives, as a fraction of all examples, reach ``min_support``.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while True:
        holdout = _holdout_mask(remaining & labels) | _holdout_mask(remaining & ~labels)
        rule = _prune_rule(
            _grow_rule(examples, labels, remaining & ~holdout),
            examples,
            labels,
            holdout,
        )
        covered = _coverage_mask(rule, examples, remaining)
        holdout_labels = labels[covered & holdout]
        is_reliable = (
            rule and len(holdout_labels) and holdout_labels.mean() >= min_precision
        )
        if not is_reliable or (covered & labels).mean() < min_support:
            return rules
        rules.append(rule)
        remaining &= ~covered


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (mask.cumsum() % 3 == 2)


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples[condition.statistic]) for condition in rule)]
    )


def _grow_rule(examples: Examples, labels: np.ndarray, mask: np.ndarray) -> Rule:
    rule = ()
    while labels[mask].any() and not labels[mask].all():
        splits = (
            _find_best_split(name, values[mask], labels[mask])
            for name, values in examples.items()
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        mask = _coverage_mask(rule, examples, mask)
    return rule


def _find_best_split(
    statistic: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best split's FOIL gain, the normalized gap around its threshold (a tie-breaker) and its condition."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = labels[order].cumsum()
    split_indices = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_indices):
        return 0, 0, None
    true_positives = np.stack(
        [cum_positives[split_indices], cum_positives[-1] - cum_positives[split_indices]]
    )
    sizes = np.stack([split_indices + 1, len(values) - split_indices - 1])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / sizes / labels.mean()
    )
    above, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[split_indices[best] : split_indices[best] + 2]
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(statistic, bool(above), float(low + high) / 2),
    )


def _prune_rule(
    rule: Rule, examples: Examples, labels: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes holdout accuracy."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = labels[_coverage_mask(prefix, examples, holdout)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (rule[: length + 1] for length in range(len(rule))),
        key=score_prefix,
        default=(),
    )
