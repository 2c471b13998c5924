"""A sparse ensemble of rules for yes-or-no labels, compiled into a Spark column.

Shallow boosted trees propose conditions on numeric columns: every path from a
root to a node is a conjunction of thresholds.  A logistic regression with a
lasso penalty weighs the rules and sets most weights to zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    column: int
    above: bool  # greater than the threshold, or else at most as great
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log odds of a yes: ``base`` plus the weights of the rules that hold."""

    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    base: float

    def score(self) -> Column:
        """The probability of a yes, from the columns the ensemble was fitted on."""
        terms = [F.when(self._holds(rule), w).otherwise(0.0) for rule, w in zip(self.rules, self.weights)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.base))))

    def _holds(self, rule: Rule) -> Column:
        return reduce(and_, [F.col(self.columns[c.column]) > c.threshold if c.above else F.col(self.columns[c.column]) <= c.threshold for c in rule])


def _satisfied(values: np.ndarray, rule: Rule) -> np.ndarray:
    return np.all([(values[:, c.column] > c.threshold) == c.above for c in rule], axis=0)


def _paths(values: np.ndarray, cuts: list[np.ndarray], pull: np.ndarray, rows: np.ndarray, depth: int, path: Rule, step: np.ndarray) -> list[Rule]:
    """Grow a tree on ``rows`` towards ``pull``; fill ``step`` with its leaves' means and return all paths."""
    best = (1e-9, None)
    total, n = pull[rows].sum(), len(rows)
    if depth and n >= 20:
        for column, thresholds in enumerate(cuts):
            place = np.searchsorted(thresholds, values[rows, column], "left")
            sums = np.cumsum(np.bincount(place, pull[rows], len(thresholds) + 1))[:-1]
            counts = np.cumsum(np.bincount(place, minlength=len(thresholds) + 1))[:-1]
            enough = (counts >= 10) & (n - counts >= 10)
            gain = np.where(enough, sums**2 / np.maximum(counts, 1) + (total - sums) ** 2 / np.maximum(n - counts, 1) - total**2 / n, 0)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), Condition(column, True, float(thresholds[gain.argmax()])))
    split = best[1]
    if split is None:
        step[rows] = total / max(1, n)
        return []
    above = values[rows, split.column] > split.threshold
    found = []
    for side, part in ((True, rows[above]), (False, rows[~above])):
        longer = (*path, Condition(split.column, side, split.threshold))
        found += [longer, *_paths(values, cuts, pull, part, depth - 1, longer, step)]
    return found


def fit_rules(
    values: np.ndarray,
    labels: np.ndarray,
    columns: Sequence[str],
    trees: int = 24,
    depth: int = 3,
    penalty: float = 2e-3,
    steps: int = 400,
    seed: int = 5,
) -> RuleEnsemble:
    """Fit on one row of ``values`` per example; without examples of both labels the score is their share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(tuple(columns), (), (), base)
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(values[:, c], np.linspace(0.01, 0.99, 50))) for c in range(values.shape[1])]
    odds, rules = np.full(len(labels), base), {}
    for _ in range(trees):
        pull = labels - 1 / (1 + np.exp(-odds))
        step = np.zeros(len(labels))
        rows = np.sort(rng.choice(len(labels), max(1, len(labels) // 2), replace=False))
        rules |= dict.fromkeys(_paths(values, cuts, pull, rows, depth, (), step))
        odds += 2 * step
    held = {}  # of rules that hold for the same examples, the first
    for rule in rules:
        held.setdefault(_satisfied(values, rule).tobytes(), rule)
    rules = list(held.values())
    matrix = np.column_stack([_satisfied(values, r) for r in rules]).astype(np.float32)

    # Accelerated proximal gradient: a descent step, then shrinking by the penalty.
    rate = 4 / max(1e-9, np.linalg.norm(matrix, 2) ** 2 / len(labels) + 1)
    weights = ahead = np.zeros(len(rules))
    shift = ahead_shift = base
    for t in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(matrix @ ahead + ahead_shift))) - labels
        moved = ahead - rate * (error @ matrix) / len(labels)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_shift = ahead_shift - rate * error.mean()
        pace = (t - 1) / (t + 2)
        ahead, ahead_shift = new + pace * (new - weights), new_shift + pace * (new_shift - shift)
        weights, shift = new, new_shift
    kept = np.flatnonzero(np.abs(weights) > 1e-3)
    return RuleEnsemble(tuple(columns), tuple(rules[i] for i in kept), tuple(float(weights[i]) for i in kept), float(shift))
