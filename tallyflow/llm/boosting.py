"""Gradient-boosted trees over yes-or-no features, fitted to counts and compiled to a column.

Rows with the same features are the same to a tree, so a table of feature combinations with
their counts carries all that fitting needs.  Its size is bounded by the features, not by
the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 12
RATE = 0.5
# Added to the weight of a leaf, so that a few rows cannot fix its value.
SMOOTHING = 1.0


@dataclass(frozen=True)
class Combination:
    """``rows`` rows with features ``bits``, ``positives`` of them positive."""

    bits: int
    rows: int
    positives: int


@dataclass(frozen=True)
class Tree:
    """Tests ``first``, then ``second[answer]``; ``values`` are those of no-no, no-yes, yes-no, yes-yes."""

    first: int
    second: tuple[int, int]
    values: tuple[float, float, float, float]

    def value(self, bits: int) -> float:
        a = bits >> self.first & 1
        return self.values[2 * a + (bits >> self.second[a] & 1)]


def _leaf(rows: list[tuple[int, float, float]]) -> tuple[float, float]:
    """The value of a leaf and how much it lowers the loss, from gradients and curvatures."""
    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows) + SMOOTHING
    return g / h, g * g / h


def _split(rows: list[tuple[int, float, float]], features: int) -> tuple[float, int, float, float]:
    """The best feature to split on: gain, feature, values of no and yes."""
    best = (-1.0, 0, 0.0, 0.0)
    for f in range(features):
        (no, a), (yes, b) = (_leaf([r for r in rows if r[0] >> f & 1 == side]) for side in (0, 1))
        best = max(best, (a + b, f, no, yes))
    return best


def fit(table: list[Combination], features: int) -> list[Tree]:
    """Trees whose summed values are the log-odds of a positive row."""
    score = {c.bits: 0.0 for c in table}
    trees: list[Tree] = []
    for _ in range(TREES if table else 0):
        rows = []
        for c in table:
            p = 1 / (1 + math.exp(-score[c.bits]))
            rows.append((c.bits, c.positives - c.rows * p, c.rows * p * (1 - p)))
        options = []
        for f in range(features):
            no, yes = (_split([r for r in rows if r[0] >> f & 1 == side], features) for side in (0, 1))
            options.append((no[0] + yes[0], f, (no[1], yes[1]), tuple(RATE * v for v in (*no[2:], *yes[2:]))))
        tree = Tree(*max(options)[1:])
        trees.append(tree)
        score = {bits: s + tree.value(bits) for bits, s in score.items()}
    return trees


def recall_threshold(positives: dict[int, int], trees: list[Tree], recall: float) -> float:
    """The highest score that at least ``recall`` of the positive rows reach, given their number by features."""
    reached, total = 0, sum(positives.values())
    # Less a little, as a compiled sum may round otherwise.
    for score, n in sorted(((sum(t.value(bits) for t in trees), n) for bits, n in positives.items() if n), reverse=True):
        reached += n
        if reached >= recall * total:
            return score - 1e-9
    return math.inf


def compiled(trees: list[Tree], bits: Column) -> Column:
    """The summed values of the trees as an expression over an integer of feature bits."""

    def yes(feature: int) -> Column:
        return F.getbit(bits, F.lit(feature)) == 1

    total = F.lit(0.0)
    for t in trees:
        no_side = F.when(yes(t.second[0]), t.values[1]).otherwise(t.values[0])
        yes_side = F.when(yes(t.second[1]), t.values[3]).otherwise(t.values[2])
        total += F.when(yes(t.first), yes_side).otherwise(no_side)
    return total
