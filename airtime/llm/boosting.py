"""Gradient-boosted classification trees (Friedman, 2001), fitted on a bounded sample and run as an expression."""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.llm.calibration import logistic

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``n`` goes on to ``2n + 2`` if its feature exceeds its cut, else to ``2n + 1``."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), int)
        for _ in range(len(self.cuts).bit_length()):
            values = rows[np.arange(len(rows)), np.take(self.features, nodes)]
            nodes = 2 * nodes + 1 + (values > np.take(self.cuts, nodes))
        return np.take(self.leaves, nodes - len(self.cuts))


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth whose leaves add up to the log-odds of the label."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        depth: int = 4,
        rate: float = 0.3,
    ) -> Self:
        """Each tree takes a Newton step on what the trees before it still get wrong."""
        levels = [np.unique(column, return_inverse=True) for column in rows.T]
        trees, margins = [], np.zeros(len(rows))
        for _ in range(rounds):
            predicted = logistic(margins)
            trees.append(
                _fit_tree(
                    rows,
                    levels,
                    labels - predicted,
                    predicted * (1 - predicted),
                    depth,
                    rate,
                )
            )
            margins += trees[-1].predict(rows)
        return cls(trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.predict(rows) for tree in self.trees)

    def margin(self, features: Column) -> Column:
        """``margins`` for a column of feature arrays."""
        inner = len(self.trees[0].cuts)
        layout = "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), layout
        )

        def leaf(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            return tree.leaves[
                F.aggregate(
                    F.array_repeat(F.lit(0), inner.bit_length()), F.lit(0), descend
                )
                - inner
            ]

        return F.aggregate(trees, F.lit(0.0), lambda so_far, tree: so_far + leaf(tree))


def _fit_tree(
    rows: np.ndarray,
    levels: list,
    residuals: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Splits all nodes of a level at once, each at the feature and value that lower its loss most."""
    features = []
    cuts = []
    nodes = np.zeros(len(rows), int)
    for width in 2 ** np.arange(depth):
        gains, best_cuts = [], []
        for values, codes in levels:
            cells = nodes * len(values) + codes
            slope, curve = (
                np.bincount(cells, weights, width * len(values))
                .reshape(width, -1)
                .cumsum(axis=1)
                for weights in (residuals, curvatures)
            )
            gain = slope**2 / (curve + _L2_PENALTY) + (slope[:, -1:] - slope) ** 2 / (
                curve[:, -1:] - curve + _L2_PENALTY
            )
            gains.append(gain.max(axis=1))
            best_cuts.append(values[gain.argmax(axis=1)])
        chosen = np.argmax(gains, axis=0)
        at = np.array(best_cuts)[chosen, np.arange(width)]
        nodes = 2 * nodes + (rows[np.arange(len(rows)), chosen[nodes]] > at[nodes])
        features = features + chosen.tolist()
        cuts = cuts + at.tolist()
    steps = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, curvatures, 2**depth) + _L2_PENALTY
    )
    return Tree(features, cuts, (rate * steps).tolist())
