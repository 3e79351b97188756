"""Gradient-boosted trees for binary classification, trained on a bounded sample and evaluated as a Spark expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    from_json,
    lit,
    transform,
)

from ledgermatch.llm.calibration import sigmoid

_BINS = 48
_TREES = "array<struct<feature: array<int>, limit: array<double>, leaf: array<double>>>"


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees, one per array row. At node ``n``, values above the split threshold go to ``2n + 2``."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), int)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(samples, self.features[tree, node], 1)
                    > self.limits[tree, node]
                )
            )
        return self.leaves[tree, node - n_splits].sum(axis=1)

    def score(self, features_col: Column) -> Column:
        """Return the log-odds for an array column. The trees are one literal, so the plan does not grow with them."""
        n_splits = self.features.shape[1]
        rows = zip(self.features.tolist(), self.limits.tolist(), self.leaves.tolist())
        trees = from_json(
            lit(
                json.dumps(
                    [dict(zip(("feature", "limit", "leaf"), row)) for row in rows]
                )
            ),
            _TREES,
        )
        levels = array_repeat(lit(0), n_splits.bit_length())

        def score_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["feature"][node]] > tree["limit"][node]).cast("int")
                )

            return tree["leaf"][aggregate(levels, lit(0), descend) - n_splits]

        def score_ensemble(row: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + score_tree(tree, row)
            )

        # Bind the features to a lambda variable so the optimizer does not recompute them at every node.
        return transform(array(features_col), score_ensemble)[0]


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
    l2: float = 1.0,
) -> GradientBoostedTrees:
    """Minimize logistic loss with Newton boosting, growing each tree level-wise from gradient histograms."""
    samples, inverse, counts = np.unique(
        samples, axis=0, return_inverse=True, return_counts=True
    )
    positives, (n_samples, n_features) = (
        np.bincount(inverse.ravel(), labels),
        samples.shape,
    )
    edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _BINS), method="lower")
            for column in samples.T
        ]
    )
    bin_ids = np.column_stack(
        [
            _BINS * i + np.searchsorted(*pair)
            for i, pair in enumerate(zip(edges, samples.T))
        ]
    )
    scores, trees = np.zeros(n_samples), []
    for _ in range(n_trees):
        probs = sigmoid(scores)
        residuals, hessians = positives - counts * probs, counts * probs * (1 - probs)
        node, splits = np.zeros(n_samples, int), []
        for level in range(depth):
            hist_indices, shape = (node[:, None] * edges.size + bin_ids).ravel(), (
                1 << level,
                n_features,
                _BINS,
            )
            g_left, h_left = (
                np.bincount(hist_indices, np.repeat(values, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = g_left**2 / (h_left + l2) + (g_left[..., -1:] - g_left) ** 2 / (
                h_left[..., -1:] - h_left + l2
            )
            best_splits = gains.reshape(1 << level, -1).argmax(axis=1)
            splits.extend(best_splits)
            node = 2 * node + (
                bin_ids[np.arange(n_samples), best_splits[node] // _BINS]
                > best_splits[node]
            )
        leaves = (
            learning_rate
            * np.bincount(node, residuals, 1 << depth)
            / (np.bincount(node, hessians, 1 << depth) + l2)
        )
        scores += leaves[node]
        trees.append((np.array(splits) // _BINS, edges.ravel()[splits], leaves))
    return GradientBoostedTrees(*map(np.array, zip(*trees)))
