"""Gradient-boosted trees that are fitted on a small sample and applied as a column expression.

The trees are oblivious: all nodes at a level use the same split, so the split outcomes form the bits of the leaf index.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import bind_once
from stopflow.llm.attention import sigmoid

MAX_SPLIT_CANDIDATES = 24
L2_LEAF_PENALTY = 1.0
TREES_SCHEMA = "array<struct<tests: array<struct<feature: int, above: double>>, leaves: array<double>>>"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier where P(label = 1) = sigmoid(`slope` * sum of leaf values + `intercept`)."""

    trees: list[dict]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble using Newton boosting on the logistic loss."""
        bin_edges = [
            np.unique(
                np.quantile(
                    column, np.linspace(0, 1, MAX_SPLIT_CANDIDATES), method="lower"
                )
            )
            for column in features.T
        ]
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T, strict=True)
            ]
        )
        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            leaf_indices, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    bins, leaf_indices, 2**level, residuals, hessians
                )
                leaf_indices = 2 * leaf_indices + (bins[:, feature] > split_bin)
                splits.append(
                    {
                        "feature": feature,
                        "above": float(
                            bin_edges[feature][
                                min(split_bin, len(bin_edges[feature]) - 1)
                            ]
                        ),
                    }
                )
            residual_sums, hessian_sums = (
                np.bincount(leaf_indices, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaf_values = (
                learning_rate * residual_sums / (hessian_sums + L2_LEAF_PENALTY)
            )
            margins += leaf_values[leaf_indices]
            fitted_trees.append({"tests": splits, "leaves": leaf_values.tolist()})
        return cls(fitted_trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Calibrate with Platt scaling on held-out rows. Label smoothing keeps the fit finite on separable data."""
        num_positives = labels.sum()
        num_negatives = (1 - labels).sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (num_negatives + 2),
        )
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probabilities = sigmoid(inputs @ coefficients)
            hessian = inputs.T * (
                probabilities * (1 - probabilities)
            ) @ inputs + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, inputs.T @ (targets - probabilities)
            )
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the equivalent of `predict` as an expression over a column of feature arrays."""

        def compute_margin(values: Column) -> Column:
            def apply_split(leaf_index: Column, split: Column) -> Column:
                return 2 * leaf_index + (values[split.feature] > split.above).cast(
                    "int"
                )

            def add_leaf_value(acc: Column, tree: Column) -> Column:
                return acc + tree.leaves[F.aggregate(tree.tests, F.lit(0), apply_split)]

            return F.aggregate(
                F.from_json(F.lit(json.dumps(self.trees)), TREES_SCHEMA),
                F.lit(0.0),
                add_leaf_value,
            )

        return 0.5 + 0.5 * F.tanh(
            (self.slope * bind_once(features, compute_margin) + self.intercept) / 2
        )

    def _margins(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        for tree in self.trees:
            leaf_indices = np.zeros(len(features), np.int64)
            for split in tree["tests"]:
                leaf_indices = 2 * leaf_indices + (
                    features[:, split["feature"]] > split["above"]
                )
            margins += np.array(tree["leaves"])[leaf_indices]
        return margins


def _find_best_split(
    bins: np.ndarray,
    leaf_indices: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and bin of the split that most reduces the loss when applied to every leaf."""
    shape = (num_leaves, bins.shape[1], MAX_SPLIT_CANDIDATES)
    histogram_indices = (
        (leaf_indices[:, None] * shape[1] + np.arange(shape[1])) * MAX_SPLIT_CANDIDATES
        + bins
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + L2_LEAF_PENALTY)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + L2_LEAF_PENALTY
    )
    return divmod(
        int((left_gain + right_gain).sum(axis=0).argmax()), MAX_SPLIT_CANDIDATES
    )
