"""Gradient-boosted decision trees, trained on a small table and evaluated as a SQL expression."""

from dataclasses import dataclass

import numpy as np

from folkscope.llm.calibration import sigmoid

THRESHOLDS_PER_FEATURE = 32
# Added to a leaf's Hessian sum, which shrinks the values of leaves with few rows.
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    up_to: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of a label."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
        candidate_splits = [
            (feature, value)
            for feature, column in enumerate(features.T)
            for value in _candidate_thresholds(column)
        ]
        split_masks = np.zeros((len(labels), len(candidate_splits)))
        for index, (feature, threshold) in enumerate(candidate_splits):
            split_masks[:, index] = features[:, feature] > threshold
        margins = np.zeros(len(labels))

        def grow_tree(
            rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
        ) -> Split | float:
            node_sums = grad_hess[:, rows].sum(axis=1, keepdims=True)
            if remaining_depth and candidate_splits:
                right_sums = grad_hess[:, rows] @ split_masks[rows]
                gains = (
                    _leaf_gain(right_sums)
                    + _leaf_gain(node_sums - right_sums)
                    - _leaf_gain(node_sums)
                )
                if gains.max() > MIN_GAIN:
                    children = (
                        rows[split_masks[rows, gains.argmax()] == side]
                        for side in (0, 1)
                    )
                    return Split(
                        *candidate_splits[gains.argmax()],
                        *(
                            grow_tree(child_rows, grad_hess, remaining_depth - 1)
                            for child_rows in children
                        ),
                    )
            leaf_value = (
                learning_rate * node_sums[0] / (node_sums[1] + L2_REGULARIZATION)
            ).item()
            margins[rows] += leaf_value
            return leaf_value

        fitted_trees = []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            gradient_and_hessian = np.array(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            fitted_trees.append(
                grow_tree(np.arange(len(labels)), gradient_and_hessian, max_depth)
            )
        return cls(tuple(fitted_trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row."""

        def evaluate(node: Split | float) -> np.ndarray:
            if isinstance(node, Split):
                return np.where(
                    features[:, node.feature] > node.threshold,
                    evaluate(node.above),
                    evaluate(node.up_to),
                )
            return np.full(len(features), node)

        return sum(map(evaluate, self.trees))

    def sql(self, features: str) -> str:
        """Return a SQL expression for the log-odds, where ``features`` is the SQL expression of the feature array."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"if({features}[{node.feature}] > {node.threshold!r}D, {to_sql(node.above)}, {to_sql(node.up_to)})"
            return f"{node!r}D"

        return f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"


def _candidate_thresholds(column: np.ndarray) -> list[float]:
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    return midpoints[:: len(midpoints) // THRESHOLDS_PER_FEATURE + 1].tolist()


def _leaf_gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a single leaf with the given gradient and Hessian sums."""
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + L2_REGULARIZATION)
