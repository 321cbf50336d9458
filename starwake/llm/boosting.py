"""Gradient-boosted trees with logistic loss (Friedman, 2001), fitted on a small sample and scored as SQL.

A fitted model is a sum of ``CASE`` expressions, so scoring runs entirely in Spark's generated code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from starwake.llm.calibration import logistic


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.4
    # The L2 penalty on leaf values, and the minimum loss reduction required to split.
    penalty: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Branch:
    """A split node: rows with ``feature <= limit`` go to ``low`` and the rest to ``high``. Leaves are floats."""

    feature: str
    limit: float
    low: "Branch | float"
    high: "Branch | float"


def fit_trees(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> tuple[Branch | float, ...]:
    """Fit trees whose sum estimates the log-odds of label 1. Each tree takes one Newton step on the current loss."""
    bin_values, bin_indices = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Branch | float:
        splits = [
            _find_best_split(
                bins[rows], gradients[rows], hessians[rows], config.penalty
            )
            for bins in bin_indices
            if depth
        ]
        gain, split_bin, feature_idx = max(
            ((*split, idx) for idx, split in enumerate(splits)), default=(0.0, 0, 0)
        )
        if gain < config.min_gain:
            leaf_value = (
                -config.learning_rate
                * gradients[rows].sum()
                / (hessians[rows].sum() + config.penalty)
            )
            margins[rows] += leaf_value
            return float(leaf_value)
        is_low = bin_indices[feature_idx][rows] <= split_bin
        low, high = (
            grow_tree(child_rows, gradients, hessians, depth - 1)
            for child_rows in (rows[is_low], rows[~is_low])
        )
        return Branch(
            feature_names[feature_idx],
            float(bin_values[feature_idx][split_bin]),
            low,
            high,
        )

    trees = []
    for _ in range(config.trees):
        probs = logistic(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                probs - labels,
                probs * (1 - probs),
                config.depth,
            )
        )
    return tuple(trees)


def predict_margin(trees: Sequence[Branch | float]) -> Column:
    """Return an expression that sums the tree outputs. Input column names must match the feature names."""
    return expr(" + ".join(map(_tree_to_sql, trees)))


def _find_best_split(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, penalty: float
) -> tuple[float, int]:
    """Return the gain of the best split on one feature and the last bin index on its low side."""
    cum_grad, cum_hess = (
        np.bincount(bins, values, minlength=1).cumsum()
        for values in (gradients, hessians)
    )
    scores = cum_grad**2 / (cum_hess + penalty) + (cum_grad[-1] - cum_grad) ** 2 / (
        cum_hess[-1] - cum_hess + penalty
    )
    return float(scores.max() - scores[-1]) / 2, int(scores.argmax())


def _tree_to_sql(tree: Branch | float) -> str:
    if not isinstance(tree, Branch):
        return f"({tree!r}D)"
    return f"CASE WHEN `{tree.feature}` <= {tree.limit!r}D THEN {_tree_to_sql(tree.low)} ELSE {_tree_to_sql(tree.high)} END"
