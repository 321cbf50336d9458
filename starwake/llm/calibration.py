"""Convert classifier margins to calibrated probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Calibration:
    """Sigmoid calibration: the logistic function of ``slope * margin + offset``."""

    slope: float = 1.0
    offset: float = 0.0

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + exp(-(margin * self.slope + self.offset)))

    def refitted(self, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit Platt scaling on held-out margins, using this calibration as a prior to regularize small samples."""
        inputs = np.column_stack([margins, np.ones(len(margins))])
        prior = weights = np.array([self.slope, self.offset])
        # Using an upper bound on the Hessian ensures every step reduces the loss, even if the classes are separable.
        inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
        for _ in range(_MAX_ITERATIONS):
            weights = weights + inv_hessian_bound @ (
                inputs.T @ (labels - logistic(inputs @ weights)) - (weights - prior)
            )
        return Calibration(*map(float, weights))


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
