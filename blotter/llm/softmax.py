"""Sparse multinomial logistic regression using follow-the-regularised-leader, with calibration.

The optimiser is FTRL-Proximal from McMahan et al., "Ad click prediction: a view from the trenches"
(KDD 2013). Temperature scaling is from Guo et al., "On calibration of modern neural networks"
(ICML 2017).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.01, 100, 401)

# A sparse training example: (unique feature indices, feature values, class label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with elastic-net regularisation.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. The state has shape
    (features, 2, classes) and holds each weight's adjusted gradient sum and squared gradient sum.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative regularised loss; ``l1`` zeroes many."""
        grad_sums, squared_sums = state[:, 0], state[:, 1]
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> np.ndarray:
        """Train for one pass over the examples and return an updated copy of the state."""
        state = state.copy()
        for features, values, label in examples:
            active_state = state[features]
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradients = np.outer(values, errors)
            squared_sums = active_state[:, 1] + gradients**2
            active_state[:, 0] += (
                gradients
                - (np.sqrt(squared_sums) - np.sqrt(active_state[:, 1]))
                / self.alpha
                * weights
            )
            active_state[:, 1] = squared_sums
            state[features] = active_state
        return state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    return np.exp(_log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out examples.

    Targets are Laplace-smoothed, since perfect predictions would drive the temperature to 0.
    """
    if not len(labels) or logits.shape[1] < 2:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / (logits.shape[1] - 1))
    targets[np.arange(len(labels)), labels] = 1 - smoothing
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * _log_softmax(logits / t)).sum())
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
