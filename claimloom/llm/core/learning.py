"""Optimizer and link function for the classifiers trained in NumPy."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer that updates named parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Mapping[str, np.ndarray], epsilon: float = 1e-5):
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        """Apply one optimization step with learning rate ``rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.999**self._steps)) + self._epsilon
            )
            self._parameters[name][...] -= (
                rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
