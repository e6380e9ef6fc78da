"""Gradient descent utilities for the lightweight classifiers."""

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class AdamOptimizer:
    """Adam (Kingma and Ba, 2015) with in-place updates and a learning rate that decays to zero over `steps`."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.moments = {
            name: np.zeros((2, *values.shape)) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * min(1, 2 * (1 - self.taken / self.steps))
        self.taken += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - 0.99**self.taken)) + 1e-8
            self.parameters[name][...] -= (
                learning_rate * first_moment / (1 - 0.9**self.taken) / gradient_rms
            )
