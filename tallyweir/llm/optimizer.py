"""Gradient descent optimizer for the small neural networks in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam (Kingma and Ba, 2015). Updates named arrays in place, decaying the learning rate to 0 over `n_steps`."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, n_steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def update(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self._rate * min(1, 2 * (1 - self._step / self._n_steps))
        self._step += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._step)) + 1e-8
            )
            self._weights[name] -= (
                learning_rate
                * first_moment
                / (1 - _MEAN_DECAY**self._step)
                / denominator
            )
