"""Gradient descent optimizer for small models trained on a bounded sample."""

from collections.abc import Sequence

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each weight array."""
        self._steps += 1
        learning_rate *= (1 - _SECOND_MOMENT_DECAY**self._steps) ** 0.5 / (
            1 - _FIRST_MOMENT_DECAY**self._steps
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += (1 - _FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
