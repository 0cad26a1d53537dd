"""The Adam optimizer (Kingma and Ba, 2015)."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Optimizer that updates a weight vector in place, one gradient step at a time."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update. Weights whose gradient has a consistent sign change by about `learning_rate`."""
        self.n_steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean + _EPSILON**2)
        self._square += (1 - _SQUARE_DECAY) * (
            gradient * gradient - self._square + _EPSILON**2
        )
        step_size = (
            learning_rate
            * (1 - _SQUARE_DECAY**self.n_steps) ** 0.5
            / (1 - _MEAN_DECAY**self.n_steps)
        )
        self._weights -= step_size * self._mean / np.sqrt(self._square)
