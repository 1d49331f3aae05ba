"""The Adam optimiser over named NumPy arrays."""

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(rng: np.random.Generator, *shape: int, inputs: int) -> np.ndarray:
    """Sample initial weights, scaled by the fan-in ``inputs`` to preserve activation variance."""
    return rng.normal(0, inputs**-0.5, shape).astype(np.float32)


class Adam:
    """Updates weights in place using moving averages of their gradients and squared gradients."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update using ``gradients``."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
