"""Numerical optimisation utilities shared by the text classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Compute the log-odds of probabilities strictly between 0 and 1."""
    return np.log(probabilities) - np.log1p(-probabilities)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    _MOMENTUM, _MEMORY = 0.9, 0.99

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, updating the parameters in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= np.sqrt(1 - self._MEMORY**self._taken) / (
            1 - self._MOMENTUM**self._taken
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            first_moment += (1 - self._MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self._MEMORY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
