"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_DECAY, _SQUARE_DECAY, _TINY = 0.9, 0.999, 1e-12


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimise ``parameters`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` towards 0.
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
        step_size = rate * (1 - (step - 1) / steps) * bias_correction
        for parameter, gradient, m, v in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            m += (1 - _DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + _TINY)
