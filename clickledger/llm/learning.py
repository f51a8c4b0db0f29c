"""Gradient descent utilities for training the small classifiers."""

from collections.abc import Callable, Sequence

import numpy as np

# Adam decay rates for the first and second moment estimates of the gradient.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Optimize the parameters in place with Adam (Kingma and Ba, 2015)."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate * (1 - _ADAM_BETA2**step) ** 0.5 / (1 - _ADAM_BETA1**step)
        )
        for param, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            m += (1 - _ADAM_BETA1) * (gradient - m)
            v += (1 - _ADAM_BETA2) * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-10)
