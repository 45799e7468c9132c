"""Optimizers for models trained in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Adam (Kingma and Ba, 2015). Updates each parameter in place by roughly the learning rate."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step given the gradient of the loss."""
        self.steps += 1
        # The epsilons stop moments with zero gradients from decaying into slow subnormal floats.
        self._mean += (1 - FIRST_MOMENT_DECAY) * (gradient + 1e-20 - self._mean)
        self._square += (1 - SECOND_MOMENT_DECAY) * (
            gradient * gradient + 1e-16 - self._square
        )
        bias_corrected_lr = (
            learning_rate
            * (1 - SECOND_MOMENT_DECAY**self.steps) ** 0.5
            / (1 - FIRST_MOMENT_DECAY**self.steps)
        )
        self._parameters -= bias_corrected_lr * self._mean / np.sqrt(self._square)


class RowwiseRmsProp:
    """Sparse RMSProp that updates only rows with gradients, so vocabulary size adds no step cost.

    Its only state is ``squares``, a decaying sum of squared gradients for each row of every table.
    A row's first step size equals the learning rate, and later steps shrink to a tenth of that.
    """

    def __init__(self, tables: Sequence[np.ndarray], squares: np.ndarray) -> None:
        split_indices = np.cumsum([len(table) for table in tables])[:-1]
        self._parts = list(zip(tables, np.split(squares, split_indices)))

    def step(self, gradients: Iterable[tuple], learning_rates: Iterable[float]) -> None:
        """Apply one step given a (row indices, gradient) pair and a learning rate per table."""
        for (table, squares), (rows, gradient), lr in zip(
            self._parts, gradients, learning_rates
        ):
            flat_gradient = gradient.reshape(len(gradient), -1)
            mean_squares = (
                np.einsum("ij,ij->i", flat_gradient, flat_gradient)
                / flat_gradient.shape[1]
                + 1e-8
            )
            squares[rows] = updated_squares = (
                SECOND_MOMENT_DECAY * squares[rows] + mean_squares
            )
            table[rows] -= (
                flat_gradient * (lr / np.sqrt(updated_squares))[:, None]
            ).reshape(gradient.shape)
