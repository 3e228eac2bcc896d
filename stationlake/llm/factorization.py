"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from stationlake.llm.arrays import sizes_to_group_ids, sum_groups

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class FactorizationMachine(NamedTuple):
    """Linear feature `weights` and latent `factors` (rank x features) for pairwise interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the mean log loss gradient with respect to the weights, then each factor row."""
        probabilities, terms, sums = self._forward(rows)
        row_idx = sizes_to_group_ids(np.diff(rows.offsets))
        linear_grad = (probabilities - labels)[row_idx] * rows.values / len(labels)
        grads = [
            linear_grad,
            *(
                linear_grad * (total[row_idx] - term)
                for term, total in zip(terms, sums)
            ),
        ]
        return np.stack(
            [np.bincount(rows.features, grad, len(self.weights)) for grad in grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list, list]:
        """Run a linear-time forward pass. Interactions are (squared sum - sum of squares) / 2."""
        terms = [factor[rows.features] * rows.values for factor in self.factors]
        sums = [sum_groups(term, rows.offsets) for term in terms]
        sum_of_squares = sum_groups(sum(term * term for term in terms), rows.offsets)
        interactions = (sum(total * total for total in sums) - sum_of_squares) / 2
        logits = (
            sum_groups(self.weights[rows.features] * rows.values, rows.offsets)
            + interactions
        )
        return np.exp(-np.logaddexp(0, -logits)), terms, sums


def fit_factorization_machine(
    get_rows: Callable[[np.ndarray], SparseRows],
    labels: np.ndarray,
    n_features: int,
    rank: int,
    n_steps: int,
    penalty: float,
) -> FactorizationMachine:
    """Train with Adam, minimising the summed log loss plus `penalty` / 2 * squared L2 norm."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (1 + rank, n_features))
    model = FactorizationMachine(parameters[0], parameters[1:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        batch_idx = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        gradient = model.gradient(get_rows(batch_idx), labels[batch_idx])
        gradient += penalty / len(labels) * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (2 - 2 * step / n_steps) * bias_correction
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return model
