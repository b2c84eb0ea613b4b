"""Cumulative-link ordinal regression (McCullagh 1980) on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wakeline.llm.optimize import minimize

# Weights below this are treated as zero, which the optimiser approaches but does not reach exactly.
_NEGLIGIBLE_WEIGHT = 0.01


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format: the row index, feature index and value of each non-zero entry."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.features], self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.features, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > k) = sigmoid(features . weights - thresholds[k])``, with ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and each grade ``k`` except the highest."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit(features: SparseMatrix, grades: np.ndarray, penalty: float) -> OrdinalModel:
    """Fit zero-based ``grades`` by maximum likelihood, with non-negative weights and an L1 ``penalty``.

    Weights are parameterised as squares and threshold gaps as exponentials, so the problem is unconstrained.
    """
    dim = features.shape[1]
    n_thresholds = max(int(grades.max(initial=0)), 1)

    def unpack(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(
            params[:dim] ** 2, np.cumsum([params[dim], *np.exp(params[dim + 1 :])])
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        latent = features.times(model.weights)
        edges = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        lower_margin = latent - edges[grades]
        upper_margin = edges[grades + 1] - latent
        # Evaluate sigmoid(lower_margin) - sigmoid(-upper_margin) as a product to avoid catastrophic cancellation.
        gap = np.maximum(lower_margin + upper_margin, 1e-12)
        nll = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gap))
        ).sum()
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        d_lower = -_sigmoid(-lower_margin) - gap_term
        d_upper = -_sigmoid(-upper_margin) - gap_term

        d_weights = features.transposed().times(d_lower - d_upper) + penalty
        d_edges = np.bincount(grades + 1, d_upper, n_thresholds + 2) - np.bincount(
            grades, d_lower, n_thresholds + 2
        )
        d_gaps = np.cumsum(d_edges[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(params[dim + 1 :])]
        )
        return nll + penalty * model.weights.sum(), np.concatenate(
            [2 * params[:dim] * d_weights, d_gaps]
        )

    model = unpack(
        minimize(
            loss,
            np.concatenate([np.full(dim, 0.5), np.ones(n_thresholds)]),
            max_steps=400,
            tolerance=1e-7,
        )
    )
    return OrdinalModel(
        np.where(model.weights < _NEGLIGIBLE_WEIGHT, 0, model.weights), model.thresholds
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
