"""A factorization machine for binary classification of sparse rows (Rendle, "Factorization Machines", 2010).

The log-odds of a row x are ``bias + sum(w[i] x[i]) + sum over i < j of dot(v[i], v[j]) x[i] x[j]``. The second sum
adds the pairwise interactions that a linear model lacks, and takes time linear in the row's number of entries.
"""

from dataclasses import dataclass

import numpy as np

from tripstrata.llm.batches import expand_counts


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout: the number of entries per row, and each entry's feature index and value."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one scalar or vector per entry."""
        totals = np.zeros((len(self.lengths), *entries.shape[1:]))
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            entries, (np.cumsum(self.lengths) - self.lengths)[is_nonempty]
        )
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``rank`` is the latent factor dimension; 0 gives a linear model."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 512
    learning_rate: float = 0.1
    weight_l1: float = 3e-5
    weight_l2: float = 1e-5
    factor_l2: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = self.factors[rows.features] * rows.values[:, None]
        factor_sums = rows.sums(scaled_factors)
        entry_terms = (
            self.weights[rows.features] * rows.values
            - np.square(scaled_factors).sum(axis=1) / 2
        )
        return (
            sigmoid(
                self.bias
                + rows.sums(entry_terms)
                + np.square(factor_sums).sum(axis=1) / 2
            ),
            scaled_factors,
            factor_sums,
        )

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, scaled_factors, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        entry_weight_grads = np.repeat(errors, rows.lengths) * rows.values
        entry_factor_grads = (
            np.repeat(factor_sums, rows.lengths, axis=0) - scaled_factors
        ) * entry_weight_grads[:, None]
        num_features, rank = self.factors.shape
        flat_idx = rows.features[:, None] * rank + np.arange(rank)
        factor_grads = np.bincount(
            flat_idx.ravel(), entry_factor_grads.ravel(), num_features * rank
        ).reshape(num_features, rank)
        return [
            errors.sum(keepdims=True),
            np.bincount(rows.features, entry_weight_grads, num_features),
            factor_grads,
        ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, num_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise the regularised log loss with mini-batch Adam. With no features, only the base rate is learnt."""
    rng = np.random.default_rng(config.seed)
    # Pseudocounts of 1 for class 0 and 0.5 for class 1 keep the odds finite, and below 1 when there are no labels.
    bias = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)])
    model = FactorizationMachine(
        bias, np.zeros(num_features), rng.normal(0, 0.05, (num_features, config.rank))
    )
    params = [model.bias, model.weights, model.factors]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    l2_penalties = [0, config.weight_l2, config.factor_l2]
    row_starts = np.cumsum(rows.lengths) - rows.lengths

    for step in range(1, config.steps + 1 if num_features else 0):
        batch_idx = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        row, offset = expand_counts(rows.lengths[batch_idx])
        entry_idx = row_starts[batch_idx][row] + offset
        batch = SparseRows(
            rows.lengths[batch_idx], rows.features[entry_idx], rows.values[entry_idx]
        )
        grads = model.gradients(batch, labels[batch_idx])
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / (config.steps + 1))
        )
        for param, grad, l2_penalty, m, v in zip(
            params, grads, l2_penalties, first_moments, second_moments, strict=True
        ):
            grad = grad + l2_penalty * param
            m += 0.1 * (grad - m)
            v += 0.01 * (np.square(grad) - v)
            step_size = learning_rate / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            param -= step_size * m / (1 - 0.9**step)
            if param is model.weights:
                param -= np.clip(
                    param, -step_size * config.weight_l1, step_size * config.weight_l1
                )
    return model
