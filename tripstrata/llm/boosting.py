"""Gradient-boosted trees for binary classification, fitted on a bounded sample, and score calibration."""

from dataclasses import dataclass

import numpy as np

from tripstrata.llm.factorization import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, with nodes in level order. Values above a split threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row, self.features[tree, node]] > self.cuts[tree, node])
            )
        return self.leaves[tree, node - num_internal].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss, growing each level-wise from histograms of the binned features."""
    num_rows, num_features = rows.shape
    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, rows.T, strict=True)
        ]
    )
    flat_bins = bins + np.arange(num_features) * _NUM_BINS
    split_shape = (num_trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((num_trees, 2**depth)),
    )
    scores = np.zeros(num_rows)
    for tree in range(num_trees):
        probs = sigmoid(scores)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        hist_weights = np.repeat(residuals, num_features), np.repeat(
            hessians, num_features
        )
        node = np.zeros(num_rows, np.int64)
        for num_nodes in 2 ** np.arange(depth):
            hist_idx = (flat_bins + (node * num_features * _NUM_BINS)[:, None]).ravel()
            hists = (
                np.bincount(hist_idx, weights, num_nodes * num_features * _NUM_BINS)
                for weights in hist_weights
            )
            feature, split_bin = _find_best_splits(
                *(hist.reshape(num_nodes, num_features, _NUM_BINS) for hist in hists)
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.cuts[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                bins[np.arange(num_rows), feature[node]] > split_bin[node]
            )
        newton_steps = np.bincount(node, residuals, 2**depth) / (
            np.bincount(node, hessians, 2**depth) + _LEAF_L2_PENALTY
        )
        model.leaves[tree] = learning_rate * newton_steps
        scores += model.leaves[tree, node]
    return model


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out ``scores`` to calibrated log-odds (Platt scaling, 1999)."""
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    edges = (values[1:] + values[:-1]) / 2
    if len(edges) >= _NUM_BINS:
        edges = np.unique(np.quantile(column, np.arange(1, _NUM_BINS) / _NUM_BINS))
    return np.append(edges, np.full(_NUM_BINS - len(edges), np.inf))


def _find_best_splits(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""
    left_residual = residuals.cumsum(axis=2)
    left_hessian = hessians.cumsum(axis=2)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (
        left_hessian + _LEAF_L2_PENALTY
    ) + right_residual**2 / (right_hessian + _LEAF_L2_PENALTY)
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), _NUM_BINS)
