"""Histogram-based gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same split, as in Prokhorenkova et al.,
"CatBoost" (NeurIPS 2018). Leaf indices can then be computed with a few vectorised column
comparisons, which is an order of magnitude faster in numpy than tree traversal.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    features: np.ndarray  # Indexed by tree and level.
    thresholds: np.ndarray
    leaves: (
        np.ndarray
    )  # Indexed by tree and leaf. Each bit of the leaf index is a split outcome.

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(samples.T)
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_idx = np.zeros(len(samples), np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_idx += leaf_idx + (columns[feature] > threshold)
            total += leaves.take(leaf_idx)
        return total


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit the ensemble by minimising logistic loss, with one Newton step per tree."""
    quantiles = np.linspace(0, 1, BINS)[:-1]
    distinct_values = map(np.unique, samples.T)
    bin_edges = np.array(
        [np.quantile(values, quantiles, method="lower") for values in distinct_values]
    )
    binned = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)
    ]
    features, split_bins = np.zeros((2, trees, depth), np.int64)
    leaves = np.zeros((trees, 1 << depth))
    log_odds = np.zeros(len(samples))

    for tree in range(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_idx = np.zeros(len(samples), np.int64)
        for level in range(depth):
            hist_indices = (leaf_idx * BINS + column for column in binned)
            gains = [
                _split_gains(indices, 1 << level, residuals, hessians, l2)
                for indices in hist_indices
            ]
            feature, split_bin = divmod(np.argmax(gains), BINS - 1)
            features[tree, level], split_bins[tree, level] = feature, split_bin
            leaf_idx = 2 * leaf_idx + (binned[feature] > split_bin)
        residual_sums, hessian_sums = (
            np.bincount(leaf_idx, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sums / (hessian_sums + l2)
        log_odds += leaves[tree][leaf_idx]
    return BoostedTrees(features, bin_edges[features, split_bins], leaves)


def _split_gains(
    hist_indices: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2: float,
):
    """Return the gain of each candidate split on one feature, summed over all leaves."""
    residual_sums, hessian_sums = (
        np.bincount(hist_indices, values, n_leaves * BINS)
        .reshape(n_leaves, BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + l2)
    right_gain = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + l2
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
