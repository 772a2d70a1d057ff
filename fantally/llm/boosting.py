"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 0.01
_MIN_SPLIT_GAIN = 1e-3


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A node with insufficient split gain has an infinite threshold and routes every sample left.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _logistic(
            self.prior + self.leaves[tree, node - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model predicts 0.5.

    Each tree uses a random third of the features. On small datasets many features separate the
    classes by chance, and subsampling keeps the ensemble from relying on only the first of them.
    """
    edges = np.array([_bin_edges(values) for values in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), prior), []
    rng = np.random.default_rng(0)
    for _ in range(num_trees):
        feature_subset = rng.permutation(len(bins))[: max(len(bins) // 3, depth)]
        probs = _logistic(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        features, split_bins, leaf = _grow_tree(
            bins[feature_subset], gradients, hessians, depth
        )
        gradient, hessian = (
            np.bincount(leaf, weights, 1 << depth) for weights in (gradients, hessians)
        )
        values = -learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += values[leaf]
        trees.append(
            (
                feature_subset[features],
                edges[feature_subset[features], split_bins],
                values,
            )
        )
    return Forest(*map(np.array, zip(*trees)), prior)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges: half at quantiles, half evenly spaced to cover gaps in the data."""
    edges = np.full(_BINS, np.inf)
    if len(values):
        steps = np.linspace(0, 1, _BINS // 2 + 1)[1:-1]
        unique_edges = np.union1d(
            np.quantile(values, steps), values.min() + steps * np.ptp(values)
        )
        edges[: len(unique_edges)] = unique_edges
    return edges


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's feature and last left bin, and each row's leaf."""
    node, row = np.zeros(bins.shape[1], np.intp), np.arange(bins.shape[1])
    features, split_bins = [], []
    for level in range(depth):
        gradient, hessian = (
            _cumulative_histograms(bins + node * _BINS, weights, 1 << level)
            for weights in (gradients, hessians)
        )
        left = gradient**2 / (hessian + _L2_PENALTY)
        right = (gradient[..., -1:] - gradient) ** 2 / (
            hessian[..., -1:] - hessian + _L2_PENALTY
        )
        feature, split_bin = _best_splits(left + right - left[..., -1:])
        features.extend(feature)
        split_bins.extend(split_bin)
        node = 2 * node + (bins[feature[node], row] > split_bin[node])
    return np.array(features), np.array(split_bins), node


def _cumulative_histograms(
    node_bins: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``weights`` over bins, indexed by node, feature and bin."""
    sums = np.array(
        [np.bincount(feature, weights, num_nodes * _BINS) for feature in node_bins]
    )
    return sums.reshape(len(node_bins), num_nodes, _BINS).swapaxes(0, 1).cumsum(axis=2)


def _best_splits(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and split bin. Ties use the middle bin to maximize margin."""
    feature = gains.max(axis=2).argmax(axis=1)
    bin_gains = gains[np.arange(len(gains)), feature]
    best_gain = bin_gains.max(axis=1)
    cumulative_ties = (bin_gains == best_gain[:, None]).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
    return feature, np.where(best_gain > _MIN_SPLIT_GAIN, middle_bin, _BINS - 1)
