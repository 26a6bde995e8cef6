"""A generative label model for weak supervision with noisy, correlated labeling functions (LFs).

Each LF either fires or abstains. Its firing rate depends on the latent label and on at most one
other LF, its parent. The dependencies form a forest of the strongest correlations not explained by
the label, so redundant LFs are not double-counted. Labels, rates and the dependency forest are
estimated jointly by expectation maximisation (EM), using only the counts of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 50
_MIN_CORRELATION = 0.25
_SMOOTHING = 0.1

# When hand labels exist, the total weight of unlabelled items is capped at this fraction of the
# labelled count, or at _MIN_WEIGHT if that is larger.
_UNLABELLED_SHARE = 0.1
_MIN_WEIGHT = 100


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Votes are boolean matrices with one column per labeling function (LF).

    Attributes:
        prior: Prior probability of the positive class.
        parents: Parent index of each LF; an independent LF is its own parent.
        rates: Firing probabilities, indexed by LF, label and whether the parent fired.
        accuracies: Precision of each LF: the probability of a positive label given that it fires.
        correlations: Pairwise within-class correlations between the LFs' votes.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf_index, parent in enumerate(self.parents):
            fire_probs = self.rates[lf_index][:, votes[:, parent].view(np.uint8)]
            p_given_neg, p_given_pos = np.where(
                votes[:, lf_index], fire_probs, 1 - fire_probs
            )
            log_odds += np.log(p_given_pos / p_given_neg)
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert natural log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, initial_probs: np.ndarray
) -> LabelModel:
    """Fit the label model to distinct vote patterns using EM.

    Args:
        counts: Number of items with each vote pattern.
        labels: 0 or 1 for labelled rows, otherwise NaN. If any row is labelled, unlabelled rows
            are downweighted so that a large corpus cannot dominate the hand labels.
        initial_probs: Initial positive-class probabilities for unlabelled rows.
    """
    is_labelled = ~np.isnan(labels)
    n_labelled = counts[is_labelled].sum()
    n_unlabelled = counts[~is_labelled].sum()
    scale = (
        min(max(_UNLABELLED_SHARE * n_labelled, _MIN_WEIGHT) / max(n_unlabelled, 1), 1)
        if n_labelled
        else 1
    )
    weights = np.where(is_labelled, 1.0, scale) * counts
    probs = initial_probs
    for _ in range(_EM_ITERATIONS):
        probs = np.where(is_labelled, labels, probs)
        model = _estimate_parameters(
            votes, np.stack([weights * (1 - probs), weights * probs])
        )
        probs = model.posterior(votes)
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the parameters from each row's negative and positive class weights (the M-step)."""
    class_totals = weights.sum(axis=1, keepdims=True)
    cooccurrence = np.stack([(votes.T * weight) @ votes for weight in weights])
    n_fired = cooccurrence.diagonal(axis1=1, axis2=2)
    covariance = cooccurrence.sum(axis=0) - n_fired.T @ (
        n_fired / np.maximum(class_totals, 1e-12)
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
    correlations = covariance / np.outer(stddev, stddev)
    parents = _maximum_spanning_forest(np.abs(correlations))
    lf_indices = np.arange(votes.shape[1])

    # Smooth low-count rates towards the LF's overall firing rate, which favours neither class.
    overall_rates = (n_fired.sum(axis=0) + _SMOOTHING) / (
        class_totals.sum() + 2 * _SMOOTHING
    )
    class_rates = (n_fired + _SMOOTHING * overall_rates) / (class_totals + _SMOOTHING)
    n_both_fired = cooccurrence[:, lf_indices, parents]
    n_parent_fired = n_fired[:, parents]
    rates_if_abstained = (n_fired - n_both_fired + class_rates) / (
        class_totals - n_parent_fired + 1
    )
    rates_if_fired = (n_both_fired + class_rates) / (n_parent_fired + 1)
    rates = np.where(
        parents == lf_indices, class_rates, [rates_if_abstained, rates_if_fired]
    ).T

    prior = (class_totals[1].item() + _SMOOTHING) / (
        class_totals.sum() + 10 * _SMOOTHING
    )
    accuracies = (n_fired[1] + _SMOOTHING * prior) / (n_fired.sum(axis=0) + _SMOOTHING)
    return LabelModel(
        prior, parents, rates.clip(1e-9, 1 - 1e-9), accuracies, correlations
    )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parents in a maximum spanning tree, pruning edges below `_MIN_CORRELATION`."""
    parents = np.arange(len(edge_weights))
    in_tree = parents == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if edge_weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
