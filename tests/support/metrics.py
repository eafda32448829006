"""NumPy reference implementations of model metrics and fits, following textbook definitions."""

import numpy as np


def roc_auc(scores, labels, weights=None):
    scores, labels = np.asarray(scores), np.asarray(labels)
    weights = np.ones(len(scores)) if weights is None else weights
    _, ranks = np.unique(scores, return_inverse=True)
    positives, negatives = (np.bincount(ranks, weights * (labels == k)) for k in (1, 0))
    u_statistic = positives @ (np.cumsum(negatives) - negatives / 2)
    return u_statistic / (positives.sum() * negatives.sum())


def average_precision(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def log_loss(log_odds, labels):
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)


def isotonic_rates(row_counts, positive_counts):
    """Fit isotonic rates with the pool adjacent violators algorithm, using exact integer comparisons."""
    pools = []
    for pool in zip(row_counts, positive_counts, [1] * len(row_counts)):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    return [
        positives / count
        for count, positives, num_bins in pools
        for _ in range(num_bins)
    ]


def cox_gradient(covariates, durations, event_mask, coefficients):
    """Compute the Cox log partial likelihood gradient with Breslow ties, one event at a time."""
    risks = np.exp(covariates @ coefficients)
    return sum(
        event_covariates
        - np.average(covariates[durations >= t], axis=0, weights=risks[durations >= t])
        for event_covariates, t in zip(covariates[event_mask], durations[event_mask])
    )
