"""Estimate the Dirichlet prior weights of an n-gram model from its counts.

A token's leave-one-out probability is (n + a p) / (m + a), where n is the count of its n-gram
excluding the token, m is the count of its context, p is its probability under the next lower order,
and a is the prior weight. Tokens are binned into a histogram over n, m and p, and the weight is
chosen to maximize their likelihood. The number of bins is fixed, regardless of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS_PER_DOUBLING = 2
_HISTOGRAM_SHAPE = (128, 128, 128)
NUM_BINS = int(np.prod(_HISTOGRAM_SHAPE))

SCALE_GRID = 2.0 ** np.arange(-2, 30, 0.5)
GROWTH_GRID = tuple(step / 10 for step in range(11))


@dataclass(frozen=True)
class Smoothing:
    """Prior weights, in tokens. a(u) grows like the number of distinct words that follow u."""

    bigram: float
    bigram_growth: float
    trigram: float = 1.0

    def bigram_prior(self, context_counts: np.ndarray) -> np.ndarray:
        return self.bigram * (context_counts + 1.0) ** self.bigram_growth


def assign_bins(
    ngram_counts: np.ndarray, context_counts: np.ndarray, lower_order_probs: np.ndarray
) -> np.ndarray:
    """Return the flat histogram bin index of each token, given its n, m and p."""
    axis_values = (ngram_counts + 1, context_counts + 1, 1 / lower_order_probs)
    axis_bins = (
        np.rint(BINS_PER_DOUBLING * np.log2(values, dtype=np.float32))
        for values in axis_values
    )
    return np.ravel_multi_index(
        [bins.astype(np.intp) for bins in axis_bins], _HISTOGRAM_SHAPE, mode="clip"
    )


def fit_prior(
    histogram: np.ndarray, growths: Sequence[float] = GROWTH_GRID
) -> tuple[float, float]:
    """Grid-search (scale, growth) for the prior weight, scale * (context count + 1) ** growth."""
    nonzero_bins = np.flatnonzero(histogram)
    axis_bins = np.array(np.unravel_index(nonzero_bins, _HISTOGRAM_SHAPE))
    ngram_counts, context_counts, inverse_probs = 2 ** (axis_bins / BINS_PER_DOUBLING)

    def log_likelihood(candidate: tuple[float, float]) -> float:
        weight = candidate[0] * (context_counts + 1) ** candidate[1]
        return histogram[nonzero_bins] @ np.log(
            (ngram_counts - 1 + weight / inverse_probs) / (context_counts - 1 + weight)
        )

    return max(
        ((float(scale), growth) for scale in SCALE_GRID for growth in growths),
        key=log_likelihood,
    )
