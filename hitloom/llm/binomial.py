"""Exact confidence bounds for a binomial proportion."""

import math

import numpy as np


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level 1 - ``alpha``."""
    if successes >= trials:
        return 1.0
    counts = np.arange(successes + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )

    def binomial_cdf(rate: float) -> float:
        log_pmf = (
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        return float(np.exp(log_pmf).sum())

    low, high = successes / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if binomial_cdf(mid) > alpha else (low, mid)
    return high
