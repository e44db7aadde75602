"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count. Given a new-table weight
`w`, the probability that `c` customers occupy `t` tables is proportional to `S(c, t) * w ** t`,
where `S` are the generalised Stirling numbers for the discount (Teh, "A Bayesian Interpretation of
Interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Stirling numbers are precomputed up to this count; larger counts use an asymptotic approximation.
MAX_PRECOMPUTED_CUSTOMERS = 512
_POISSON_APPROX_THRESHOLD = 30


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute `log S(c, t)` for all `c` and `t` up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, max_customers):
        log_existing_weight = np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 1 : c + 1] = log_s[c, 1 : c + 1] + log_existing_weight
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    return log_s


@lru_cache(maxsize=1)
def _get_log_stirling_table(discount: float) -> np.ndarray:
    return log_stirling(MAX_PRECOMPUTED_CUSTOMERS, discount)


def _sample_table_counts_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using the mean and variance at the saddle point `z` of `S`.

    The number of tables beyond the first is approximately Poisson when small, and normal otherwise.
    """
    extra_customers = customers - 1
    low = np.full(len(extra_customers), -40.0)
    high = np.full(len(extra_customers), 700.0)
    for _ in range(40):
        logit = (low + high) / 2
        log_z = -np.logaddexp(0, -logit)
        log_1m_z = -np.logaddexp(0, logit)
        below_root = np.log(weights) + log_z + (discount - 1) * log_1m_z < np.log(
            extra_customers
        )
        low = np.where(below_root, logit, low)
        high = np.where(below_root, high, logit)
    mean = weights * -np.expm1(discount * log_1m_z) / discount
    variance_correction = (
        extra_customers * np.exp(log_1m_z) / (1 - discount * np.exp(log_z))
    )
    normal_sample = np.rint(
        rng.normal(mean, np.sqrt(np.maximum(mean - variance_correction, 0)))
    )
    return 1 + np.clip(
        np.where(mean < _POISSON_APPROX_THRESHOLD, rng.poisson(mean), normal_sample),
        0,
        extra_customers,
    )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, given its customer count and new-table weight."""
    table_counts = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    bounds = np.searchsorted(customers[order], np.arange(MAX_PRECOMPUTED_CUSTOMERS + 2))
    distinct_counts = np.flatnonzero(np.diff(bounds))
    log_s = _get_log_stirling_table(discount)
    for count in distinct_counts[distinct_counts > 1]:
        indices = order[bounds[count] : bounds[count + 1]]
        candidates = np.arange(1, count + 1)
        logits = log_s[count, candidates] + np.outer(
            np.log(weights[indices]), candidates
        )
        table_counts[indices] = 1 + np.argmax(
            logits + rng.gumbel(size=logits.shape), axis=1
        )
    large_idx = order[bounds[-1] :]
    table_counts[large_idx] = _sample_table_counts_approx(
        customers[large_idx], weights[large_idx], discount, rng
    )
    return table_counts
