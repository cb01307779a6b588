"""Sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count, so only the count is sampled.
Given the rest of the model, c customers occupy t tables with probability proportional to
S(c, t) * rate^t, where the generalised Stirling number S sums over all such arrangements (Buntine and
Hutter, "A Bayesian View of the Poisson-Dirichlet Process", 2012).
"""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.arrays import groups

MAX_EXACT_CUSTOMERS = 256

_MAX_CELLS_PER_CHUNK = 1 << 20
_SADDLE_POINT_EPSILON = 1e-3


def log_stirling_rows(discount: float, max_customers: int) -> Iterator[np.ndarray]:
    """Yield log S(c, 1..c) for each c from 1 to `max_customers`."""
    row = np.zeros(1)
    for num_customers in range(1, max_customers + 1):
        yield row
        existing_table_term = row + np.log(
            num_customers - discount * np.arange(1, num_customers + 1)
        )
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )


def sample_tables(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the table count of each dish, where `rate` is the weight of opening a new table.

    Sampling is exact up to `MAX_EXACT_CUSTOMERS` customers. Larger counts use an asymptotic approximation.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    log_stirling = list(
        log_stirling_rows(discount, int(customers[exact_idx].max(initial=0)))
    )
    for count, group_idx in groups(customers[exact_idx]):
        for dishes in np.array_split(
            exact_idx[group_idx], 1 + count * len(group_idx) // _MAX_CELLS_PER_CHUNK
        ):
            log_weights = log_stirling[count - 1][:, None] + np.arange(count)[
                :, None
            ] * np.log(rate[dishes])
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            tables[dishes] += (
                cum_weights < cum_weights[-1] * rng.random(len(dishes))
            ).sum(axis=0)
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    mean, variance = further_tables(customers[approx_idx], rate[approx_idx], discount)
    tables[approx_idx] += _sample_counts(mean, variance, customers[approx_idx] - 1, rng)
    return tables


def further_tables(
    customers: np.ndarray, rate: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count minus one, for large customer counts.

    Both come from the saddle-point expansion of the generating function of the seating arrangements.
    The mean includes a second-order correction for how the saddle width changes with the rate.
    """
    mean, variance, width = _solve_saddle_point(customers, rate, discount)
    _, _, perturbed_width = _solve_saddle_point(
        customers, rate * np.exp(_SADDLE_POINT_EPSILON), discount
    )
    return (
        np.clip(
            mean - np.log(perturbed_width / width) / (2 * _SADDLE_POINT_EPSILON),
            1e-9,
            customers - 1 - 1e-3,
        ),
        variance,
    )


def _solve_saddle_point(
    customers: np.ndarray, rate: np.ndarray, discount: float
) -> tuple[np.ndarray, ...]:
    """Return the mean, variance and width at the saddle point z, found by bisection on log(z / (1 - z))."""
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        extra_table_customers = rate * odds * (1 + odds) ** -discount
        exceeds_target = extra_table_customers + (1 - discount) * odds > customers - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -rate / discount * np.expm1(-discount * np.log1p(odds))
    width = extra_table_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    return mean, mean - extra_table_customers**2 / width, width


def _sample_counts(
    mean: np.ndarray,
    variance: np.ndarray,
    max_count: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample moment-matched counts up to `max_count` from a binomial, or a beta-binomial if overdispersed."""
    trials = np.minimum(
        np.ceil(mean / np.clip(1 - variance / mean, mean / max_count, 1)).astype(
            np.int64
        ),
        max_count,
    )
    prob = mean / trials
    overdispersion = variance / np.maximum(mean * (1 - prob), 1e-12) - 1
    concentration = (
        1 / np.clip(overdispersion / np.maximum(trials - 1, 1), 1e-15, 0.5) - 1
    )
    return rng.binomial(
        trials, rng.beta(prob * concentration, (1 - prob) * concentration + 1e-12)
    )
