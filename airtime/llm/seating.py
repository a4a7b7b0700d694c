"""Gibbs sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Prediction depends only on table counts, so all customers of a dish are resampled at once and the seating arrangement
is marginalised out. The sum is a generalised Stirling number: ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * w ** t``, where ``w`` is the weight of opening a new table for the dish.
"""

import itertools

import numpy as np

from airtime.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

MAX_TABULATED_CUSTOMERS = 512
_CHOICES_PER_BATCH = 1 << 20


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    stirling: np.ndarray | None = None,
) -> np.ndarray:
    """Sample a table count for each dish, using a saddle-point approximation beyond the tabulated Stirling numbers.

    The Stirling table is slow to build. When sampling repeatedly, precompute it with
    ``log_stirling(MAX_TABULATED_CUSTOMERS, discount)`` and pass it as ``stirling``.
    """
    table_counts = np.empty(len(customer_counts), np.int64)
    is_tabulated = customer_counts <= MAX_TABULATED_CUSTOMERS
    if stirling is None:
        stirling = log_stirling(
            int(customer_counts[is_tabulated].max(initial=0)), discount
        )
    table_counts[is_tabulated] = _sample_tabulated(
        customer_counts[is_tabulated], new_table_weights[is_tabulated], stirling, rng
    )
    table_counts[~is_tabulated] = _sample_asymptotic(
        customer_counts[~is_tabulated], new_table_weights[~is_tabulated], discount, rng
    )
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of log generalised Stirling numbers, ``log S(c, t)``.

    In the recurrence, the last customer either opens table ``t`` or joins one in proportion to its discounted size.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0.0
    for c in range(max_customers):
        log_join_weights = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            log_s[c, : c + 1], np.append(log_join_weights, -np.inf)
        )
    return log_s


def _sample_tabulated(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    table_counts = np.empty(len(customer_counts), np.int64)
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(customer_counts) // _CHOICES_PER_BATCH)
    )
    for batch in itertools.starmap(
        slice, itertools.pairwise([*batch_starts, len(customer_counts)])
    ):
        counts = customer_counts[batch]
        dish_indices = parent_indices(counts)
        choices = concat_ranges(1, counts)
        logits = (
            stirling[counts[dish_indices], choices]
            + choices * np.log(new_table_weights[batch])[dish_indices]
        )
        gumbel_scores = logits - np.log(rng.standard_exponential(len(logits)))
        is_max = (
            gumbel_scores
            == np.maximum.reduceat(gumbel_scores, lengths_to_offsets(counts)[:-1])[
                dish_indices
            ]
        )
        table_counts[batch][dish_indices[is_max]] = choices[is_max]
    return table_counts


def _sample_asymptotic(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return one plus a beta-binomial sample with the asymptotic mean and variance of the remaining table count."""
    n_remaining = customer_counts - 1.0
    low = np.full(len(n_remaining), -300.0)
    high = np.full(len(n_remaining), 300.0)
    for _ in range(50):
        log_odds = (low + high) / 2
        too_high = np.log(new_table_weights) + log_odds - discount * np.logaddexp(
            0, log_odds
        ) > np.log(n_remaining)
        low = np.where(too_high, low, log_odds)
        high = np.where(too_high, log_odds, high)
    mean = -new_table_weights / discount * np.expm1(-discount * np.logaddexp(0, high))
    variance_correction = n_remaining / (1 + (1 - discount) * np.exp(high))
    trials = np.clip(np.ceil(mean**2 / variance_correction), 1, n_remaining)
    prob = np.clip(mean / trials, 1e-30, 1 - 1e-12)
    correlation = (
        (mean - variance_correction) / (trials * prob * (1 - prob)) - 1
    ) / trials
    concentration = 1 / np.clip(correlation, 1e-18, 0.5) - 1
    return 1 + rng.binomial(
        trials.astype(np.int64),
        rng.beta(concentration * prob, concentration * (1 - prob)),
    )
