"""Exact random sampling driven by 64-bit keys, so that results do not depend on which task processes a key."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Up to this mean, inversion sampling is cheaper than rejection sampling. Both are exact.
_INVERSION_THRESHOLD = 32

# Error of Stirling's approximation to log Gamma(x), starting at x = 1. Larger x use the Stirling series instead.
_STIRLING_CORRECTIONS = np.array(
    [math.lgamma(x) - (x - 0.5) * math.log(x) + x for x in range(1, 257)]
)
_STIRLING_CORRECTIONS -= math.log(math.tau) / 2


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key with SplitMix64 (Steele et al. 2014), a bijection on 64-bit integers."""
    hashes = keys.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def derive_seed(seed: int, stream_id: int) -> int:
    """Derive an independent seed from ``seed`` for the given random stream."""
    return int(
        splitmix64(
            splitmix64(np.array([seed % (1 << 64)], np.uint64)) + np.uint64(stream_id)
        )[0]
    )


def sample_subsets(keys: np.ndarray, n: int, size: int) -> np.ndarray:
    """Uniformly sample ``size`` distinct integers below ``n`` with Floyd's algorithm. Return one column per key."""
    upper_bounds = np.arange(n - size + 1, n + 1, dtype=np.uint64)[:, None]
    subsets = (_hash_to_uniform(splitmix64(keys + upper_bounds)) * upper_bounds).astype(
        np.int32
    )
    for i in range(1, size):
        subsets[i, (subsets[:i] == subsets[i]).any(axis=0)] = n - size + i
    return subsets


def poisson(keys: np.ndarray, mean: np.ndarray) -> np.ndarray:
    def log_pmf_ratio(i: np.ndarray, k: np.ndarray) -> np.ndarray:
        mode = np.floor(mean[i])
        return (k - mode) * np.log(mean[i]) - _log_factorial_ratio(k, mode)

    counts = _sample_by_inversion(keys, mean, np.exp(-mean), lambda i, k: mean[i] / k)
    return _sample_by_rejection(counts, keys, mean, mean, log_pmf_ratio)


def sample_binomial(keys: np.ndarray, n: np.ndarray, probability: float) -> np.ndarray:
    """Sample a binomial count per key. In the common case ``n == 1``, inversion reduces to a single comparison."""
    p = min(probability, 1 - probability)
    non_unit_indices = np.flatnonzero(n != 1)
    counts = (
        (_hash_to_uniform(splitmix64(keys)) >= np.exp(np.log1p([-p])))
        == (p == probability)
    ).astype(float)
    counts[non_unit_indices] = _sample_general_binomial(
        keys[non_unit_indices], n[non_unit_indices], probability
    )
    return counts


def _sample_general_binomial(
    keys: np.ndarray, n: np.ndarray, probability: float
) -> np.ndarray:
    p = min(probability, 1 - probability)

    def log_pmf_ratio(i: np.ndarray, k: np.ndarray) -> np.ndarray:
        mode = np.floor((n[i] + 1) * p)
        failures = n[i] - k
        log_factorials = _log_factorial_ratio(k, mode) + _log_factorial_ratio(
            np.maximum(failures, 0), n[i] - mode
        )
        return np.where(
            failures < 0, -np.inf, (k - mode) * math.log(p / (1 - p)) - log_factorials
        )

    counts = _sample_by_inversion(
        keys,
        n * p,
        np.exp(n * np.log1p(-p)),
        lambda i, k: (n[i] - k + 1) / k * p / (1 - p),
    )
    minority_counts = np.minimum(
        _sample_by_rejection(counts, keys, n * p, n * p * (1 - p), log_pmf_ratio), n
    )
    return minority_counts if p == probability else n - minority_counts


def _sample_by_inversion(
    keys: np.ndarray, mean: np.ndarray, p_zero: np.ndarray, pmf_ratio: Callable
) -> np.ndarray:
    """Sample the counts with a small mean by CDF inversion. ``pmf_ratio(indices, k)`` is P(k) / P(k - 1)."""
    uniform = _hash_to_uniform(splitmix64(keys))
    counts = np.zeros(len(uniform))
    pending = np.flatnonzero((uniform >= p_zero) & (mean <= _INVERSION_THRESHOLD))
    pmf = p_zero.take(pending)
    residual = uniform.take(pending) - pmf
    k = 0
    while len(pending):
        k += 1
        counts[pending] = k
        pmf = pmf * pmf_ratio(pending, k)
        residual = residual - pmf
        remaining = np.flatnonzero((residual >= 0) & (pmf > 0))
        pending = pending.take(remaining)
        pmf = pmf.take(remaining)
        residual = residual.take(remaining)
    return counts


def _sample_by_rejection(
    counts: np.ndarray,
    keys: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    log_pmf_ratio: Callable,
) -> np.ndarray:
    """Fill in the counts with a large mean in place, using the ratio-of-uniforms method (Stadlober 1990).

    ``log_pmf_ratio(indices, k)`` is the log of P(k) / P(mode).
    """
    pending = np.flatnonzero(mean > _INVERSION_THRESHOLD)
    state = keys[pending]
    while len(pending):
        u_hash = splitmix64(state)
        state = splitmix64(u_hash)
        u = 1 - _hash_to_uniform(u_hash)
        width = (
            np.sqrt(2 / math.e * (variance[pending] + 0.5))
            + 1.5
            - math.sqrt(3 / math.e)
        )
        k = np.floor(
            mean[pending] + 0.5 + width * (2 * _hash_to_uniform(state) - 1) / u
        )
        accepted = (k >= 0) & (
            2 * np.log(u) <= log_pmf_ratio(pending, np.maximum(k, 0))
        )
        counts[pending[accepted]] = k[accepted]
        pending = pending[~accepted]
        state = state[~accepted]
    return counts


def _log_factorial_ratio(k: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Compute log(k! / m!), avoiding the cancellation error of subtracting two large logarithms."""

    def stirling_correction(x: np.ndarray) -> np.ndarray:
        tabulated = _STIRLING_CORRECTIONS[
            np.minimum(x, len(_STIRLING_CORRECTIONS)).astype(int) - 1
        ]
        return np.where(
            x <= len(_STIRLING_CORRECTIONS),
            tabulated,
            (1 - 1 / (30 * x * x)) / (12 * x),
        )

    return (
        (k + 0.5) * np.log1p((k - m) / (m + 1))
        + (k - m) * (np.log(m + 1) - 1)
        + stirling_correction(k + 1)
        - stirling_correction(m + 1)
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
