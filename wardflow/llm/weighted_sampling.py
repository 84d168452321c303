"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two bags produce the same sample equals their generalised Jaccard similarity:
the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardflow.llm.words import Bags, mix64

_POOL_BITS = 16
_TERMS_PER_STEP = 384


class _Variates(NamedTuple):
    """Sliding-window views of the variate pools. Row ``i`` starts at offset ``i`` and has one variate per sample."""

    r: np.ndarray
    one_less_beta: np.ndarray
    log_c: np.ndarray


def weighted_samples(bags: Bags, samples: int) -> np.ndarray:
    """Return a signature of ``samples`` 64-bit values per bag, each a hash of a term and its weight level.

    Each (term, sample) pair has its own r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1). The level is
    t = floor(ln(weight) / r + beta), and the term that minimizes ln(a) = ln(c) - r (t + 1 - beta) is selected.
    Most counts are 1, where the level is always 0, so the search skips computing it for those terms.
    """
    pools = _variate_pools(samples)
    r_idx, beta_idx, c_idx = (
        (bags.terms >> (_POOL_BITS * part)) & ((1 << _POOL_BITS) - 1)
        for part in range(3)
    )
    log_weights = np.log(bags.weights).astype(np.float32)
    shape = (len(bags.bounds) - 1, samples)
    sample_idx = np.arange(samples)
    min_log_a = np.full(shape, np.inf, np.float32)
    selected = np.zeros(shape, np.int64)
    bounds = bags.bounds.tolist()
    for bag in range(shape[0]):
        for start in range(bounds[bag], bounds[bag + 1], _TERMS_PER_STEP):
            batch = slice(start, min(start + _TERMS_PER_STEP, bounds[bag + 1]))
            r = pools.r[r_idx[batch]]
            log_z = pools.one_less_beta[beta_idx[batch]]
            non_unit_idx = log_weights[batch].nonzero()[0]
            log_z[non_unit_idx] += _level(
                log_weights[batch][non_unit_idx, None],
                r[non_unit_idx],
                log_z[non_unit_idx],
            )
            log_z *= r
            log_a = np.subtract(pools.log_c[c_idx[batch]], log_z, out=log_z)
            batch_argmin = log_a.argmin(axis=0)
            batch_min = log_a[batch_argmin, sample_idx]
            np.copyto(
                selected[bag], batch_argmin + start, where=batch_min < min_log_a[bag]
            )
            np.minimum(min_log_a[bag], batch_min, out=min_log_a[bag])
    r = pools.r[r_idx[selected], sample_idx]
    one_less_beta = pools.one_less_beta[beta_idx[selected], sample_idx]
    return mix64(
        bags.terms[selected]
        + mix64(_level(log_weights[selected], r, one_less_beta).astype(np.int64))
    )


def _level(
    log_weight: np.ndarray, r: np.ndarray, one_less_beta: np.ndarray
) -> np.ndarray:
    return np.floor(log_weight / r - one_less_beta) + 1


@cache
def _variate_pools(samples: int) -> _Variates:
    """Precompute the three variate pools, each indexed by a different bit range of a term's hash.

    This gives 2^48 sets of variates from tables that fit in the CPU cache. Samples for long texts come
    from the far tail of r, so the pools use evenly spaced quantiles rather than random draws. They are
    permuted with a fixed hash so that stored signatures do not depend on NumPy's random generators.
    """
    pool_size = (1 << _POOL_BITS) + samples
    u_r, u_beta, u_c = (
        mix64(np.arange(3 * pool_size)).reshape(3, pool_size).argsort() + 0.5
    ) / pool_size
    grid = np.linspace(0, 20, 200_001)
    r, c = (
        np.interp(-np.log(tail_prob), grid - np.log1p(grid), grid)
        for tail_prob in (u_r, u_c)
    )
    return _Variates(
        *(
            sliding_window_view(pool.astype(np.float32), samples)
            for pool in (r, u_beta, np.log(c))
        )
    )
