"""Deterministic pseudorandom values derived by hashing a seed and a key.

Unlike ``rand``, they do not depend on partitioning or row order, so reruns and task retries produce the
same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, seed: Column | int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    hashed = F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), *keys)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def poisson(uniform_value: Column, mean: float) -> Column:
    """Convert a uniform value to a Poisson count using inverse transform sampling."""
    if not 0 < mean <= 32:
        raise ValueError(f"the mean must lie in (0, 32], not {mean}")
    count = 0
    pmf = cdf = math.exp(-mean)
    count_expr = F.when(uniform_value < cdf, 0)
    while count < mean or pmf > 2.0**-53:
        count += 1
        pmf *= mean / count
        cdf += pmf
        count_expr = count_expr.when(uniform_value < cdf, count)
    return count_expr.otherwise(count)
