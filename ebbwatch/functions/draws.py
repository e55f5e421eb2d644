"""Deterministic pseudo-random numbers derived from a seed and a row's keys.

Unlike ``rand()``, they do not change with row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different seeds, salts or keys give independent draws."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
