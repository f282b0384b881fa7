"""Deterministic random values derived from a seed and a row key.

``rand`` and ``sample`` depend on partitioning and row order, so their results can change when a task is retried
or the input is rewritten. Hashing the key avoids this. ``purpose`` salts the hash to keep different uses of the
same seed independent: without it, splitting a sample would reuse the random values that selected the sample.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def _random_bits(key: Sequence[Column | str], seed: int, purpose: str) -> Column:
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key)


def random_choice(
    key: Sequence[Column | str], seed: int, purpose: str, num_choices: int
) -> Column:
    """Return a uniformly distributed integer in ``[0, num_choices)``."""
    return F.pmod(_random_bits(key, seed, purpose), num_choices).cast("int")


def uniform(key: Sequence[Column | str], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return (
        F.shiftrightunsigned(_random_bits(key, seed, purpose), 64 - _FRACTION_BITS)
        * 2.0**-_FRACTION_BITS
    )


def normal(key: Sequence[Column | str], seed: int, purpose: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(1.0 - uniform(key, seed, f"{purpose}/radius")) * -2.0)
    return radius * F.cos(uniform(key, seed, f"{purpose}/angle") * math.tau)
