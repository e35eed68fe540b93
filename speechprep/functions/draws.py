"""Deterministic random values derived by hashing a seed, a salt and the row key.

Unlike `rand(seed)`, the values are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def uniform(
    seed: int,
    salt: str,
    *key_cols: Column | str,
    between: tuple[float, float] = (0.0, 1.0),
) -> Column:
    low, high = between
    return (
        shiftrightunsigned(random_bits(seed, salt, *key_cols), 11)
        * ((high - low) / 2**53)
        + low
    )


def bernoulli(
    probability: float, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    return uniform(seed, salt, *key_cols) < probability
