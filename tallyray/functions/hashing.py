"""Random-looking values that depend only on a seed and a row's identity.

Unlike ``rand`` they don't change with partitioning or row order, so a retried task repeats its draws.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(seed: Column | int, *keys: str) -> Column:
    """The MD5 hex digest of the text ``seed:key:...``, which any other system can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(seed), *keys))


def random_key(seed: int, purpose: str, *identity: Column | str) -> Column:
    """A uniform 64-bit integer. Different purposes give independent draws."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *identity)


def uniform(
    seed: int,
    purpose: str,
    *identity: Column | str,
    low: float = 0.0,
    high: float = 1.0,
) -> Column:
    """A uniform draw between ``low`` and ``high``."""
    return (
        F.shiftrightunsigned(random_key(seed, purpose, *identity), 11)
        * ((high - low) / 2**53)
        + low
    )
