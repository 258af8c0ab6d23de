"""Deterministic pseudorandom numbers computed by hashing a row's values.

Results do not depend on row order or partitioning, so they are reproducible across reruns and across task
retries after executor loss. ``salt`` makes draws with the same seed independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1
MAX_HASH = 2**63 - 1


def seeded_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed integer from 0 to ``MAX_HASH``."""
    salted_seed = F.xxhash64(F.lit(f"{salt}:{seed}"))
    return F.shiftrightunsigned(F.xxhash64(salted_seed, *key_cols), 1)


def hash_bucket(
    salt: str, seed: int, n_buckets: int, *key_cols: Column | str
) -> Column:
    """Hash the key columns to a uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return (seeded_hash(salt, seed, *key_cols) % n_buckets).cast("int")


def random_uniform_vector(
    salt: str, seed: int, size: int, scale: Column, *key_cols: Column | str
) -> Column:
    """Return an array of ``size`` independent doubles, uniformly distributed between ``-scale`` and ``scale``."""
    indices = F.sequence(F.lit(1), F.lit(size))
    return F.transform(
        indices,
        lambda index: (seeded_hash(salt, seed, index, *key_cols) / MAX_HASH * 2 - 1)
        * scale,
    )
