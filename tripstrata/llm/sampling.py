"""Deterministic hash-based sampling, so that task retries produce the same results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_uniform(*keys: Column | str) -> Column:
    """Return a uniform pseudo-random value in [0, 1) that depends only on ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``hash_uniform(key)`` values. ``df`` is scanned twice."""
    # Pre-filter so that each task does not send ``limit`` rows to the final top-k merge.
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return (
        df.where(hash_uniform(key) < fraction)
        .orderBy(hash_uniform(key), key)
        .limit(limit)
    )
