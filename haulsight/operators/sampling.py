"""Deterministic, exact-size uniform sampling that is independent of row order and partitioning.

Each key is hashed with the seed, and the keys with the lowest hashes are selected. Rows that share a key
must be exact duplicates and count as one candidate.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.ordering import with_position
from haulsight.runtime import checkpoint_and_measure

MAX_ROWS_PER_TOP_K = 100_000


def _uniform_hash(key: str, seed: int) -> Column:
    """Hash `seed` and `key` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def _sample_by_lowest_hash(
    df: DataFrame, n: int, num_keys: int, key: str, seed: int
) -> DataFrame:
    """Select the `n` keys with the lowest hashes out of roughly `num_keys`. Only about `n` rows are shuffled."""
    key_hash = _uniform_hash(key, seed)
    threshold = (1.1 * n + 6 * math.sqrt(n) + 10) / max(num_keys, 1)
    while True:
        candidates, metrics = checkpoint_and_measure(
            df.filter(key_hash < threshold).distinct(), rows=F.count("*")
        )
        if metrics["rows"] >= n or threshold >= 1:
            break
        threshold *= 2

    order = [key_hash, F.col(key)]
    if n <= MAX_ROWS_PER_TOP_K:
        return candidates.orderBy(*order).limit(n)
    return (
        with_position(candidates, order).filter(F.col("position") <= n).drop("position")
    )


def sample_n(
    df: DataFrame,
    n: int,
    seed: int,
    key: str = "order_id",
    expected_keys: int | None = None,
) -> DataFrame:
    """Sample exactly `n` rows with distinct keys, or all distinct rows if there are fewer.

    Pass an approximate `expected_keys` to skip the cardinality estimation scan. It does not affect the sample.
    """
    num_keys = expected_keys or df.agg(F.approx_count_distinct(key)).first()[0]
    return _sample_by_lowest_hash(df, n, num_keys, key, seed)


def sample_fraction(
    df: DataFrame,
    fraction: float,
    seed: int,
    key: str = "order_id",
    exact: bool = False,
) -> DataFrame:
    """Sample each distinct key with probability `fraction` in a single scan.

    If `exact` is set, the keys are counted first and the sample size is `fraction` of that count, rounded
    half to even.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    if not exact:
        return df.filter(_uniform_hash(key, seed) < fraction).distinct()
    num_keys = df.select(key).distinct().count()
    return _sample_by_lowest_hash(
        df, round(Fraction(str(fraction)) * num_keys), num_keys, key, seed
    )
