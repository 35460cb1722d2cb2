"""Row sampling: Bernoulli per row, and by a hash of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement.

    The sample size varies around ``fraction * N``; which rows are kept depends on
    the partitioning, as with any per-partition random generator.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_hash_keep(key: Column | str, fraction: float, seed: int) -> Column:
    """Predicate: the first 32 bits of ``md5("<seed>:<key>")`` lie below ``fraction * 2^32``.

    The decision depends only on the key, so every row with that key is kept or
    dropped together, however the data is partitioned.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(int(fraction * (1 << 32)))


def key_hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key passes :func:`key_hash_keep`."""
    return df.filter(key_hash_keep(key, fraction, seed))
