"""Data layout controls: persistence for reuse, repartitioning and coalescing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` materialised while several actions reuse it, then release it.

    A DataFrame cache spills to disk by default; a lost executor's blocks are
    recomputed from lineage, so this is for reuse within one job, not for cutting
    lineage (use ``session.materialize`` for that).
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def repartition_by(df: DataFrame, n: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by ``keys`` (a full shuffle), so later joins or aggregations
    on the same keys reuse the partitioning; ``n`` fixes the partition count."""
    if n is None:
        return df.repartition(*keys)
    return df.repartition(n, *keys)


def shrink(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle (``coalesce``)."""
    return df.coalesce(n)
