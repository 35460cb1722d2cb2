"""Joins: equi-joins of every kind, size-checked broadcast, cogroup and cross product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table shipped whole to every executor, in bytes of its rows as text.
BROADCAST_MAX_BYTES = 64 << 20


def fits_in(df: DataFrame, max_bytes: int) -> bool:
    """True when the rows of ``df``, written as JSON, take at most ``max_bytes``.

    Each task sums its own rows, so only one number a task is gathered.
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    return (df.select(size.alias("n")).agg(F.sum("n")).first()[0] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    Past the bound the join falls back to a shuffle join (sort-merge or shuffled hash,
    chosen by AQE).
    """
    return F.broadcast(df) if fits_in(df, max_bytes) else df


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    broadcast_right: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``; repeated keys multiply.

    By default a NULL key matches nothing (SQL equality).  ``null_safe`` matches
    NULL to NULL.  For ``full`` joins the key columns are coalesced into one.
    ``broadcast_right`` ships ``right`` whole when its size is proven small.
    """
    r = maybe_broadcast(right) if broadcast_right else right
    if not null_safe:
        return left.join(r, list(keys), how)
    cond: Column | None = None
    ren = {k: f"_r_{k}" for k in keys}
    r2 = r.withColumnsRenamed(ren)
    for k in keys:
        c = left[k].eqNullSafe(r2[ren[k]])
        cond = c if cond is None else cond & c
    joined = left.join(r2, cond, how)
    merged = [F.coalesce(left[k], r2[ren[k]]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and c not in ren.values()]
    return joined.select(*merged, *rest)


def cogroup(inputs: dict[str, DataFrame], key: str, value_cols: dict[str, str]) -> DataFrame:
    """Group several inputs by ``key`` in one shuffle.

    Returns one row per key value present in any input (NULL is one group) and one
    list column per input, named by ``inputs``'s keys, holding ``value_cols[name]`` of
    every row of that input with the key: repeats kept, sorted ascending, NULLs kept
    (first).  An input lacking the key contributes an empty list.
    """
    parts = []
    for name, df in inputs.items():
        parts.append(
            df.select(
                F.col(key).alias("_key"),
                F.lit(name).alias("_src"),
                F.struct(F.col(value_cols[name]).alias("v")).alias(f"_v_{name}"),
            )
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=True)
    aggs = [
        F.transform(F.array_sort(F.collect_list(F.col(f"_v_{name}"))), lambda s: s["v"]).alias(name)
        for name in inputs
    ]
    return unioned.groupBy("_key").agg(*aggs).withColumnRenamed("_key", key)


def cross_product(left: DataFrame, right: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Every pair of a left row and a right row.

    The product is the result itself, so its size is by design |left| x |right|.  A side
    that is proven small is broadcast and the other streams past it without a shuffle;
    two large sides are multiplied partition by partition.
    """
    if fits_in(right, max_bytes):
        return left.crossJoin(F.broadcast(right))
    if fits_in(left, max_bytes):
        return F.broadcast(left).crossJoin(right)
    return left.crossJoin(right)
