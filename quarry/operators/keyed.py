"""Keyed aggregation: reductions, counts, grouped lists, distinct rows.

Built-in aggregates get a partial (map-side) aggregation before the shuffle, so a
hot key costs one partial row per map task instead of one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def reduce_by_key(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Sum ``value`` per key, with partial sums before the shuffle (NULL key is a group)."""
    return df.groupBy(*_names(keys)).agg(F.sum(value).alias(out))


def count_by_key(df: DataFrame, keys: str | Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key as a distributed table; values are ignored, NULL key is a group."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(out))


def sorted_list(value: Column | str, keep_nulls: bool = True) -> Column:
    """Aggregate: every value of the group in ascending order, repeats kept.

    ``collect_list`` drops NULLs, so values are wrapped in a struct first when
    ``keep_nulls``; NULLs then sort first.  Strings sort by code point.
    """
    v = F.col(value) if isinstance(value, str) else value
    if not keep_nulls:
        return F.array_sort(F.collect_list(v))
    wrapped = F.array_sort(F.collect_list(F.struct(v.alias("v"))))
    return F.transform(wrapped, lambda s: s["v"])


def group_values(
    df: DataFrame, keys: str | Sequence[str], value: str, out: str = "values", keep_nulls: bool = True
) -> DataFrame:
    """One row per key with the sorted list of its values.

    Lists are built partially per map task and concatenated after the shuffle; the
    final list of a key still lives in one row, so prefer :func:`reduce_by_key`
    whenever a reduction is enough.
    """
    return df.groupBy(*_names(keys)).agg(sorted_list(value, keep_nulls).alias(out))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NULLs equal NULLs), with partial de-duplication per task."""
    return df.distinct()
