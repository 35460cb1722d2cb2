"""Global sorts with 1-based positions, and top-k.

A global ``row_number()`` window pulls every row into one task.  Instead the sort
is range-partitioned, each row gets its in-partition index, the sorted table is
checkpointed (so both passes see the same order and an executor loss replays from
the checkpoint), and partition offsets from a table of one row per partition turn
indexes into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def sort_with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """All rows of ``df`` globally sorted by ``order``, with a 1-based ``pos`` column first."""
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _INDEX_BITS)
    offsets = (
        sorted_df.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    # One row per partition of the sorted table: bounded by the partition count.
    local_index = F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    out = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return out.select((F.col("_offset") + local_index + 1).alias(pos), *cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows if fewer), with a 1-based ``pos``.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: each task keeps its
    own k best rows, so no full sort or shuffle of the input happens.  ``order``
    should end with a unique tie-break so the cut is deterministic.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(pos), *df.columns)
