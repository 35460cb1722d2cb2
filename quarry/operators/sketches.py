"""Bounded-memory summaries: frequent items and distinct counts.

Frequent items use Misra-Gries summaries.  Each partition folds its Arrow batches
into at most ``k`` counters (the mergeable form: add the batch's exact counts, then
subtract the (k+1)-th largest counter and drop what falls to zero), so a task never
holds more than ``k`` counters plus one batch.  Each summary under-counts an item by
at most W_p / (k + 1), where W_p is the partition's item count; summing summaries
per item under-counts by at most W / (k + 1) overall.  Only the summaries (at most
``k`` rows per partition) cross the shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, cnt bigint, is_total boolean"


def _misra_gries(k: int):
    def summarize(batches):
        import pandas as pd

        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch.column(0)
            col = pc.drop_null(col)
            total += len(col)
            if len(col) == 0:
                continue
            vc = pc.value_counts(col)
            batch_counts = pd.Series(
                vc.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                index=vc.field("values").to_pylist(),
            )
            counters = counters.add(batch_counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        items = pa.array(list(counters.index) + [None], type=pa.string())
        cnts = pa.array(list(counters.to_numpy()) + [total], type=pa.int64())
        flags = pa.array([False] * len(counters) + [True], type=pa.bool_())
        yield pa.RecordBatch.from_arrays([items, cnts, flags], names=["item", "cnt", "is_total"])

    return summarize


def frequent_items(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose share of all non-NULL occurrences is at least ``support``.

    Returns ``(item, n_estimate)``.  Guarantees, with W the number of occurrences:
    every item with true count >= support * W is returned; no item with true count
    < (support - error) * W is returned; each estimate is within error * W of the
    true count (estimates never exceed it).
    """
    k = max(1, math.ceil(2.0 / error) - 1)  # per-item under-count <= W / (k+1) <= error/2 * W
    summaries = df.select(F.col(item).cast("string")).mapInArrow(_misra_gries(k), _SUMMARY_SCHEMA)
    summaries = summaries.checkpoint(eager=True)
    w = summaries.filter("is_total").agg(F.sum("cnt")).first()[0] or 0
    merged = summaries.filter(~F.col("is_total")).groupBy("item").agg(F.sum("cnt").alias("n_estimate"))
    threshold = (support - error / 2) * w
    return merged.filter(F.col("n_estimate") >= F.lit(threshold)).select("item", "n_estimate")


def distinct_estimate(col: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd=rsd).cast("double")
