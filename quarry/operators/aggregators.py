"""Custom aggregates that merge partial results across partitions.

Two forms are offered:

* :class:`PartialAggregator` runs Python callbacks ``zero``, ``reduce``, ``merge``
  and ``finish``.  Each partition folds its Arrow batches into one buffer per key
  (no shuffle of raw rows); only the buffers, at most one per key per partition,
  are shuffled and merged.  The result cannot depend on how rows are split.
* A SQL-callable aggregate registered by name (:func:`register_truncating_mean`), called
  over a view of the buffers to which each task reduces its rows.

Where a built-in reduction exists, :func:`truncating_mean` and plain ``avg`` keep
everything inside Catalyst, with partial aggregation and code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import ship_package


@dataclass(frozen=True)
class PartialAggregator:
    """An aggregate given by callbacks over a buffer tuple.

    ``zero()`` gives an empty buffer; ``reduce(buf, values)`` folds a pandas Series
    of one key's values from one batch into the buffer; ``merge(a, b)`` combines two
    buffers; ``finish(buf)`` gives the result.  ``buffer_schema`` types the buffer
    fields and ``result_type`` the result (DDL strings).
    """

    zero: Callable[[], tuple]
    reduce: Callable[[tuple, pd.Series], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], Any]
    buffer_schema: str
    result_type: str

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], value: str, out: str, max_keys: int = 100_000
    ) -> DataFrame:
        """One row per key (all rows as one group when ``keys`` is empty).

        A task holds at most ``max_keys`` buffers: when it has more, it emits them
        and starts afresh, and the merge combines the several partials of a key.
        """
        ship_package(df.sparkSession)
        keys = list(keys)
        buf_struct = StructType.fromDDL(self.buffer_schema)
        buf_names = buf_struct.fieldNames()
        key_fields = [df.schema[k] for k in keys]
        partial_schema = StructType(key_fields + list(buf_struct.fields))
        agg = self

        def partials(batches):
            import pyarrow as pa

            def emit(state: dict):
                rows = [tuple(None if pd.isna(x) else x for x in k) + tuple(b) for k, b in state.items()]
                cols = list(zip(*rows)) if rows else [[] for _ in partial_schema.fields]
                arrays = [
                    pa.array(list(c), type=_arrow_type(f.dataType)) for c, f in zip(cols, partial_schema.fields)
                ]
                return pa.RecordBatch.from_arrays(arrays, names=partial_schema.fieldNames())

            state: dict = {}
            for batch in batches:
                pdf = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)  # NULLs must not round keys
                if keys:
                    for k, grp in pdf.groupby(keys, dropna=False, sort=False):
                        kt = k if isinstance(k, tuple) else (k,)
                        state[kt] = agg.reduce(state.get(kt, agg.zero()), grp[value])
                    if len(state) > max_keys:
                        yield emit(state)
                        state = {}
                else:
                    state[()] = agg.reduce(state.get((), agg.zero()), pdf[value])
            if not keys and () not in state:
                state[()] = agg.zero()
            yield emit(state)

        part = df.select(*keys, value).mapInArrow(partials, partial_schema)
        out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + [f"`{out}` {self.result_type}"])

        def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
            buf = agg.zero()
            for row in pdf[buf_names].itertuples(index=False, name=None):
                buf = agg.merge(buf, row)
            res = {k: [pdf[k].iloc[0]] for k in keys}
            res[out] = [agg.finish(buf)]
            return pd.DataFrame(res)

        if keys:
            return part.groupBy(*keys).applyInPandas(merge_group, out_schema)
        # One partial buffer per partition: the single merge group is bounded by the
        # partition count, not by the data.
        return part.groupBy(F.lit(0).alias("_all")).applyInPandas(merge_group, out_schema)


def _arrow_type(dtype):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)


def _mean_reduce(buf: tuple, values: pd.Series) -> tuple:
    v = values.dropna()
    return (buf[0] + float(v.sum()), buf[1] + int(v.count()))


# Mean of the non-NULL values with a (sum, count) buffer; NULL when no value.
MEAN = PartialAggregator(
    zero=lambda: (0.0, 0),
    reduce=_mean_reduce,
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    finish=lambda b: (b[0] / b[1]) if b[1] else None,
    buffer_schema="sum double, count bigint",
    result_type="double",
)


def truncating_mean(col: Column | str) -> Column:
    """Built-in form: mean of the values each truncated toward zero to a bigint,
    computed as an exact bigint sum over a count (NULL when there is no value)."""
    c = F.col(col) if isinstance(col, str) else col
    whole = c.cast("bigint")  # double -> bigint truncates toward zero
    return F.try_divide(F.sum(whole).cast("double"), F.count(whole))


def mean_buffers(df: DataFrame, value: str) -> DataFrame:
    """One row per task: ``value`` holds the sum and count of its truncated non-NULL values."""

    def fold(batches):
        import numpy as np
        import pyarrow as pa

        total = count = 0
        for batch in batches:
            whole = np.trunc(batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype("float64")).astype("int64")
            total, count = total + int(whole.sum()), count + len(whole)
        yield pa.RecordBatch.from_arrays([pa.array([[total, count]], pa.list_(pa.int64()))], names=[value])

    return df.select(value).mapInArrow(fold, f"`{value}` array<bigint>")


def register_truncating_mean(spark: SparkSession, name: str = "truncating_mean") -> str:
    """Register the mean of truncated values for SQL and return its name.

    It merges buffers of :func:`mean_buffers`, so a view of those is what SQL calls it on: tasks
    reduce their own rows, and only their buffers meet.  A mean of no values is NULL.
    """

    @F.pandas_udf("double")
    def merge(buffers: pd.Series) -> float | None:
        total, count = sum(int(b[0]) for b in buffers), sum(int(b[1]) for b in buffers)
        return total / count if count else None

    spark.udf.register(name, merge)
    return name
