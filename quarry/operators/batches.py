"""Per-batch and per-partition user code, and record binding."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to whole Arrow record batches (never row by row).

    ``fn`` must treat every row independently of the others in its batch, so the
    result does not depend on how rows are grouped into batches or partitions.
    """

    def run(batches):
        for b in batches:
            yield fn(b)

    return df.mapInArrow(run, schema)


def scale_column(name: str, factor: float, out: str, key: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Batch function: ``key`` and ``name * factor`` as ``out`` (NULL stays NULL)."""

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        scaled = pc.multiply(batch.column(name).cast(pa.float64()), pa.scalar(float(factor)))
        return pa.RecordBatch.from_arrays([batch.column(key), scaled], names=[key, out])

    return fn


def tag_partitions(df: DataFrame, out: str = "partition_id") -> DataFrame:
    """Add the index of the partition that processed each row."""
    return df.withColumn(out, F.spark_partition_id())


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _widens(src: DataType, dst: DataType) -> bool:
    if type(src) is type(dst) and not isinstance(src, DecimalType):
        return True
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if isinstance(dst, DoubleType):
        return isinstance(src, (FloatType, DecimalType)) or type(src) in _INTEGRAL_RANK
    if isinstance(dst, FloatType):
        return type(src) in (ByteType, ShortType)
    if isinstance(src, DecimalType) and isinstance(dst, DecimalType):
        return (dst.precision - dst.scale) >= (src.precision - src.scale) and dst.scale >= src.scale
    return False


def bind_record(df: DataFrame, record: StructType | str) -> DataFrame:
    """Bind ``df`` to a declared record: columns by name ignoring case, in the
    record's order and with its names; narrower types are widened.

    Names and types are checked against the schema before any row is read: a
    missing column, an ambiguous name or a narrowing raises ``ValueError``.  A NULL
    in a non-nullable record field fails the job when that row is read.
    """
    rec = StructType.fromDDL(record) if isinstance(record, str) else record
    by_lower: dict[str, list] = {}
    for f in df.schema.fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    cols = []
    problems = []
    for f in rec.fields:
        found = by_lower.get(f.name.lower(), [])
        if not found:
            problems.append(f"missing column {f.name}")
            continue
        if len(found) > 1:
            problems.append(f"ambiguous column {f.name}")
            continue
        src = found[0]
        if not _widens(src.dataType, f.dataType):
            problems.append(
                f"column {src.name}: {src.dataType.simpleString()} does not widen to {f.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{src.name}`").cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in non-nullable field {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    if problems:
        raise ValueError("table does not fit the record: " + "; ".join(problems))
    return df.select(*cols)
