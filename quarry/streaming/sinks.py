"""Replay-safe sinks: a table of per-batch results keyed by batch id.

A micro-batch may run again after a failure (its output written, its commit not
logged).  Writing each batch's rows under its own ``batch_id=<n>`` folder and
replacing that folder on a rerun makes the write idempotent: readers combine the
stored batches and never see a batch counted twice.  A new checkpoint restarts
batch ids at 0, so one table must belong to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import path_exists


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store ``df`` as batch ``batch_id`` of ``table``, replacing an earlier write of it."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def existing_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The Parquet table at ``table``, or None when nothing was stored there yet."""
    return spark.read.parquet(table) if path_exists(spark, table) else None


def replace_batches(rows: DataFrame, table: str, version: str, bucket_size: int = 1024) -> None:
    """Store rows carrying a ``batch_id`` column; of each batch id only its newest send stays.

    ``version`` names the column that orders the sends of a batch.  An older send changes
    nothing, even if it is applied later; the same send applied again replaces itself.

    Small batches (a handful of rows each) are grouped into buckets of
    ``bucket_size`` consecutive ids, one folder per bucket, so the table does not
    grow a folder per batch.  Only the buckets touched are rewritten: their kept
    rows plus the new ones are materialised in the checkpoint folder first, then
    swapped in with a dynamic partition overwrite.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("bucket", F.floor(F.col("batch_id") / F.lit(bucket_size)).cast("bigint"))
    order = F.struct(F.col(version), F.col("_given"))
    sent = rows.withColumn("_given", F.lit(True))
    old = existing_table(spark, table)
    if old is not None:
        # Bucket ids are few (one per bucket_size batches): a static filter on them
        # lets the scan read only the touched bucket folders.
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        sent = sent.unionByName(old.filter(F.col("bucket").isin(touched)).withColumn("_given", F.lit(False)))
    newest = F.max(order).over(Window.partitionBy("batch_id"))
    kept = sent.withColumn("_newest", newest).where(order == F.col("_newest")).select(*rows.columns)
    if old is not None:
        kept = kept.checkpoint(eager=True)
    kept.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All stored batches with their ``batch_id`` column.  A table with no batch yet
    has no folder: it reads as empty with ``schema`` (plus ``batch_id``)."""
    found = existing_table(spark, table)
    if found is not None:
        return found
    if schema is None:
        raise FileNotFoundError(table)
    return spark.createDataFrame([], f"{schema}, batch_id bigint")


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For every key, the values stored by the latest batch that holds the key."""
    packed = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return batches.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
