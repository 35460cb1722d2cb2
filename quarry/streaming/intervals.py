"""Word counts of arrival intervals, emitted once an interval is complete.

Each micro-batch stores two parts under its batch id: the intervals that it completes, and
those still open with their counts so far, which the next micro-batch takes up.  An interval
is complete when lines have arrived that are ``delay_s`` newer.  Lines that come later still
count: they make a further row for their interval, which readers add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists
from quarry.streaming.words import interval_start, interval_word_counts

INTERVAL_S = 5
COUNTS = "batch_start timestamp_ntz, word string, n bigint"


def _batch(table: str, batch_id: int) -> str:
    return f"{table}/counts/batch_id={batch_id}"


def _flushed(table: str, batch_id: int) -> str:
    return f"{table}/flushed/batch_id={batch_id}"


def _open_counts(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Counts that batch ``batch_id`` left open and that no flush has emitted."""
    if not path_exists(spark, _batch(table, batch_id)):
        return spark.createDataFrame([], COUNTS)
    stored = spark.read.schema(f"{COUNTS}, complete boolean").parquet(_batch(table, batch_id)).where("not complete").drop("complete")
    # A row without a word keeps the newest interval, so that a flush loses no progress.
    return stored.where("word is null") if path_exists(spark, f"{_flushed(table, batch_id)}/_SUCCESS") else stored


def complete_intervals(table: str, delay_s: int = 120):
    """A ``foreachBatch`` function for text lines that stores intervals as they become complete.

    A micro-batch that runs again replaces what it stored.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = _open_counts(batch.sparkSession, table, batch_id - 1).unionByName(interval_word_counts(batch))
        newest = batch.select(F.max(interval_start("arrival_ts", INTERVAL_S)).alias("batch_start"), F.lit(None).cast("string").alias("word"))
        counts = counts.unionByName(newest.withColumn("n", F.lit(0).cast("bigint"))).where("batch_start is not null")
        latest = counts.agg(F.max("batch_start")).first()[0]
        counts = counts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
        past = F.col("batch_start") < F.lit(latest) - F.expr(f"interval {delay_s} seconds")
        counts = counts.withColumn("complete", F.coalesce(past, F.lit(False))).where("word is not null or not complete")
        counts.write.mode("overwrite").partitionBy("complete").parquet(_batch(table, batch_id))

    return run


def flush_intervals(spark: SparkSession, table: str) -> None:
    """Emit the intervals that are still open, after the last line of a finite input.

    Running it again changes nothing, and a stream that goes on later starts new rows.
    """
    last = _last_batch(spark, table)
    if last is not None and not path_exists(spark, f"{_flushed(table, last)}/_SUCCESS"):
        _open_counts(spark, table, last).where("word is not null").write.mode("overwrite").parquet(_flushed(table, last))


def _last_batch(spark: SparkSession, table: str) -> int | None:
    if not path_exists(spark, f"{table}/counts"):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/counts")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max((int(s.getPath().getName().removeprefix("batch_id=")) for s in found), default=None)


def emitted_intervals(spark: SparkSession, table: str) -> DataFrame:
    """``batch_start``, ``word`` and ``n`` of the intervals emitted so far, one row each.

    Only intervals that got late lines have several stored rows, which are added here.
    """
    emitted = spark.createDataFrame([], COUNTS)
    if path_exists(spark, f"{table}/counts"):
        stored = spark.read.schema(f"{COUNTS}, batch_id bigint, complete boolean").parquet(f"{table}/counts")
        emitted = emitted.unionByName(stored.where("complete").select("batch_start", "word", "n"))
    if path_exists(spark, f"{table}/flushed"):
        emitted = emitted.unionByName(spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(f"{table}/flushed").drop("batch_id"))
    return emitted.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
