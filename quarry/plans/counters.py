"""Counter table fed by batches of increments that may be sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.streaming.sinks import read_batches, replace_batches
from quarry.sources.tables import read_table


def apply_counter_batches(deltas: DataFrame, table: str) -> None:
    """Store the increments of each batch's latest send (greatest ``sent_at``).

    It replaces an earlier send stored before; an older one, perhaps partial, that is
    applied later changes nothing, and batches not in ``deltas`` are left as they are.
    """
    replace_batches(deltas.select("batch_id", "key", "n", "sent_at"), table, "sent_at")


def counter_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(key, n)``: the sum of every stored batch's increments per key."""
    b = read_batches(spark, table, "key string, n bigint")
    return b.groupBy("key").agg(F.sum("n").alias("n"))


def counter_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all increment batches to a new counter table and read the totals."""
    table = run_dir(spark, "counters") + "/counter"
    apply_counter_batches(read_table(spark, data_dir, "counter_deltas"), table)
    return counter_totals(spark, table)


COUNTER_DELTA_MERGE_SQL = """
WITH last AS (SELECT batch_id, max(sent_at) AS s FROM counter_deltas GROUP BY batch_id)
SELECT d.key, sum(d.n)::BIGINT AS n
FROM counter_deltas d JOIN last l ON d.batch_id = l.batch_id AND d.sent_at = l.s
GROUP BY d.key
"""
