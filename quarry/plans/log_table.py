"""The clean table of log events: each event once, typed, stored by the day it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trim_control
from quarry.plans.logs import log_events
from quarry.plans.streams import STREAM_LOG_PULL_INGEST_SQL, decoded_log_lines, earliest_deliveries
from quarry.session import materialize, path_exists, run_dir
from quarry.sources.sinks import log_stored

EVENT_COLUMNS = ["event_id", "happened_at", "level", "service", "request", "method", "path", "status", "latency_ms", "detail"]

_GAP, _FIELD = r"[\x00-\x20]+", r"[^\x00-\x20]+"
_HEAD = rf"\A(?:{_FIELD}{_GAP}){{7}}{_FIELD}"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def typed_events(deliveries: DataFrame) -> DataFrame:
    """Log lines (event_id, agent, received_at, line) with typed fields, or the ``reason`` why not.

    ``outcome`` is ``valid`` or ``rejected``, and ``day`` the day of the event; for a rejected
    line, which may have no usable time, the day it was received.
    """
    head = F.regexp_extract("line", _HEAD, 0)
    cut = deliveries.withColumn("f", F.split(head, _GAP)).withColumn("rest", F.substring("line", F.char_length(head) + 1, F.char_length("line")))
    part = [F.get("f", i) for i in range(8)]
    at = F.when(part[0].rlike(_TIME), F.rtrim(part[0], F.lit("Z")).try_cast("timestamp_ntz"))
    reason = (
        F.when(F.coalesce(F.size("f"), F.lit(0)) < 8, "fewer than eight fields")
        .when(at.isNull(), "no valid time")
        .when(~part[6].rlike(r"\A[0-9]{3}\z"), "status is not three digits")
    )
    detail = trim_control("rest")
    typed = cut.select(
        "event_id", "agent", "received_at", "line", reason.alias("reason"), at.alias("happened_at"), F.upper(part[1]).alias("level"),
        part[2].alias("service"), part[3].alias("request"), part[4].alias("method"), part[5].alias("path"),
        part[6].try_cast("int").alias("status"), F.regexp_extract(part[7], r"\A([0-9]+)ms\z", 1).try_cast("bigint").alias("latency_ms"),
        F.when(detail != "", detail).alias("detail"),
    )
    valid = F.col("reason").isNull()
    day = F.when(valid, F.col("happened_at")).otherwise(F.col("received_at")).cast("date")
    return typed.withColumn("outcome", F.when(valid, "valid").otherwise("rejected")).withColumn("day", day)


def _precedence(df: DataFrame) -> DataFrame:
    """``event_id``, its stored place and what decides between deliveries of one event."""
    order = [x for c in ("received_at", "agent", "line") for x in (F.col(c).isNull(), F.col(c))]
    return df.select("event_id", F.struct(*order).alias("order"), F.struct("outcome", "day").alias("place"))


def load_log_events(deliveries: DataFrame, root: str) -> int:
    """Bring raw deliveries into the event table at ``root``; returns how many events changed.

    An event keeps its earliest delivery over all loads.  Only the days that gain or lose an
    event are rewritten, so loading the same deliveries again writes nothing.  A day that
    loses its only event keeps one row without an event, which readers pass over.
    """
    spark = deliveries.sparkSession
    events = typed_events(earliest_deliveries(decoded_log_lines(deliveries)))
    if not path_exists(spark, root):
        # One shuffle by day; a busy day is split over several tasks and files.
        events.hint("rebalance", "outcome", "day").write.partitionBy("outcome", "day").parquet(root)
        return spark.read.parquet(root).count()
    stored = spark.read.parquet(root).where("event_id is not null")
    new = _precedence(events).alias("new").join(_precedence(stored).alias("old"), "event_id", "left")
    better = new.where("old.order is null or new.order < old.order")
    moved = materialize(better.select("event_id", F.col("new.place").alias("place"), F.col("old.place").alias("left_place")), "log_moves")
    places = moved.select(F.explode(F.array("place", "left_place")).alias("p")).where("p is not null").select("p.*").distinct()
    places = materialize(places, "log_days")  # a row per day touched
    if places.isEmpty():
        return 0
    ids = moved.select("event_id")
    kept = stored.join(places, ["outcome", "day"], "left_semi").join(ids, "event_id", "left_anti")
    rows = kept.unionByName(events.join(ids, "event_id", "left_semi")).unionByName(places, allowMissingColumns=True)
    rows = materialize(rows, "log_days_rewritten")  # the days read are the days replaced
    by_day = rows.hint("rebalance", "outcome", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("outcome", "day").parquet(root)
    return moved.count()


def read_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of the table, with ``day``: a filter on it reads only those days."""
    return spark.read.parquet(root).where("outcome = 'valid' and event_id is not null").select(*EVENT_COLUMNS, "day")


def read_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose line has no valid form, with the line and the reason."""
    return spark.read.parquet(root).where("outcome = 'rejected' and event_id is not null").select("event_id", "line", "reason")


def log_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log deliveries into a new event table and return its valid events."""
    root = run_dir(spark, "log_event_table")
    load_log_events(log_events(spark, data_dir), root)
    log_stored("log events by day and rejected lines", root)
    return read_log_events(spark, root).drop("day")


LOG_EVENT_TABLE_SQL = rf"""
WITH h AS (SELECT event_id, line, regexp_extract(line, '^(?:[^\x00-\x20]+[\x00-\x20]+){{7}}[^\x00-\x20]+') AS head
           FROM ({STREAM_LOG_PULL_INGEST_SQL})),
p AS (SELECT event_id, string_split_regex(head, '[\x00-\x20]+') AS f,
             regexp_replace(substr(line, length(head) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rest FROM h WHERE head <> ''),
t AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')
                     THEN try_cast(f[1][:-2] AS TIMESTAMP) END AS happened_at FROM p)
SELECT event_id, happened_at, upper(f[2]) AS level, f[3] AS service, f[4] AS request, f[5] AS method, f[6] AS path,
       f[7]::INTEGER AS status,
       CASE WHEN regexp_full_match(f[8], '[0-9]+ms') THEN try_cast(f[8][:-3] AS BIGINT) END AS latency_ms, nullif(rest, '') AS detail
FROM t WHERE happened_at IS NOT NULL AND regexp_full_match(f[7], '[0-9]{{3}}')
"""
