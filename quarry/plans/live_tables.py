"""Streams that keep a result up to date: department totals, and purchases with their last click.

Both store what each micro-batch adds under its batch id.  A replayed micro-batch replaces
its own rows and looks only at rows of earlier ones, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import latest_before
from quarry.plans.staff import STAFF_UPSERT_MERGE_SQL
from quarry.plans.streams import table_stream
from quarry.session import path_exists, run_dir
from quarry.sources.jsonlines import parse_employee_changes
from quarry.sources.tables import read_table
from quarry.streaming.run import run_to_end
from quarry.streaming.sinks import read_batches, write_batch

STAFF_JSON_SCHEMA = "file string, line_no bigint, line string"
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
START = -1  # batch id of the state before the stream

# --- department totals ----------------------------------------------------------------


def department_totals_stream(staff: DataFrame, lines: DataFrame, table: str, checkpoint: str) -> None:
    """Keep head counts and salaries per department up to date with a stream of changes.

    ``<table>/records`` holds the current record of each employee that a micro-batch changed.
    ``<table>/pay`` counts employees per department and salary: whole numbers that a change
    raises in one place and lowers in another, so no rounding error can build up.
    """
    spark = staff.sparkSession
    records, pay = f"{table}/records", f"{table}/pay"
    version = F.struct("file", "line_no").alias("version")  # no file sorts before every file

    def per_salary(people: DataFrame, sign: int) -> DataFrame:
        return people.groupBy("deptno", "sal").agg((F.count(F.lit(1)) * sign).alias("n"))

    if not path_exists(spark, f"{pay}/batch_id={START}/_SUCCESS"):
        first = staff.withColumns({"file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
        write_batch(first.select("empno", version, F.struct("deptno", "sal").alias("now"), F.lit(None).cast("struct<deptno:bigint,sal:double>").alias("was")), records, START)
        write_batch(per_salary(staff, 1), pay, START)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entry = F.max(F.struct("version", "now")).alias("entry")
        sent = parse_employee_changes(batch).rows.select("empno", version, F.struct("deptno", "sal").alias("now"))
        known = read_batches(spark, records).where(F.col("batch_id") < batch_id).groupBy("empno").agg(entry).withColumnRenamed("entry", "old")
        newer = sent.groupBy("empno").agg(entry).join(known, "empno", "left").where("old is null or entry.version > old.version")
        write_batch(newer.select("empno", "entry.version", "entry.now", F.col("old.now").alias("was")), records, batch_id)
        changed = read_batches(spark, records).where(F.col("batch_id") == batch_id)
        joined, left = changed.select("now.*"), changed.where("was is not null").select("was.*")
        write_batch(per_salary(joined, 1).unionByName(per_salary(left, -1)), pay, batch_id)

    run_to_end(lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_department_totals(spark: SparkSession, table: str) -> DataFrame:
    """Head count and salary total of every department that has employees."""
    paid = read_batches(spark, f"{table}/pay").groupBy("deptno", "sal").agg(F.sum("n").alias("n")).where("n <> 0")
    return paid.groupBy("deptno").agg(F.sum("n").alias("headcount"), F.sum(F.col("sal") * F.col("n")).alias("total_sal"))


def stream_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and payroll per department after the whole change feed has streamed in."""
    base = run_dir(spark, "department_totals")
    lines = table_stream(spark, data_dir, "staff_json", STAFF_JSON_SCHEMA)
    department_totals_stream(read_table(spark, data_dir, "staff"), lines, f"{base}/totals", f"{base}/checkpoint")
    return read_department_totals(spark, f"{base}/totals")


STREAM_DEPARTMENT_TOTALS_SQL = f"""
SELECT deptno, count(*)::BIGINT AS headcount, sum(sal) AS total_sal FROM ({STAFF_UPSERT_MERGE_SQL}) GROUP BY deptno
"""


# --- purchases and clicks -------------------------------------------------------------


def purchase_clicks_stream(events: DataFrame, table: str, checkpoint: str, window_s: int = 86_400) -> None:
    """Link purchases to the user's last click within ``window_s`` seconds before them.

    Rows may arrive in any order and however late.  Each micro-batch searches all clicks so
    far for its own purchases, and its own clicks for earlier purchases; readers take the best
    click found.  Only stored rows near the times of the micro-batch are read.
    """
    rows, links = f"{table}/rows", f"{table}/links"

    def link(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.where("event_type in ('purchase', 'click')"), rows, batch_id)
        known = read_batches(spark, rows).where(F.col("batch_id") <= batch_id)
        known = known.select(F.col("user_id").alias("key"), F.col("ts").alias("at"), F.col("event_id").alias("id"), "event_type", "batch_id")
        new = F.col("batch_id") == batch_id
        first, last = known.where(new).agg(F.min("at"), F.max("at")).first()
        reach = F.make_dt_interval(secs=F.lit(window_s))
        purchases, clicks = known.where("event_type = 'purchase'"), known.where("event_type = 'click'")
        clicks_near = clicks.where(F.col("at").between(F.lit(first) - reach, F.lit(last)))
        earlier = purchases.where(~new & F.col("at").between(F.lit(first), F.lit(last) + reach))
        found = latest_before(purchases.where(new), clicks_near, window_s)
        if batch_id > 0:
            found = found.unionByName(latest_before(earlier, clicks.where(new), window_s))
        write_batch(found, links, batch_id)

    run_to_end(events.writeStream.foreachBatch(link).option("checkpointLocation", checkpoint))


def read_purchase_clicks(spark: SparkSession, table: str) -> DataFrame:
    """Every purchase row with its last click; both click columns are NULL where there is none."""
    purchases = read_batches(spark, f"{table}/rows", EVENTS_SCHEMA).where("event_type = 'purchase'")
    found = read_batches(spark, f"{table}/links", "key bigint, at timestamp_ntz, event_at timestamp_ntz, id bigint")
    best = found.groupBy("key", "at").agg(F.max(F.struct("event_at", "id")).alias("click"))
    linked = purchases.join(best, (F.col("user_id") == F.col("key")) & (F.col("ts") == F.col("at")), "left")
    return linked.select(
        "event_id", "user_id", F.col("ts").alias("purchased_at"), F.col("click.id").alias("click_id"), F.col("click.event_at").alias("clicked_at")
    )


def stream_purchase_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase of the user event stream with the user's last click in the day before it."""
    base = run_dir(spark, "purchase_clicks")
    purchase_clicks_stream(table_stream(spark, data_dir, "events", EVENTS_SCHEMA), f"{base}/links", f"{base}/checkpoint")
    return read_purchase_clicks(spark, f"{base}/links")


STREAM_PURCHASE_CLICKS_SQL = """
WITH p AS (SELECT row_number() OVER () AS i, event_id, user_id, ts FROM events WHERE event_type = 'purchase'),
m AS (SELECT p.i, max({t: c.ts, id: c.event_id}) AS click FROM p JOIN events c
      ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts GROUP BY p.i)
SELECT p.event_id, p.user_id, p.ts AS purchased_at, m.click.id AS click_id, m.click.t AS clicked_at FROM p LEFT JOIN m ON p.i = m.i
"""
