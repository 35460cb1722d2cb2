"""Streaming jobs: text line and log event streams replayed from their tables.

Each job reads its table as a file stream with a declared schema, runs until all
available input is processed, and returns the sink read back as a batch table.
Output and checkpoints go to a fresh folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators.keyed import count_by_key
from quarry.plans.logs import LEVEL, LOG_LINES_SQL, SERVICE, event_time_ms, field, log_line
from quarry.plans.text import TEXT_WORD_COUNT_SQL
from quarry.session import qualified_path, run_dir, ship_package
from quarry.streaming.clients import FolderClient, export_partitions
from quarry.streaming.intervals import complete_intervals, emitted_intervals, flush_intervals
from quarry.streaming.run import LOG_EVENTS_SCHEMA, TEXT_LINES_SCHEMA, parquet_stream, run_to_end, show_head
from quarry.streaming.sinks import latest_per_key, read_batches, write_batch
from quarry.streaming.words import (
    interval_start,
    interval_word_counts,
    per_batch_table,
    running_totals_writer,
    word_state,
)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` replayed as a file stream.  The file is named
    through a one-element glob so the stream source treats the folder as its base."""
    return parquet_stream(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}", schema, max_files, data_dir)


def _text_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA, max_files)


def _log_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "log_events", LOG_EVENTS_SCHEMA, max_files)


_INTERVAL_WORD_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS batch_start,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
"""


# --- per-interval word counts -------------------------------------------------------


def interval_counts_stream(lines: DataFrame, table: str, checkpoint: str, delay_s: int = 120) -> None:
    """Run a stream of lines, storing each interval's word counts once it is complete."""
    run_to_end(lines.writeStream.foreachBatch(complete_intervals(table, delay_s)).option("checkpointLocation", checkpoint))


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5-second arrival interval of the text line stream.

    The table ends, so its last intervals are flushed after the stream.
    """
    base = run_dir(spark, "interval_word_counts")
    interval_counts_stream(_text_stream(spark, data_dir), f"{base}/intervals", f"{base}/checkpoint")
    flush_intervals(spark, f"{base}/intervals")
    return emitted_intervals(spark, f"{base}/intervals")


STREAM_BATCH_WORD_COUNT_SQL = _INTERVAL_WORD_SQL + """
SELECT batch_start, word, count(*)::BIGINT AS n FROM w GROUP BY batch_start, word
"""


# --- running totals -----------------------------------------------------------------


def running_word_count_stream(lines: DataFrame, table: str, checkpoint: str, mode: str = "complete") -> None:
    """Running word totals kept in the checkpointed state store.

    ``complete`` writes the totals of every known word at each trigger, replacing
    the stored totals.  ``update`` writes only the words whose totals changed,
    under the micro-batch id, which scales to large vocabularies; readers then take
    each word's latest row (:func:`read_running_totals`).
    """
    words = lines.select(F.explode(split_words("line")).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if mode == "complete":
        sink = running_totals_writer(table)
    elif mode == "update":
        def sink(df: DataFrame, batch_id: int) -> None:
            write_batch(df, table, batch_id)
    else:
        raise ValueError("mode must be 'complete' or 'update'")
    writer = totals.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_to_end(writer)


def read_running_totals(spark: SparkSession, table: str, mode: str = "complete") -> DataFrame:
    if mode == "complete":
        return spark.read.parquet(table)
    return latest_per_key(read_batches(spark, table, "word string, n bigint"), ["word"], ["n"])


def stream_running_word_count(spark: SparkSession, data_dir: str, mode: str = "complete") -> DataFrame:
    """Running word totals since the stream started, every known word emitted at
    each trigger (complete mode)."""
    base = run_dir(spark, "running_word_count")
    running_word_count_stream(_text_stream(spark, data_dir), f"{base}/totals", f"{base}/checkpoint", mode)
    return read_running_totals(spark, f"{base}/totals", mode)


STREAM_RUNNING_WORD_COUNT_SQL = TEXT_WORD_COUNT_SQL


def word_state_stream(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Run the keyed word state over ``lines``; each micro-batch stores the words whose
    state changed under its batch id.  Restarting with the same checkpoint resumes
    the state and the batch ids."""
    writer = (
        word_state(lines)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, table, bid))
        .option("checkpointLocation", checkpoint)
    )
    run_to_end(writer)


def read_word_state(spark: SparkSession, table: str) -> DataFrame:
    """Current state of every word: the row from the latest batch that changed it."""
    b = read_batches(spark, table, "word string, n bigint, last_batch_start timestamp_ntz")
    return latest_per_key(b, ["word"], ["n", "last_batch_start"])


STREAM_WORD_STATE_RESTART_SQL = _INTERVAL_WORD_SQL + """
SELECT word, count(*)::BIGINT AS n, max(batch_start) AS last_batch_start FROM w GROUP BY word
"""


# --- counter table and client export ------------------------------------------------


def word_counter_stream(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Store each micro-batch's word counts under its batch id (replacing a replayed
    batch), so the counter table sums to running totals."""
    def counts(batch: DataFrame) -> DataFrame:
        return batch.select(F.explode(split_words("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    writer = lines.writeStream.foreachBatch(per_batch_table(counts, table)).option("checkpointLocation", checkpoint)
    run_to_end(writer)


def read_word_counter(spark: SparkSession, table: str) -> DataFrame:
    b = read_batches(spark, table, "word string, n bigint")
    return b.groupBy("word").agg(F.sum("n").alias("n"))


def stream_word_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter table fed per micro-batch, read back as word totals."""
    base = run_dir(spark, "word_counter")
    word_counter_stream(_text_stream(spark, data_dir), f"{base}/counter", f"{base}/checkpoint")
    return read_word_counter(spark, f"{base}/counter")


STREAM_WORD_COUNTER_UPSERT_SQL = TEXT_WORD_COUNT_SQL


def client_export_stream(lines: DataFrame, client_factory, checkpoint: str) -> None:
    """Per micro-batch, hand (batch_start, word, n) records to clients, one per partition."""

    def run(batch: DataFrame, batch_id: int) -> None:
        export_partitions(interval_word_counts(batch), batch_id, client_factory)

    run_to_end(lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def read_client_store(spark: SparkSession, folder: str) -> DataFrame:
    """What the folder client stored: one record per (batch id, batch_start, word),
    summed over batch ids into one row per (batch_start, word)."""
    recs = spark.read.schema("batch_start timestamp_ntz, word string, n bigint, batch_id bigint").parquet(folder)
    # Placed by the final key, the records need no second shuffle to be added.
    once = recs.repartition("batch_start", "word").dropDuplicates(["batch_id", "batch_start", "word"])
    return once.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def word_count_client_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval word counts exported through a folder-backed client, read back."""
    ship_package(spark)
    base = qualified_path(spark, run_dir(spark, "client_export"))
    store = f"{base}/store"
    client_export_stream(_text_stream(spark, data_dir), lambda: FolderClient(store), f"{base}/checkpoint")
    return read_client_store(spark, store)


WORD_COUNT_CLIENT_EXPORT_SQL = STREAM_BATCH_WORD_COUNT_SQL


# --- line counts per interval ---------------------------------------------------------


def stream_batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct hosts per 5-second interval, on a 5-second processing trigger."""
    base = run_dir(spark, "interval_rows")
    table = f"{base}/rows"

    def run(batch: DataFrame, batch_id: int) -> None:
        show_head(batch, batch_id)
        per = batch.groupBy(interval_start("arrival_ts").alias("batch_start"), "host").agg(
            F.count(F.lit(1)).alias("n")
        )
        write_batch(per, table, batch_id)

    writer = _text_stream(spark, data_dir).writeStream.foreachBatch(run).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_to_end(writer, processing_time="5 seconds")
    b = read_batches(spark, table, "batch_start timestamp_ntz, host string, n bigint")
    return b.groupBy("batch_start").agg(F.sum("n").alias("n_lines"), F.countDistinct("host").alias("n_hosts"))


STREAM_BATCH_ROW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS batch_start, count(*)::BIGINT AS n_lines,
       count(DISTINCT host)::BIGINT AS n_hosts
FROM text_lines GROUP BY 1
"""


# --- log streams ------------------------------------------------------------------------


def decoded_log_lines(events: DataFrame) -> DataFrame:
    """``(event_id, agent, received_at, line)``: one row per delivery, body decoded and trimmed."""
    return events.select("event_id", "agent", "received_at", log_line("body").alias("line"))


def stream_log_push_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushed log events decoded to lines, written by a file sink (each batch committed once)."""
    base = run_dir(spark, "log_push")
    out = decoded_log_lines(_log_stream(spark, data_dir))
    writer = out.writeStream.format("parquet").option("path", f"{base}/lines").option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_to_end(writer)
    return spark.read.parquet(f"{base}/lines")


STREAM_LOG_PUSH_INGEST_SQL = f"SELECT event_id, agent, received_at, line FROM ({LOG_LINES_SQL})"


def stream_log_level_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per 5-second arrival interval and upper-cased log level."""
    base = run_dir(spark, "log_levels")
    table = f"{base}/levels"

    def per(batch: DataFrame) -> DataFrame:
        lvl = F.upper(field(log_line("body"), LEVEL))
        return count_by_key(
            batch.select(interval_start("received_at").alias("batch_start"), lvl.alias("level")), ["batch_start", "level"]
        )

    writer = _log_stream(spark, data_dir).writeStream.foreachBatch(per_batch_table(per, table)).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_to_end(writer)
    b = read_batches(spark, table, "batch_start timestamp_ntz, level string, n bigint")
    return b.groupBy("batch_start", "level").agg(F.sum("n").alias("n"))


STREAM_LOG_LEVEL_BATCHES_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start, upper(f[2]) AS level, count(*)::BIGINT AS n
FROM ({LOG_LINES_SQL}) GROUP BY 1, 2
"""


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per event id: its delivery with the least (received_at, agent, line); NULLs come last."""
    order = [x for c in ("received_at", "agent", "line") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = deliveries.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_f"))
    return first.select("event_id", "_f.agent", "_f.received_at", "_f.line")


def pull_ingest_stream(events: DataFrame, table: str, checkpoint: str) -> None:
    """Exactly-once event ingestion from a paced stream of deliveries.

    Each micro-batch stores the earliest delivery of each of its events under its batch
    id, so a replayed micro-batch replaces its own rows.  Nothing stored is read again
    here: :func:`read_ingested_events` settles events that several micro-batches hold, in
    whatever order and however far apart their deliveries came.
    """

    def first(batch: DataFrame) -> DataFrame:
        return earliest_deliveries(decoded_log_lines(batch))

    run_to_end(events.writeStream.foreachBatch(per_batch_table(first, table)).option("checkpointLocation", checkpoint))


def read_ingested_events(spark: SparkSession, table: str) -> DataFrame:
    """Each ingested event once, at its earliest delivery over all stored micro-batches."""
    schema = "event_id bigint, agent string, received_at timestamp_ntz, line string"
    return earliest_deliveries(read_batches(spark, table, schema))


def stream_log_pull_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Paced, resumable ingestion: each event once, at its earliest delivery."""
    base = run_dir(spark, "log_pull")
    pull_ingest_stream(_log_stream(spark, data_dir, max_files_per_trigger), f"{base}/events", f"{base}/checkpoint")
    return read_ingested_events(spark, f"{base}/events")


STREAM_LOG_PULL_INGEST_SQL = f"""
SELECT event_id, agent, received_at, line FROM ({LOG_LINES_SQL})
QUALIFY row_number() OVER (
  PARTITION BY event_id ORDER BY received_at NULLS LAST, agent NULLS LAST, line NULLS LAST) = 1
"""


# --- log events by the time they happened -------------------------------------------------


def event_window(ms: Column, minutes: int) -> Column:
    """Start of the interval that holds an event time in epoch milliseconds, as UTC wall-clock time.

    NULL beyond the year 9999, which a timestamp can't hold.
    """
    seconds = (ms - F.pmod(ms, F.lit(minutes * 60_000))) / 1000
    in_range = F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), seconds)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), in_range.cast("decimal(18,6)"))


def event_traffic_stream(events: DataFrame, table: str, checkpoint: str, minutes: int = 5) -> None:
    """Keep the number of distinct events per service and interval of event time up to date.

    The state store remembers every (interval, service, event) for good, so an event counts
    once however often and however late it is delivered.  Each micro-batch stores the new
    counts of the intervals it changed.
    """
    line = log_line()
    placed = events.select(event_window(event_time_ms(), minutes).alias("window_start"), field(line, SERVICE).alias("service"), "event_id")
    counts = placed.dropDuplicates().groupBy("window_start", "service").agg(F.count("event_id").alias("n_events"))
    store = counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
    run_to_end(store.option("checkpointLocation", checkpoint))


def read_event_traffic(spark: SparkSession, table: str) -> DataFrame:
    """The latest count of every service and interval."""
    stored = read_batches(spark, table, "window_start timestamp_ntz, service string, n_events bigint")
    return latest_per_key(stored, ["window_start", "service"], ["n_events"])


def stream_event_time_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events per service and 5-minute interval of the time they happened."""
    base = run_dir(spark, "event_traffic")
    event_traffic_stream(_log_stream(spark, data_dir), f"{base}/counts", f"{base}/checkpoint")
    return read_event_traffic(spark, f"{base}/counts")


STREAM_EVENT_TIME_TRAFFIC_SQL = f"""
WITH e AS (SELECT event_id, list_filter(headers, lambda h: h.key = 'timestamp')[1].value AS t, received_at, agent, body FROM log_events),
s AS (SELECT DISTINCT event_id, agent, received_at, f[3] AS service FROM ({LOG_LINES_SQL})),
w AS (SELECT e.event_id, s.service, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT) END AS ms
      FROM e JOIN s ON e.event_id = s.event_id AND e.agent = s.agent AND e.received_at = s.received_at)
SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(ms * 1000)) AS window_start, service, count(DISTINCT event_id)::BIGINT AS n_events
FROM w GROUP BY 1, 2
"""
