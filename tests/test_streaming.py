"""Streams: per-batch and running counts, restarts from a checkpoint, replayed
batches, client export and exactly-once log ingestion, on small built inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import counters, streams
from quarry.streaming.clients import FolderClient, export_partitions
from quarry.streaming.intervals import complete_intervals, emitted_intervals, flush_intervals
from quarry.streaming.run import LOG_EVENTS_SCHEMA, TEXT_LINES_SCHEMA, parquet_stream
from quarry.streaming.sinks import read_batches, write_batch
from quarry.streaming.words import interval_word_counts, word_state_fold

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def land(spark, folder, name, rows, schema=TEXT_LINES_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def text_rows(batch_lines):
    return [(T0 + dt.timedelta(seconds=s), "h", line) for s, line in batch_lines]


def source(spark, folder):
    return parquet_stream(spark, f"{folder}/*/*.parquet", TEXT_LINES_SCHEMA, 1, folder)


def test_word_state_survives_restart(spark, scratch):
    src, table, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    land(spark, src, "p0", text_rows([(0, "a b a"), (6, "b c")]))
    streams.word_state_stream(source(spark, src), table, ckpt)
    land(spark, src, "p1", text_rows([(11, "a")]))
    streams.word_state_stream(source(spark, src), table, ckpt)
    got = {r.word: (r.n, r.last_batch_start) for r in streams.read_word_state(spark, table).collect()}
    assert got == {"a": (3, T0 + dt.timedelta(seconds=10)), "b": (2, T0 + dt.timedelta(seconds=5)), "c": (1, T0 + dt.timedelta(seconds=5))}
    # The second run emitted only the changed word.
    last = read_batches(spark, table).agg(F.max("batch_id")).first()[0]
    assert [r.word for r in read_batches(spark, table).filter(F.col("batch_id") == last).collect()] == ["a"]


def test_python_fold_state_matches(spark, scratch):
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    land(spark, src, "p0", text_rows([(0, "a b a"), (6, "b c")]))
    out = f"{scratch}/out"
    q = (
        word_state_fold(source(spark, src))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, out, bid))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(300)
    got = {r.word: r.n for r in read_batches(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def interval_rows(spark, table):
    return {((r.batch_start - T0).seconds, r.word): r.n for r in emitted_intervals(spark, table).collect()}


def test_interval_is_stored_once_it_is_complete(spark, scratch):
    src, table, ckpt = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ckpt"
    run = lambda: streams.interval_counts_stream(source(spark, src), table, ckpt, delay_s=10)
    land(spark, src, "p0", text_rows([(0, "a b a"), (1, "x")]))
    run()
    assert interval_rows(spark, table) == {}
    land(spark, src, "p1", text_rows([(2, "a"), (7, " "), (12, "c")]))
    run()
    assert interval_rows(spark, table) == {}  # newer lines may still bring words of the first interval
    land(spark, src, "p2", text_rows([(16, "c")]))
    run()
    assert interval_rows(spark, table) == {(0, "a"): 3, (0, "b"): 1, (0, "x"): 1}
    stored = spark.read.parquet(f"{table}/counts").where("complete = 'true'")
    assert stored.groupBy("batch_start", "word").count().where("count > 1").isEmpty()


def test_last_and_late_intervals_are_not_lost(spark, scratch):
    src, table, ckpt = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ckpt"
    land(spark, src, "p0", text_rows([(0, "a"), (60, "b")]))
    streams.interval_counts_stream(source(spark, src), table, ckpt, delay_s=10)
    for _ in range(2):  # a repeated flush adds nothing
        flush_intervals(spark, table)
        assert interval_rows(spark, table) == {(0, "a"): 1, (60, "b"): 1}
    land(spark, src, "p1", text_rows([(1, "a"), (61, "b")]))
    streams.interval_counts_stream(source(spark, src), table, ckpt, delay_s=10)
    flush_intervals(spark, table)
    assert interval_rows(spark, table) == {(0, "a"): 2, (60, "b"): 2}


def test_replayed_micro_batch_completes_the_same_intervals(spark, scratch):
    sink = complete_intervals(f"{scratch}/counts", delay_s=10)
    batches = [spark.createDataFrame(text_rows(r), TEXT_LINES_SCHEMA) for r in ([(0, "a")], [(1, "a"), (30, "b")])]
    for i in (0, 1, 1):
        sink(batches[i], i)
    assert interval_rows(spark, f"{scratch}/counts") == {(0, "a"): 2}


def test_event_traffic_in_any_order_and_across_restarts(spark, scratch):
    def event(eid, minute, arrived, service="web"):
        body = bytearray(f"t INFO {service} r GET / 200 5ms".encode())
        stamp = [] if minute is None else [("timestamp", str(minute * 60_000))]
        return (eid, "agent", T0 + dt.timedelta(minutes=arrived), stamp, body)

    events = [event(1, 0, 0), event(2, 4, 1), event(1, 0, 9), event(3, 5, 2), event(4, 1, 600), event(5, None, 3), event(6, -1, 3, "db"), event(4, 1, 601)]
    want = {(0, "web"): 3, (5, "web"): 1, (None, "web"): 1, (-5, "db"): 1}
    epoch = dt.datetime(1970, 1, 1)
    for name, parts in (("a", [events]), ("b", [events[4:], events[:4]]), ("c", [[e] for e in reversed(events)])):
        src, table = f"{scratch}/{name}/src", f"{scratch}/{name}/counts"
        for i, part in enumerate(parts):
            land(spark, src, f"p{i}", part, LOG_EVENTS_SCHEMA)
            if i % 3 == 0 or i == len(parts) - 1:  # stop and go on from the checkpoint
                streams.event_traffic_stream(parquet_stream(spark, f"{src}/*/*.parquet", LOG_EVENTS_SCHEMA, 1, src), table, f"{scratch}/{name}/c")
        rows = streams.read_event_traffic(spark, table).collect()
        assert {(r.window_start and (r.window_start - epoch).total_seconds() // 60, r.service): r.n_events for r in rows} == want


def test_replayed_batch_replaces_its_counts(spark, scratch):
    table = f"{scratch}/counter"
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n bigint")
    write_batch(batch, table, 0)
    write_batch(spark.createDataFrame([("b", 1), ("c", 1)], "word string, n bigint"), table, 1)
    write_batch(spark.createDataFrame([("b", 1), ("c", 1)], "word string, n bigint"), table, 1)  # replay
    got = {r.word: r.n for r in streams.read_word_counter(spark, table).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_counter_batches_latest_send_and_idempotent(spark, scratch):
    t = dt.datetime(2026, 3, 2)
    deltas = spark.createDataFrame(
        [
            (0, "a", 5, t), (0, "", 1, t),
            (1, "a", 2, t), (1, "b", 3, t + dt.timedelta(seconds=3)), (1, "a", 2, t + dt.timedelta(seconds=3)),
            (2, "A", 7, t),
        ],
        "batch_id bigint, key string, n bigint, sent_at timestamp_ntz",
    )
    table = f"{scratch}/counter"
    counters.apply_counter_batches(deltas, table)
    first = {r.key: r.n for r in counters.counter_totals(spark, table).collect()}
    assert first == {"a": 7, "": 1, "b": 3, "A": 7}
    counters.apply_counter_batches(deltas.filter("batch_id = 1"), table)
    assert {r.key: r.n for r in counters.counter_totals(spark, table).collect()} == first


def test_older_send_applied_later_changes_nothing(spark, scratch):
    table, t = f"{scratch}/counter", dt.datetime(2026, 3, 2)
    for second, rows in ((5, [("a", 2), ("b", 3)]), (1, [("a", 9)]), (5, [("a", 2), ("b", 3)]), (7, [("b", 4)])):
        sent = [(3, key, n, t + dt.timedelta(seconds=second)) for key, n in rows]
        counters.apply_counter_batches(spark.createDataFrame(sent, "batch_id bigint, key string, n bigint, sent_at timestamp_ntz"), table)
        want = {"b": 4} if second == 7 else {"a": 2, "b": 3}
        assert {r.key: r.n for r in counters.counter_totals(spark, table).collect()} == want


class FailingClient:
    """Client that fails on its second record and records that it was closed."""

    def __init__(self, folder):
        self.folder = folder
        self.n = 0

    def write(self, batch_id, record):
        self.n += 1
        if self.n == 2:
            raise IOError("store unavailable")

    def close(self):
        with open(os.path.join(self.folder, f"closed-{os.getpid()}-{id(self)}"), "w"):
            pass


def test_client_closed_after_error(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, n bigint").coalesce(1)
    with pytest.raises(Exception, match="store unavailable"):
        export_partitions(df, 0, lambda: FailingClient(scratch))
    assert any(name.startswith("closed-") for name in os.listdir(scratch))


def test_client_store_ignores_replays(spark, scratch):
    rows = spark.createDataFrame(
        [(T0, "a", 2), (T0, "b", 1)], "batch_start timestamp_ntz, word string, n bigint"
    ).repartition(2)
    store = f"{scratch}/store"
    export_partitions(rows, 0, lambda: FolderClient(store))
    export_partitions(rows, 0, lambda: FolderClient(store))  # the same batch again
    got = {(r.batch_start, r.word): r.n for r in streams.read_client_store(spark, store).collect()}
    assert got == {(T0, "a"): 2, (T0, "b"): 1}


def test_client_store_is_read_with_one_shuffle(spark, scratch):
    store = f"{scratch}/store"
    batches = [[(T0, "a", 2), (None, "a", 1), (T0, None, 4)], [(T0, "a", 5), (T0, None, 1), (T0, "", 3)]]
    for batch_id in (0, 1, 1):  # the second batch is replayed
        rows = spark.createDataFrame(batches[batch_id], "batch_start timestamp_ntz, word string, n bigint")
        export_partitions(rows, batch_id, lambda: FolderClient(store))
    counts = streams.read_client_store(spark, store)
    assert {(r.batch_start, r.word): r.n for r in counts.collect()} == {(T0, "a"): 7, (None, "a"): 1, (T0, None): 5, (T0, ""): 3}
    assert counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange ") == 1


def test_pull_ingest_exactly_once_across_restarts(spark, scratch):
    src, table, ckpt = f"{scratch}/src", f"{scratch}/events", f"{scratch}/ckpt"

    def ev(eid, secs, body=b"2026 INFO svc a b c 200 5ms"):
        return (eid, "agent-1", T0 + dt.timedelta(seconds=secs), [("timestamp", "0")], bytearray(body))

    land(spark, src, "p0", [ev(1, 5), ev(2, 1), ev(1, 2), ev(1, 2)], LOG_EVENTS_SCHEMA)
    streams.pull_ingest_stream(parquet_stream(spark, f"{src}/*/*.parquet", LOG_EVENTS_SCHEMA, 1, src), table, ckpt)
    land(spark, src, "p1", [ev(2, 60), ev(3, 61, b"  x \r\n")], LOG_EVENTS_SCHEMA)
    streams.pull_ingest_stream(parquet_stream(spark, f"{src}/*/*.parquet", LOG_EVENTS_SCHEMA, 1, src), table, ckpt)
    got = sorted((r.event_id, r.received_at, r.line) for r in streams.read_ingested_events(spark, table).collect())
    assert got == [
        (1, T0 + dt.timedelta(seconds=2), "2026 INFO svc a b c 200 5ms"),
        (2, T0 + dt.timedelta(seconds=1), "2026 INFO svc a b c 200 5ms"),
        (3, T0 + dt.timedelta(seconds=61), "x"),
    ]


def test_pull_ingest_keeps_the_earliest_delivery_in_any_order(spark, scratch):
    src, table = f"{scratch}/src", f"{scratch}/events"

    def ev(eid, days, agent="b", body=b"x"):
        return (eid, agent, T0 + dt.timedelta(days=days), [("timestamp", "0")], bytearray(body))

    def ingest(checkpoint):
        streams.pull_ingest_stream(parquet_stream(spark, f"{src}/*/*.parquet", LOG_EVENTS_SCHEMA, 1, src), table, checkpoint)
        rows = streams.read_ingested_events(spark, table).collect()
        return sorted((r.event_id, r.agent, (r.received_at - T0).days, r.line) for r in rows)

    land(spark, src, "p0", [ev(1, 0), ev(2, 9), ev(3, 5), ev(4, 5, "a", b"y")], LOG_EVENTS_SCHEMA)
    ingest(f"{scratch}/c0")
    land(spark, src, "p1", [ev(1, 7), ev(2, 1), ev(3, 5, "a"), ev(4, 5, "a", b"x")], LOG_EVENTS_SCHEMA)
    want = [(1, "b", 0, "x"), (2, "b", 1, "x"), (3, "a", 5, "x"), (4, "a", 5, "x")]
    assert ingest(f"{scratch}/c0") == want
    assert ingest(f"{scratch}/c1") == want  # without its progress, the stream replays both micro-batches


def test_log_push_ingest_and_levels(spark, sf001):
    pushed = streams.stream_log_push_ingest(spark, sf001)
    batch = spark.read.parquet(f"{sf001}/log_events.parquet")
    assert pushed.count() == batch.count()
    levels = streams.stream_log_level_batches(spark, sf001)
    assert levels.agg(F.sum("n")).first()[0] == batch.count()


def test_row_counts_match_batch(spark, sf001):
    got = {r.batch_start: (r.n_lines, r.n_hosts) for r in streams.stream_batch_row_counts(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    want = {
        r.b: (r.n, r.h)
        for r in lines.groupBy(F.window("arrival_ts", "5 seconds")["start"].alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("host").alias("h"))
        .collect()
    }
    assert got == want


def test_interval_word_counts_batch_equivalence(spark):
    df = spark.createDataFrame(text_rows([(0, "a b a"), (6, "b c"), (12, "a")]), TEXT_LINES_SCHEMA)
    got = {(r.batch_start.second, r.word): r.n for r in interval_word_counts(df).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "b"): 1, (5, "c"): 1, (10, "a"): 1}


def test_stream_source_passes_format_and_options(spark, scratch):
    src = f"{scratch}/src"
    land(spark, src, "p0", text_rows([(0, "a b a")]))
    from quarry.streaming.run import stream_source

    df = stream_source(spark, "parquet", TEXT_LINES_SCHEMA, path=f"{src}/*/*.parquet", basePath=src)
    assert df.isStreaming
    out = f"{scratch}/out"
    q = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/ck").trigger(
        availableNow=True
    ).start()
    q.awaitTermination(300)
    assert spark.read.parquet(out).count() == 1


def test_running_totals_complete_and_update_agree(spark, scratch):
    src = f"{scratch}/src"
    land(spark, src, "p0", text_rows([(0, "a b a")]))
    land(spark, src, "p1", text_rows([(6, "b c")]))
    got = {}
    for mode in ("complete", "update"):
        table, ckpt = f"{scratch}/{mode}", f"{scratch}/{mode}-ck"
        streams.running_word_count_stream(source(spark, src), table, ckpt, mode)
        got[mode] = {r.word: r.n for r in streams.read_running_totals(spark, table, mode).collect()}
    assert got["complete"] == got["update"] == {"a": 2, "b": 2, "c": 1}


def test_folder_client_record_by_record(spark, scratch):
    store = f"{scratch}/store"
    client = FolderClient(store)
    for i in range(3):
        client.write(4, {"batch_start": T0, "word": f"w{i}", "n": i})
    client.close()
    got = {(r.word, r.n) for r in streams.read_client_store(spark, store).collect()}
    assert got == {("w0", 0), ("w1", 1), ("w2", 2)}


def test_closed_intervals_emitted_once_complete(spark, scratch):
    from quarry.streaming.words import closed_interval_word_counts

    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, src, "p0", text_rows([(0, "a b a"), (6, "b")]))
    land(spark, src, "p1", text_rows([(200, "z")]))  # moves the watermark past both intervals
    q = (
        closed_interval_word_counts(source(spark, src), "1 minute")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(300)
    got = {(r.batch_start.second, r.word): r.n for r in spark.read.parquet(out).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "b"): 1}


def test_interval_start_ignores_session_time_zone(spark):
    from quarry.streaming.words import interval_start

    values = [dt.datetime(2026, 3, 8, 2, 30, 7, 5), dt.datetime(2026, 3, 2, 0, 0, 4, 999999)]
    df = spark.createDataFrame([(v,) for v in values], TEXT_LINES_SCHEMA.split(",")[0])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [r.s for r in df.select(interval_start("arrival_ts").alias("s")).collect()]
            assert got == [dt.datetime(2026, 3, 8, 2, 30, 5), dt.datetime(2026, 3, 2, 0, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
