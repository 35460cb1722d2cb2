"""Log line parsing checked against a direct Python reading of the bodies."""

import collections
import re

from quarry.plans import logs

CTRL = "".join(chr(c) for c in range(0x21))


def lines_of(spark, d):
    rows = spark.read.parquet(f"{d}/log_events.parquet").select("event_id", "agent", "received_at", "body").collect()
    out = []
    for r in rows:
        line = None if r.body is None else bytes(r.body).decode("utf-8", "replace").strip(CTRL)
        out.append((r.event_id, r.agent, r.received_at, line))
    return out


def fields(line):
    return re.split(" +", line)


def get(line, i):
    f = fields(line)
    return f[i] if i < len(f) else None


def test_status_and_latency(spark, odd):
    rows = lines_of(spark, odd)
    want_status = collections.Counter((e, t, get(l, 6)) for e, _, t, l in rows)
    got = collections.Counter((r.event_id, r.received_at, r.status) for r in logs.log_status_field(spark, odd).collect())
    assert got == want_status

    def lat(line):
        f = get(line, 7)
        return int(f[:-2]) if f is not None and re.fullmatch(r"[0-9]+ms", f) else None

    want_lat = collections.Counter((e, t, lat(l)) for e, _, t, l in rows)
    got = collections.Counter((r.event_id, r.received_at, r.latency_ms) for r in logs.log_latency_cast(spark, odd).collect())
    assert got == want_lat


def test_status_by_service_and_error_share(spark, odd):
    rows = lines_of(spark, odd)
    groups = collections.defaultdict(set)
    for e, _, _, l in rows:
        groups[(get(l, 2), get(l, 6))].add(e)
    got = {(r.service, r.status): r.n_events for r in logs.log_status_by_service(spark, odd).collect()}
    assert got == {k: len(v) for k, v in groups.items()}

    events = collections.defaultdict(set)
    errors = collections.defaultdict(set)
    for e, a, _, l in rows:
        events[a].add(e)
        lvl = get(l, 1)
        if lvl is not None and lvl.upper() == "ERROR":
            errors[a].add(e)
    got = {r.agent: (r.n_events, r.n_error, r.error_share) for r in logs.log_error_share_by_agent(spark, odd).collect()}
    assert got == {a: (len(v), len(errors[a]), len(errors[a]) / len(v)) for a, v in events.items()}


def test_strict_field_fails_on_missing(spark):
    df = spark.createDataFrame([("a b",)], "line string")
    import pytest
    from pyspark.sql import functions as F

    assert df.select(logs.field(F.col("line"), 5).alias("f")).first().f is None
    with pytest.raises(Exception, match="no field 5"):
        df.select(logs.field(F.col("line"), 5, strict=True)).collect()


def test_partition_tags_cover_all_rows(spark, sf001):
    df = logs.log_partition_tags(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/log_events.parquet").count()
    assert df.filter("partition_id IS NULL").count() == 0


def test_level_batches_match_python(spark, odd):
    import datetime as dt

    from quarry.plans import streams

    want = collections.Counter()
    for _, _, t, line in lines_of(spark, odd):
        start = t - dt.timedelta(seconds=t.second % 5, microseconds=t.microsecond)
        lvl = get(line, 1) if line is not None else None
        want[(start, lvl.upper() if lvl is not None else None)] += 1
    got = {(r.batch_start, r.level): r.n for r in streams.stream_log_level_batches(spark, odd).collect()}
    assert got == dict(want)


def test_push_ingest_matches_python(spark, odd):
    from quarry.plans import streams

    want = collections.Counter((e, a, t, l) for e, a, t, l in lines_of(spark, odd))
    got = collections.Counter(tuple(r) for r in streams.stream_log_push_ingest(spark, odd).collect())
    assert got == want


def test_pull_ingest_matches_python(spark, odd):
    from quarry.plans import streams

    first = {}
    for e, a, t, l in lines_of(spark, odd):
        if e not in first or t < first[e][1]:
            first[e] = (a, t, l)
    got = {r.event_id: (r.agent, r.received_at, r.line) for r in streams.stream_log_pull_ingest(spark, odd).collect()}
    assert got == first


def test_events_layout(spark, odd):
    rows = logs.log_events_layout(spark, odd, n=8, m=3).collect()
    total = spark.read.parquet(f"{odd}/log_events.parquet").count()
    for step, parts in (("repartition", 8), ("coalesce", 3)):
        mine = [r for r in rows if r.step == step]
        assert sum(r.n_rows for r in mine) == total
        assert all(0 <= r.partition_id < parts for r in mine)
    # Hash partitioning keeps every agent in one partition.
    agents = spark.read.parquet(f"{odd}/log_events.parquet").select("agent").distinct().count()
    assert sum(r.n_agents for r in rows if r.step == "repartition") == agents


def test_latency_percentiles_are_close_in_rank(spark, sf001):
    line = logs.log_line()
    latency = logs.log_latency_cast(spark, sf001).select("latency_ms")
    assert latency.where("latency_ms IS NOT NULL").count() > 0
    rows = logs.log_events(spark, sf001).select(
        logs.field(line, logs.SERVICE), logs.field(line, logs.LATENCY)
    ).collect()
    groups = {}
    for service, text in rows:
        digits = text[:-2] if text and text.endswith("ms") else ""
        groups.setdefault(service, []).extend([int(digits)] if digits.isascii() and digits.isdigit() else [])
    got = {r.service: r for r in logs.log_latency_percentiles_by_service(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for service, values in groups.items():
        r = got[service]
        assert r.n_latencies == len(values)
        for q, estimate in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            if not values:
                assert estimate is None
                continue
            assert estimate in values
            assert sum(v <= estimate for v in values) >= (q - 0.001) * len(values)
            assert sum(v < estimate for v in values) <= (q + 0.001) * len(values)
