"""Tables that are kept up to date: event table loads, department totals, purchase links;
as-of joins, medians and keywords on small built rows."""

import datetime as dt
import json
import random
import statistics

from pyspark.sql import functions as F

from quarry.operators.asof import latest_before
from quarry.plans import documents, live_tables, log_table, payroll, text
from quarry.sources.jsonlines import EMPLOYEE_COLUMNS
from quarry.streaming.run import LOG_EVENTS_SCHEMA, parquet_stream

T0 = dt.datetime(2026, 3, 2)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def delivery(event_id, seconds, line):
    return (event_id, "agent", T0 + dt.timedelta(seconds=seconds), [], line.encode())


def line(day, rest="info api r1 GET /a 200 17ms"):
    return f"2026-03-0{day}T10:00:00.000Z {rest}"


def test_event_table_keeps_first_deliveries(spark, scratch):
    root = f"{scratch}/events"

    def load(*rows):
        return log_table.load_log_events(spark.createDataFrame(rows, LOG_EVENTS_SCHEMA), root)

    first = [delivery(1, 50, line(3)), delivery(2, 50, line(4) + "\n at x\n"), delivery(3, 50, "broken"), delivery(4, 9, line(4, "a b c d e 20 1ms"))]
    assert load(*first) == 4
    files = spark.read.parquet(root).inputFiles()
    assert load(*first) == 0 and load(delivery(1, 60, line(5))) == 0
    assert spark.read.parquet(root).inputFiles() == files

    # An earlier delivery moves event 1 to another day, which leaves its old day without events.
    assert load(delivery(1, 40, line(5, "warn api r1 GET /a 500 -")), delivery(5, 1, line(4))) == 2
    got = {r.event_id: (r.happened_at.day, r.level, r.status, r.latency_ms, r.detail) for r in log_table.read_log_events(spark, root).collect()}
    assert got == {1: (5, "WARN", 500, None, None), 2: (4, "INFO", 200, 17, "at x"), 5: (4, "INFO", 200, 17, None)}
    rejected = {r.event_id: r.reason for r in log_table.read_rejected_events(spark, root).collect()}
    assert rejected == {3: "fewer than eight fields", 4: "status is not three digits"}
    one_day = log_table.read_log_events(spark, root).where(F.col("day") == dt.date(2026, 3, 4))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == 2 and "day#" in plan.partition("PartitionFilters: [")[2].partition("PushedFilters")[0]


def change(file, no, empno, deptno, sal):
    return (file, no, json.dumps({"EMPNO": empno, "ENAME": "X", "SAL": sal, "DEPTNO": deptno}))


def test_department_totals_survive_restarts_and_late_changes(spark, scratch):
    types = "empno bigint, ename string, job string, mgr bigint, hiredate string, sal double, comm double, deptno bigint"
    assert [t.split()[0] for t in types.split(", ")] == EMPLOYEE_COLUMNS
    people = [(1, "A", "", None, "", 0.1, None, 10), (2, "B", "", None, "", 0.2, None, 10), (3, "C", "", None, "", None, None, None)]
    staff = spark.createDataFrame(people, types)
    src = f"{scratch}/src"

    def run():
        lines = parquet_stream(spark, f"{src}/*/*.parquet", live_tables.STAFF_JSON_SCHEMA, 1, src)
        live_tables.department_totals_stream(staff, lines, f"{scratch}/totals", f"{scratch}/checkpoint")
        return {r.deptno: (r.headcount, r.total_sal) for r in live_tables.read_department_totals(spark, f"{scratch}/totals").collect()}

    later = [change("b", 1, 1, 20, 5.5), change("b", 2, 4, 20, None), change("b", 3, 1, 30, 7.5), ("b", 4, "{broken")]
    land(spark, src, "p0", later, live_tables.STAFF_JSON_SCHEMA)
    expected = {10: (1, 0.2), 20: (1, None), 30: (1, 7.5), None: (1, None)}
    assert run() == expected
    # Older changes and the same ones once more alter nothing; a new one empties a department.
    land(spark, src, "p1", [change("a", 9, 1, 10, 99.0), *later], live_tables.STAFF_JSON_SCHEMA)
    assert run() == expected
    land(spark, src, "p2", [change("c", 1, 2, 30, 0.5)], live_tables.STAFF_JSON_SCHEMA)
    assert run() == {20: (1, None), 30: (2, 8.0), None: (1, None)}


def test_late_clicks_correct_purchases(spark, scratch):
    src, hour = f"{scratch}/src", dt.timedelta(hours=1)
    bought = [(1, T0 + 30 * hour, 7, "purchase"), (1, T0 + 30 * hour, 7, "purchase"), (2, T0 + 5 * hour, 7, "purchase"), (3, T0, None, "purchase")]

    def run():
        events = parquet_stream(spark, f"{src}/*/*.parquet", live_tables.EVENTS_SCHEMA, 1, src)
        live_tables.purchase_clicks_stream(events, f"{scratch}/links", f"{scratch}/checkpoint")
        return sorted((r.event_id, r.click_id) for r in live_tables.read_purchase_clicks(spark, f"{scratch}/links").collect())

    land(spark, src, "p0", [*bought, (10, T0 + 6 * hour, 7, "click")], live_tables.EVENTS_SCHEMA)
    assert run() == [(1, 10), (1, 10), (2, None), (3, None)]  # exactly a day before counts
    late = [(11, T0 + 8 * hour, 7, "click"), (12, T0 + 8 * hour, 7, "click"), (13, T0, 7, "click"), (14, T0 + 9 * hour, 8, "click"), (15, T0, None, "click")]
    land(spark, src, "p1", late, live_tables.EVENTS_SCHEMA)
    assert run() == [(1, 12), (1, 12), (2, 13), (3, None)]


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(4)

    def moment():
        return T0 + dt.timedelta(minutes=rng.choice([rng.randrange(0, 6000), 60 * rng.randrange(0, 100)]))

    points = [(rng.choice([1, 1, 1, 2, None]), moment()) for _ in range(300)]
    events = [(rng.choice([1, 1, 1, 2, 3, None]), moment(), i) for i in range(120)]
    got = latest_before(spark.createDataFrame(points, "key int, at timestamp_ntz"), spark.createDataFrame(events, "key int, at timestamp_ntz, id int"), 7200)
    expected = set()
    for key, at in points:
        near = [(t, i) for k, t, i in events if key is not None and k == key and at - dt.timedelta(hours=2) <= t <= at]
        if near:
            expected.add((key, at, *max(near)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_group_medians(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, 0.0, rng.random()])) for _ in range(200)] + [(9, None)]
    got = {r.g: (r.n, r.median) for r in payroll.group_medians(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()}
    groups = {g: [v for h, v in rows if h == g and v is not None] for g in (1, 2, None)}
    assert got == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_keywords_compare_within_a_language(spark):
    rows = [(1, "The cat, the CAT!", "en"), (2, "the dog", "en"), (3, "cat é1é", None), (4, None, "en"), (5, "12 --", "en")]
    found = documents.keywords(spark.createDataFrame(rows, "doc_id int, text string, lang string"), 2).collect()
    assert sorted((r.doc_id, r.pos, r.word, r.n, round(r.score, 3)) for r in found) == [
        (1, 1, "cat", 2, 1.386), (1, 2, "the", 2, 0.0), (2, 1, "dog", 1, 0.693), (2, 2, "the", 1, 0.0), (3, 1, "cat", 1, 0.0), (3, 2, "é", 2, 0.0)
    ]


def test_next_words_pass_over_spaces(spark):
    rows = [("a  b a a",), (" a b ",), ("b",), ("",), ("   ",)]
    got = [tuple(r) for r in text.next_words(spark.createDataFrame(rows, "line string"), 1).collect()]
    assert sorted(got) == [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 1, 1.0)]


def test_keywords_count_words_where_their_document_is(spark, monkeypatch):
    plans, store = {}, documents.materialize

    def stored(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, job)

    monkeypatch.setattr(documents, "materialize", stored)
    rows = [(1, "red fox red", "en"), (1, "red hen", "en"), (2, "fox", "en"), (3, None, None)]
    found = documents.keywords(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()
    assert {(r.doc_id, r.pos, r.word, r.n) for r in found} == {(1, 1, "red", 3), (1, 2, "hen", 1), (1, 3, "fox", 1), (2, 1, "fox", 1)}
    assert plans["document_words"].count("Exchange ") == 1 and "Exchange hashpartitioning(doc_id" in plans["document_words"]
    assert "doc_id" not in plans["word_weights"]  # documents with words are counted from the texts, not from the stored words


def test_keywords_count_documents_with_words_once(spark):
    rows = [(None, "red fox", "en"), (None, "red", "en"), (1, "hen", "en"), (1, "12", "en"), (1, "Hen", "en"), (2, "--", "en"), (3, None, "en"), (4, "12", None)]
    found = documents.keywords(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()
    assert {(r.doc_id, r.pos, r.word, r.n, round(r.score, 3)) for r in found} == {
        (None, 1, "red", 2, 1.386), (None, 2, "fox", 1, 0.693), (1, 1, "hen", 2, 1.386)
    }
