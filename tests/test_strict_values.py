"""Values that a lenient reader would let through, and aggregates over awkward keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.aggregators import MEAN
from quarry.plans import logs
from quarry.sources.csvlines import parse_csv_files
from quarry.sources.jsonlines import infer_json_schema, parse_employee_changes
from quarry.sources.sinks import read_current_version, text_field, write_next_version


def numbered(spark, lines):
    return spark.createDataFrame([("f", i + 2, x) for i, x in enumerate(lines)], "file string, line_no long, line string")


def test_only_lines_with_one_json_object_count(spark):
    lines = [
        '{"EMPNO":1}', "{'EMPNO':2}", '{"EMPNO":3} trailing', '{"EMPNO":4}{"EMPNO":5}', '{"EMPNO":6},0', '{"EMPNO":7},{}',
        '{"EMPNO":8}] {"a":1}', '{"EMPNO":5},0]', '{"EMPNO":5},0] more', '{"EMPNO":5}}', '{"EMPNO":5}]', "[1]", "", '  {"EMPNO":9}  ', '{"EMPNO":',
    ]
    df = numbered(spark, lines)
    assert [r.empno for r in parse_employee_changes(df).rows.orderBy("line_no").collect()] == [1, 9]
    assert parse_employee_changes(df).rejected.count() == len(lines) - 2
    assert [tuple(r) for r in infer_json_schema(df).collect()] == [("EMPNO", "bigint", 2)]


def test_csv_quotes_and_strict_integers(spark):
    lines = ['"q ""z"" ";42;x', "b;42\r;y", "c;+7"]
    parsed = parse_csv_files(numbered(spark, lines), ";", ["name", "age", "job"], ["age"])
    rows = parsed.rows.orderBy("line_no").collect()
    assert [(r.name, r.job) for r in rows] == [('q "z" ', "x"), ("b", "y"), ("c", None)]
    assert rows[0].age == 42 and rows[2].age == 7


def test_latency_followed_by_a_line_break_is_not_a_number(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "17ms"), (2, "17ms\n"), (3, "-"), (4, None)], "event_id long, raw string")
    monkeypatch.setattr(logs, "log_events", lambda *_: texts.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    monkeypatch.setattr(logs, "log_line", lambda: None)
    monkeypatch.setattr(logs, "field", lambda *_: F.col("raw"))
    assert {r.event_id: r.latency_ms for r in logs.log_latency_cast(spark, "").collect()} == {1: 17, 2: None, 3: None, 4: None}


def test_event_time_followed_by_a_line_break_is_unknown(spark):
    headers = [[("timestamp", t)] for t in ("12", "12\n", "-7", "n/a", "")] + [[], None]
    df = spark.createDataFrame(list(enumerate(headers)), "i int, headers array<struct<key:string,value:string>>")
    assert [r.ms for r in df.select(logs.event_time_ms().alias("ms")).collect()] == [12, None, -7, None, None, None, None]


def test_aggregate_keys_in_any_order_and_large_with_nulls(spark):
    big = 9007199254740992
    rows = [("a", big, 1.0), ("a", big + 1, 3.0), ("b", None, 5.0), ("b", None, 7.0)]
    df = spark.createDataFrame(rows, "site string, badge long, pay double")
    got = {(r.badge, r.site, r.m) for r in MEAN.aggregate(df, ["badge", "site"], "pay", "m").collect()}
    assert got == {(big, "a", 1.0), (big + 1, "a", 3.0), (None, "b", 6.0)}


def test_unfinished_version_is_passed_over(spark, scratch, tmp_path):
    write_next_version(spark.range(3), scratch)
    (tmp_path / "version=2").mkdir()
    assert read_current_version(spark, scratch).count() == 3


def test_doubles_are_written_without_exponent(spark):
    df = spark.createDataFrame([(12345678.9,), (0.0001,), (1e7,), (2.5,), (3.0,)], "x double")
    texts = [r[0] for r in df.select(text_field(F.col("x"), df.schema["x"].dataType)).collect()]
    assert texts == ["12345678.9", "0.0001", "10000000.0", "2.5", "3.0"]
