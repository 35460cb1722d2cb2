"""Parsing of delimited, JSON and CSV lines, writers, and record binding."""

import pytest

from quarry.operators.batches import bind_record
from quarry.sources.csvlines import parse_csv_files
from quarry.sources.delimited import parse_departments, parse_people
from quarry.sources.jsonlines import infer_json_schema, parse_employee_changes
from quarry.sources.sinks import read_text, to_text_lines, write_parquet, write_with_totals


def test_department_lines(spark):
    lines = [
        (1, "10\tLEDGER\tDaleport"),
        (2, ""),  # blank
        (3, "20\tSHORT"),  # short
        (4, "30\tEMPTYLOC\t"),  # third field empty: dropped as trailing
        (5, "40\tA\tB\tEXTRA"),  # extra field ignored
        (6, " 70 \tPADDED\tTown"),  # padded number
        (7, "x1\tBAD\tTown"),  # not a number
        (8, "50\tCR\tTown\r"),  # trailing CR kept in loc
        (9, "-5\tNEG\tTown"),
        (10, "+5\tPLUS\tTown"),  # only a minus sign is allowed
        (11, "99999999999999999999\tBIG\tTown"),  # does not fit bigint
        (12, "60\t\tTown"),  # inner empty field kept
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    parsed = parse_departments(df)
    good = {r.line_no: (r.deptno, r.dname, r.loc) for r in parsed.rows.collect()}
    assert good == {
        1: (10, "LEDGER", "Daleport"),
        5: (40, "A", "B"),
        6: (70, "PADDED", "Town"),
        8: (50, "CR", "Town\r"),
        9: (-5, "NEG", "Town"),
        12: (60, "", "Town"),
    }
    bad = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert set(bad) == {2, 3, 4, 7, 10, 11}
    assert bad[2] == "blank line"


def test_department_lines_fail_mode(spark):
    df = spark.createDataFrame([(1, "10\tA\tB"), (2, "oops")], "line_no bigint, line string")
    with pytest.raises(Exception, match="does not fit"):
        parse_departments(df, on_error="fail").rows.collect()


def test_people_lines(spark):
    rows = [
        ("f", 1, "Ann, 29"),
        ("f", 2, "Bob,30"),  # no space after the comma
        ("f", 3, "Cy , 19 \r"),  # padded age, name untrimmed
        ("f", 4, "Di, x"),
        ("f", 5, "Ed, 29.5"),
        ("f", 6, "Flo"),  # no comma
        ("f", 7, "Gus, 1e2"),
        ("f", 8, "Hal, +7, extra"),
        ("f", 9, ""),
        ("f", 10, "Ivy,"),  # trailing empty field dropped: one field
    ]
    parsed = parse_people(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    good = {r.line_no: (r.name, r.age) for r in parsed.rows.collect()}
    assert good == {1: ("Ann", 29), 2: ("Bob", 30), 3: ("Cy ", 19), 8: ("Hal", 7)}
    assert parsed.rejected.count() == 6


def test_employee_json_records(spark):
    # Made-up export lines for the test.
    lines = [
        '{"EMPNO": 1, "ENAME": "A\\u00e9", "SAL": 100, "COMM": null, "MGR": 2, "DEPTNO": 10, "NOTE": "x"}',
        '{"EMPNO": 2, "SAL": "2.5"}',
        '{"EMPNO": 3.0}',
        "",
        '{"EMPNO": 4, "SAL"',
        '{"ENAME": "no number"}',
        '{"EMPNO": 5, "MGR": 1.5}',
        '{"EMPNO": 6, "SAL": 1.25}',
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file string, line_no bigint, line string")
    parsed = parse_employee_changes(df)
    good = {r.line_no: (r.empno, r.ename, r.sal, r.mgr, r.deptno) for r in parsed.rows.collect()}
    assert good == {1: (1, "Aé", 100.0, 2, 10), 8: (6, None, 1.25, None, None)}
    assert parsed.rejected.count() == 6


def test_json_schema_report(spark):
    lines = ['{"A": 1, "B": 1.5, "C": "x"}', '{"A": 2, "B": 2, "D": null}', '{"A": "3"}', "bad", ""]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.column_name: (r.data_type, r.n_lines) for r in infer_json_schema(df).collect()}
    assert got == {"A": ("string", 3), "B": ("double", 2), "C": ("string", 1), "D": ("string", 1)}


def test_csv_records(spark):
    rows = [
        ("a", 1, "name;age;job"),
        ("a", 2, 'Zed;37;Pilot'),
        ("a", 3, '"Doe; Jr";n/a;'),
        ("a", 4, ""),
        ("a", 5, " Pad ; 4;nurse"),
        ("a", 6, "Solo"),
        ("b", 1, "name;age;job"),
        ("b", 2, "Max;-2;Cook"),
    ]
    parsed = parse_csv_files(
        spark.createDataFrame(rows, "file string, line_no bigint, line string"), ";", ["name", "age", "job"], ["age"]
    )
    got = {(r.file, r.line_no): (r.name, r.age, r.job) for r in parsed.rows.collect()}
    assert got == {
        ("a", 2): ("Zed", 37, "Pilot"),
        ("a", 3): ("Doe; Jr", None, None),
        ("a", 5): (" Pad ", None, "nurse"),
        ("a", 6): ("Solo", None, None),
        ("b", 2): ("Max", -2, "Cook"),
    }
    assert {(r.file, r.line_no) for r in parsed.rejected.collect()} == {("a", 3), ("a", 5)}


def test_text_lines_render_nulls_and_doubles(spark):
    df = spark.createDataFrame(
        [(1, "A,B", None, 2667.46, 0.0), (2, None, 5, 1.0, None)], "id bigint, s string, m bigint, d double, e double"
    )
    got = [r.value for r in to_text_lines(df).collect()]
    assert got == ["1,A,B,null,2667.46,0.0", "2,null,5,1.0,null"]


def test_double_text_is_shortest_round_trip(spark, sf001):
    s = spark.read.parquet(f"{sf001}/staff.parquet").select("sal").filter("sal IS NOT NULL")
    got = [r.value for r in to_text_lines(s).collect()]
    want = [repr(r.sal) for r in s.collect()]
    assert got == want


def test_parquet_writer_refuses_existing(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/t")
    with pytest.raises(Exception):
        write_parquet(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_write_with_totals_single_pass(spark, scratch):
    df = spark.createDataFrame([(1.5,), (None,), (2.0,)], "v double")
    n, total = write_with_totals(df, f"{scratch}/w", "v")
    assert (n, total) == (3, 3.5)
    assert spark.read.parquet(f"{scratch}/w").count() == 3


def test_whole_text_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("line one\nline two")
    got = read_text(spark, f"{scratch}/in", whole_files=True).collect()
    assert len(got) == 1 and got[0].value == "line one\nline two" and got[0].path.endswith("a.txt")


def test_bind_record(spark):
    df = spark.createDataFrame([(1, "a", 2)], "empno int, Ename string, sal int")
    out = bind_record(df, "ENAME string, EMPNO bigint not null, SAL double")
    assert out.columns == ["ENAME", "EMPNO", "SAL"]
    assert out.first() == ("a", 1, 2.0)
    with pytest.raises(ValueError, match="missing column"):
        bind_record(df, "EMPNO bigint, JOB string")
    narrow = spark.createDataFrame([(1.5,)], "sal double")
    with pytest.raises(ValueError, match="does not widen"):
        bind_record(narrow, "SAL bigint")
    nulls = spark.createDataFrame([(None,)], "empno bigint")
    with pytest.raises(Exception, match="non-nullable"):
        bind_record(nulls, "EMPNO bigint not null").collect()
