"""Ingest jobs on the test tables, checked against direct Python readings."""

import csv
import re

from quarry.plans import departments, people
from quarry.session import run_dir


def test_department_ingest_writes_rows_and_quarantine(spark, odd):
    lines = spark.read.parquet(f"{odd}/dept_lines.parquet")
    rows, rejected = departments.ingest_departments(lines, run_dir(spark, "dept_test"))
    assert rows.count() + rejected.count() == lines.count()
    reasons = {r.reason for r in rejected.collect()}
    assert reasons and all(r for r in reasons)


def test_roster_matches_python_csv(spark, odd):
    src = spark.read.parquet(f"{odd}/roster_csv.parquet").collect()
    want = {}
    for r in src:
        if r.line_no == 1 or r.line == "":
            continue
        fields = next(csv.reader([r.line], delimiter=";", quotechar='"'))
        fields = (fields + [None, None, None])[:3]
        name, age, job = [None if f == "" else f for f in fields]
        age_v = int(age) if age is not None and re.fullmatch(r"[+-]?[0-9]+", age) else None
        want[(r.file, r.line_no)] = (name, age_v, job)
    got = {(r.file, r.line_no): (r.name, r.age, r.job) for r in people.roster_csv_ingest(spark, odd).collect()}
    assert got == want


def test_people_sample_size(spark, sf001):
    n = spark.read.parquet(f"{sf001}/people_lines.parquet").count()
    got = people.people_line_sample(spark, sf001)
    k = got.count()
    assert abs(k - 0.5 * n) <= 4 * (n * 0.25) ** 0.5
    assert got.distinct().count() == k


def test_upsert_is_idempotent_and_versioned(spark, odd):
    from quarry.plans import staff
    from quarry.sources.sinks import read_current_version

    root = run_dir(spark, "master_test")
    master = spark.read.parquet(f"{odd}/staff.parquet")
    feed = spark.read.parquet(f"{odd}/staff_json.parquet")
    first, counts = staff.upsert_master(master, feed, root)
    second, again = staff.upsert_master(read_current_version(spark, root).drop("changed"), feed, root)
    merges = spark.read.parquet(f"{root}/merges").orderBy("version").collect()
    assert [(m.version, m.updated, m.inserted) for m in merges] == [(i, c["updated"], c["inserted"]) for i, c in ((1, counts), (2, again))]
    assert counts["updated"] + counts["inserted"] == first.filter("changed").count()
    assert again["inserted"] == 0
    cols = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
    assert sorted(map(repr, first.select(*cols).collect())) == sorted(map(repr, second.select(*cols).collect()))
    assert read_current_version(spark, root).count() == second.count()
