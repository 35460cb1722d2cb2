"""Folder readers, type inference, near names and outage periods on small built inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.spelling import near_names
from quarry.plans import landing
from quarry.plans.logs import outage_periods
from quarry.sources.column_types import infer_types, with_types


def test_mixed_folder_loads_in_one_call(spark, tmp_path):
    # Names and salaries are made up.
    files = {
        "roster/a b+c.csv": 'name;age;job\nAda;36;Clerk\n"Bo; Li";x;\n\nname;age;job\nCy;+7\n',
        "roster/deep/er/é.csv": "name;age;job\n Di ;41 ;n/a\n",
        "export/1.json": '{"EMPNO":1,"ENAME":"Eve","SAL":10}\n\n{"EMPNO":"2"}\n{"EMPNO":3,"JOB":"Cook"}\n',
        "export/readme.txt": "not a record\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")
    people, problems = landing.load_people(spark, str(tmp_path))
    assert sorted(map(tuple, people.collect()), key=repr) == sorted(
        [
            ("roster/a b+c.csv", "Ada", "Clerk", 36, None),
            ("roster/a b+c.csv", "Bo; Li", None, None, None),
            ("roster/a b+c.csv", "name", "job", None, None),  # only a file's first line is its header
            ("roster/a b+c.csv", "Cy", None, 7, None),
            ("roster/deep/er/é.csv", " Di ", "n/a", None, None),
            ("export/1.json", "Eve", None, None, 10.0),
            ("export/1.json", None, "Cook", None, None),
        ],
        key=repr,
    )
    assert {(r.file, r.value) for r in problems.collect()} == {
        ("roster/a b+c.csv", "x"), ("roster/a b+c.csv", "age"), ("roster/deep/er/é.csv", "41 "),
        ("export/1.json", ""), ("export/1.json", '{"EMPNO":"2"}'),
    }
    report, roster = landing.load_roster(spark, str(tmp_path / "roster" / "deep"))
    assert [tuple(r) for r in report.collect()] == [("name", 1, "string", 1, 0), ("age", 2, "bigint", 1, 0), ("job", 3, "string", 0, 1)]
    assert [tuple(r) for r in roster.select("name", "age", "job").collect()] == [(" Di ", 41, None)]


@pytest.mark.parametrize(
    "values,kind",
    [
        (["1", " -2\t", "+3", None, "n/a", ""], "bigint"),
        (["1", "2.5"], "double"), (["1", "9223372036854775808"], "double"), (["1e5"], "double"), (["1."], "string"), ([".5"], "string"),
        (["1", "x"], "string"), (["1\n2"], "string"), (["NaN"], "string"), ([None, "n/a"], "string"), ([], "string"),
    ],
)
def test_narrowest_type(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    found = infer_types(df, ["v"]).collect()
    missing = sum(v in (None, "n/a", "") for v in values)
    assert [tuple(r) for r in found] == [("v", 1, kind, len(values) - missing, missing)]
    assert with_types(df, {"v": kind}).where("v is not null").count() == len(values) - missing


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character, or none, turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k:] == b[k:] or a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def test_near_names_match_comparing_all(spark):
    rng = random.Random(4)
    names = {"", "a", "é", "🙂b", None}
    for size in (1, 2, 3, 6, 31, 62, 63, 64, 65, 66, 200):
        base = "".join(rng.choices("abé🙂", k=size))
        for _ in range(12):
            at = rng.randrange(size)
            names.add(base[:at] + rng.choice(["", "a", base[at] + "b"]) + base[at + 1 :])
    rows = [(n, i % 2) for i, n in enumerate(sorted(names, key=str))]
    df = spark.createDataFrame(rows, "name string, age int")
    got = {(r.name, r.other, r.age): r.distance for r in near_names(df, df, ["age"]).collect()}
    want = {(a, b, i): int(a != b) for a, i in rows for b, j in rows if i == j and None not in (a, b) and one_edit(a, b)}
    assert got == want


def periods_by_hand(errors, gap):
    found = {}
    for service in {s for s, _, _ in errors}:
        at = sorted((t, e) for s, t, e in errors if s == service)
        group = [at[0]]
        for x in [*at[1:], (at[-1][0] + 2 * gap, None)]:
            if x[0] - group[-1][0] > gap:
                found[service, group[0][0]] = (group[-1][0], len({e for _, e in group}))
                group = []
            group.append(x)
    return found


def test_outage_periods_match_a_plain_scan(spark):
    rng, start, gap = random.Random(8), dt.datetime(2026, 3, 2, 23, 50), dt.timedelta(seconds=300)
    errors = [("edge", start + i * gap, i) for i in range(30)]  # gaps of exactly 300 s across stretches
    errors += [("edge", start + 29 * gap + gap + dt.timedelta(milliseconds=1), 30)]
    for service in ("a", "b", None):
        t = start
        for i in range(200):
            t += dt.timedelta(seconds=rng.choice([0, 1, 200, 299, 300, 301, 4000]))
            errors += [(service, t, i // 2)] * rng.randint(1, 2)  # repeated deliveries
    df = spark.createDataFrame(errors, "service string, at timestamp_ntz, event_id long").repartition(4)
    got = {(r.service, r.started_at): (r.ended_at, r.n_events) for r in outage_periods(df).collect()}
    assert got == periods_by_hand(errors, gap)
    assert outage_periods(df.where(F.lit(False))).isEmpty()
