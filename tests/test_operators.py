"""Joins, grouping, ordering, sampling, sketches and custom aggregates."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregators import MEAN, mean_buffers, register_truncating_mean, truncating_mean
from quarry.operators.batches import map_batches, scale_column, tag_partitions
from quarry.operators.joins import cogroup, cross_product, equi_join, maybe_broadcast
from quarry.operators.keyed import count_by_key, group_values, reduce_by_key
from quarry.operators.ordering import sort_with_position, top_k
from quarry.operators.sampling import bernoulli_sample, key_hash_sample


def test_reduce_group_count(spark):
    readings = [(f"gauge-{i % 4}", i * i % 11) for i in range(37)]
    df = spark.createDataFrame(readings, "gauge string, level int").repartition(5)
    levels = {}
    for gauge, level in readings:
        levels.setdefault(gauge, []).append(level)
    assert {r.gauge: r.total for r in reduce_by_key(df, "gauge", "level").collect()} == {g: sum(x) for g, x in levels.items()}
    assert {r.gauge: r.values for r in group_values(df, "gauge", "level").collect()} == {g: sorted(x) for g, x in levels.items()}
    assert {r.gauge: r.n for r in count_by_key(df, "gauge").collect()} == {g: len(x) for g, x in levels.items()}


def test_group_values_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", 2), (None, 1)], "k string, v int")
    got = {r.k: r.values for r in group_values(df, "k", "v").collect()}
    assert got == {"a": [None, 2], None: [1]}


def test_join_null_keys(spark):
    a = spark.createDataFrame([(None, "x"), (1, "y")], "k int, a string")
    b = spark.createDataFrame([(None, "p"), (1, "q")], "k int, b string")
    assert equi_join(a, b, ["k"]).count() == 1
    assert equi_join(a, b, ["k"], null_safe=True).count() == 2
    full = equi_join(a, b.filter("k IS NULL"), ["k"], "full")
    assert sorted((r.k, r.a, r.b) for r in full.collect() if r.k is not None) == [(1, "y", None)]


def test_cogroup_three_inputs(spark):
    bays = {"north": ["crate", "crate", None], None: ["loose"], "west": []}
    vans = {"west": ["v9"], "north": []}
    notes = {"east": ["wet", "cold", "dark", "wet"], None: ["lost", "late"]}
    frames = [
        spark.createDataFrame([(bay, x) for bay, xs in table.items() for x in xs], "bay string, item string")
        for table in (bays, vans, notes)
    ]
    out = cogroup(dict(zip(("bays", "vans", "notes"), frames)), "bay", dict.fromkeys(("bays", "vans", "notes"), "item"))
    assert {r.bay: (r.bays, r.vans, r.notes) for r in out.collect()} == {
        "north": ([None, "crate", "crate"], [], []),
        "west": ([], ["v9"], []),
        "east": ([], [], ["cold", "dark", "wet", "wet"]),
        None: (["loose"], [], ["late", "lost"]),
    }


def test_cogroup_is_one_shuffle(spark):
    a = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    out = cogroup({"x": a, "y": a}, "k", {"x": "v", "y": "v"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("max_bytes", [1 << 20, 10])
def test_cross_product_pairs_everything_at_any_size(spark, max_bytes):
    left, right = spark.range(17).toDF("site"), spark.range(100, 105).toDF("shift")
    pairs = {(r.site, r.shift) for r in cross_product(left, right, max_bytes).collect()}
    assert pairs == {(a, b) for a in range(17) for b in range(100, 105)}


def test_broadcast_only_when_small(spark):
    small = spark.range(5)
    assert "broadcast" in maybe_broadcast(small)._jdf.queryExecution().analyzed().toString().lower()
    assert maybe_broadcast(small, max_bytes=2) is small


def test_sort_with_position_many_partitions(spark):
    rng = random.Random(7)
    vals = [(i, rng.random()) for i in range(500)]
    df = spark.createDataFrame(vals, "id int, x double").repartition(7)
    got = sort_with_position(df, [F.col("x").desc(), F.col("id")]).collect()
    want = sorted(vals, key=lambda t: (-t[1], t[0]))
    assert [r.pos for r in got] == list(range(1, 501)) or sorted(r.pos for r in got) == list(range(1, 501))
    assert [(r.id, r.x) for r in sorted(got, key=lambda r: r.pos)] == want


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(9, "kelp"), (4, "moss"), (7, "fern"), (1, "bracken"), (2, "lichen")], "shelf int, plant string")
    got = top_k(df, [F.length("plant"), F.desc("shelf")], 4).collect()
    assert [(r.pos, r.plant) for r in got] == [(1, "kelp"), (2, "fern"), (3, "moss"), (4, "lichen")]
    assert top_k(df, [F.col("shelf")], 10).count() == 5


def test_key_hash_sample_is_layout_independent(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k for r in key_hash_sample(df.repartition(2), "k", 0.5, 1).collect()}
    b = {r.k for r in key_hash_sample(df.repartition(5), "k", 0.5, 1).collect()}
    assert a == b and 850 < len(a) < 1150


def test_bernoulli_sample_size(spark):
    n = 20000
    got = bernoulli_sample(spark.range(n), 0.5, 1).count()
    assert abs(got - n / 2) <= 4 * (n * 0.25) ** 0.5


def test_partial_mean_independent_of_partitioning(spark):
    rows = [(k % 3, float(v) if v % 5 else None) for k, v in zip(range(300), range(300))]
    df = spark.createDataFrame(rows, "k int, v double")
    want = {}
    for k, v in rows:
        if v is not None:
            s, c = want.get(k, (0.0, 0))
            want[k] = (s + v, c + 1)
    for parts in (1, 4, 9):
        got = {r.k: r.m for r in MEAN.aggregate(df.repartition(parts), ["k"], "v", "m").collect()}
        assert got == pytest.approx({k: s / c for k, (s, c) in want.items()})
    assert MEAN.aggregate(df.repartition(3), [], "v", "m").first().m == pytest.approx(
        sum(v for _, v in rows if v is not None) / sum(1 for _, v in rows if v is not None)
    )


def test_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert MEAN.aggregate(df, [], "v", "m").first().m is None
    assert df.agg(truncating_mean("v").alias("m")).first().m is None


def test_truncating_mean_sql(spark):
    df = spark.createDataFrame([(1.9,), (2.9,), (None,), (-1.5,)], "sal double").repartition(3)
    name = register_truncating_mean(spark)
    mean_buffers(df, "sal").createOrReplaceTempView("sal_view")
    out = spark.sql(f"SELECT {name}(sal) AS m FROM sal_view")
    assert out.first().m == pytest.approx((1 + 2 - 1) / 3)
    assert df.agg(truncating_mean("sal").alias("m")).first().m == pytest.approx(2 / 3)
    mean_buffers(df.where("sal > 100"), "sal").createOrReplaceTempView("empty_view")
    assert spark.sql(f"SELECT {name}(sal) AS m FROM empty_view").collect()[0].m is None


def test_map_batches_and_tags(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None)], "empno bigint, sal double").repartition(2)
    out = map_batches(df, scale_column("sal", 100, "s", key="empno"), "empno bigint, s double")
    assert {r.empno: r.s for r in out.collect()} == {1: 250.0, 2: None}
    tagged = tag_partitions(spark.range(0, 6, 1, 3)).collect()
    assert {r.id: r.partition_id for r in tagged} == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 2}


def test_layout_controls(spark):
    from pyspark import StorageLevel

    from quarry.operators.layout import persisted, repartition_by, shrink

    df = spark.range(0, 100, 1, 4)
    with persisted(df.filter("id % 2 = 0")) as evens:
        assert evens.storageLevel == StorageLevel.MEMORY_AND_DISK
        assert evens.count() == 50 and evens.agg({"id": "sum"}).first()[0] == sum(range(0, 100, 2))
    assert evens.storageLevel == StorageLevel(False, False, False, False, 1)
    assert repartition_by(df, 6, ["id"]).rdd.getNumPartitions() == 6
    assert shrink(df, 2).rdd.getNumPartitions() == 2
    assert shrink(df, 2).count() == 100


def test_partial_mean_flushes_many_keys(spark):
    rows = [(k, float(k)) for k in range(50)] * 3
    df = spark.createDataFrame(rows, "k int, v double").repartition(2)
    got = {r.k: r.m for r in MEAN.aggregate(df, ["k"], "v", "m", max_keys=5).collect()}
    assert got == {k: float(k) for k in range(50)}
