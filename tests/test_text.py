from pyspark.sql import functions as F

from quarry.functions.text import split_words, trim_control, decode_utf8
from quarry.plans import text as T
from tests.oracle import assert_same_rows, duck


def test_split_words_edge_cases(spark):
    rows = [("a  b",), (" a",), ("a  ",), ("",), (" ",), ("a\tb",), ("x\r",), (None,)]
    got = spark.createDataFrame(rows, "line string").select(split_words("line").alias("w")).collect()
    assert [r.w for r in got] == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x\r"], None]


def test_trim_control_and_decode(spark):
    df = spark.createDataFrame([("\t a \r\n",), (" a ",)], "s string")
    assert [r.t for r in df.select(trim_control("s").alias("t")).collect()] == ["a", " a "]
    b = spark.createDataFrame(
        [
            (bytearray(b"a\xffb"),),
            (bytearray(b""),),
            (None,),
            (bytearray(b"\xe6\x98x"),),  # truncated three-byte sequence: two bad bytes
            (bytearray("é星😀".encode()),),
            (bytearray(b"\xed\xa0\x80z"),),  # encoded surrogate: three bad bytes
            (bytearray(b"\xc3(\xf0\x9f\x98"),),
        ],
        "b binary",
    )
    got = [r.s for r in b.select(decode_utf8("b").alias("s")).collect()]
    assert got == ["a�b", "", None, "��x", "é星😀", "���z", "�(���"]


def test_word_count_matches_oracle(spark, sf001):
    assert_same_rows(T.text_word_count(spark, sf001), duck(sf001, T.TEXT_WORD_COUNT_SQL))


def test_word_count_odd(spark, odd):
    assert_same_rows(T.text_word_count(spark, odd), duck(odd, T.TEXT_WORD_COUNT_SQL))


def test_top_words(spark, sf001):
    assert_same_rows(T.text_top_words(spark, sf001), duck(sf001, T.TEXT_TOP_WORDS_SQL), ordered=True)


def test_line_tokens_and_length(spark, odd):
    assert_same_rows(T.text_line_tokens(spark, odd), duck(odd, T.TEXT_LINE_TOKENS_SQL))
    assert_same_rows(T.text_line_length(spark, odd), duck(odd, T.TEXT_LINE_LENGTH_SQL))


def test_frequent_words_bounds(spark, sf001):
    exact = {r.word: r.n for r in T.text_word_count(spark, sf001).collect()}
    w = sum(exact.values())
    got = {r.word: r.n_estimate for r in T.text_frequent_words_estimate(spark, sf001).collect()}
    for word, n in exact.items():
        if n >= 0.01 * w:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.009 * w
        assert abs(est - exact[word]) <= 0.001 * w


def test_frequent_words_small_summaries(spark):
    # Tiny summaries force pruning: 3 counters per partition over skewed input.
    rows = [("hot",)] * 500 + [(f"w{i % 50}",) for i in range(500)]
    df = spark.createDataFrame(rows, "item string").repartition(4)
    from quarry.operators.sketches import frequent_items

    got = {r.item: r.n_estimate for r in frequent_items(df, "item", 0.3, 0.5).collect()}
    assert set(got) == {"hot"}
    assert 500 - 0.5 * 1000 <= got["hot"] <= 500


def test_distinct_estimate(spark, sf001):
    exact = T.text_word_count(spark, sf001)
    n_distinct = exact.count()
    n_words = exact.agg(F.sum("n")).first()[0]
    row = T.text_word_distinct_estimate(spark, sf001).first()
    assert row.n_words == n_words
    assert abs(row.n_distinct_estimate - n_distinct) <= 0.05 * n_distinct


def test_exact_arithmetic_raises_on_overflow(spark):
    import pytest

    from quarry.functions.numbers import exact_add, exact_multiply

    df = spark.createDataFrame([(9223372036854775807,), (None,), (5,)], "x bigint")
    ok = df.filter("x IS NULL OR x = 5").select(exact_add(F.col("x"), 1).alias("a"), exact_multiply(F.col("x"), 10).alias("m"))
    assert sorted(ok.collect(), key=lambda r: r.a is None) == [(6, 50), (None, None)]
    with pytest.raises(Exception, match="overflow"):
        df.select(exact_add(F.col("x"), 1)).collect()
    with pytest.raises(Exception, match="overflow"):
        df.select(exact_multiply(F.col("x"), 10)).collect()


def test_epoch_micros_ignores_session_time_zone(spark):
    import datetime as dt

    from quarry.functions.times import epoch_micros

    values = [dt.datetime(1970, 1, 1), dt.datetime(2026, 3, 8, 2, 30, 0, 123456), dt.datetime(2026, 3, 9, 0, 0, 1)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    want = [int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) for v in values]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r.m for r in df.select(epoch_micros("t").alias("m")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
