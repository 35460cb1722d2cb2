"""Property checks of the splitting rules against a direct Python statement."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import split_keep_inner, split_words

LINES = st.lists(st.text(alphabet=[" ", "a", "b", "\t", "\r", ",", "é", "😀"], max_size=8), min_size=1, max_size=30)


def split_dropping_trailing(s: str, sep: str) -> list[str]:
    """Split at every ``sep``; drop empty strings at the end; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_split_words_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.w for r in df.select("i", split_words("line").alias("w")).collect()}
    assert got == {i: split_dropping_trailing(s, " ") for i, s in enumerate(lines)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_split_keep_inner_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = df.select("i", split_keep_inner("line", ",").alias("c"), split_keep_inner("line", "\t").alias("t"))
    for r in out.collect():
        assert r.c == split_dropping_trailing(lines[r.i], ",")
        assert r.t == split_dropping_trailing(lines[r.i], "\t")
