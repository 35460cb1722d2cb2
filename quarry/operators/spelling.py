"""Names that are equal or one edit apart, found through shared keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer names are found by their first and last LONG / 2 characters.
LONG = 64


def spelling_keys(name: Column) -> Column:
    """Keys of a name such that two names at most one edit apart share one.

    A short name gives itself and each text with one character left out: one more or one
    fewer character makes one name such a text of the other, and a replaced one leaves the
    same text in both.  An edit of a long name spares its beginning or its end.
    """
    size, half = F.char_length(name), LONG // 2
    places = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    short = F.when(size <= LONG, F.concat(F.array(name), shorter)).otherwise(F.array().cast("array<string>"))
    ends = F.array(F.concat(F.lit("<"), F.substr(name, F.lit(1), F.lit(half))), F.concat(F.lit(">"), F.substr(name, F.lit(-half))))
    return F.array_distinct(F.when(size < LONG, short).otherwise(F.concat(short, ends)))


def near_names(names: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of a ``name`` and an ``other`` with equal ``keys``, at most one edit apart.

    Both inputs have distinct rows of ``name`` and ``keys``.  Returns ``name``, ``keys``, ``other`` and
    ``distance`` (0 or 1, in characters).  NULLs match nothing.
    """

    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.select("name", *keys, F.explode(spelling_keys(F.col("name"))).alias("_key")).withColumnRenamed("name", name)

    near = keyed(names, "name").join(keyed(others, "other"), [*keys, "_key"]).select("name", *keys, "other").distinct()
    return near.withColumn("distance", F.levenshtein("name", "other", 1)).where("distance >= 0")
