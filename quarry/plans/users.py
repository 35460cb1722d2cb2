"""User preference jobs over ``user_prefs`` (name, favorite_color, favorite_numbers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_multiply
from quarry.operators.keyed import count_by_key
from quarry.session import run_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table, table_path


def user_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_prefs")


def user_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per favourite colour exactly as written (NULL is one group)."""
    return count_by_key(user_prefs(spark, data_dir), "favorite_color")


USER_COLOR_COUNTS_SQL = "SELECT favorite_color, count(*)::BIGINT AS n FROM user_prefs GROUP BY favorite_color"


def export_colors(prefs: DataFrame, path: str) -> DataFrame:
    """Write (name, favorite_color) to a new Parquet folder, failing without writing
    if it exists; returns the rows read back."""
    write_parquet(prefs.select("name", "favorite_color"), path, mode="errorifexists")
    return prefs.sparkSession.read.parquet(path)


def user_color_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_colors(user_prefs(spark, data_dir), run_dir(spark, "user_colors") + "/colors")


USER_COLOR_EXPORT_SQL = "SELECT name, favorite_color FROM user_prefs"


def user_parquet_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL straight over the Parquet path, with no registered table."""
    path = table_path(data_dir, "user_prefs").replace("`", "``")
    return spark.sql(f"SELECT name, favorite_color, favorite_numbers FROM parquet.`{path}`")


USER_PARQUET_SQL_SQL = "SELECT name, favorite_color, favorite_numbers FROM user_prefs"


def user_favorite_numbers_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per list element (empty and NULL lists give none), times ten."""
    p = user_prefs(spark, data_dir).select("name", F.posexplode("favorite_numbers").alias("pos", "n"))
    return p.select("name", "pos", exact_multiply(F.col("n"), 10).alias("value"))


USER_FAVORITE_NUMBERS_FLAT_SQL = """
WITH t AS (SELECT name, favorite_numbers l FROM user_prefs WHERE len(favorite_numbers) > 0)
SELECT name, unnest(range(0, len(l)))::INTEGER AS pos, unnest(l)::BIGINT * 10 AS value FROM t
"""


def user_numbers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: rows, non-NULL numbers given and their sum.

    Each row is reduced to its own count and sum with array functions first, so the
    aggregation by name is a plain partial-then-final sum with no exploded rows.
    """
    p = user_prefs(spark, data_dir)
    nums = F.coalesce(F.col("favorite_numbers"), F.array().cast("array<int>"))
    non_null = F.filter(nums, lambda x: x.isNotNull())
    per_row = p.select(
        "name",
        F.size(non_null).cast("bigint").alias("_cnt"),
        F.aggregate(non_null, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")).alias("_sum"),
    )
    g = per_row.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_cnt").alias("n_numbers"), F.sum("_sum").alias("_total")
    )
    return g.select("name", "n_rows", "n_numbers", F.when(F.col("n_numbers") > 0, F.col("_total")).alias("total"))


USER_NUMBERS_SUMMARY_SQL = """
WITH r AS (SELECT name, coalesce(len(list_filter(favorite_numbers, lambda x: x IS NOT NULL)), 0) AS c,
                  list_sum(list_filter(favorite_numbers, lambda x: x IS NOT NULL)::BIGINT[]) AS s
           FROM user_prefs)
SELECT name, count(*)::BIGINT AS n_rows, sum(c)::BIGINT AS n_numbers,
       CASE WHEN sum(c) > 0 THEN sum(s)::BIGINT END AS total
FROM r GROUP BY name
"""
