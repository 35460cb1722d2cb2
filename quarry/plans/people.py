"""Person jobs over ``people_lines`` ("name, age" text files) and the roster CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_add, exact_multiply
from quarry.functions.text import codepoint_length, trim_control
from quarry.operators.keyed import count_by_key
from quarry.operators.ordering import top_k
from quarry.operators.spelling import near_names
from quarry.operators.sampling import bernoulli_sample
from quarry.plans.sql_common import PEOPLE_SQL
from quarry.session import run_dir
from quarry.sources.csvlines import parse_csv_files
from quarry.sources.delimited import parse_people
from quarry.sources.sinks import log_stored, write_parsed
from quarry.sources.tables import read_table

PEOPLE_VIEW = "people"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid person rows ``(file, line_no, name, age)``."""
    return parse_people(read_table(spark, data_dir, "people_lines")).rows


def ingest_people(lines: DataFrame, view: str = PEOPLE_VIEW) -> tuple[DataFrame, DataFrame]:
    """Parse person lines, register the valid rows as view ``view`` for SQL, and
    return (rows, rejected lines with file, line_no, line and reason)."""
    parsed = parse_people(lines)
    parsed.rows.createOrReplaceTempView(view)
    return parsed.rows, parsed.rejected


def people_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid person rows as a view for SQL.

    One pass stores them and the rejected lines with their reason; the folder is logged.
    """
    rows, _ = write_parsed(parse_people(read_table(spark, data_dir, "people_lines")), run_dir(spark, "people"))
    rows.createOrReplaceTempView(PEOPLE_VIEW)
    return spark.table(PEOPLE_VIEW)


PEOPLE_TEXT_INGEST_SQL = PEOPLE_SQL

TEENAGERS_SQL_TEXT = f"SELECT file, line_no, name, age FROM {PEOPLE_VIEW} WHERE age BETWEEN 13 AND 19"


def teenager_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged 13 to 19 inclusive, as SQL text over the registered people view."""
    ingest_people(read_table(spark, data_dir, "people_lines"))
    return spark.sql(TEENAGERS_SQL_TEXT)


TEENAGER_SQL_SQL = f"SELECT file, line_no, name, age FROM ({PEOPLE_SQL}) WHERE age BETWEEN 13 AND 19"


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(people(spark, data_dir), "age")


PEOPLE_COUNT_BY_AGE_SQL = f"SELECT age, count(*)::BIGINT AS n FROM ({PEOPLE_SQL}) GROUP BY age"


def people_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age plus one and times ten as exact bigints; an overflow raises an error."""
    p = people(spark, data_dir)
    return p.select(
        "file",
        "line_no",
        exact_add(F.col("age"), 1).alias("age_plus_1"),
        exact_multiply(F.col("age"), 10).alias("age_times_10"),
    )


PEOPLE_AGE_NEXT_YEAR_SQL = f"""
SELECT file, line_no, age + 1 AS age_plus_1, age * 10 AS age_times_10 FROM ({PEOPLE_SQL})
"""


def people_shortest_names(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` persons with the shortest names (code points), ties by file, line."""
    p = people(spark, data_dir).select("file", "line_no", "name", codepoint_length("name").alias("name_length"))
    return top_k(p, [F.col("name_length").asc(), F.col("file").asc(), F.col("line_no").asc()], k)


PEOPLE_SHORTEST_NAMES_SQL = f"""
SELECT row_number() OVER (ORDER BY length(name), file, line_no)::BIGINT AS pos, file, line_no, name,
       length(name)::INTEGER AS name_length
FROM ({PEOPLE_SQL}) ORDER BY length(name), file, line_no LIMIT 5
"""


def people_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Bernoulli sample of the raw people lines."""
    lines = read_table(spark, data_dir, "people_lines").select("file", "line_no", "line")
    return bernoulli_sample(lines, fraction, seed)


def roster_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semicolon-separated roster records with header skipped and age typed.

    One pass stores them; those whose age is not an integer also keep their line and a reason.
    """
    parsed = parse_csv_files(
        read_table(spark, data_dir, "roster_csv"), sep=";", columns=["name", "age", "job"], integer_columns=["age"]
    )
    path = run_dir(spark, "roster")
    parsed.combined.write.parquet(path)
    log_stored("roster records and age failures", path)
    return spark.read.parquet(path).select(*parsed.rows.columns)


ROSTER_CSV_INGEST_SQL = """
WITH r AS (SELECT file, line_no, regexp_extract_all(line, '("[^"]*"|[^;]*)(;|$)', 1) AS f
           FROM roster_csv WHERE line_no <> 1 AND line <> ''),
u AS (SELECT file, line_no,
             nullif(CASE WHEN f[1] LIKE '"%"' THEN f[1][2:-2] ELSE f[1] END, '') AS name,
             nullif(CASE WHEN f[2] LIKE '"%"' THEN f[2][2:-2] ELSE f[2] END, '') AS age,
             nullif(CASE WHEN f[3] LIKE '"%"' THEN f[3][2:-2] ELSE f[3] END, '') AS job
      FROM r)
SELECT file, line_no, name,
       CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN try_cast(age AS BIGINT) END AS age, job
FROM u
"""


def roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster records ``(file, line_no, name, age, job)``."""
    lines = read_table(spark, data_dir, "roster_csv")
    return parse_csv_files(lines, sep=";", columns=["name", "age", "job"], integer_columns=["age"]).rows


def people_roster_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster entry with the person of the same age whose name is equal or one edit away.

    Entries and persons are first reduced to distinct names and ages, each with its first
    person, so a common name is compared once however many people bear it.
    """
    name = F.lower(trim_control("name")).alias("name")
    entries = roster_records(spark, data_dir).select("file", "line_no", name, "age")
    first = F.min(F.struct("file", "line_no")).alias("first")
    persons = people(spark, data_dir).select(name, "age", "file", "line_no").groupBy("name", "age").agg(first)
    pairs = near_names(entries.select("name", "age").distinct(), persons.select("name", "age"), ["age"])
    found = pairs.join(persons.withColumnsRenamed({"name": "other"}), ["other", "age"])
    best = found.groupBy("name", "age").agg(F.min(F.struct("distance", "first")).alias("b"))
    matched = entries.join(best, ["name", "age"], "left")
    person = F.col("b.first.file").alias("people_file"), F.col("b.first.line_no").alias("people_line_no")
    return matched.select("file", "line_no", *person, F.col("b.distance").alias("distance"))


_CLEAN_NAME = "lower(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"

PEOPLE_ROSTER_MATCH_SQL = f"""
WITH r AS (SELECT file, line_no, {_CLEAN_NAME} AS name, age FROM ({ROSTER_CSV_INGEST_SQL})),
p AS (SELECT file, line_no, {_CLEAN_NAME} AS name, age FROM ({PEOPLE_SQL})),
d AS (SELECT DISTINCT name, age FROM r),
q AS (SELECT name, age, min((file, line_no)) AS first FROM p GROUP BY name, age),
-- Names hold letters beyond ASCII, so distances are taken on code points: equal but for one place after the common start.
c AS (SELECT d.name, d.age, q.first, q.name AS other,
             len(list_filter(range(1, least(length(d.name), length(q.name)) + 1), lambda i: d.name[:i] = q.name[:i])) AS k
      FROM d JOIN q ON d.age = q.age AND abs(length(d.name) - length(q.name)) <= 1),
m AS (SELECT name, age, first, CASE WHEN name = other THEN 0 ELSE 1 END AS distance FROM c
      WHERE name = other OR name[k + 2:] = other[k + 2:] OR name[k + 2:] = other[k + 1:] OR name[k + 1:] = other[k + 2:]),
b AS (SELECT name, age, min((distance, first)) AS b FROM m GROUP BY name, age)
SELECT r.file, r.line_no, b.b[2][1] AS people_file, b.b[2][2] AS people_line_no, b.b[1]::INTEGER AS distance
FROM r LEFT JOIN b ON r.name = b.name AND r.age = b.age
"""
