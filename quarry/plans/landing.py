"""Jobs over a landing folder of roster CSV and employee JSON Lines files, read by its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.folders import read_delimited_folder, read_line_folder
from quarry.sources.jsonlines import parse_employee_changes
from quarry.sources.sinks import log_stored
from quarry.sources.column_types import INTEGER, infer_types, with_types

ROSTER_COLUMNS = ["name", "age", "job"]


def load_roster(spark: SparkSession, folder: str, missing: str = "n/a") -> tuple[DataFrame, DataFrame]:
    """Load the folder's roster files with the types that their values call for.

    Returns the report of types (see ``infer_types``) and the typed records, which are stored.
    """
    records = read_delimited_folder(spark, folder, ROSTER_COLUMNS, ";")
    found = infer_types(records, ROSTER_COLUMNS, missing).collect()
    report = spark.createDataFrame(found, "column_name string, pos int, data_type string, n_values bigint, n_missing bigint")
    path = run_dir(spark, "roster")
    with_types(records, {r.column_name: r.data_type for r in found}, missing).write.parquet(path)
    log_stored("typed roster", path)
    return report, spark.read.parquet(path)


def load_people(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load every roster and employee file of a folder into one table of people.

    Files ending in ``.csv`` are rosters, those ending in ``.json`` employee records, one object
    a line; others are passed over.  Returns the people (file, name, job, age, sal) and the
    problems (file, value, reason): lines that are no employee record, and roster ages that
    are no whole number, whose record is still loaded.  Both are stored by one write.
    """
    roster = read_delimited_folder(spark, folder, ROSTER_COLUMNS, ";")
    age = F.when(F.col("age").rlike(INTEGER), F.col("age").try_cast("bigint"))
    bad_age = F.col("age").isNotNull() & age.isNull()
    from_csv = roster.select(
        "file", "name", "job", age.alias("age"), F.lit(None).cast("double").alias("sal"), F.lit(True).alias("loaded"),
        F.when(bad_age, F.col("age")).alias("value"), F.when(bad_age, "age is not a whole number").alias("reason"),
    )
    employees = parse_employee_changes(read_line_folder(spark, folder, ".json"), keep=("file",)).combined
    from_json = employees.select(
        "file", F.col("ename").alias("name"), "job", F.lit(None).cast("bigint").alias("age"), "sal",
        F.col("reason").isNull().alias("loaded"), F.col("line").alias("value"), "reason",
    )
    path = run_dir(spark, "people_folder")
    from_csv.unionByName(from_json).write.partitionBy("loaded").parquet(path)
    log_stored("people and problems", path)
    stored = spark.read.schema(f"{from_csv.drop('loaded')._jdf.schema().toDDL()}, loaded boolean").parquet(path)
    people = stored.where("loaded").select("file", "name", "job", "age", "sal")
    return people, stored.where("reason is not null").select("file", "value", "reason")
