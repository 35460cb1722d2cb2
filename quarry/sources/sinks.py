"""Writers: Parquet folders, plain text lines, and writes that gather totals."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def log_stored(what: str, path: str) -> None:
    """Tell the operator where a job put something beside its result."""
    logging.getLogger("quarry").info("%s stored in %s", what, path)


def write_parsed(parsed, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store parsed records and quarantined lines in one pass over the input.

    The combined table is written once, partitioned into ``outcome=valid`` and
    ``outcome=rejected``; the two are returned read back, records with their typed
    columns and rejects with their line and reason.
    """
    combined = parsed.combined
    spark = combined.sparkSession
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    combined.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    log_stored("records and rejected lines", out_dir)
    stored = spark.read.parquet(out_dir)
    rows = stored.filter(F.col("outcome") == "valid").select(*parsed.rows.columns)
    rejected = stored.filter(F.col("outcome") == "rejected").select(*parsed.rejected.columns)
    return rows, rejected


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet folder; by default fail, writing nothing, if it exists."""
    df.write.mode(mode).parquet(path)


def text_field(c: Column, dtype) -> Column:
    """Render one value as text: NULL as ``null``, doubles as the shortest decimal that
    reads back to the same value, always with a fraction part (``2667.46``, ``0.0``)."""
    if isinstance(dtype, (DoubleType, FloatType)):
        s = c.cast("string")
        digits = F.regexp_replace(s.try_cast("decimal(38,16)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        inside = (F.abs(c) >= 1e-9) & (F.abs(c) < 1e21)
        plain = F.when(s.contains("E") & inside, digits).when(s.rlike(r"[.EIN]"), s).otherwise(F.concat(s, F.lit(".0")))
        return F.coalesce(plain, F.lit("null"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def to_text_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` line per row: fields in column order joined by ``sep``, unquoted.

    ``concat_ws`` skips NULLs, so every field is rendered first and NULL becomes the
    text ``null``; a row therefore always has the same number of separators.
    """
    fields = [text_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_text_lines(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as plain text lines to a new folder (fails if it exists)."""
    to_text_lines(df, sep).write.mode("errorifexists").text(path)


def write_with_totals(df: DataFrame, path: str, value: str) -> tuple[int, float | None]:
    """Write ``df`` as Parquet and return (row count, sum of ``value``) gathered by the
    same job, through an observation on the written plan: no second pass."""
    obs = Observation("write_totals")
    observed = df.observe(obs, F.count(F.lit(1)).alias("row_count"), F.sum(value).alias("total"))
    observed.write.mode("errorifexists").parquet(path)
    got = obs.get
    return int(got["row_count"]), got["total"]


def read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read text files: one ``value`` row per line, or per file with its path when
    ``whole_files`` (``wholetext`` must be passed to ``text()`` itself)."""
    if whole_files:
        return spark.read.text(path, wholetext=True).select(
            F.col("_metadata.file_path").alias("path"), F.col("value")
        )
    return spark.read.text(path)


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows of (column_name, data_type) — a small, fixed-size table."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields], "column_name string, data_type string"
    )


def _versions(spark: SparkSession, root: str, complete: bool = False) -> list[int]:
    """Numbers of the stored versions; ``complete`` leaves out those whose write did not finish."""
    from quarry.session import path_exists

    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and name[len("version="):].isdigit():
            if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                continue
            out.append(int(name[len("version="):]))
    return sorted(out)


def write_next_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version ``<root>/version=<n>`` of a versioned table and
    return its path.  Older versions stay untouched, so readers of the current
    version are never disturbed and a failed write leaves the table as it was."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    path = f"{root}/version={(versions[-1] + 1) if versions else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    versions = _versions(spark, root, complete=True)
    if not versions:
        raise FileNotFoundError(f"no version under {root}")
    return spark.read.parquet(f"{root}/version={versions[-1]}")
