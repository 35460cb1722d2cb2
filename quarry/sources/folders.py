"""Text files below a folder, read in place: delimited records and plain lines with their file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _relative_file(spark: SparkSession, folder: str) -> Column:
    """Path of a row's file below ``folder``.

    The reader gives an encoded URI, whose scheme may be written in several ways.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    encoded = F.regexp_replace("_metadata.file_path", r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    plain = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.lit(len(root.rstrip("/")) + 2))


def _reader(spark: SparkSession, ending: str):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ending}").option("lineSep", "\n")


def read_delimited_folder(spark: SparkSession, folder: str, columns: list[str], sep: str, ending: str = ".csv") -> DataFrame:
    """``file`` and the named text columns of every record in the folder's files.

    The first line of each file is its header.  A field in double quotes may hold the
    separator and loses its quotes; empty and missing fields are NULL, and lines of white
    space only give no row.  Large files are split over tasks.
    """
    reader = _reader(spark, ending).option("header", "true").option("sep", sep).option("escape", '"').option("nullValue", "")
    records = reader.schema(", ".join(f"`{c}` string" for c in columns)).csv(folder)
    return records.select(_relative_file(spark, folder).alias("file"), *columns)


def read_line_folder(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """``file`` and ``line`` for every line of the folder's files."""
    return _reader(spark, ending).text(folder).select(_relative_file(spark, folder).alias("file"), F.col("value").alias("line"))
