"""Session-level helpers: the shared work folder and fresh per-run folders.

Jobs that write (sinks, stream checkpoints, lineage cuts) need a folder every
executor can reach.  A cluster names it in ``spark.checkpoint.dir``; that setting
is read from the session and never replaced here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session (or the RDD checkpoint folder
    set with ``SparkContext.setCheckpointDir``).  Raises if neither is set, since a
    machine-local fallback would silently break on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``job``.

    The folder is not created; writers create it.  Unique names mean reruns never
    collide and no cleanup of earlier runs is needed.
    """
    return f"{shared_dir(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not
    from the start) and also resets the optimizer's size estimate to the real file
    size.  Iterative jobs need the latter: ``checkpoint()`` keeps the estimate of the
    plan it replaced, and joins multiply estimates, so after some rounds of joins the
    estimate would grow without bound.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    # Nothing reads the shuffle files of this plan once its rows are written.
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    written = spark.read.parquet(path)
    written.own_folder = path
    return written


def release(*written: DataFrame) -> None:
    """Delete what :func:`materialize` wrote for these tables; nothing may read them any more."""
    for df in written:
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(df.own_folder)
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize_counting(df: DataFrame, job: str, condition: Column) -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning how many written rows satisfy
    ``condition``, counted during the same write (no second pass)."""
    obs = Observation(f"{job}_count")
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.observe(obs, F.count(F.when(condition, 1)).alias("n")).write.parquet(path)
    return spark.read.parquet(path), int(obs.get["n"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of Spark's default file system when it names none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give every executor a copy of this package, so that functions run there can import it.

    The copy goes through Spark's own file distribution once per application; executors
    that start later fetch it too.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    name = os.path.join(tempfile.mkdtemp(prefix="quarry-package-"), "quarry_package.zip")
    with zipfile.ZipFile(name, "w") as archive:
        for folder, _, files in os.walk(root):
            for file in files:
                if file.endswith((".py", ".sql")):
                    full = os.path.join(folder, file)
                    archive.write(full, os.path.join("quarry", os.path.relpath(full, root)))
    context.addPyFile(name)
    _shipped.add(context.applicationId)
