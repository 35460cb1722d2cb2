"""Department jobs: the tab-separated department file and its joins with staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import cross_product, equi_join, maybe_broadcast
from quarry.plans.sql_common import DEPARTMENTS_SQL
from quarry.session import run_dir
from quarry.sources.delimited import parse_departments
from quarry.sources.sinks import write_parsed
from quarry.sources.tables import read_table


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid department rows ``(line_no, deptno, dname, loc)`` of ``dept_lines``."""
    return parse_departments(read_table(spark, data_dir, "dept_lines")).rows


def ingest_departments(lines: DataFrame, out_dir: str, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Parse department lines with the declared schema and store the departments
    and the rejected lines (line_no, line, reason) under ``out_dir`` in one pass.
    Returns both read back."""
    return write_parsed(parse_departments(lines, on_error), out_dir)


def department_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the department file; returns the stored department rows."""
    rows, _ = ingest_departments(read_table(spark, data_dir, "dept_lines"), run_dir(spark, "departments"))
    return rows


DEPARTMENT_TEXT_INGEST_SQL = DEPARTMENTS_SQL


def department_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``deptno:dname`` per department row; NULL if either part is NULL."""
    d = departments(spark, data_dir)
    return d.select("line_no", F.concat(F.col("deptno").cast("string"), F.lit(":"), F.col("dname")).alias("label"))


DEPARTMENT_LABEL_SQL = f"""
SELECT line_no, deptno::VARCHAR || ':' || dname AS label FROM ({DEPARTMENTS_SQL})
"""


def staff_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of staff and department rows on deptno (repeated keys multiply)."""
    staff = read_table(spark, data_dir, "staff").select("empno", "ename", "deptno")
    d = departments(spark, data_dir).select("deptno", "dname", "loc")
    return equi_join(staff, d, ["deptno"], "inner", broadcast_right=True).select(
        "empno", "ename", "deptno", "dname", "loc"
    )


STAFF_WITH_DEPARTMENT_SQL = f"""
SELECT s.empno, s.ename, s.deptno, d.dname, d.loc
FROM staff s JOIN ({DEPARTMENTS_SQL}) d ON s.deptno = d.deptno
"""


def department_staff_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department row with each of its staff; departments without staff kept.

    Written as staff RIGHT JOIN departments so that, once the department table is
    proven small, it is the broadcast build side and the staff table streams past
    it without a shuffle; a department holding a large share of staff then costs
    no skewed partition.
    """
    staff = read_table(spark, data_dir, "staff").select("deptno", "empno", "ename")
    d = departments(spark, data_dir).select("deptno", "dname", "loc")
    joined = staff.join(maybe_broadcast(d), "deptno", "right")
    return joined.select("deptno", "dname", "loc", "empno", "ename")


DEPARTMENT_STAFF_LEFT_SQL = f"""
SELECT d.deptno, d.dname, d.loc, s.empno, s.ename
FROM ({DEPARTMENTS_SQL}) d LEFT JOIN staff s ON s.deptno = d.deptno
"""


def staff_department_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff row with its department's name and location.

    The department table is shipped whole to every executor once its size is
    proven small, so the large staff table is never shuffled.
    """
    staff = read_table(spark, data_dir, "staff")
    d = departments(spark, data_dir).select("deptno", "dname", "loc")
    out = equi_join(staff, d, ["deptno"], "left", broadcast_right=True)
    return out.select("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno", "dname", "loc")


STAFF_DEPARTMENT_ENRICH_SQL = f"""
SELECT s.empno, s.ename, s.job, s.mgr, s.hiredate, s.sal, s.comm, s.deptno, d.dname, d.loc
FROM staff s LEFT JOIN ({DEPARTMENTS_SQL}) d ON s.deptno = d.deptno
"""


def department_job_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department row paired with every distinct job title in use."""
    jobs = read_table(spark, data_dir, "staff").select("job").filter(F.col("job").isNotNull()).distinct()
    d = departments(spark, data_dir).select("deptno", "dname")
    return cross_product(d, jobs).select("deptno", "dname", "job")


DEPARTMENT_JOB_GRID_SQL = f"""
SELECT d.deptno, d.dname, j.job
FROM ({DEPARTMENTS_SQL}) d CROSS JOIN (SELECT DISTINCT job FROM staff WHERE job IS NOT NULL) j
"""


def department_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: name (from its last line), head count, salary and commission
    figures; departments without staff get a zero head count.

    Staff are reduced to one row per deptno before the join, so the join input is
    as small as the department list and a hot department costs nothing extra.
    """
    d = departments(spark, data_dir)
    names = d.groupBy("deptno").agg(F.max_by("dname", "line_no").alias("dname"))
    per_dept = read_table(spark, data_dir, "staff").groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").alias("total_sal"),
        F.avg("sal").alias("avg_sal"),
        F.max("sal").alias("max_sal"),
        F.count("comm").alias("n_comm"),
        F.sum("comm").alias("total_comm"),
    )
    out = names.join(per_dept, "deptno", "left")
    return out.select(
        "deptno",
        "dname",
        F.coalesce("headcount", F.lit(0)).alias("headcount"),
        "total_sal",
        "avg_sal",
        "max_sal",
        F.coalesce("n_comm", F.lit(0)).alias("n_comm"),
        "total_comm",
    )


DEPARTMENT_PAYROLL_REPORT_SQL = f"""
WITH d AS ({DEPARTMENTS_SQL}),
names AS (SELECT deptno, arg_max(dname, line_no) AS dname FROM d GROUP BY deptno),
s AS (SELECT deptno, count(*) AS headcount, sum(sal) AS total_sal, avg(sal) AS avg_sal,
             max(sal) AS max_sal, count(comm) AS n_comm, sum(comm) AS total_comm
      FROM staff GROUP BY deptno)
SELECT n.deptno, n.dname, coalesce(s.headcount, 0)::BIGINT AS headcount, s.total_sal, s.avg_sal,
       s.max_sal, coalesce(s.n_comm, 0)::BIGINT AS n_comm, s.total_comm
FROM names n LEFT JOIN s ON n.deptno = s.deptno
"""


def department_shared_view(spark: SparkSession, data_dir: str, name: str = "departments") -> DataFrame:
    """Publish departments as an application-wide view and read it from a new session."""
    departments(spark, data_dir).createOrReplaceGlobalTempView(name)
    other = spark.newSession()
    return other.table(f"global_temp.{name}")


DEPARTMENT_SHARED_VIEW_SQL = DEPARTMENTS_SQL
