"""Salary statistics, record binding, batch functions and the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trim_control
from quarry.operators.aggregators import MEAN, mean_buffers, register_truncating_mean, truncating_mean
from quarry.operators.batches import bind_record, map_batches, scale_column
from quarry.operators.hierarchy import chain_tops, subtree_counts
from quarry.operators.joins import equi_join
from quarry.operators.ordering import sort_with_position
from quarry.plans.sql_common import trim_ctrl
from quarry.plans.staff import STAFF_UPSERT_MERGE_SQL, changes, merge_changes
from quarry.session import materialize
from quarry.sources.tables import read_table


def staff_salary_mean_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary through the (sum, count) callback aggregate merged across partitions."""
    s = read_table(spark, data_dir, "staff").select("sal")
    return MEAN.aggregate(s, [], "sal", "average_salary")


STAFF_SALARY_MEAN_TYPED_SQL = "SELECT avg(sal) AS average_salary FROM staff"


def staff_salary_mean_sql(spark: SparkSession, data_dir: str, view: str = "staff_salaries") -> DataFrame:
    """Truncating mean salary from the aggregate registered for SQL, called from SQL text."""
    mean_buffers(read_table(spark, data_dir, "staff"), "sal").createOrReplaceTempView(view)
    return spark.sql(f"SELECT {register_truncating_mean(spark)}(sal) AS avg_sal FROM {view}")


STAFF_SALARY_MEAN_SQL_SQL = """
SELECT sum(trunc(sal)::BIGINT)::DOUBLE / nullif(count(sal), 0) AS avg_sal FROM staff
"""


def staff_salary_means_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deptno: head count, built-in mean and truncating mean of salaries."""
    s = read_table(spark, data_dir, "staff")
    return s.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("n_staff"), F.avg("sal").alias("avg_sal"), truncating_mean("sal").alias("custom_avg_sal")
    )


STAFF_SALARY_MEANS_BY_DEPT_SQL = """
SELECT deptno, count(*)::BIGINT AS n_staff, avg(sal) AS avg_sal,
       sum(trunc(sal)::BIGINT)::DOUBLE / nullif(count(sal), 0) AS custom_avg_sal
FROM staff GROUP BY deptno
"""

# The employee record: column names, types and order, with EMPNO required.
EMPLOYEE_RECORD = (
    "ENAME string, COMM double, DEPTNO bigint, EMPNO bigint not null, HIREDATE string, "
    "JOB string, MGR bigint, SAL double"
)


def staff_record_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff bound to the declared employee record (by name, ignoring case)."""
    return bind_record(read_table(spark, data_dir, "staff"), EMPLOYEE_RECORD)


STAFF_RECORD_BINDING_SQL = """
SELECT ename AS "ENAME", comm AS "COMM", deptno AS "DEPTNO", empno AS "EMPNO", hiredate AS "HIREDATE",
       job AS "JOB", mgr AS "MGR", sal AS "SAL" FROM staff
"""


def staff_sal_scaled_batches(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """Apply ``fn`` to whole Arrow batches of (empno, sal); by default sal * 100."""
    fn = fn or scale_column("sal", 100, "sal_times_100", key="empno")
    s = read_table(spark, data_dir, "staff").select("empno", "sal")
    return map_batches(s, fn, "empno bigint, sal_times_100 double")


STAFF_SAL_SCALED_BATCHES_SQL = "SELECT empno, sal * 100 AS sal_times_100 FROM staff"


def staff_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management levels above every employee and the top of their chain."""
    s = read_table(spark, data_dir, "staff").select("empno", "mgr")
    tops = chain_tops(s, "empno", "mgr")
    return tops.select(F.col("id").alias("empno"), "depth", F.col("top").alias("top_empno"))


STAFF_REPORTING_DEPTH_SQL = """
WITH RECURSIVE e AS (SELECT empno, mgr FROM staff),
walk(start, cur, depth, path) AS (
  SELECT empno, empno, 0, [empno] FROM e
  UNION ALL
  SELECT w.start, n.empno, w.depth + 1, list_append(w.path, n.empno)
  FROM walk w JOIN e c ON c.empno = w.cur JOIN e n ON n.empno = c.mgr
  WHERE NOT list_contains(w.path, n.empno))
SELECT start AS empno, max(depth)::INTEGER AS depth, arg_max(cur, depth) AS top_empno
FROM walk GROUP BY start
"""


def staff_manager_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: direct reports and everyone below them in the hierarchy."""
    s = read_table(spark, data_dir, "staff").select("empno", "mgr")
    c = subtree_counts(s, "empno", "mgr")
    return c.select(F.col("id").alias("empno"), "n_direct", "n_total")


STAFF_MANAGER_SPAN_SQL = """
WITH RECURSIVE e AS (SELECT empno, mgr FROM staff),
walk(start, cur, depth, path) AS (
  SELECT empno, empno, 0, [empno] FROM e
  UNION ALL
  SELECT w.start, n.empno, w.depth + 1, list_append(w.path, n.empno)
  FROM walk w JOIN e c ON c.empno = w.cur JOIN e n ON n.empno = c.mgr
  WHERE NOT list_contains(w.path, n.empno)),
below AS (SELECT cur AS empno, count(DISTINCT start)::BIGINT AS n_total FROM walk WHERE depth > 0 GROUP BY cur),
direct AS (SELECT c.mgr AS empno, count(*)::BIGINT AS n_direct FROM e c
           WHERE c.mgr IS NOT NULL AND c.mgr <> c.empno AND c.mgr IN (SELECT empno FROM e) GROUP BY c.mgr)
SELECT d.empno, d.n_direct, coalesce(b.n_total, 0)::BIGINT AS n_total
FROM direct d LEFT JOIN below b ON d.empno = b.empno
"""


def staff_pay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two payroll reports from one persisted scan: head count and salary total of
    salaried staff per job and per department, written side by side.

    The filtered staff rows are kept (memory, spilling to disk) while both reports
    are written, so the table is read and filtered once; the persisted copy is
    released afterwards and the reports are returned from their folder.
    """
    from quarry.operators.layout import persisted
    from quarry.session import run_dir

    out = run_dir(spark, "pay_reports")
    salaried = read_table(spark, data_dir, "staff").select("job", "deptno", "sal").filter(F.col("sal") > 0)
    with persisted(salaried) as kept:
        for dimension, key in (("job", F.col("job")), ("deptno", F.col("deptno").cast("string"))):
            report = kept.groupBy(key.alias("key")).agg(
                F.count(F.lit(1)).alias("headcount"), F.sum("sal").alias("total_sal")
            )
            report.write.parquet(f"{out}/dimension={dimension}")
    stored = spark.read.parquet(out)
    return stored.select("dimension", "key", "headcount", "total_sal")


STAFF_PAY_REPORTS_SQL = """
SELECT 'job' AS dimension, job AS key, count(*)::BIGINT AS headcount, sum(sal) AS total_sal
FROM staff WHERE sal > 0 GROUP BY job
UNION ALL
SELECT 'deptno', deptno::VARCHAR, count(*)::BIGINT, sum(sal) FROM staff WHERE sal > 0 GROUP BY deptno
"""


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``n`` and the exact ``median`` of the non-NULL values of every group.

    All rows are sorted once by group and value over many tasks.  A group's middle rows then
    have known positions, so no group is ever gathered, however large.  NULL keys are one group.
    """
    ranked = sort_with_position(df.where(F.col(value).isNotNull()).select(*keys, value), [*map(F.col, keys), F.col(value)])
    groups = ranked.groupBy(*keys).agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    middle = F.array(F.expr("first + (n - 1) div 2"), F.expr("first + n div 2"))
    wanted = groups.select(*keys, "n", F.explode(middle).alias("pos"))
    return wanted.join(ranked.select("pos", value), "pos").groupBy(*keys, "n").agg(F.avg(value).alias("median"))


def staff_pay_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's current salary against the median of the same job and department.

    Jobs are compared without case and outer spaces.  Employees without a salary get the
    median of their peers but no ratio.
    """
    current = merge_changes(read_table(spark, data_dir, "staff"), changes(spark, data_dir))
    job = F.lower(trim_control("job")).alias("job")
    people = materialize(current.select("empno", "deptno", job, "sal"), "current_pay")
    peers = group_medians(people, ["deptno", "job"], "sal")
    compared = equi_join(people, peers, ["deptno", "job"], "left", null_safe=True)
    ratio = F.when(F.col("median") != 0, F.col("sal") / F.col("median"))
    return compared.select(
        "empno", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_peers"), F.col("median").alias("median_sal"), ratio.alias("pay_ratio")
    )


STAFF_PAY_EQUITY_SQL = f"""
WITH e AS (SELECT empno, deptno, lower({trim_ctrl('job')}) AS job, sal FROM ({STAFF_UPSERT_MERGE_SQL})),
m AS (SELECT *, count(sal) OVER w AS n_peers, median(sal) OVER w AS median_sal FROM e WINDOW w AS (PARTITION BY deptno, job))
SELECT empno, n_peers, median_sal, CASE WHEN median_sal <> 0 THEN sal / median_sal END AS pay_ratio FROM m
"""
