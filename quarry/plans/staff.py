"""Employee jobs: the staff master, the JSON change feed and their combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import cogroup, equi_join
from quarry.operators.keyed import count_by_key, group_values
from quarry.operators.ordering import sort_with_position
from quarry.plans.departments import departments
from quarry.plans.sql_common import CHANGES_SQL, DEPARTMENTS_SQL
from quarry.session import materialize, run_dir
from quarry.sources.jsonlines import EMPLOYEE_COLUMNS, infer_json_schema, parse_employee_changes
from quarry.sources.sinks import log_stored, write_next_version, write_parsed, write_text_lines, write_with_totals
from quarry.sources.tables import read_table


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change records ``(file, line_no, empno, ..., deptno)`` of ``staff_json``."""
    return parse_employee_changes(read_table(spark, data_dir, "staff_json")).rows


# --- ingest -----------------------------------------------------------------------


def ingest_changes(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate JSON Lines change records against the declared employee schema and
    store the valid employee rows and the rejected lines (file, line_no, line,
    reason) under ``out_dir``, parsing each line once.  Returns both read back."""
    return write_parsed(parse_employee_changes(lines), out_dir)


def staff_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee change feed into a typed table; returns the stored rows."""
    rows, _ = ingest_changes(read_table(spark, data_dir, "staff_json"), run_dir(spark, "staff_json"))
    return rows


STAFF_JSON_INGEST_SQL = CHANGES_SQL


def staff_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and inferred types of the employee JSON feed, with key counts."""
    return infer_json_schema(read_table(spark, data_dir, "staff_json").select("line"))


STAFF_JSON_SCHEMA_SQL = """
WITH o AS (SELECT line FROM staff_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
k AS (SELECT line, unnest(json_keys(line)) AS key FROM o),
t AS (SELECT key, json_type(line, '$."' || key || '"') AS jt FROM k)
SELECT key AS column_name,
       CASE WHEN bool_or(jt NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL')) THEN 'string'
            WHEN bool_or(jt = 'DOUBLE') THEN 'double'
            WHEN bool_or(jt IN ('BIGINT','UBIGINT')) THEN 'bigint'
            ELSE 'string' END AS data_type,
       count(*)::BIGINT AS n_lines
FROM t GROUP BY key
"""


def merge_changes(master: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Upsert: the newest change per empno (greatest (file, line_no)) replaces the
    master row field by field, nulls included; new empnos are added; nothing is
    removed.  Adds ``changed``.  Idempotent: applying the same feed again gives the
    same table.
    """
    return _merged(master, change_rows).drop("known")


def _merged(master: DataFrame, change_rows: DataFrame) -> DataFrame:
    """The upsert with ``known``: whether the master had the employee.

    The newest change is found with a max over a struct, which aggregates partially
    before the shuffle, so an employee changed many times is not a hot group.
    """
    fields = [c for c in EMPLOYEE_COLUMNS if c != "empno"]
    newest = change_rows.groupBy("empno").agg(
        F.max(F.struct("file", "line_no", *fields)).alias("_c")
    )
    joined = master.select(*EMPLOYEE_COLUMNS, F.lit(True).alias("_known")).join(newest, "empno", "full")
    has = F.col("_c").isNotNull()
    return joined.select(
        "empno",
        *[F.when(has, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) for c in fields],
        has.alias("changed"),
        F.col("_known").isNotNull().alias("known"),
    )


def upsert_master(master: DataFrame, change_lines: DataFrame, master_root: str) -> tuple[DataFrame, dict]:
    """Validate the feed, merge it into ``master`` and store the result as the next
    version of the versioned master table at ``master_root``, which replaces the old
    one for every reader of the current version.  Returns the stored table and the
    counts of updated and inserted employees, gathered during the write and kept in
    ``<master_root>/merges``."""
    from pyspark.sql import Observation

    spark = master.sparkSession
    obs = Observation("upsert_counts")
    merged = _merged(master, parse_employee_changes(change_lines).rows).observe(
        obs,
        F.count(F.when(F.col("changed") & F.col("known"), 1)).alias("updated"),
        F.count(F.when(~F.col("known"), 1)).alias("inserted"),
    )
    path = write_next_version(merged.drop("known"), master_root)
    counts = obs.get
    version = int(path.rpartition("=")[2])
    row = spark.createDataFrame([(version, counts["updated"], counts["inserted"])], "version int, updated bigint, inserted bigint")
    row.coalesce(1).write.mode("append").parquet(f"{master_root}/merges")
    return spark.read.parquet(path), counts


def staff_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the employee master; returns the new master."""
    root = run_dir(spark, "staff_master")
    out, _ = upsert_master(staff(spark, data_dir), read_table(spark, data_dir, "staff_json"), root)
    log_stored("merged employees and the counts of the merge", root)
    return out


STAFF_UPSERT_MERGE_SQL = f"""
WITH c AS ({CHANGES_SQL}),
n AS (SELECT empno, arg_max(c, (file, line_no)) AS r FROM c GROUP BY empno)
SELECT coalesce(n.empno, s.empno) AS empno,
  CASE WHEN n.empno IS NOT NULL THEN n.r.ename ELSE s.ename END AS ename,
  CASE WHEN n.empno IS NOT NULL THEN n.r.job ELSE s.job END AS job,
  CASE WHEN n.empno IS NOT NULL THEN n.r.mgr ELSE s.mgr END AS mgr,
  CASE WHEN n.empno IS NOT NULL THEN n.r.hiredate ELSE s.hiredate END AS hiredate,
  CASE WHEN n.empno IS NOT NULL THEN n.r.sal ELSE s.sal END AS sal,
  CASE WHEN n.empno IS NOT NULL THEN n.r.comm ELSE s.comm END AS comm,
  CASE WHEN n.empno IS NOT NULL THEN n.r.deptno ELSE s.deptno END AS deptno,
  n.empno IS NOT NULL AS changed
FROM staff s FULL JOIN n ON s.empno = n.empno
"""


def staff_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every employee record, with the dates between which it was valid.

    The master row comes first, then the changes in the order of the feed; an entry that
    changes nothing is no version.  A change is valid from the date in its file's path.
    """
    fields = [c for c in EMPLOYEE_COLUMNS if c != "empno"]
    master = staff(spark, data_dir).select(*EMPLOYEE_COLUMNS, F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"))
    entries = master.unionByName(changes(spark, data_dir)).select("empno", "file", "line_no", F.struct(*fields).alias("record"))
    feed = Window.partitionBy("empno").orderBy(F.asc_nulls_first("file"), "line_no")
    numbered = entries.withColumn("before", F.lag("record").over(feed)).withColumn("first", F.row_number().over(feed) == 1)
    versions = numbered.where(F.col("first") | ~F.col("record").eqNullSafe(F.col("before")))
    day = F.regexp_extract("file", r"\A[^/]*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    dated = versions.withColumn("valid_from", day)
    following = F.lead(F.struct("valid_from")).over(feed)
    dated = dated.withColumn("version", F.row_number().over(feed)).withColumn("next", following)
    columns = [F.col(f"record.{c}").alias(c) for c in fields]
    return dated.select(
        "empno", "version", *columns, "valid_from", F.col("next.valid_from").alias("valid_to"), F.col("next").isNull().alias("is_current")
    )


_ENTRY = "{ename: ename, job: job, mgr: mgr, hiredate: hiredate, sal: sal, comm: comm, deptno: deptno}"

STAFF_CHANGE_HISTORY_SQL = f"""
WITH e AS (SELECT empno, NULL AS file, NULL AS line_no, {_ENTRY} AS r FROM staff
           UNION ALL SELECT empno, file, line_no, {_ENTRY} FROM ({CHANGES_SQL})),
b AS (SELECT *, lag(r) OVER w AS before, row_number() OVER w AS i FROM e
      WINDOW w AS (PARTITION BY empno ORDER BY file NULLS FIRST, line_no)),
v AS (SELECT *, row_number() OVER w AS version,
             CASE WHEN len(string_split(file, '/')) > 2 AND regexp_full_match(string_split(file, '/')[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN try_cast(string_split(file, '/')[2] AS DATE) END AS valid_from
      FROM b WHERE i = 1 OR r IS DISTINCT FROM before
      WINDOW w AS (PARTITION BY empno ORDER BY file NULLS FIRST, line_no))
SELECT empno, version::INTEGER AS version, r.ename, r.job, r.mgr, r.hiredate, r.sal, r.comm, r.deptno, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY empno ORDER BY version)
"""


# --- joins and set operations -------------------------------------------------------


def staff_change_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master row with each change recorded for it (right outer join of the
    change records to the master)."""
    c = changes(spark, data_dir).select("empno", "file", "line_no", F.col("sal").alias("new_sal"))
    s = staff(spark, data_dir).select("empno", "ename", "sal")
    return equi_join(c, s, ["empno"], "right").select("empno", "ename", "sal", "file", "line_no", "new_sal")


STAFF_CHANGE_RIGHT_SQL = f"""
SELECT s.empno, s.ename, s.sal, c.file, c.line_no, c.sal AS new_sal
FROM ({CHANGES_SQL}) c RIGHT JOIN staff s ON c.empno = s.empno
"""


def staff_change_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of master and change records on empno, one merged key."""
    s = staff(spark, data_dir).select("empno", F.col("sal").alias("staff_sal"), F.lit(True).alias("_in"))
    c = changes(spark, data_dir).select("empno", "file", "line_no", F.col("sal").alias("change_sal"))
    out = equi_join(s, c, ["empno"], "full")
    return out.select(
        "empno", "file", "line_no", "staff_sal", "change_sal", F.col("_in").isNotNull().alias("in_staff")
    )


STAFF_CHANGE_RECONCILE_SQL = f"""
SELECT coalesce(s.empno, c.empno) AS empno, c.file, c.line_no, s.sal AS staff_sal,
       c.sal AS change_sal, s.empno IS NOT NULL AS in_staff
FROM staff s FULL JOIN ({CHANGES_SQL}) c ON s.empno = c.empno
"""


def department_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff, change records and department lines grouped by deptno in one shuffle."""
    out = cogroup(
        {
            "staff_empnos": staff(spark, data_dir).select("deptno", "empno"),
            "change_empnos": changes(spark, data_dir).select("deptno", "empno"),
            "dept_names": departments(spark, data_dir).select("deptno", "dname"),
        },
        "deptno",
        {"staff_empnos": "empno", "change_empnos": "empno", "dept_names": "dname"},
    )
    return out.select("deptno", "staff_empnos", "change_empnos", "dept_names")


DEPARTMENT_COGROUP_SQL = f"""
WITH k AS (SELECT deptno FROM staff UNION SELECT deptno FROM ({CHANGES_SQL})
           UNION SELECT deptno FROM ({DEPARTMENTS_SQL})),
a AS (SELECT deptno, list_sort(list(empno)) l FROM staff GROUP BY deptno),
b AS (SELECT deptno, list_sort(list(empno)) l FROM ({CHANGES_SQL}) GROUP BY deptno),
c AS (SELECT deptno, list_sort(list(dname)) l FROM ({DEPARTMENTS_SQL}) GROUP BY deptno)
SELECT k.deptno,
       coalesce(a.l, []::BIGINT[]) AS staff_empnos,
       coalesce(b.l, []::BIGINT[]) AS change_empnos,
       coalesce(c.l, []::VARCHAR[]) AS dept_names
FROM k LEFT JOIN a ON k.deptno IS NOT DISTINCT FROM a.deptno
       LEFT JOIN b ON k.deptno IS NOT DISTINCT FROM b.deptno
       LEFT JOIN c ON k.deptno IS NOT DISTINCT FROM c.deptno
"""


def staff_json_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct empnos present both in the master and in the change feed."""
    return staff(spark, data_dir).select("empno").intersect(changes(spark, data_dir).select("empno"))


STAFF_JSON_OVERLAP_SQL = f"""
SELECT empno FROM staff INTERSECT SELECT empno FROM ({CHANGES_SQL})
"""


def staff_dept_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department numbers of master rows and change records, duplicates kept."""
    a = staff(spark, data_dir).select("deptno", F.lit("staff").alias("source"))
    b = changes(spark, data_dir).select("deptno", F.lit("changes").alias("source"))
    return a.unionByName(b)


STAFF_DEPT_UNION_SQL = f"""
SELECT deptno, 'staff' AS source FROM staff
UNION ALL SELECT deptno, 'changes' AS source FROM ({CHANGES_SQL})
"""

# Job titles looked up by the watch-list report unless the caller gives others.
DEFAULT_WATCHLIST = ("ENGINEER", "PLANNER", "DIRECTOR", "ARCHIVIST")


def job_watchlist_counts(spark: SparkSession, data_dir: str, titles=DEFAULT_WATCHLIST) -> DataFrame:
    """Employees per listed job title (0 for titles nobody has).

    The list is a literal of bounded size: staff rows are filtered to the listed
    titles at the scan, counted per title with partial aggregation, then joined to
    the broadcast list.
    """
    wanted = list(dict.fromkeys(titles))
    watch = spark.createDataFrame([(t,) for t in wanted], "job string")
    counts = staff(spark, data_dir).filter(F.col("job").isin(wanted)).groupBy("job").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(watch), "job", "right").select("job", F.coalesce("n", F.lit(0)).alias("n"))


JOB_WATCHLIST_COUNTS_SQL = """
SELECT w.job, count(s.job)::BIGINT AS n
FROM (VALUES ('ENGINEER'), ('PLANNER'), ('DIRECTOR'), ('ARCHIVIST')) w(job)
LEFT JOIN staff s ON s.job = w.job GROUP BY w.job
"""


# --- grouping and aggregates --------------------------------------------------------


def staff_ids_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mgr value (NULL included) the sorted empnos reporting to it."""
    g = group_values(staff(spark, data_dir), "mgr", "empno", out="reports")
    return g.select("mgr", "reports", F.size("reports").cast("bigint").alias("n_reports"))


STAFF_IDS_BY_MANAGER_SQL = """
SELECT mgr, list_sort(list(empno)) AS reports, count(*)::BIGINT AS n_reports
FROM staff GROUP BY mgr
"""


def staff_count_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per exact job value (NULL is one group)."""
    return count_by_key(staff(spark, data_dir), "job")


STAFF_COUNT_BY_JOB_SQL = "SELECT job, count(*)::BIGINT AS n FROM staff GROUP BY job"


def staff_payroll_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all non-NULL salaries (NULL when none)."""
    return staff(spark, data_dir).agg(F.sum("sal").alias("total_sal"))


STAFF_PAYROLL_TOTAL_SQL = "SELECT sum(sal) AS total_sal FROM staff"


def staff_salary_avg_builtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain SQL mean of non-NULL salaries."""
    staff(spark, data_dir).createOrReplaceTempView("staff")
    return spark.sql("SELECT avg(sal) AS avg_sal FROM staff")


STAFF_SALARY_AVG_BUILTIN_SQL = "SELECT avg(sal) AS avg_sal FROM staff"


# --- projections and filters --------------------------------------------------------


def staff_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff(spark, data_dir).select("empno", "ename")


STAFF_NAMES_SQL = "SELECT empno, ename FROM staff"


def staff_raise_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff(spark, data_dir).select("empno", "ename", (F.col("sal") + 1000).alias("sal_plus_1000"))


STAFF_RAISE_PROJECTION_SQL = "SELECT empno, ename, sal + 1000 AS sal_plus_1000 FROM staff"


def staff_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with salary strictly above 5000 (the filter reaches the Parquet scan)."""
    return staff(spark, data_dir).filter(F.col("sal") > 5000).select("empno", "ename", "sal")


STAFF_HIGH_EARNERS_SQL = "SELECT empno, ename, sal FROM staff WHERE sal > 5000"


# --- ordering -----------------------------------------------------------------------


def staff_by_empno_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staff(spark, data_dir).select("empno", "ename")
    return sort_with_position(s, [F.col("empno").desc()])


STAFF_BY_EMPNO_DESC_SQL = """
SELECT row_number() OVER (ORDER BY empno DESC)::BIGINT AS pos, empno, ename FROM staff
"""


def staff_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staff(spark, data_dir).select("empno", "ename", "sal")
    return sort_with_position(s, [F.col("sal").desc_nulls_last(), F.col("empno").asc()])


STAFF_SALARY_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY sal DESC NULLS LAST, empno ASC)::BIGINT AS pos, empno, ename, sal
FROM staff
"""


# --- files --------------------------------------------------------------------------


def staff_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff as comma-joined text lines to a new folder and read them back."""
    path = run_dir(spark, "staff_text") + "/lines"
    cols = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
    write_text_lines(staff(spark, data_dir).select(*cols), path)
    return spark.read.text(path)


STAFF_TEXT_EXPORT_SQL = """
SELECT concat_ws(',', coalesce(empno::VARCHAR, 'null'), coalesce(ename, 'null'), coalesce(job, 'null'),
                 coalesce(mgr::VARCHAR, 'null'), coalesce(hiredate, 'null'), coalesce(sal::VARCHAR, 'null'),
                 coalesce(comm::VARCHAR, 'null'), coalesce(deptno::VARCHAR, 'null')) AS value
FROM staff
"""


def staff_write_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff as Parquet and report row count and salary total from that write."""
    path = run_dir(spark, "staff_copy") + "/staff"
    n, total = write_with_totals(staff(spark, data_dir), path, "sal")
    return spark.createDataFrame([(n, total)], "row_count bigint, sal_total double")


STAFF_WRITE_WITH_TOTALS_SQL = "SELECT count(*)::BIGINT AS row_count, sum(sal) AS sal_total FROM staff"


def staff_json_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file whole: its lines in order joined by line feeds.

    Lines are gathered per file in one aggregation; a file's content is one row by
    definition, so its size is bounded by the file, not by the table.
    """
    lines = read_table(spark, data_dir, "staff_json").select("file", "line_no", "line")
    g = lines.groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_l"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return g.select("file", F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("content"), "n_lines")


STAFF_JSON_WHOLE_FILES_SQL = """
SELECT file, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*)::BIGINT AS n_lines
FROM staff_json GROUP BY file
"""


# --- data quality -------------------------------------------------------------------


def hire_date(text: Column) -> Column:
    """The date of ``YYYY-MM-DD 00:00:00`` or ``YYYY/MM/DD``; NULL for any other text or no such date."""
    dashed = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"), F.substring(text, 1, 10))
    slashed = dashed.when(text.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.translate(text, "/", "-"))
    return slashed.try_cast("date")


def staff_hiredate_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire dates of present and former employees as dates, stored by whether they could be parsed."""
    tables = [
        read_table(spark, data_dir, name).select(F.lit(name).alias("source"), "empno", "hiredate")
        for name in ("staff", "former_staff")
    ]
    dated = tables[0].unionByName(tables[1]).withColumn("hire_date", hire_date(F.col("hiredate")))
    given = F.coalesce(F.col("hiredate") != "", F.lit(False))
    flagged = dated.withColumn("unparseable", given & F.col("hire_date").isNull())
    path = run_dir(spark, "hire_dates")
    flagged.write.partitionBy("unparseable").parquet(path)
    log_stored("hire dates, with the unparseable ones in a partition of their own,", path)
    stored = spark.read.schema("source string, empno bigint, hiredate string, hire_date date, unparseable boolean").parquet(path)
    return stored


STAFF_HIREDATE_NORMALIZED_SQL = """
WITH s AS (SELECT 'staff' AS source, empno, hiredate FROM staff
           UNION ALL SELECT 'former_staff', empno, hiredate FROM former_staff),
d AS (SELECT *, CASE WHEN regexp_full_match(hiredate, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00') THEN try_cast(hiredate[1:10] AS DATE)
                     WHEN regexp_full_match(hiredate, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                     THEN try_cast(replace(hiredate, '/', '-') AS DATE) END AS hire_date FROM s)
SELECT *, coalesce(hiredate <> '', false) AND hire_date IS NULL AS unparseable FROM d
"""


def staff_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers and departments that employees name but that do not exist, after the change feed is merged."""
    merged = merge_changes(staff(spark, data_dir), changes(spark, data_dir)).select("empno", "mgr", "deptno")
    employees = materialize(merged, "staff_merged")
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("mgr", "deptno")]
    references = employees.select("empno", F.explode(F.array(*named)).alias("r")).select("empno", "r.*")
    known = employees.select(F.lit("mgr").alias("column_name"), F.col("empno").alias("value")).unionByName(
        departments(spark, data_dir).select(F.lit("deptno").alias("column_name"), F.col("deptno").alias("value"))
    )
    return references.where("value IS NOT NULL").join(known, ["column_name", "value"], "left_anti").select(
        "empno", "column_name", "value"
    )


STAFF_REFERENCE_AUDIT_SQL = f"""
WITH e AS ({STAFF_UPSERT_MERGE_SQL}), d AS MATERIALIZED ({DEPARTMENTS_SQL})
SELECT empno, 'mgr' AS column_name, mgr AS value FROM e
WHERE mgr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM e m WHERE m.empno = e.mgr)
UNION ALL
SELECT empno, 'deptno', deptno FROM e
WHERE deptno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.deptno = e.deptno)
"""
