"""DuckDB SQL fragments that restate the parsing rules, for checking jobs against
an independent engine.  Each is a SELECT usable inside a WITH clause."""

# Remove characters U+0000..U+0020 at both ends of x.
TRIM_CTRL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def trim_ctrl(x: str) -> str:
    return TRIM_CTRL.format(x=x)


def split_drop_trailing(x: str, sep_sql: str, sep_re: str) -> str:
    """Split at every separator, dropping trailing empty fields; all-separator gives []."""
    stripped = f"regexp_replace({x}, '{sep_re}+$', '')"
    return (
        f"CASE WHEN {x} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {sep_sql}) END"
    )


DEPARTMENTS_SQL = f"""
SELECT line_no, {trim_ctrl('f[1]')}::BIGINT AS deptno, f[2] AS dname, f[3] AS loc
FROM (SELECT line_no, {split_drop_trailing('line', 'chr(9)', '\\t')} AS f FROM dept_lines)
WHERE len(f) >= 3 AND regexp_matches({trim_ctrl('f[1]')}, '^-?[0-9]+$')
  AND try_cast({trim_ctrl('f[1]')} AS BIGINT) IS NOT NULL
"""

PEOPLE_SQL = f"""
SELECT file, line_no, f[1] AS name, {trim_ctrl('f[2]')}::BIGINT AS age
FROM (SELECT file, line_no, {split_drop_trailing('line', "','", ',')} AS f FROM people_lines)
WHERE len(f) >= 2 AND regexp_matches({trim_ctrl('f[2]')}, '^[+-]?[0-9]+$')
  AND try_cast({trim_ctrl('f[2]')} AS BIGINT) IS NOT NULL
"""

_INT = "('BIGINT','UBIGINT')"
_INT_OR_NULL = "('BIGINT','UBIGINT','NULL')"
_NUM_OR_NULL = "('BIGINT','UBIGINT','DOUBLE','NULL')"

CHANGES_SQL = f"""
SELECT file, line_no,
       (line->>'$.EMPNO')::BIGINT AS empno, line->>'$.ENAME' AS ename, line->>'$.JOB' AS job,
       (line->>'$.MGR')::BIGINT AS mgr, line->>'$.HIREDATE' AS hiredate,
       (line->>'$.SAL')::DOUBLE AS sal, (line->>'$.COMM')::DOUBLE AS comm,
       (line->>'$.DEPTNO')::BIGINT AS deptno
FROM staff_json
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.EMPNO') IN {_INT}
  AND coalesce(json_type(line, '$.MGR'), 'NULL') IN {_INT_OR_NULL}
  AND coalesce(json_type(line, '$.DEPTNO'), 'NULL') IN {_INT_OR_NULL}
  AND coalesce(json_type(line, '$.SAL'), 'NULL') IN {_NUM_OR_NULL}
  AND coalesce(json_type(line, '$.COMM'), 'NULL') IN {_NUM_OR_NULL}
"""
