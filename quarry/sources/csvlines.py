"""Delimited files with a header line and quoting, given as (file, line_no, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.delimited import Parsed
from quarry.sources.column_types import INTEGER


def parse_csv_files(
    lines: DataFrame,
    sep: str,
    columns: list[str],
    integer_columns: list[str],
    file: str = "file",
    line_no: str = "line_no",
    line: str = "line",
) -> Parsed:
    """Parse CSV records: line 1 of every file is the header and is skipped; blank
    lines give no row.  A field wrapped in double quotes may hold the separator and
    loses its quotes; empty and missing trailing fields are NULL; values are not
    trimmed.  ``integer_columns`` become bigint when the untrimmed text is an
    integer, else NULL (lenient); such lines are listed in ``rejected`` with a
    reason while their row is still returned.
    """
    ddl = ", ".join(f"`{c}` string" for c in columns)
    rec = F.from_csv(F.col(line), ddl, {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "nullValue": ""})
    body = lines.filter((F.col(line_no) != 1) & (F.col(line) != "")).select(file, line_no, line, rec.alias("_r"))
    values = []
    bad = None
    for c in columns:
        raw = F.col(f"_r.{c}")
        if c in integer_columns:
            ok = raw.rlike(INTEGER)
            values.append(F.when(ok, raw.try_cast("bigint")).alias(c))
            cond = raw.isNotNull() & (~ok | raw.try_cast("bigint").isNull())
            bad = cond if bad is None else bad | cond
        else:
            values.append(raw.alias(c))
    rows = body.select(file, line_no, *values)
    rejected = body.filter(bad if bad is not None else F.lit(False)).select(
        file, line_no, line, F.lit("value is not an integer").alias("reason")
    )
    fits = ~F.coalesce(bad, F.lit(False)) if bad is not None else F.lit(True)
    combined = body.select(
        file, line_no, *values, F.when(~fits, F.col(line)).alias(line), F.when(~fits, "value is not an integer").alias("reason")
    )
    return Parsed(rows, rejected, combined)
