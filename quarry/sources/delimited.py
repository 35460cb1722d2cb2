"""Delimited text lines parsed into declared records, with a quarantine for bad lines.

Lines are split at every separator; empty fields at the end are dropped and other
empty fields kept.  Numeric fields accept padding (characters up to U+0020 at both
ends) and must be whole numbers that fit the declared type; string fields are
taken exactly as they are.  A line that does not fit the record is never loaded
with NULLs: it goes to the quarantine with a reason, or fails the job when
``on_error="fail"``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from quarry.functions.text import split_keep_inner, trim_control

SIGNED = r"^[+-]?[0-9]+$"
MINUS_ONLY = r"^-?[0-9]+$"


@dataclass(frozen=True)
class Parsed:
    """Result of parsing: records that fit and the quarantined lines with a reason.

    ``combined`` holds both in one table (typed values set for records that fit,
    ``line`` and ``reason`` set for quarantined lines), so a writer can store both
    from a single pass over the input (see ``sinks.write_parsed``).
    """

    rows: DataFrame
    rejected: DataFrame
    combined: DataFrame | None = None


def _number_ok(field: Column, dtype: DataType, pattern: str) -> Column:
    t = trim_control(field)
    return t.rlike(pattern) & t.try_cast(dtype).isNotNull()


def parse_delimited(
    lines: DataFrame,
    schema: StructType,
    sep: str,
    line: str = "line",
    keep: tuple[str, ...] = ("line_no",),
    number_pattern: str = SIGNED,
    on_error: str = "quarantine",
) -> Parsed:
    """Parse ``lines[line]`` into ``schema`` by position.

    ``keep`` columns (such as file and line number) are carried to both outputs.
    Fields beyond the schema are ignored.  ``on_error`` is ``"quarantine"`` or
    ``"fail"``; the default never silently coerces a bad value.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    fields = split_keep_inner(line, sep)
    n = len(schema.fields)
    # The split fields come out of a one-element generator so they are computed once
    # per line; the checks and the typed values then read the stored array.
    split_once = lines.select(*keep, F.col(line), F.explode(F.array(fields)).alias("_fields"))
    reason = F.when(F.col(line).isNull() | (F.col(line) == ""), F.lit("blank line")).when(
        F.size("_fields") < n, F.lit(f"fewer than {n} fields")
    )
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, StringType):
            reason = reason.when(
                ~_number_ok(F.get(F.col("_fields"), i), f.dataType, number_pattern),
                F.lit(f"field {i + 1} ({f.name}) is not a {f.dataType.simpleString()}"),
            )
    staged = split_once.select(*keep, F.col(line), "_fields", reason.alias("_reason"))
    if on_error == "fail":
        staged = staged.withColumn(
            "_reason",
            F.when(
                F.col("_reason").isNotNull(),
                F.raise_error(F.concat(F.lit("line does not fit the record: "), F.col("_reason"))),
            ).otherwise(F.col("_reason")),
        )
    values = []
    for i, f in enumerate(schema.fields):
        v = F.get(F.col("_fields"), i)
        if not isinstance(f.dataType, StringType):
            v = trim_control(v).cast(f.dataType)
        values.append(v.alias(f.name))
    good = staged.filter(F.col("_reason").isNull()).select(*keep, *values)
    bad = staged.filter(F.col("_reason").isNotNull()).select(*keep, F.col(line), F.col("_reason").alias("reason"))
    fits = F.col("_reason").isNull()
    combined = staged.select(
        *keep,
        *[F.when(fits, v).alias(f.name) for v, f in zip(values, schema.fields)],
        F.when(~fits, F.col(line)).alias(line),
        F.col("_reason").alias("reason"),
    )
    return Parsed(good, bad, combined)


DEPARTMENT_SCHEMA = StructType().add("deptno", LongType()).add("dname", StringType()).add("loc", StringType())
PERSON_SCHEMA = StructType().add("name", StringType()).add("age", LongType())


def parse_departments(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Tab-separated ``deptno<TAB>dname<TAB>loc`` lines (deptno: optional minus and digits)."""
    return parse_delimited(lines, DEPARTMENT_SCHEMA, "\t", keep=("line_no",), number_pattern=MINUS_ONLY, on_error=on_error)


def parse_people(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """``name, age`` lines: name untrimmed, age an optionally signed whole number."""
    return parse_delimited(lines, PERSON_SCHEMA, ",", keep=("file", "line_no"), number_pattern=SIGNED, on_error=on_error)
