"""JSON Lines: typed ingest with a quarantine, and a distributed schema report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.delimited import Parsed

# The employee record of the change feed, with the upper-case keys of the export.
EMPLOYEE_JSON_SCHEMA = (
    "EMPNO bigint, ENAME string, JOB string, MGR bigint, HIREDATE string, "
    "SAL double, COMM double, DEPTNO bigint"
)
EMPLOYEE_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]

def one_object(line: Column) -> Column:
    """The line as a variant if it holds exactly one JSON object and nothing else, else NULL.

    Spark's parsers stop after the first value and pass over what follows.  Here the line
    stands in an array, followed by its own hash: whatever else the line holds, even a bracket
    that closes the array early, takes the place of the hash.
    """
    own = F.xxhash64(line)
    v = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), own.cast("string"), F.lit("]")))
    first = F.try_variant_get(v, "$[0]", "variant")
    alone = (F.try_variant_get(v, "$[1]", "bigint") == own) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


# JSON kinds that a column type takes; any kind can be read as text.
_KINDS = {"bigint": r"\A(BIGINT|VOID)\z", "double": r"\A(BIGINT|DECIMAL.*|DOUBLE|FLOAT|VOID)\z", "string": ""}


def parse_json_records(
    lines: DataFrame,
    schema_ddl: str,
    required: list[str],
    line: str = "line",
    keep: tuple[str, ...] = ("file", "line_no"),
) -> Parsed:
    """Parse each line as one JSON object against ``schema_ddl`` (bigint, double and string fields).

    Keys match exactly.  A value of the wrong JSON type (a quoted number for a
    numeric field, a fraction for an integer field) makes the line invalid rather
    than NULL; absent keys are NULL; other keys are ignored.  Fields listed in
    ``required`` must be present and non-null.  Output columns are the schema's
    field names in lower case.
    """
    fields = [f.split() for f in schema_ddl.split(",")]
    # Produced inside a one-element generator, a value is computed once per line: what uses
    # it cannot be pushed below the generator, where it would repeat the parse.
    objects = lines.select(*keep, F.col(line), F.explode(F.array(one_object(F.col(line)))).alias("_v"))
    values, fits = [], F.lit(True)
    for name, kind in fields:
        values.append(F.try_variant_get("_v", f"$.{name}", kind).alias(name.lower()))
        if _KINDS[kind]:
            found = F.schema_of_variant(F.try_variant_get("_v", f"$.{name}", "variant"))
            fits = fits & F.coalesce(found.rlike(_KINDS[kind]), F.lit(True))
    record = F.struct(*values, fits.alias("_fits"))
    staged = objects.select(*keep, F.col(line), F.col("_v").isNull().alias("_no_object"), F.explode(F.array(record)).alias("_j"))
    reason = F.when(F.col("_no_object"), F.lit("not one JSON object")).when(~F.col("_j._fits"), F.lit("wrong value type"))
    for name in required:
        reason = reason.when(F.col(f"_j.{name.lower()}").isNull(), F.lit(f"{name} missing or null"))
    staged = staged.withColumn("_reason", reason)
    names = [name.lower() for name, _ in fields]
    accepted = F.col("_reason").isNull()
    good = staged.filter(accepted).select(*keep, *[F.col(f"_j.{n}").alias(n) for n in names])
    bad = staged.filter(~accepted).select(*keep, F.col(line), F.col("_reason").alias("reason"))
    combined = staged.select(
        *keep,
        *[F.when(accepted, F.col(f"_j.{n}")).alias(n) for n in names],
        F.when(~accepted, F.col(line)).alias(line),
        F.col("_reason").alias("reason"),
    )
    return Parsed(good, bad, combined)


def parse_employee_changes(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> Parsed:
    """Valid employee change records: EMPNO an integer; MGR, DEPTNO integers or null;
    SAL, COMM numbers or null (integers widened to double); strings as decoded."""
    return parse_json_records(lines, EMPLOYEE_JSON_SCHEMA, required=["EMPNO"], keep=keep)


def infer_json_schema(lines: DataFrame, line: str = "line") -> DataFrame:
    """Report ``(column_name, data_type, n_lines)`` for every top-level key of the
    lines that hold one JSON object, as schema inference would type it.

    Each object is parsed into a variant and exploded into (key, value) pairs, so the
    work is a distributed aggregation by key.  The type is the narrowest of bigint,
    double and string holding every non-null value: any string, boolean, object or
    array makes it string; any fraction or exponent (with otherwise numbers) makes it
    double; all-null keys are string.  Key case is kept.
    """
    objects = lines.select(one_object(F.col(line)).alias("v")).filter(F.col("v").isNotNull())
    pairs = objects.select(F.explode(F.variant_get("v", "$", "map<string,variant>")).alias("key", "value"))
    kind = F.schema_of_variant("value")
    rank = (
        F.when(kind == "VOID", F.lit(0))
        .when(kind == "BIGINT", F.lit(1))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), F.lit(2))
        .otherwise(F.lit(3))
    )
    agg = pairs.groupBy("key").agg(F.max(rank).alias("_rank"), F.count(F.lit(1)).alias("n_lines"))
    dtype = F.when(F.col("_rank") == 1, "bigint").when(F.col("_rank") == 2, "double").otherwise("string")
    return agg.select(F.col("key").alias("column_name"), dtype.alias("data_type"), "n_lines")
