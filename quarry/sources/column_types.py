"""Column types found from the values of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trim_control

INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# From narrow to wide; a column takes the widest type that one of its values needs.
TYPES = ("bigint", "double", "string")


def _given(column: str, missing: str) -> Column:
    """The trimmed value; NULL if it is empty or reads ``missing``."""
    text = trim_control(F.col(f"`{column}`"))
    return F.when((text != "") & (text != missing), text)


def infer_types(records: DataFrame, columns: list[str], missing: str = "n/a") -> DataFrame:
    """The narrowest of bigint, double and string that holds every value of each text column.

    Returns ``column_name``, ``pos`` (from 1), ``data_type``, ``n_values`` and ``n_missing``.  Every
    record counts: each task keeps one row of counts and widest types, and those are merged.
    A column without values is a string.
    """
    found = []
    for pos, column in enumerate(columns, 1):
        value = _given(column, missing)
        whole = value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()
        needs = F.when(whole, 0).when(value.rlike(NUMBER), 1).when(value.isNotNull(), 2)
        widest = F.coalesce(F.max(needs), F.lit(2))
        counts = F.count(value).alias("n_values"), F.count(F.when(value.isNull(), 1)).alias("n_missing")
        name = F.lit(column).alias("column_name"), F.lit(pos).alias("pos")
        found.append(F.struct(*name, F.get(F.array(*map(F.lit, TYPES)), widest).alias("data_type"), *counts))
    return records.agg(F.array(*found).alias("found")).select(F.inline("found"))


def with_types(records: DataFrame, types: dict[str, str], missing: str = "n/a") -> DataFrame:
    """The records with their text columns cast to ``types``; missing values become NULL, and
    text columns that stay text keep their padding."""
    casts = {}
    for column, kind in types.items():
        value = _given(column, missing)
        casts[column] = F.when(value.isNotNull(), F.col(f"`{column}`")) if kind == "string" else value.cast(kind)
    return records.withColumns(casts)
