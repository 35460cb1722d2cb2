"""Exact 64-bit arithmetic that fails on overflow whatever the ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact(result: Column, inputs_present: Column, what: str) -> Column:
    return F.when(inputs_present & result.isNull(), F.raise_error(F.lit(f"bigint overflow in {what}"))).otherwise(
        result
    )


def exact_add(c: Column, k: int) -> Column:
    """``c + k`` as bigint; NULL stays NULL; an overflow raises an error."""
    x = c.cast("bigint")
    return _exact(F.try_add(x, F.lit(k).cast("bigint")), x.isNotNull(), f"+ {k}")


def exact_multiply(c: Column, k: int) -> Column:
    """``c * k`` as bigint; NULL stays NULL; an overflow raises an error."""
    x = c.cast("bigint")
    return _exact(F.try_multiply(x, F.lit(k).cast("bigint")), x.isNotNull(), f"* {k}")
