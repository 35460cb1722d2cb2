"""Whiten embeddings: uncorrelated directions of unit variance, strongest first.

The scatter of the centred vectors is summed by tasks; only that matrix, whose size is set
by the dimension, reaches the driver.  A pivoted Cholesky factor of it is rotated until its
columns are orthogonal (one-sided Jacobi).  The factor times its transpose stays the scatter,
so the columns then point along the principal components and their squared lengths are the
eigenvalues.  Working on the factor keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, ship_package
from quarry.sources.tables import read_table

COMPONENTS = 16

# Entries become whole steps of 1/STEPS, counted from ORIGIN.
STEPS, ORIGIN = 64, 1_000_000

# Larger entries count as not finite: their steps would not be exact in a double.
LARGEST = 2.0**40

# Numbers held at a time within a task.
BLOCK = 1 << 21


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor ``l`` with ``l @ l.T`` equal to ``scatter``, one column for each of its ranks.

    Its rows are in the order of the input; sorted by pivot, the factor is triangular.
    """
    left = np.diag(scatter).copy()
    floor = 1e-12 * left.max(initial=0)
    factor, free = np.zeros_like(scatter), np.ones(len(left), bool)
    for k in range(len(left)):
        pivot = int(np.argmax(np.where(free, left, -1)))
        if left[pivot] <= floor:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(free, column, 0)
        free[pivot] = False
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; longest first.

    Each turn handles disjoint pairs at once, dealt like the rounds of a tournament.
    """
    columns = factor.T.copy()
    seats = np.arange(len(columns) + len(columns) % 2)
    half, worst = len(seats) // 2, 1.0
    while worst > 1e-14:
        worst = 0.0
        for _ in seats[1:]:
            a, b = seats[:half], seats[: half - 1 : -1]
            a, b = a[both := np.maximum(a, b) < len(columns)], b[both]
            u, v = columns[a], columns[b]
            uu, vv, uv = (u * u).sum(1), (v * v).sum(1), (u * v).sum(1)
            worst = max(worst, float(np.max(np.abs(uv) / np.sqrt(uu * vv), initial=0)))
            slope = (vv - uu) / np.where(uv == 0, 1, 2 * uv)
            tangent = np.where(uv == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * u - sine * v, sine * u + cosine * v
            seats[1:] = np.roll(seats[1:], 1)
    return columns[np.argsort(-(columns**2).sum(1), kind="stable")].T


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors, the last column, as the rows of a matrix."""
    rows = max(1, BLOCK // width)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, width)


def _total(vectors: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``compute`` over all blocks of vectors, as a flat array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, width):
            total = compute(block) if total is None else total + compute(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect(), key=lambda r: r.place)])


def _deviations(offsets: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; NULL where it doesn't fit a long."""
    if float(np.abs(offsets).max(initial=0)) ** 2 * offsets.shape[1] < 2**62:
        return (offsets * offsets).sum(1).tolist()
    sums = [sum(x * x for x in row) for row in offsets.tolist()]
    return [s if s < 2**63 else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their strongest principal components, scaled to unit variance.

    Vectors are first rounded down to whole steps.  The components describe each distinct
    vector once, so copies don't weigh more, yet every row is projected.  Returns a row for
    each input row and component: ``id_col``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean in steps, times n squared), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (largest departure of the
    results' covariance from the identity, measured on the distinct vectors).

    Left out are vectors that are NULL, hold a NULL, non-finite or huge entry, or differ in
    length from most.  Directions without variance give no component: a table whose vectors
    are all equal, or an empty one, gives no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    entries = F.col(f"`{vector_col}`")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST)) & (F.size(entries) > 0)
    steps = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    points = vectors.where(usable).select(F.col(f"`{id_col}`").alias("id"), steps.alias("steps"))
    kind = points.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    widths = points.groupBy(F.size("steps").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = common.width
    points = points.where(F.size("steps") == width)
    distinct = materialize(points.select("steps").distinct(), "whitening")

    n = distinct.count()
    sums = _total(distinct, width, lambda block: block.sum(0), "long")
    near = np.round(sums / n).astype(np.int64)  # whole steps, so that centred vectors stay exact
    rest = sums - n * near

    def scatter_of(block: np.ndarray) -> np.ndarray:
        centred = (block - near).astype(float)
        return centred.T @ centred

    scatter = _total(distinct, width, scatter_of, "double").reshape(width, width) - np.outer(rest, rest / n)
    axes = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    strength = (axes**2).sum(0)
    explained = strength / np.trace(scatter) if strength.size else strength
    to_white = axes / strength * np.sqrt(n)
    count = len(strength)

    def spread_of(block: np.ndarray) -> np.ndarray:
        white = ((block - near) - rest / n) @ to_white
        return white.T @ white

    error = 0.0
    if count:
        spread = _total(distinct, width, spread_of, "double").reshape(count, count) / n
        error = float(np.abs(spread - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, width):
            centred = block - near
            deviation = _deviations(centred * n - rest if np.abs(centred).max() < 2**62 // n else centred.astype(object) * n - rest)
            row = np.repeat(np.arange(len(block)), count)
            columns = [
                part.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(row), n)),
                pa.array(deviation, pa.int64()).take(pa.array(row)),
                pa.array(((centred - rest / n) @ to_white).ravel()),
                pa.array(np.tile(explained, len(block))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return points.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened principal components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
