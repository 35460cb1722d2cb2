"""Connected components of a large graph as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for links ``a``-``b`` between longs.

    Alternates two steps until nothing changes: every node hands the smallest node it
    knows to its larger neighbours, then to its smaller ones.  Rounds grow with the
    logarithm of the number of nodes.  Minima are aggregated before each shuffle and
    joined back, so a node with very many links is never gathered in one task; each step
    is written to the shared folder.  Returns ``node`` and ``root`` for linked nodes only.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    edges = materialize(edges, "components")
    seen = None
    while (now := _digest(edges)) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The next step reads these rows several times, so they are written too.
        edges = materialize(_tidy(_hand_on(both, F.col("b") > F.col("a"))), "components")
        edges = materialize(_tidy(_hand_on(edges, F.lit(True))), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _hand_on(edges: DataFrame, receives: Column) -> DataFrame:
    """Link the neighbours that ``receives`` selects, and each node, to the smallest node around it."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    handed = edges.where(receives).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(least.select("a", F.col("m").alias("b")))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
