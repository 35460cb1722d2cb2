"""Rank documents for short texts by shared terms, pruning by vector length.

A document is a vector of term impacts, a query one of term weights, and a score their
product.  Documents are searched in order of vector length.  Once a query has enough results,
its lowest score is a bar: no vector can pass it whose length times the query's length is
below (Cauchy-Schwarz), so whole blocks are skipped.  Inside a block, the same bound on a
query's light terms shows which documents must hold one of its heavy terms; only documents
whose heavy terms bring them near the bar are scored, in whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.pieces import slices, texts_of
from quarry.session import materialize, ship_package
from quarry.sources.tables import read_table

RESULTS = 20

# Queries are searched in passes of about this many bytes of text, so that what tasks get is bounded.
PASS_BYTES = 4 << 20

# The longest vectors, searched first to give every query a bar. All vectors are searched afterwards.
FIRST_VECTORS = 4096

# Vector entries held at a time within a task.
BLOCK = 1 << 21

# Everything but letters, digits and characters beyond ASCII ends a term; only A-Z change case.
_TO_TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if re.match("[0-9A-Za-z]", chr(c)) else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Terms of a text in order, repeats included."""
    return text.encode().translate(_TO_TERMS).split()


def _passes(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Ids and term counts of the queries, in lists of bounded size."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append((row.id, Counter(terms_of(row.text or ""))))
        size += len(row.text or "")
        if size > PASS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all its terms) and the document's ``terms`` of the vocabulary with their ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value.get
        for batch in slices(batches):
            sizes, terms, counts = [], [], []
            for text in texts_of(batch):
                words = terms_of(text)
                found, times = np.unique(np.fromiter(map(place, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                here = found >= 0
                sizes.append(len(words))
                terms.append(found[here])
                counts.append(times[here])
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), kind)) for x, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


class Query:
    """A query's terms, heaviest first, and its best documents so far."""

    def __init__(self, weights: dict[int, int], results: int, bar: int = 1):
        order = sorted((t for t in weights if weights[t]), key=lambda t: -weights[t])
        self.terms = np.array(order, np.int64)
        self.weights = np.array([weights[t] for t in order], np.int64)
        # Length of the query without its first terms.
        self.light = np.sqrt(np.append(np.cumsum(self.weights[::-1].astype(float) ** 2)[::-1], 0))
        self.results, self.bar = results, bar
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best results: highest score, then lowest id."""
        enough = scores >= self.bar
        ids, scores = np.append(self.ids, ids[enough]), np.append(self.scores, scores[enough])
        best = np.lexsort((ids, -scores))[: self.results]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.results:
            self.bar = max(self.bar, int(self.scores[-1]))


class Vectors:
    """A block of document vectors, also readable by term."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        self.ids, self.starts, self.terms, self.impacts = ids, starts, terms, impacts
        self.lengths2 = np.add.reduceat(impacts.astype(float) ** 2, starts[:-1])
        self.longest = float(np.sqrt(self.lengths2.max()))
        self.by_term = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(ids)), np.diff(starts))[self.by_term]
        self.term_starts = np.searchsorted(terms[self.by_term], np.arange(size + 1))
        self.query = np.zeros(size, np.int64)

    def search(self, q: Query) -> None:
        """Offer the query every document of the block that can reach its bar."""
        bar = q.bar * (1 - 1e-9)
        heavy = int(np.argmax(q.light * self.longest < bar))  # terms that a result needs one of
        if not heavy:
            return
        score, covered = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(q.terms[:heavy].tolist(), q.weights[:heavy].tolist()):
            a, b = self.term_starts[term], self.term_starts[term + 1]
            impact = self.impacts[self.by_term[a:b]].astype(float)
            score[self.docs[a:b]] += weight * impact
            covered[self.docs[a:b]] += impact**2
        rest = np.sqrt(np.maximum(self.lengths2 - covered, 0))
        near = np.flatnonzero((score > 0) & (score + q.light[heavy] * rest >= bar))
        if len(near):
            self.query[q.terms] = q.weights
            sizes = self.starts[near + 1] - self.starts[near]
            first = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.starts[near] - first, sizes)
            q.add(self.ids[near], np.add.reduceat(self.query[self.terms[at]] * self.impacts[at], first))
            self.query[q.terms] = 0


_LAST = np.iinfo(np.int64).max  # stands for a NULL id, which comes last among equals


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Vectors]:
    for batch in batches:
        ends = batch.column(1).value_lengths().to_numpy().cumsum()
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, BLOCK + (ends[at - 1] if at else 0))))
            part = batch.slice(at, to - at)
            starts = np.append(0, part.column(1).value_lengths().to_numpy().cumsum())
            yield Vectors(part.column(0).fill_null(_LAST).to_numpy(), starts, *(part.column(i).flatten().to_numpy() for i in (1, 2)), size)
            at = to


def best_documents(vectors: DataFrame, weights: list[dict[int, int]], size: int, results: int, bars: list[int]) -> DataFrame:
    """Each task's best documents: ``query`` (its place), ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights, bars))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(w, results, bar) for w, bar in zip(*shared.value)]
        for block in _blocks(batches, size):
            for q in queries:
                block.search(q)
        place = np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries])
        ids = np.concatenate([q.ids for q in queries])
        columns = [pa.array(place), pa.array(ids, mask=ids == _LAST), pa.array(np.concatenate([q.scores for q in queries]))]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    return vectors.mapInArrow(search, "query long, id long, score long")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    results: int = RESULTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``results`` documents that score highest for each query, with ``rank`` and ``score``.

    A rare term weighs more, a repeated one adds less each time, and long documents count
    less.  Equal scores are ranked by id, a NULL id last; repeated rows are ranked one by one.
    Only scores above 0 count, so a NULL or empty text neither finds nor is found.  Documents
    are taken whole, whatever their length.  Document ids must be longs.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"`{query_id}` {kind}, rank int, `{id_col}` long, score long")
    for block in _passes(asked):
        ranked = _search_pass(texts, block, results, kind)
        found = found.unionByName(ranked.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
    return found


def _search_pass(texts: DataFrame, block: list[tuple[object, Counter]], results: int, kind: str) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(c for _, c in block))))}
    counted = materialize(term_counts(texts, vocabulary), "search")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_terms = n_terms or 1
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * np.array([holding.get(i, 0) for i in range(len(vocabulary))]) + 1))).astype(int).tolist()
    weights = [{vocabulary[t]: times * weight[vocabulary[t]] for t, times in c.items() if vocabulary[t] in holding} for _, c in block]

    size_cost = F.expr(f"75 + cast(25 * cast(n as decimal(20, 0)) * {n_docs} div {n_terms} as long)")
    impact = F.expr("transform(counts, c -> 1000000000 * c div (1000 * c + 12 * m))")
    vectors = counted.where(F.size("terms") > 0).withColumn("m", size_cost).select("id", "terms", impact.alias("impacts"))
    length = F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    vectors = vectors.withColumn("length", length)
    columns = ["id", "terms", "impacts"]

    longest = vectors.orderBy(F.desc("length"), "id").limit(FIRST_VECTORS).select(*columns)
    first = best_documents(longest, weights, len(vocabulary), results, [1] * len(block))
    scores = first.groupBy("query").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).collect()
    bars = {r.query: r.s[results - 1] for r in scores if len(r.s) >= results}

    ordered = vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    best = best_documents(ordered.select(*columns), weights, len(vocabulary), results, [bars.get(i, 1) for i in range(len(block))])
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= results)
    names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], f"query long, query_id {kind}")
    return ranked.join(F.broadcast(names), "query")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item in its terms."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
