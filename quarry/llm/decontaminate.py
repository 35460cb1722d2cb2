"""Find benchmark items in documents by SimHash over windows of each item's size.

Every stretch of a document that is as many words long as an item gets a SimHash of its
word shingles.  Blocks of the fingerprint are indexed so that any item within MAX_BITS is
found (if two fingerprints differ in at most MAX_BITS bits, one of the blocks differs in
at most BLOCK_BITS), and the weighted similarity of the shingles decides.  Only stretches
around a shingle that some item has are looked at: the others have similarity 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import slices, texts_of
from quarry.session import ship_package
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 23
BLOCKS, BLOCK_WIDTH, BLOCK_BITS = 8, 8, 2  # 8 * (2 + 1) - 1 = 23 bits

# Items handled in one pass over the documents; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000

_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """Words of letters, digits and underscores in lower case; punctuation and line breaks don't matter."""
    return _WORD.findall(text.lower())


def shingles_of(words: list[str]) -> list[str]:
    """Runs of SHINGLE_WORDS words; a shorter text is one run."""
    k = min(SHINGLE_WORDS, len(words))
    return [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] if words else []


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared occurrences among all occurrences."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared) if shared else 0.0


def hash_bits(shingles: list[str]) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each shingle's hash."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], "<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


class BenchmarkIndex:
    """Items by size, shingle and fingerprint block.  Items without words can't be found."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[tuple[int, int, Counter]] = []
        self.sizes: dict[str, set[int]] = {}  # of the items that have a shingle
        self.blocks: dict[int, list[dict[int, list[int]]]] = {}
        prints, near = [], [sum(1 << b for b in c) for n in range(BLOCK_BITS + 1) for c in combinations(range(BLOCK_WIDTH), n)]
        for item, text in items:
            words = words_of(text or "")
            if not words:
                continue
            shingles = shingles_of(words)
            for s in set(shingles):
                self.sizes.setdefault(s, set()).add(len(words))
            bits = np.packbits(hash_bits(shingles).sum(0) > 0)
            blocks = self.blocks.setdefault(len(words), [{} for _ in range(BLOCKS)])
            for block, value in zip(blocks, bits.tolist()):
                for flip in near:
                    block.setdefault(value ^ flip, []).append(len(self.items))
            self.items.append((item, len(words), Counter(shingles)))
            prints.append(bits)
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        self.marks = {max(s.split(), key=len) for s in self.sizes}  # each shingle's longest word leads to it
        self.short = {len(s.split()) for s in self.sizes} - {SHINGLE_WORDS}

    def find(self, text: str) -> list[tuple[int, int, int, float]]:
        """``(item, first word, words, similarity)`` of the best window for each item found."""
        words = words_of(text)
        best: dict[int, tuple[float, int, int]] = {}
        marked = [i for i, w in enumerate(words) if w in self.marks]
        for k in sorted({SHINGLE_WORDS, *self.short}) if marked else ():
            around = {s for i in marked for s in range(max(0, i - k + 1), min(i, len(words) - k) + 1)}
            starts: dict[int, set[int]] = {}
            for i in around:
                for size in self.sizes.get(" ".join(words[i : i + k]), ()):
                    low, high = max(0, i + k - size), min(i, max(0, len(words) - size))
                    starts.setdefault(size, set()).update(range(low, high + 1))
            for size, at in starts.items():
                self._compare(words, k, size, np.array(sorted(at)), best)
        return [(self.items[j][0], at, size, sim) for j, (sim, at, size) in sorted(best.items())]

    def _compare(self, words: list[str], k: int, size: int, at: np.ndarray, best: dict) -> None:
        width = size - k + 1
        run = np.cumsum(np.diff(at, prepend=at[0]) > size)  # windows far apart share no sums
        for part in np.split(at, np.flatnonzero(np.diff(run * len(words) + at // 4096)) + 1):
            first = int(part[0])
            shingles = [" ".join(words[i : i + k]) for i in range(first, min(part[-1] + width, len(words) - k + 1))]
            sums = np.cumsum(np.vstack([np.zeros((1, 64), np.int32), hash_bits(shingles)]), axis=0)
            begin = part - first
            prints = np.packbits(sums[np.minimum(begin + width, len(sums) - 1)] - sums[begin] > 0, axis=1)
            for start, bits in zip(begin.tolist(), prints):
                close = {j for block, value in zip(self.blocks[size], bits.tolist()) for j in block.get(value, ())}
                if not close:
                    continue
                close = np.array(sorted(close))
                apart = np.bitwise_count(self.prints[close] ^ bits).sum(1)
                window = None
                for j in close[apart <= MAX_BITS].tolist():
                    window = window or Counter(shingles[start : start + width])
                    sim = similarity(window, self.items[j][2])
                    if sim >= MIN_SIMILARITY and sim > best.get(j, (0,))[0]:
                        best[j] = (sim, first + start, size)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns ``id_col``, ``item_id``, ``first_word``, ``n_words`` and ``similarity`` of the item's
    best window.  NULL and empty texts and items match nothing; repeated documents are
    reported each.  The benchmark is shipped to the tasks ITEMS_PER_PASS items at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, first_word int, n_words int, similarity double"
    items = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator())
    found = spark.createDataFrame([], schema)
    while part := list(islice(items, ITEMS_PER_PASS)):
        found = found.unionByName(rows.mapInArrow(_finder(spark.sparkContext.broadcast(BenchmarkIndex(part))), schema))
    return found.withColumnRenamed("id", id_col)


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(i, *m) for i, t in enumerate(texts_of(batch)) for m in shared.value.find(t)]
            rows, items, at, size, sim = zip(*found) if found else ((),) * 5
            columns = [pa.array(items, pa.int64()), pa.array(at, pa.int32()), pa.array(size, pa.int32()), pa.array(sim, pa.float64())]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "item_id", "first_word", "n_words", "similarity"])

    return find


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
