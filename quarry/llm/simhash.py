"""Near-duplicate documents by SimHash, with Golay-code keys to find close fingerprints.

A 64-bit fingerprint is cut into three segments.  Two fingerprints that differ in at most
two bits agree in one segment, and differ in at most one bit in the next one or the
previous one (cyclically).  The binary Golay code turns "at most one bit apart" into
equality: every segment gets the indices of all codewords within four bits, one to six,
and two segments at most one bit apart always share one.  Joining on an equal segment
plus a shared codeword index thus finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.pieces import slices, texts_of
from quarry.session import materialize, ship_package
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

# Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011

# A bucket with more fingerprints than this is linked through shared neighbours, not by pairs.
MAX_PAIRED = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; a bit is set if more than half of the hashes have it.

    A-Z count as lower case, words end at ASCII white space, a text shorter than a shingle
    is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``fp`` (the fingerprint as a signed long) of every row; NULL counts as empty."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t.encode(), shingle_words) for t in texts_of(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, fp long").withColumnRenamed("id", id_col)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def codeword_table() -> np.ndarray:
    """For each remainder, the bit patterns of weight four or less that lead to a codeword.

    One to six of them, padded with -1.
    """
    patterns = np.array([sum(1 << b for b in c) for n in range(5) for c in combinations(range(23), n)])
    rests = _remainder(patterns)
    table = np.full((2048, 6), -1, np.int64)
    order = np.argsort(rests, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(rests[order], rests[order])
    table[rests[order], place] = patterns[order]
    return table


def golay_keys(fps: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: for each key, the fingerprint's index and the key."""
    parts = [(fps >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    rows, keys = [], []
    for i in range(3):
        equal, near = parts[i], parts[(i + 1) % 3]
        patterns = table[_remainder(near)]
        row, col = np.nonzero(patterns >= 0)
        index = (near[row] ^ patterns[row, col]) >> 11  # the code is systematic in its upper 12 bits
        rows.append(row)
        keys.append(i << 34 | equal[row] << 12 | index)
    return np.concatenate(rows), np.concatenate(keys)


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that join exactly the ``fp`` values at most MAX_BITS apart, directly or in steps.

    Fingerprints in small buckets are compared in pairs.  Those in a crowded bucket are
    linked through their neighbours instead: two fingerprints are at most two bits apart
    exactly if some value is at most one bit from both, and no value has more than 65 such
    neighbours.  The work therefore grows with the rows, not with the square of a bucket.
    """
    ship_package(distinct.sparkSession)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = codeword_table()
        for batch in batches:
            fps = batch.column(0).to_numpy()
            rows, keys = golay_keys(fps.view(np.uint64), table)
            yield pa.RecordBatch.from_arrays([pa.array(fps[rows]), pa.array(keys)], names=["fp", "key"])

    keys = materialize(distinct.select("fp").mapInArrow(keyed, "fp long, key long"), "simhash_keys")
    sizes = keys.groupBy("key").count().where("count > 1")
    shared = keys.join(sizes, "key")
    few = shared.where(F.col("count") <= MAX_PAIRED)
    lists = few.groupBy("key").agg(F.collect_list("fp").alias("fps")).select(F.explode("fps").alias("a"), "fps")
    pairs = lists.select("a", F.explode("fps").alias("b")).where("a < b and bit_count(a ^ b) <= 2")
    crowded = shared.where(F.col("count") > MAX_PAIRED).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    around = crowded.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    meeting = around.groupBy("mid").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    stars = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two differing bits.

    Returns ``id_col``, ``fp`` and ``component_id``, the smallest ``id_col`` of the group, for
    every input row.  Equal texts always share a group; texts without words form one group.
    NULL ids take part but never name a group unless all its ids are NULL.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash_fingerprints")
    least = prints.groupBy("fp").agg(F.min(id_col).alias("least"))
    roots = connected_components(near_links(least))
    placed = least.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.select("fp", "root").join(names, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(id_col, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
