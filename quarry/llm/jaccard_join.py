"""Link documents whose sets of word shingles are nearly equal, by set size.

The number of shingles that two linked sets must share follows from their sizes.  Small sets
list every subset of that many shingles: sets with a subset in common are linked, without
comparing them.  For large sets there are too many subsets, so they go to inverted lists.  A
list for each shingle would grow without bound on common passages; here the range of
hashes is cut into segments instead, more than the shingles in which linked sets may differ,
so that such sets agree on a whole segment and meet in its list.  The boundary between small
and large is where lists become cheaper than subsets.

Lists are scanned in three steps.  First every set is compared with one set of each of its
lists, which joins most groups of copies.  Near copies may differ too much from that one and
still be linked through others, so next the likeliest links within blocks of a list are
checked, no more of them than it takes to join its members.  Last, all members that are still
in different groups are compared with each other.  So the pairs to check don't grow with the
square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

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
PERCENT = 90  # least share of the union that linked sets have in common

# Work of one inverted list entry, in subsets.
LIST_COST = 4

# Bits of the summary that tells most unlike sets apart.
SUMMARY_BITS = 1024

# Members of a list that are compared within one task.
MEMBERS = 2048

# Pairs that a task holds before it leaves out those that join nothing new.
PENDING = 1 << 20

# Roles of a key's sets, kept in its last two bits.
LIST, EQUAL, SMALLER, LARGER = range(4)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums of them are as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str, k: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``k`` words; A-Z count as lower case.

    Words end at ASCII white space; a shorter text is one shingle.
    """
    words = text.encode().lower().split()
    if len(words) < k:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - k + 1
    total = np.zeros(count, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[i : i + count]
    return np.unique(mixed(total))


def needed(a: int, b: int, percent: int) -> int:
    """Shingles that linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


@cache
def ranges(percent: int) -> tuple[int, list[int]]:
    """The largest small size, and the least sizes of the classes of large sets."""
    small = 1
    while subsets_of(small + 1, percent) <= LIST_COST * segments(small + 1, percent)[0]:
        small += 1
    least = [small + 1]
    while least[-1] < 2**40:
        least.append(max(least[-1] + 1, least[-1] * 3 // 2))
    return small, least


def subsets_of(size: int, percent: int) -> int:
    """Subsets that a small set lists for partners of every size."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return sum(comb(size, needed(size, other, percent)) for other in partners)


def segments(largest: int, percent: int) -> tuple[int, int]:
    """Number of segments for sets up to a size, and how many of them a set may leave out.

    Linked sets differ in at most ``apart`` shingles.  If one of them leaves out no more than
    the spare segments, a segment in which they agree remains.
    """
    apart = 2 * largest * (100 - percent) // (100 + percent)
    spare = 1 + apart // 10
    return apart + 1 + spare, spare


@cache
def _without(size: int, n: int) -> np.ndarray:
    """All choices of ``n`` places out of ``size``."""
    return np.array(list(combinations(range(size), n)), np.int64).reshape(comb(size, n), n)


def keys_of(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Join keys of a set: any two linked sets share one."""
    size = len(hashes)
    small, least = ranges(percent)
    reach = 100 * size // percent
    keys = []
    if size <= small:
        for other in range(-(-percent * size // 100), min(reach, small) + 1):
            share = needed(size, other, percent)
            sums = hashes.sum() - hashes[_without(size, size - share)].sum(1)
            role = EQUAL if size == other else SMALLER if size < other else LARGER
            pair = np.array([min(size, other) << 32 | max(size, other)], np.uint64)
            keys.append(mixed(sums + mixed(pair)) & ~np.uint64(3) | np.uint64(role))
    if reach > small:
        first, last = np.searchsorted(least, [max(size, small + 1), reach], "right") - 1
        for c in range(first, last + 1):
            count, spare = segments(least[c + 1] - 1, percent)
            at = ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
            ends = np.searchsorted(at, np.arange(count + 1))
            sums = np.append(np.uint64(0), np.cumsum(hashes))
            content = sums[ends[1:]] - sums[ends[:-1]]
            rich = np.diff(ends) > 1  # segments with less say little, and many sets share them
            places = np.flatnonzero(rich) if count - rich.sum() <= spare else np.arange(count)
            keys.append(mixed(content[places] + mixed((places | c << 40).astype(np.uint64))) & ~np.uint64(3))
    return np.concatenate(keys)


def summary(hashes: np.ndarray) -> bytes:
    """For each of SUMMARY_BITS classes of hashes, whether the set holds an odd number of them.

    Two summaries never differ in more bits than their sets differ in shingles.
    """
    odd = np.bincount((hashes & np.uint64(SUMMARY_BITS - 1)).astype(np.int64), minlength=SUMMARY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def signatures(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each row: ``node`` (stands for its set; NULL if empty), ``n`` (set size), ``bits`` and ``keys``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(t, shingle_words, known) for t in texts_of(batch)]
            nodes = [int(mixed(s.sum(keepdims=True))[0].view(np.int64)) if len(s) else None for s in sets]
            keys = [keys_of(s, percent).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys)))
            columns = [
                *(batch.column(i) for i in range(batch.num_columns - 1)),
                pa.array(nodes, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([summary(s) if len(s) else None for s in sets], pa.binary()),
                lists,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "content", "node", "n", "bits", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, content long, node long, n long, bits binary, keys array<long>")


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits summaries differ."""
    return np.bitwise_count(a ^ b).sum(1, dtype=np.int64)


def _alike(apart: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` can be linked, given in how many bits their summaries differ."""
    return apart * (100 + percent) <= (100 - percent) * (a + b)


def can_link(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` of nodes whose sizes and summaries allow a link."""
    for end in "ab":
        pairs = pairs.join(about.select(*(F.col(c).alias(f"{c}_{end}") for c in ("node", "n", "bits"))), F.col(end) == F.col(f"node_{end}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for i in (4, 5))
            fits = _alike(_apart(a, b), batch.column(2).to_numpy(), batch.column(3).to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(fits))

    columns = pairs.select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return materialize(columns.mapInArrow(compare, "a long, b long"), "jaccard_pairs")


def texts_of_nodes(nodes: DataFrame, signs: DataFrame, texts: DataFrame) -> DataFrame:
    """One ``text`` for each ``node`` of ``nodes``, stored."""
    kinds = signs.where("node is not null").groupBy("node").agg(F.min("content").alias("content"))
    wanted = nodes.select("node").distinct().join(kinds, "node")
    return materialize(texts.join(wanted, "content").select("node", "text").dropDuplicates(["node"]), "jaccard_texts")


def verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those pairs ``a``-``b`` of nodes whose sets are linked, judged on the whole sets.

    ``texts`` has one ``text`` for each ``node``.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(t, shingle_words, known).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])

    one = texts.join(wanted, "node").select("node", "text")
    sets = materialize(one.mapInArrow(cut, "node long, shingles binary"), "jaccard_sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b").select("a", "b", "of_a", "of_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "of_b"), "of_a"):
            linked = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                size = (len(a) + len(b)) // 8
                union = len(np.unique(np.frombuffer(a + b, np.uint64)))
                linked.append(100 * (size - union) >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked))

    return materialize(both.mapInArrow(compare, "a long, b long"), "jaccard_links")


def subset_links(keys: DataFrame) -> DataFrame:
    """Links between small sets that list the same subset, each to one partner."""
    listed = keys.where(F.col("role") != LIST)
    smaller, larger = F.when(F.col("role") != LARGER, F.col("node")), F.when(F.col("role") != SMALLER, F.col("node"))
    ends = listed.groupBy("list").agg(F.min(smaller).alias("low"), F.min(larger).alias("high"), F.max("node").alias("last"))
    ends = ends.where("low is not null and high is not null and (low != high or low != last)")
    partner = F.when(F.col("role") == LARGER, F.col("low")).otherwise(F.col("high"))
    return listed.join(ends, "list").select(F.col("node").alias("a"), partner.alias("b")).where("a != b").distinct()


def joining(groups: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Places of the pairs that join the same groups as all pairs do, the least ``apart`` first.

    ``groups`` holds the two groups of each pair.  The chosen pairs form no cycle, so there are
    fewer of them than groups.
    """
    order = np.argsort(apart, kind="stable")
    names, ends = np.unique(groups[:, order], return_inverse=True)
    ends, rest, chosen = ends.reshape(2, -1), np.arange(len(order)), [order[:0]]
    while len(rest):
        best = np.full(len(names), len(order))
        for end in ends:
            np.minimum.at(best, end, rest)
        picked = np.unique(best[best < len(order)])
        chosen.append(order[picked])
        a, b = ends[:, np.searchsorted(rest, picked)]
        joined = np.arange(len(names))
        while (joined[a] != joined[b]).any():
            low = np.minimum(joined[a], joined[b])
            for end in (a, b):
                np.minimum.at(joined, joined[end], low)
            joined = joined[joined]
        ends = joined[ends]
        apart_still = ends[0] != ends[1]
        ends, rest = ends[:, apart_still], rest[apart_still]
    return np.concatenate(chosen)


def remaining_pairs(members: DataFrame, about: DataFrame, percent: int, every: bool = True) -> DataFrame:
    """Pairs of list members of different groups whose sizes and summaries allow a link.

    ``members`` has ``list``, ``pivot`` (already compared with all), ``node`` and ``root`` (its
    group); ``about`` has ``n`` and ``bits`` of each node.  Long lists are dealt out in blocks, each pair of blocks to a task of its own.
    Unless ``every`` pair is wanted, blocks are only compared within themselves, and only the
    likeliest pairs that would join all their groups are returned.
    """
    open_lists = members.groupBy("list").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    open_lists = open_lists.where("low != high").select("list", F.ceil(F.col("size") / MEMBERS).cast("int").alias("blocks"))
    rows = members.where("node != pivot").join(open_lists, "list").join(about, "node")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1) if every else F.array("own")))
    place = F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(place.alias("place"), "node", "root", "n", "bits", "own", (F.col("own") == F.col("other")).alias("within"))

    def likeliest(pairs: np.ndarray, root: np.ndarray) -> np.ndarray:
        return pairs[:, joining(root[pairs[:2]], pairs[2])]

    def pairs_of(group: pa.Table) -> pa.RecordBatch:
        place, node, root, n, own, within = (group.column(c).to_numpy() for c in ("place", "node", "root", "n", "own", "within"))
        bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(len(place), -1)
        found, pending = [np.zeros((3, 0), np.int64)], 0  # two places in the table and how far apart they are
        for step in range(1, len(place)):
            at = np.flatnonzero(place[step:] == place[:-step])
            if not len(at):
                break
            at = at[(root[at] != root[at + step]) & (within[at] | (own[at] != own[at + step]))]
            apart = _apart(bits[at], bits[at + step])
            fits = _alike(apart, n[at], n[at + step], percent)
            found.append(np.stack([at, at + step, apart])[:, fits])
            pending += found[-1].shape[1]
            if pending > PENDING and not every:
                found, pending = [likeliest(np.concatenate(found, 1), root)], 0
        pairs = np.concatenate(found, 1)
        a, b = node[(pairs if every else likeliest(pairs, root))[:2]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            place = batch.column(0).to_numpy()
            last = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if last:  # a group ends in this batch
                yield pairs_of(pa.Table.from_batches([*kept, batch.slice(0, last)]))
                kept = []
            elif kept and len(place) and kept[-1].column(0)[-1].as_py() != place[0]:
                yield pairs_of(pa.Table.from_batches(kept))
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield pairs_of(pa.Table.from_batches(kept))

    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long").distinct()


def similar_groups(
    docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` common shingles.

    Returns ``id_col``, ``n_shingles`` (distinct shingles) and ``component_id``, the smallest
    ``id_col`` of the group, for every input row.  Equal texts always share a group.  Texts
    without words, NULL too, have no shingles and stay alone, each under its own id.  A NULL id
    takes part but never names a group unless all its ids are NULL.  Other columns are
    ignored.  Sets are compared whole, by 64-bit hashes of their shingles.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    signs = materialize(signatures(texts, shingle_words, percent), "jaccard_signatures")
    key = F.explode("keys").alias("key")
    keys = signs.select("node", key).select("node", F.shiftright("key", 2).alias("list"), F.col("key").bitwiseAND(3).alias("role"))

    listed = keys.where(F.col("role") == LIST).select("list", "node")
    shared = listed.groupBy("list").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    members = materialize(listed.join(materialize(shared.select("list", "pivot"), "jaccard_lists"), "list").distinct(), "jaccard_members")
    about = signs.where("node is not null").select("node", "n", "bits").dropDuplicates(["node"])
    # Only members of lists are ever compared, so all texts are shuffled once, and then just theirs.
    listed_texts = texts_of_nodes(members, signs, texts)

    stars = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    stars = can_link(stars, about, percent)
    links = subset_links(keys).unionByName(verified(stars, listed_texts, shingle_words, percent))
    links = materialize(links, "jaccard_links")
    roots = connected_components(links)

    for every in (False, True):
        placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        rest = materialize(remaining_pairs(placed, about, percent, every), "jaccard_pairs")
        if rest.isEmpty():
            continue
        more = verified(rest, listed_texts, shingle_words, percent)
        if not more.isEmpty():
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    nodes = signs.where("node is not null").groupBy("node").agg(F.min("id").alias("least"))
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = nodes.join(names, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    found = signs.select("id", "node", "n").join(groups, "node", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of nearly equal documents of every document, and its number of distinct shingles."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
