"""Remove byte strings that occur more than once in a corpus, with suffix arrays over shards.

Sorting every suffix of a large corpus would move each byte many times.  Instead each
window of ``length`` bytes names its anchor, the smallest of its short hashes, so equal
windows have equal anchors wherever they stand.  Neighbouring windows with one anchor form
a piece.  A piece that occurs twice as a whole is repeated; an anchor with a single piece
that occurs once is not.  Pieces that share an anchor but differ, as at the edges of copied
passages, are cut down to what they can have in common: windows are dealt into classes by
where they hold their anchor, and all windows of a class contain one long stretch around
it.  What agrees on that stretch goes to a shard, where a suffix array settles every window.
Groups too large for a shard are cut down again by longer stretches, at last by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import slices
from quarry.llm.suffixes import FACTOR, permuted_prefixes, prefix_hashes, stretch_hashes, suffix_array
from quarry.session import materialize, release, ship_package
from quarry.sources.tables import read_table

LENGTH = 200  # bytes
ANCHOR = 32  # bytes of a short hash

# Differing pieces that a shard takes at once; larger groups are divided further.
MEMBERS = 1_000
SHARD_BYTES = 1 << 20

# Windows of one text that are looked at together; longer texts are taken in overlapping parts.
PART = 1 << 20


def pieces_of(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, piece hash, document, first and last window of every piece."""
    size = np.diff(starts)
    windows = np.maximum(size - length + 1, 0)
    if not windows.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_hashes(text)
    short = stretch_hashes(sums, np.arange(len(text) - ANCHOR + 1), ANCHOR)
    least = short & np.uint64(0xFFFFFFFF << 32) | np.arange(len(short), dtype=np.uint64)
    reach, span = length - ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    doc = np.repeat(np.arange(len(size)), windows)
    at = np.arange(len(doc)) + np.repeat(starts[:-1] - (np.cumsum(windows) - windows), windows)
    anchor = (np.minimum(least[at], least[at + reach - span]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    begin, end, anchor, doc = at[first], at[last], anchor[first], doc[first]
    piece = stretch_hashes(sums, begin, end - begin + length) + (anchor - begin).astype(np.uint64)
    return short[anchor].view(np.int64), piece.view(np.int64), doc, begin - starts[doc], end - starts[doc]


def repeated_windows(bodies: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the positions whose next ``length`` bytes also stand elsewhere in the list."""
    text = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.int16) + 2
    starts = np.cumsum([0, *(len(b) + 1 for b in bodies)])
    text[starts[1:] - 1] = 1
    text[-1] = 0
    order = suffix_array(text, length)
    shared = permuted_prefixes(text, order, length)
    following = np.append(order[1:], order[-1])
    left = np.empty(len(text), np.int64)  # bytes up to the end of the string
    left = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(text))
    again = shared >= length
    again[order[:-1]] |= again[following[:-1]]
    again &= left >= length
    return [np.flatnonzero(again[a : b - 1]) for a, b in zip(starts, starts[1:])]


def stretches_of(bodies: list[bytes], anchors: np.ndarray, length: int, step: int) -> tuple[np.ndarray, ...]:
    """Cut pieces into classes of ``step`` neighbouring windows that can equal those of other pieces.

    Equal windows hold their anchor at the same place, so they fall into the same class, and
    the stretch that all windows of the class contain is equal too.  Returns, for each class of
    each piece, a hash of anchor, class and stretch, a hash of all its bytes, the piece, and
    the first and last window.
    """
    starts = np.cumsum([0, *map(len, bodies)])
    sums = prefix_hashes(np.frombuffer(b"".join(bodies), np.uint8))
    of = np.repeat(np.arange(len(bodies)), np.diff(starts))[: starts[-1] - ANCHOR + 1]
    hit = np.flatnonzero(stretch_hashes(sums, np.arange(len(of)), ANCHOR).view(np.int64) == anchors[of])
    piece, first = np.unique(of[hit], return_index=True)
    at = hit[first]
    found = []
    for least in range(0, length - ANCHOR + 1, step):  # bytes of a window before its anchor
        low = np.maximum(starts[piece], at - least - step + 1)
        high = np.minimum(starts[piece + 1] - length, at - least)
        has = np.flatnonzero(low <= high)
        low, high, which = low[has], high[has], piece[has]
        stretch = stretch_hashes(sums, at[has] - least, length - step + 1)
        group = stretch ^ anchors[which].view(np.uint64) ^ np.uint64(least * FACTOR % 2**64)
        whole = stretch_hashes(sums, low, high - low + length) + (at[has] - low).astype(np.uint64)
        found.append((group.view(np.int64), whole.view(np.int64), which, low - starts[which], high - starts[which]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
        yield int(run[0]), int(run[-1])


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The batch's bodies in lists of bounded size: row, position and bytes of each part.

    Parts of a long body overlap, so that each window lies in exactly one.
    """
    rows, begins, bodies, size = [], [], [], 0
    for i, body in enumerate(batch.column(batch.schema.get_field_index("body")).to_pylist()):
        for at in range(0, len(body) - length + 1, PART):
            rows.append(i)
            begins.append(at)
            bodies.append(body[at : at + PART + length - 1])
            size += len(bodies[-1])
            if size >= PART:
                yield np.array(rows), np.array(begins), bodies
                rows, begins, bodies, size = [], [], [], 0
    if rows:
        yield np.array(rows), np.array(begins), bodies


def _sift(rows: DataFrame, pieces: DataFrame, length: int, used: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Settle pieces that occur as a whole more than once, and cut out those that may repeat in part.

    ``pieces`` has ``row``, ``group`` (only pieces of one group can share a window), ``piece`` (a hash of its
    bytes), ``first`` and ``last`` (windows).  Returns ranges of ``row`` that are repeated, and one text
    of each kind of piece in groups of several kinds, with ``id``, ``row``, ``first``, ``group``, ``kinds`` and
    ``body``.  Tables written on the way are added to ``used``.
    """

    def written(df: DataFrame) -> DataFrame:
        used.append(materialize(df, "repeats"))
        return used[-1]

    pieces = written(pieces)
    # Most groups have one piece; only the others go on.
    shared = pieces.groupBy("group").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high"))
    shared = shared.where("n > 1").select("group", (F.col("low") != F.col("high")).alias("differ"))
    # Written first, so that the join can split the rows of a very frequent group.
    common = written(pieces.join(written(shared), "group"))
    differing = common.where("differ")
    kinds = differing.groupBy("group", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("at"))
    kinds = written(kinds)
    whole = differing.join(kinds.where("n > 1").select("group", "piece"), ["group", "piece"]).select(*pieces.columns)
    whole = whole.unionByName(common.where("not differ").select(*pieces.columns))
    spans = whole.select("row", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    several = kinds.groupBy("group").agg(F.count("*").alias("kinds"))
    wanted = kinds.join(several, "group").select("at.*", "group", "kinds")
    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("group", "kinds", "first", "last")).alias("list"))
    cut = lambda x: x.withField("body", F.substring(F.col("body"), x["first"].cast("int") + 1, (x["last"] - x["first"]).cast("int") + length))
    texts = rows.join(by_row, "row").select("row", F.explode(F.transform("list", cut)).alias("p")).select("row", "p.*")
    return spans, written(texts.withColumn("id", F.monotonically_increasing_id()))


def _settled(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of ``row`` that repeat among the texts of one group, by suffix arrays over shards."""

    def solve(block: list[dict]) -> pa.RecordBatch:
        found = [
            (r["row"], r["first"] + a, r["first"] + b + length)
            for r, at in zip(block, repeated_windows([r["body"] for r in block], length))
            for a, b in _runs(at)
        ]
        columns = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "begin", "end"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        size = 0
        for batch in batches:
            for r in batch.to_pylist():
                if size >= SHARD_BYTES and r["group"] != block[-1]["group"]:
                    yield solve(block)
                    block, size = [], 0
                block.append(r)
                size += len(r["body"])
        if block:
            yield solve(block)

    shards = texts.select("row", "first", "group", "body").repartition("group").sortWithinPartitions("group")
    return shards.mapInArrow(settle, "row long, begin long, end long")


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges ``begin`` to ``end`` (exclusive) of ``body``, by ``row``, that repeated strings cover.

    ``rows`` has a unique ``row`` and a binary ``body`` and can be read again with the same content.
    """
    ship_package(rows.sparkSession)
    schema = "row long, group long, piece long, first long, last long"
    names = [c.split()[0] for c in schema.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            for row, begin, bodies in _parts(batch, length):
                starts = np.cumsum([0, *map(len, bodies)])
                anchor, piece, part, first, last = pieces_of(np.frombuffer(b"".join(bodies), np.uint8), starts, length)
                columns = [anchor, piece, first + begin[part], last + begin[part]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[part])), *map(pa.array, columns)], names=names)

    def divide(step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "body"):
                group, piece, text, first, last = stretches_of(batch.column(2).to_pylist(), batch.column(1).to_numpy(), length, step)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *map(pa.array, (group, piece, first, last))], names=names)

        return run

    used: list[DataFrame] = []
    spans, texts = _sift(rows, rows.select("row", "body").mapInArrow(find, schema), length, used)
    origin = texts.select("id", F.col("row").alias("of"), F.col("first").alias("base"))
    anchored = texts.withColumn("anchor", F.col("group"))
    for step in sorted({max(1, length // 5), max(1, length // 25), 1}, reverse=True):
        bodies = anchored.select(F.col("id").alias("row"), "anchor", "body")
        whole, texts = _sift(bodies, bodies.mapInArrow(divide(step), schema), length, used)
        found = whole.unionByName(_settled(texts.where(F.col("kinds") <= MEMBERS), length))
        placed = found.join(origin, F.col("row") == F.col("id"))
        spans = spans.unionByName(placed.select(F.col("of").alias("row"), (F.col("begin") + F.col("base")).alias("begin"), (F.col("end") + F.col("base")).alias("end")))
        large = texts.where(F.col("kinds") > MEMBERS)
        if large.isEmpty():
            break
        parents = anchored.select(F.col("id").alias("parent"), "anchor")
        above = origin.select(F.col("id").alias("parent"), "of", "base")
        anchored = large.join(parents, F.col("row") == F.col("parent")).select("id", "anchor", "body")
        origin = large.join(above, F.col("row") == F.col("parent")).select("id", "of", (F.col("base") + F.col("first")).alias("base"))
    spans = materialize(spans, "repeats")
    release(*used)
    return spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    All occurrences go, the first too, and matches are judged on the input.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining bytes) to
    each row; NULL counts as empty, shorter texts stay as they are, repeated rows remove
    each other, and input columns named like a result are replaced.  Strings are compared
    by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    inputs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("others"), body.alias("body"))
    rows = materialize(inputs.withColumn("row", F.monotonically_increasing_id()), "repeats")
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at, runs, parts = 0, 0, []
                end = -1
                for s in sorted(found or (), key=lambda s: s["begin"]):
                    if s["begin"] > end:
                        parts.append(text[at : s["begin"]])
                        runs += 1
                    end = at = max(end, s["end"])
                parts.append(text[at:])
                kept.append(b"".join(parts))
                counts.append(runs)
                removed.append(len(text) - len(kept[-1]))
            sizes = [r + len(k) for r, k in zip(removed, kept)]
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["others", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["others"].dataType.simpleString()
    results = ("n_bytes", "n_removed", "n_spans", "kept")
    joined = rows.join(spans, "row", "left").select("others", "body", "spans")
    done = joined.mapInArrow(cut, f"others {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    names = [c for c in docs.columns if c != text_col and c not in results]
    return done.select(*(F.col("others")[c].alias(c) for c in names), *results)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings; a digest stands for the bytes."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
