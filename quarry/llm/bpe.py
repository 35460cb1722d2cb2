"""Byte-pair encoding with a lexicon of frequent words, and decoding.

The corpus' most frequent words are compiled, with their token ids, into a minimal
acyclic transducer: an automaton that shares equal beginnings and equal endings, whose
transitions carry numbers that add up to a word's place in the id table.  Every task
memory-maps it.  Words that it lacks are merged by the tokenizer's rules, so the ids are
those of the tokenizer whatever the lexicon holds.
"""

from __future__ import annotations

import functools
import io
import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_alphabet import token_bytes, vocabulary_path
from quarry.llm.pieces import PieceValues, blank, slices
from quarry.session import materialize, release, ship_package
from quarry.sources.tables import read_table

# Words in the lexicon; about 2 MB on disk.
LEXICON_WORDS = 50_000

# The word pattern of byte-level tokenizers: contractions, letters, digits and other
# characters with a space before them, and white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes of text whose words a task counts before it hands the counts on.
COUNTED_BYTES = 16 << 20

# Pieces that are encoded as one text; bounds the memory of a call.
PIECES_TOGETHER = 20_000


class PieceEncoder:
    """Token ids of pieces of text from a library's encoder of whole texts.

    A piece that starts with a space and a visible character always begins a new word.
    Such pieces are encoded together as one text, and its ids are dealt out by the
    number of bytes that each stands for.
    """

    def __init__(self, ids_of: Callable[[str], np.ndarray], tokens: dict[int, bytes]):
        self._ids_of = ids_of
        self._width = np.zeros(max(tokens) + 1, np.int64)
        self._width[list(tokens)] = [len(t) for t in tokens.values()]

    def encode(self, pieces: pa.Array) -> pa.Array:
        """The packed ids of each piece."""
        together = pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False) & ~blank(pieces, 1)
        joined, found, sizes = pieces.filter(pa.array(together)), [], []
        for k in range(0, len(joined), PIECES_TOGETHER):
            part = joined[k : k + PIECES_TOGETHER]
            ids = self._ids_of("".join(part.to_numpy(zero_copy_only=False)))
            ends = np.searchsorted(np.cumsum(self._width[ids]), np.cumsum(pc.binary_length(part).to_numpy())) + 1
            found.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        for piece in pieces.filter(pa.array(~together)).to_pylist():
            found.append(self._ids_of(piece))
            sizes.append([len(found[-1])])
        packed = packed_ids(np.concatenate([[], *found]), np.cumsum(np.concatenate([[0], *sizes])))
        place = np.where(together, np.cumsum(together), len(joined) + np.cumsum(~together)) - 1
        return packed.take(pa.array(place))


def packed_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``ids`` between ``bounds``, each as the bytes of 32-bit numbers."""
    buffers = pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids.astype("<i4"))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, *buffers])


@functools.lru_cache(maxsize=1)
def piece_merger(tokenizer: str) -> PieceEncoder:
    """Merges pieces by the rules of a byte-level tokenizer's JSON; a worker keeps it from task to task.

    The ids must rise in the order of the merge rules, as those of trained vocabularies do.
    """
    import tiktoken

    rules = json.loads(tokenizer)
    vocab, added = rules["model"]["vocab"], rules.get("added_tokens", [])
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in rules["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of the merge rules")
    special = {t["content"]: t["id"] for t in added}
    tokens = token_bytes(rules)
    ranks = {token: i for i, token in tokens.items() if i not in special.values()}
    library = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return PieceEncoder(lambda text: library.encode_to_numpy(text, allowed_special="all"), tokens)


def build_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """Compile words with their ids into a minimal acyclic transducer, as the bytes of an array file.

    Words are added in order; a state that can no longer change is replaced by an equal
    one made before, so words share their endings.  The number on a transition is how many
    words come before those behind it, and the sum along a word's path is its place.
    """
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def freeze(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], known[state]))

    for word in sorted(entries):
        common = len(os.path.commonprefix([word, last]))
        freeze(common)
        last = word
        path += [(False, []) for _ in range(len(word) - common)]
        path[-1] = (True, path[-1][1])
    freeze(0)
    states.append((path[0][0], tuple(path[0][1])))

    sizes = [0] * len(states)  # words that end at or behind each state; targets come before their sources
    keys, targets, numbers = [], [], []
    for s, (final, edges) in enumerate(states):
        count = int(final)
        for byte, target in edges:
            keys.append(s << 8 | byte)
            targets.append(target)
            numbers.append(count)
            count += sizes[target]
        sizes[s] = count
    ids = [entries[w] for w in sorted(entries)]
    arrays = {
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int64),
        "numbers": np.array(numbers, np.int64),
        "final": np.array([f for f, _ in states], np.int64),
        "starts": np.cumsum([0, *map(len, ids)]).astype(np.int64),
        "ids": np.array([i for x in ids for i in x], np.int64),
    }
    header = json.dumps({k: len(v) for k, v in arrays.items()}).encode()
    out = io.BytesIO()
    out.write(header.ljust(-(-len(header) // 512) * 512))
    for v in arrays.values():
        out.write(v.tobytes())
    return out.getvalue()


class Lexicon:
    """A memory-mapped lexicon made by :func:`build_lexicon`."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            header = json.loads(file.read(512))
        at = 512
        for name, n in header.items():
            mapped = np.memmap(path, np.int64, "r", at, (n,)) if n else np.zeros(0, np.int64)
            setattr(self, name, mapped)
            at += 8 * n

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word, or -1; all words advance together, a byte at a time."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(size) - size
        state = np.full(len(words), len(self.final) - 1)
        place = np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        i = 0
        while len(alive := alive[size[alive] > i]):
            key = state[alive] << 8 | text[start[alive] + i]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[at] == key
            state[alive[~fits]] = -1
            alive, at = alive[fits], at[fits]
            place[alive] += self.numbers[at]
            state[alive] = self.targets[at]
            i += 1
        return np.where((state >= 0) & (self.final[state] == 1), place, -1)

    def ids_at(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place] : self.starts[place + 1]]


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS, text_col: str = "text") -> list[str]:
    """The most frequent words of all texts, ``n`` at most, each with the space before it.

    Words used about equally often come all or not at all, so that only these words, and no
    candidates of single tasks, reach the driver.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            words = pc.split_pattern(pc.fill_null(batch.column(0), ""), " ").flatten().value_counts()
            found = pa.RecordBatch.from_arrays(words.flatten(), names=["word", "n"])
            size = pc.utf8_length(found.column(0))
            yield found.filter(pc.and_(pc.greater(size, 0), pc.less_equal(size, 32)))

    partial = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word string, n long")
    counts = materialize(partial.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    # Words by size class of their count: at most 16 rows for each doubling.
    size = F.floor(F.log2("n") * 16)
    classes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect()
    fits = [c["size"] for c, held in zip(classes, accumulate(c["words"] for c in classes)) if held <= n]
    top = counts.where(size >= fits[-1]).collect() if fits else []
    release(counts)
    top.sort(key=lambda row: (-row["n"], row["word"]))
    return [" " + row["word"] for row in top if not row["word"][0].isspace()]


@functools.lru_cache(maxsize=1)
def lexicon_values(name: str, tokenizer: str) -> PieceValues:
    """Ids of pieces from the lexicon shipped as ``name``, or merged where it lacks them."""
    lexicon = Lexicon(SparkFiles.get(name))
    listed = packed_ids(lexicon.ids, lexicon.starts)

    def ids_of(pieces: pa.Array) -> pa.Array:
        places = lexicon.find(pieces.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        lacking = places < 0
        merged = piece_merger(tokenizer).encode(pieces.filter(pa.array(lacking)))
        places[lacking] = np.arange(len(listed), len(listed) + len(merged))
        return pa.concat_arrays([listed, merged]).take(pa.array(places))

    return PieceValues(ids_of)


def ids_of_texts(values: PieceValues, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and the number of ids up to the end of each text.

    ``values`` gives the packed ids of pieces.
    """
    packed, which, ends = values.distinct(texts)
    found = packed.take(pa.array(which))
    stops = np.frombuffer(found.buffers()[1], np.int64, len(which) + 1) // 4 if len(which) else np.zeros(1, np.int64)
    return np.frombuffer(found.buffers()[2] or b"", "<i4", stops[-1]), stops[ends]


def encode_texts(
    docs: DataFrame, tokenizer: str, words: Sequence[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every row: ``id_col`` and ``token_ids`` (``array<int>``).

    ``tokenizer`` is the JSON file of a byte-level tokenizer and ``words`` the lexicon's
    words, which decide the speed only.  NULL and empty texts have no ids; repeated rows
    are encoded alike; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    pieces = piece_merger(content).encode(pa.array(words, pa.string())).to_pylist()
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-lexicon-"), name)
    with open(path, "wb") as out:
        out.write(build_lexicon({w.encode(): np.frombuffer(p, "<i4").tolist() for w, p in zip(words, pieces)}))
    spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = lexicon_values(name, shared.value)
        for batch in slices(batches):
            ids, ends = ids_of_texts(values, batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "token_ids"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids of each row stand for.

    Unknown ids are passed over, bytes that are not UTF-8 become U+FFFD, and NULL or no
    ids give an empty text.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(token_bytes(json.load(file)))
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown = max(shared.value) + 1
        table = pa.array([shared.value.get(i, b"") for i in range(unknown + 1)], pa.large_binary())
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                lists = part.column(names.index(ids_col))
                ids = pc.fill_null(lists.flatten(), unknown).to_numpy()
                found = table.take(pa.array(np.where((ids < 0) | (ids > unknown), unknown, ids)))
                stops = np.frombuffer(found.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                ends = stops[np.cumsum([0, *sizes])].tolist()
                data = memoryview(found.buffers()[2] or b"")
                texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded string")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    coded = decode_ids(encode_texts(docs, vocabulary_path(), frequent_words(docs)), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
