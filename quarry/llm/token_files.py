"""Token ids of a corpus as Arrow files of equal-length sequences.

Each task writes the token stream of its range of documents to one Arrow IPC file.  Its
record batches hold two fixed-size-list columns: ``ids``, 16 bits wide where the vocabulary
allows it and else 32, and ``mask``, a bit for each id (1 for ids of the stream, 0 for padding
after its end).  A memory-mapped reader gets any sequence and its mask as NumPy views,
without copying or decoding.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import PieceEncoder, ids_of_texts
from quarry.llm.byte_alphabet import token_bytes, vocabulary_path
from quarry.llm.pieces import PieceValues, slices
from quarry.session import materialize, qualified_path, run_dir, ship_package
from quarry.sources.tables import read_table

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 512

# Encoded pieces that a worker remembers, about 30 MB; the library is slow enough to be worth it.
PIECES_HELD = 600_000


@functools.lru_cache(maxsize=1)
def library_values(tokenizer: str) -> PieceValues:
    """Packed ids of pieces from the tokenizers library, which encodes each distinct piece once.

    A worker keeps what it has encoded from task to task.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()

    def ids_of(text: str) -> np.ndarray:
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    return PieceValues(PieceEncoder(ids_of, token_bytes(json.loads(tokenizer))).encode, PIECES_HELD)


class SequenceWriter:
    """Writes a stream of ids below ``size`` to one Arrow file, cut into sequences of ``length``."""

    def __init__(self, path: str, length: int, size: int):
        self.length, self.written = length, 0
        self._waiting: list[np.ndarray] = []
        self._ready = 0
        item = lambda kind, n: pa.list_(pa.field("item", kind, nullable=False), n)
        self._kind = np.uint16 if size <= 1 << 16 else np.uint32
        schema = pa.schema([pa.field("ids", item(pa.from_numpy_dtype(self._kind), length)), pa.field("mask", item(pa.uint8(), -(-length // 8)))])
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self._sink = system.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, schema)
        self._schema = schema

    def add(self, ids: np.ndarray) -> int:
        """Append ids to the stream; returns the position of the first."""
        at = self.written
        self._waiting.append(ids.astype(self._kind, copy=False))
        self.written += len(ids)
        self._ready += len(ids)
        if self._ready >= (size := self.length * SEQUENCES_PER_BATCH):
            stream = np.concatenate(self._waiting)
            for k in range(0, len(stream) - size + 1, size):
                self._put(stream[k : k + size], size)
            rest = stream[len(stream) // size * size :]
            self._waiting, self._ready = [rest.copy()], len(rest)
        return at

    def _put(self, ids: np.ndarray, used: int) -> None:
        mask = np.packbits((np.arange(len(ids)) < used).reshape(-1, self.length), axis=1, bitorder="little")
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), type=f.type) for x, f in zip((ids, mask), self._schema)]
        self._file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self._schema))

    def close(self) -> None:
        if self._ready:
            ids = np.concatenate(self._waiting)
            self._put(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self._file.close()
        self._sink.close()


class SequenceReader:
    """Random access to the sequences and to any stretch of the stream in one file."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        self.length = self._file.schema.field("ids").type.list_size
        self._last: tuple[int, pa.RecordBatch | None] = (-1, None)

    def _batch(self, k: int) -> pa.RecordBatch:
        if self._last[0] != k:
            self._last = (k, self._file.get_batch(k))
        return self._last[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the i-th sequence, as views of the mapped file.

        The mask's bits start with the lowest of each byte, as ``np.unpackbits`` with
        ``bitorder="little"`` reads them.
        """
        k, row = divmod(i, SEQUENCES_PER_BATCH)
        lists = ((c.flatten().to_numpy(zero_copy_only=True), c.type.list_size) for c in self._batch(k).columns)
        return tuple(values[row * n : (row + 1) * n] for values, n in lists)

    def stretch(self, first: int, n: int) -> Iterator[np.ndarray]:
        """The ids at ``first`` to ``first + n - 1`` of the stream, as one view for each batch they lie in."""
        size = self.length * SEQUENCES_PER_BATCH
        while n > 0:
            k, at = divmod(first, size)
            part = self._batch(k).column(0).flatten().to_numpy(zero_copy_only=True)[at : at + n]
            yield part
            first, n = first + len(part), n - len(part)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending ``id_col`` order.

    ``tokenizer`` is a tokenizer's JSON file with a byte-level split.  Returns where each
    document lies: ``id_col``, ``file``, ``part`` (order of the files), ``first`` (position
    in the file's stream), ``start`` (ids of all documents before it) and ``n_tokens``.
    NULL and empty texts have the end id alone, a NULL id sorts first, rows with the same
    id follow each other by text, and an empty table gives no file.  A repeated attempt of
    a task writes a file of its own name, and only the files of completed attempts are listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified_path(spark, folder)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast(definition)
    size = max(end_id, *token_bytes(json.loads(definition))) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in slices(batches):
            if writer is None:
                writer = SequenceWriter(path, length, size)
                values = library_values(shared.value)
            ids, ends = ids_of_texts(values, batch.column(1))
            sizes = np.diff(ends, prepend=0) + 1
            first = writer.add(np.insert(ids.view("<u4"), ends, end_id))
            firsts = first + np.cumsum(sizes) - sizes
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path] * n), pa.array([part] * n), pa.array(firsts), pa.array(sizes, pa.int64())],
                names=["id", "file", "part", "first", "n_tokens"],
            )
        if writer is not None:
            writer.close()

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    listed = materialize(
        ordered.mapInArrow(write, f"id {kind}, file string, part long, first long, n_tokens long"), "token_files"
    )
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = listed.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before.alias("base"))
    placed = listed.join(totals, "part").withColumn("start", F.col("base") + F.col("first"))
    return placed.select(F.col("id").alias(id_col), "file", "part", "first", "start", "n_tokens")


def stored_checksums(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each document's ids as read back from its file."""
    ship_package(index.sparkSession)
    others = [f.name for f in index.schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for file, first, n in zip(*(batch.column(others.index(c)).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != path:
                    path, reader = file, SequenceReader(file)
                crc = 0
                for ids in reader.stretch(first, n):
                    crc = zlib.crc32(ids.astype("<u4", copy=False).data, crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], names=[*others, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files below the shared folder and describe what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    index = write_token_files(docs, run_dir(spark, "token_files"), vocabulary_path())
    return stored_checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "first")
