"""Token counts of texts by greedy longest match, without building the tokens.

A trie of the vocabulary carries failure links: where no longer token fits, the link
leads to the state for what is left of the word after the finished tokens are popped,
and their number is stored with the link.  Each byte is read once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_alphabet import token_bytes, vocabulary_path
from quarry.llm.pieces import PieceValues, slices
from quarry.session import ship_package
from quarry.sources.tables import read_table


# With fewer unfinished words than this, each is finished on its own.
FEW = 16


class LongestMatchCounter:
    """Counts the tokens that greedy longest match makes of a word.

    Every single byte counts as a token, so every word can be written with tokens.
    """

    def __init__(self, tokens: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in {*tokens, *(bytes([b]) for b in range(256))} - {b""}:
            at = 0
            for byte in token:
                nxt = children[at].get(byte)
                if nxt is None:
                    nxt = children[at][byte] = len(children)
                    children.append({})
                    is_token.append(False)
                at = nxt
            is_token[at] = True
        n = len(children)
        link, popped, left = [0] * n, [0] * n, [0] * n
        queue = [0]
        for state in queue:  # parents before children
            for byte, child in children[state].items():
                queue.append(child)
                if is_token[child]:
                    link[child], popped[child] = 0, 1
                else:
                    at, count = link[state], popped[state]
                    while byte not in children[at]:
                        count += popped[at]
                        at = link[at]
                    link[child], popped[child] = children[at][byte], count
        for state in queue[1:]:  # links lead to shallower states
            left[state] = popped[state] + left[link[state]]
        edges = sorted((s << 8 | b, c) for s, kids in enumerate(children) for b, c in kids.items())
        self._edge = dict(edges)
        self._keys = np.array([k for k, _ in edges], dtype=np.int64)
        self._next = np.array([c for _, c in edges], dtype=np.int64)
        self._link, self._popped, self._left = (np.array(x, dtype=np.int64) for x in (link, popped, left))

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word; all words advance together, a byte at a time."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        start = (np.cumsum(size) - size)[order]
        size = size[order]
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = len(words)
        for i in range(size[0] if alive else 0):
            while alive and size[alive - 1] <= i:
                alive -= 1
            if alive < FEW:
                for k in range(alive):
                    state[k], total[k] = self._finish(state[k], total[k], text[start[k] + i : start[k] + size[k]])
                break
            byte = text[start[:alive] + i]
            todo = np.arange(alive)
            while len(todo):
                key = state[todo] << 8 | byte[todo]
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                found = self._keys[at] == key
                state[todo[found]] = self._next[at[found]]
                todo = todo[~found]
                total[todo] += self._popped[state[todo]]
                state[todo] = self._link[state[todo]]
        out = np.empty(len(words), np.int64)
        out[order] = total + self._left[state]
        return out

    def _finish(self, state: int, total: int, rest: np.ndarray) -> tuple[int, int]:
        """Read the rest of one long word."""
        state, total = int(state), int(total)
        for byte in rest.tolist():
            while (to := self._edge.get(state << 8 | byte)) is None:
                total += int(self._popped[state])
                state = int(self._link[state])
            state = to
        return state, total


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words and of longest-match tokens for every row of ``docs``.

    ``vocabulary`` is the JSON file of a byte-level tokenizer.  A word runs from one space
    to the next, with the space before it.  Returns ``id_col``, ``n_words`` and
    ``n_tokens``: zero for NULL and empty texts, a row for each input row, repeated ones
    included.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(LongestMatchCounter(token_bytes(json.load(file)).values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = PieceValues(lambda pieces: pa.array(shared.value.count([p.encode() for p in pieces.to_pylist()])))
        for batch in slices(batches):
            counts, which, ends = values.distinct(batch.column(1))
            tokens = np.append(0, np.cumsum(counts.to_numpy()[which]))[ends]
            sums = [pa.array(np.diff(n, prepend=0), pa.int64()) for n in (ends, tokens)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums], names=["id", "n_words", "n_tokens"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())
