"""Language of a text by cross-parsing: how few phrases of known text it takes to write it.

A suffix automaton of labelled text accepts every string that occurs in it.  Reading a
text through it yields the longest match from each phrase's start; the language whose
automaton needs the least information for all phrases wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.pieces import slices, texts_of
from quarry.session import ship_package
from quarry.sources.tables import read_table

# Labelled text that is learned from: for each language, so many whole documents, which are
# those of at most SAMPLE_CHARACTERS as long as there are enough, and then the shortest others.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 640
ALL_SAMPLE_DOCUMENTS = 12_800  # of all languages together, which share them evenly

# A phrase also ends after this many characters of a text, so that blocks are read side by side.
BLOCK = 256

UNKNOWN = "und"


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is its start."""
    following: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            to = following[at][c]
            if length[to] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and following[at].get(c) == to:
                    following[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
            else:
                link[new] = to
        last = new
    return following


def letters_only(text: str) -> str:
    """Lower-case text with every run of other characters made one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


@dataclass
class LanguageModel:
    """Automata of several languages in one table.

    ``table[state, symbol]`` holds the next state, doubled, plus 1 if a new phrase begins.
    The last symbol stands for padding, the one before for letters no language has.
    """

    languages: list[str]
    starts: np.ndarray
    bits: np.ndarray  # information of one phrase: log2 of the places where it may begin
    symbols: dict[str, int]
    table: np.ndarray

    @classmethod
    def learn(cls, texts: dict[str, str]) -> LanguageModel:
        clean = {name: letters_only(text) for name, text in sorted(texts.items())}
        clean = {name: text for name, text in clean.items() if text}
        symbols = {c: i for i, c in enumerate(sorted({" "}.union(*clean.values())))}
        parts, starts, base = [], [], 0
        for text in clean.values():
            states = suffix_automaton(f" {text} ")
            table = np.zeros((len(states), len(symbols) + 2), np.int32)
            table[:] = base * 2 + 1  # an unknown letter is a phrase of its own
            for c, to in states[0].items():
                table[:, symbols[c]] = (base + to) * 2 + 1
            for s, edges in enumerate(states[1:], 1):
                for c, to in edges.items():
                    table[s, symbols[c]] = (base + to) * 2
            table[:, -1] = (base + np.arange(len(states))) * 2
            parts.append(table)
            starts.append(base)
            base += len(states)
        bits = np.log2([len(t) + 2 for t in clean.values()])
        return cls(list(clean), np.array(starts), bits, symbols, np.concatenate(parts) if parts else np.zeros((0, 2)))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of phrases of each text in each language, and its number of letters."""
        lowered = [t.lower() for t in texts]
        size = np.fromiter(map(len, lowered), np.int64, len(lowered))
        codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        different, inverse = np.unique(codes, return_inverse=True)
        other, pad = len(self.symbols), len(self.symbols) + 1
        kinds = [(self.symbols.get(c, other), True) if c.isalpha() else (self.symbols[" "], False) for c in map(chr, different)]
        symbol, letter = (np.array(x)[inverse] if len(codes) else np.zeros(0, int) for x in (list(zip(*kinds)) or [(), ()]))
        blocks = -(-size // BLOCK)
        first = np.cumsum(blocks) - blocks
        grid = np.full(int(blocks.sum()) * BLOCK, pad, np.int16)
        grid[np.arange(len(codes)) + np.repeat(first * BLOCK - (np.cumsum(size) - size), size)] = symbol
        steps = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
        flat, width = self.table.ravel(), self.table.shape[1]
        owner = np.repeat(np.arange(len(texts)), blocks)
        out = np.zeros((len(texts), len(self.languages)))
        for k, start in enumerate(self.starts):
            state = np.full(steps.shape[1], start, np.int64)
            count = np.ones(steps.shape[1], np.int64)
            for step in steps:
                value = flat[state * width + step]
                count += value & 1
                state = (value >> 1).astype(np.int64)
            out[:, k] = np.bincount(owner, count, len(texts))
        return out, np.bincount(np.repeat(np.arange(len(texts)), size), letter, len(texts))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample: SAMPLE_DOCUMENTS short documents of each language, chosen by a hash of their text.

    With so many languages that this exceeds ALL_SAMPLE_DOCUMENTS, each has fewer documents, but at least one.
    """
    rows = labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    size = F.greatest(F.char_length("text"), F.lit(SAMPLE_CHARACTERS))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(size, F.xxhash64("text"), "text"))
    usable = rows.where("lang is not null and text is not null")
    sample = usable.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    most = max(ALL_SAMPLE_DOCUMENTS, rows.select("lang").distinct().count())
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("place", "lang").limit(most).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel.learn({name: " ".join(parts) for name, parts in texts.items()})


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row.

    Texts are read whole, whatever their length.  The score is the probability that the phrase
    counts give the language.  A text that
    is NULL or has no letter, or a model without languages, gives ``und`` and 0.  Ties go to
    the first language in alphabetical order; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if known.languages:
                counts, letters = known.phrases(texts_of(batch))
                bits = counts * known.bits
                best = bits.argmin(1)
                names = [known.languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), letters.tolist())]
                odds = np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0)).sum(1)
                scores = np.where(letters > 0, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
