"""Cut texts into pieces that byte-level tokenizers treat on their own, and remember each piece's value.

A byte-level tokenizer always starts a new word at a space that is followed by a
character other than white space.  Texts can therefore be cut there, each distinct
piece handled once, and the values strung together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time within a task; bounds the worker's memory.
SLICE_BYTES = 4 << 20


def blank(texts: pa.Array, at: int) -> np.ndarray:
    """Whether the character at ``at`` of each text is white space or lacks."""
    found = pc.utf8_slice_codeunits(texts, at, at + 1).dictionary_encode()
    kinds = np.array([not c or c.isspace() for c in found.dictionary.to_pylist()], bool)
    return kinds[found.indices.to_numpy()]


class PieceValues:
    """Values of text pieces, computed once for each distinct piece.

    ``compute`` maps an array of pieces to the array of their values.  The ``limit`` pieces
    seen last are remembered with their values; others are computed again when they recur.
    Pieces stay in Arrow arrays throughout, because there are too many of them for Python objects.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], limit: int = 300_000):
        self._compute, self._limit = compute, limit
        self._pieces = pa.array([], pa.string())
        self._values = compute(self._pieces)

    def of(self, texts: list[str]) -> Iterator[list]:
        """The values of each text's pieces, in order; an empty text has none."""
        values, which, ends = self.distinct(pa.array(texts, pa.string()))
        for start, end in zip([0, *ends], ends):
            yield values.take(pa.array(which[start:end])).to_pylist()

    def distinct(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The values of the distinct pieces, the place of every piece's value among them, and
        the number of pieces up to the end of each text.

        NULL counts as empty; an empty text has no pieces.
        """
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        bounds = lists.offsets.to_numpy()
        starts = bounds[:-1]
        coded = lists.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy().copy()
        # White space after a space belongs to the piece before it.
        glued = blank(words, 0)[codes]
        glued[starts] = False
        firsts = words.take(pa.array(codes[starts]))  # no space before them
        pieces = pa.concat_arrays([pc.binary_join_element_wise("", words, " "), firsts])
        codes[starts] = np.arange(len(words), len(pieces))
        if glued.any():
            begins = np.flatnonzero(~glued)
            sizes = np.diff(begins, append=len(codes))
            parts = pieces.take(pa.array(codes[np.repeat(sizes > 1, sizes)]))
            ends = np.cumsum(sizes[sizes > 1])
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), parts), "")
            codes[begins[sizes > 1]] = np.arange(len(pieces), len(pieces) + len(joined))
            pieces = pa.concat_arrays([pieces, joined])
        kept = ~glued & (pc.binary_length(pieces).to_numpy() > 0)[codes]
        codes = codes[kept]
        used = np.zeros(len(pieces), bool)
        used[codes] = True
        distinct = pieces.filter(pa.array(used)).dictionary_encode()
        which = distinct.indices.to_numpy()[(np.cumsum(used) - 1)[codes]]
        return self._look_up(distinct.dictionary), which, np.append(0, np.cumsum(kept))[bounds[1:]]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        at = pc.fill_null(pc.index_in(pieces, value_set=self._pieces), -1).to_numpy().copy()
        new = at < 0
        others = np.ones(len(self._pieces), bool)
        others[at[~new]] = False
        at[new] = np.arange(len(others), len(others) + new.sum())
        computed = self._compute(pieces.filter(pa.array(new)))
        values = pa.concat_arrays([self._values, computed]).take(pa.array(at))
        keep = pa.array(others)
        self._pieces = pa.concat_arrays([pieces, self._pieces.filter(keep)])[: self._limit]
        self._values = pa.concat_arrays([values, self._values.filter(keep)])[: self._limit]
        return values


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``limit`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        at = size = 0
        for i, n in enumerate(pc.binary_length(column).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(at, i - at)
                at, size = i, 0
            size += n or 0
        if at < batch.num_rows:
            yield batch.slice(at)


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The batch's texts; NULL counts as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
