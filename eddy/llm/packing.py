"""Packing tokenised documents into fixed windows by the sum-of-squares rule, in one pass without a shuffle.

Each task reads its documents in order. A document's whole windows are filled at once; its rest goes to the fill level
that leaves the smallest sum of squared counts of partly filled windows, which keeps every level in supply for sizes to
come. The counts by level are one array. When a task ends, or holds too many open windows, it cuts the pieces of the
emptiest to fill up the fullest, so at most one window of each task has padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.chunks import ChunkTable, bound_batches, portions, release_unused, split_on_spaces

#: Open windows that a task holds in memory, with their ids.
MOST_OPEN = 2048
#: Windows whose pieces leave a task together.
WRITTEN_AT_ONCE = 64


class Piece(NamedTuple):
    """Ids of a document from ``start`` on."""

    doc: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class SumOfSquares:
    """Open windows by fill level. Methods return the windows that are complete, each a list of pieces."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, size: int) -> int:
        """The level whose window takes ``size`` ids at the lowest sum of squared counts; 0 opens one. Ties: the fullest."""
        counts, full = self.counts, self.window - size
        # moving a window from level h to h + size changes the sum by 2 * (counts[h + size] - counts[h]) + 2
        change = 2 * (counts[size : self.window + 1] - counts[: full + 1]) + 2
        change[full] -= 1
        change[counts[: full + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1
        return full - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
            # a slice would keep the whole document in memory for as long as its window is open
            piece = piece._replace(ids=piece.ids.copy()) if len(piece.ids) < self.window else piece
        size = len(piece.ids)
        if size:
            level = self.level_for(size)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.counts[level] -= 1
            pieces.append(piece)
            if level + size == self.window:
                yield pieces
            else:
                self.open[level + size].append(pieces)
                self.counts[level + size] += 1
        if self.counts.sum() > MOST_OPEN:
            yield from self.settle()

    def settle(self) -> Iterator[list[Piece]]:
        """Complete all open windows but one by moving ids from the emptiest to the fullest, and return them all."""
        rest = [[level, pieces] for level in sorted(self.open, reverse=True) for pieces in self.open[level]]
        self.open.clear()
        self.counts[:] = 0
        at = 0
        while at < len(rest):
            level, pieces = rest[at]
            while level < self.window and at < len(rest) - 1:
                moved = rest[-1][1].pop()
                if len(moved.ids) > self.window - level:
                    moved, left = moved.cut(self.window - level)
                    rest[-1][1].append(left)
                pieces.append(moved)
                level += len(moved.ids)
                if not rest[-1][1]:
                    rest.pop()
            yield pieces
            at += 1


#: Words of letters that are encoded as one text.
SIDE_BY_SIDE = 200
#: Marks that a tokenizer may split from the letter or digit before them.
MARKED = r"([0-9A-Za-z])([.,;:!?])"


@cache
def _word_table(tokenizer: str) -> tuple[ChunkTable, bool]:
    """The tokenizer's table of words, and whether it always splits marks from the letters and digits before them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    suffix = getattr(library.model, "end_of_word_suffix", None)
    vocabulary = library.get_vocab()
    last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    last[[i for word, i in vocabulary.items() if suffix and word.endswith(suffix)]] = True
    del vocabulary

    def each(words: list[str]) -> list[list[int]]:
        return [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]

    def encode(words: list[str]) -> list[list[int]]:
        """Ids of each word. Words of letters only are encoded side by side, and told apart by the ids that end a word."""
        if not suffix:
            return each(words)
        letters = [w for w in words if w.isalpha()]
        groups = [letters[i : i + SIDE_BY_SIDE] for i in range(0, len(letters), SIDE_BY_SIDE)]
        found = []
        for group, ids in zip(groups, each([" ".join(g) for g in groups]), strict=True):
            ends = (np.flatnonzero(last[ids]) + 1).tolist()
            # a word that the tokenizer splits has several ends
            found += [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) == len(group) else each(group)
        plain, rest = iter(found), iter(each([w for w in words if not w.isalpha()]))
        return [next(plain if w.isalpha() else rest) for w in words]

    splitter = library.pre_tokenizer
    return ChunkTable(encode), splitter is not None and len(splitter.pre_tokenize_str("a.b,0;c:d!e?")) == 12


_PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", window: int = 4096) -> DataFrame:
    """Pieces (id_col, start, length, ids, doc_tokens, sequence_id, offset) of all documents, packed into windows.

    The tokenizer must split words at white space and drop it. Each document's ids end with ``end_id``; a null or empty
    text has only that one. start counts the document's ids before the piece, offset those before it in its sequence.
    ids are unsigned little-endian 32-bit numbers, as training jobs map them. Ids of documents are passed on as they are,
    null and repeated ones included. Sequence ids are unique but not gapless.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    kind = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, (table, splits_marks) = SumOfSquares(window), _word_table(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        arrow_type = None

        def rows(windows: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            types = [arrow_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        def complete() -> Iterator[list[Piece]]:
            nonlocal arrow_type
            for batch in batches:
                arrow_type = batch.column(0).type
                keys = iter(batch.column(0).to_pylist())
                for texts in portions(batch.column(1)):
                    release_unused()
                    if splits_marks:  # "word" and "word," then share a row of the table
                        texts = pc.replace_substring_regex(texts, MARKED, r"\1 \2")
                    ids, at = table.ids(*split_on_spaces(pc.replace_substring(texts, "\n", " ")))
                    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                        yield from packer.add(Piece(next(keys), 0, b - a + 1, np.append(ids[a:b], np.int32(end_id))))
            release_unused()
            yield from packer.settle()

        yield from map(rows, batched(complete(), WRITTEN_AT_ONCE))

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, f"`{id_col}` {kind.simpleString()}, {_PIECES}")
