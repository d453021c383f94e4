"""SentencePiece encoding and decoding of whole texts as column functions.

With a model whose pieces hold the white-space marker only at their start, a text can be cut before each run of markers
without changing its segmentation. Each distinct marked word is then segmented once per task and its ids are joined back
by position (:mod:`eddy.llm.chunks`). Results equal those of the library on the whole text.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from eddy.llm.chunks import ChunkTable, portions, split_on_spaces

MARK = "▁"


@cache
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@cache
def _table(model: bytes) -> ChunkTable:
    library = _processor(model)
    lone = [library.piece_to_id(MARK)]

    def encode(chunks: list[str]) -> list[list[int]]:
        found = library.encode(chunks, num_threads=1)
        return [lone if c == MARK else f for c, f in zip(chunks, found, strict=True)]

    return ChunkTable(encode)


def splits_at_words(model: bytes) -> bool:
    """Whether texts may be cut before markers: no piece has one after another character, and white space is kept."""
    library = _processor(model)
    pieces = map(library.id_to_piece, range(library.get_piece_size()))
    kept = "".join(library.encode(" a  b ", out_type=str)) == f"{MARK}{MARK}a{MARK}{MARK}b{MARK}"
    return kept and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each run of spaces, without the run's first space, and where each text's parts start.

    A single space at a text's end becomes the marker, for nothing would be left of it.
    """
    parts, bounds = split_on_spaces(pc.replace_substring(texts, MARK, " "))
    size = pc.binary_length(parts).to_numpy(zero_copy_only=False)
    if size.all():
        return parts, bounds
    last = np.zeros(len(parts), bool)
    last[bounds[1:] - 1] = True
    only = np.zeros(len(parts), bool)
    only[bounds[:-1][np.diff(bounds) == 1]] = True
    keep = (size > 0) | last
    # empty parts stand for spaces that belong to the next part kept
    before = np.r_[-1, np.flatnonzero(keep)]
    spaces = np.diff(before) - 1
    kept = parts.filter(pa.array(keep))
    lone = (size == 0)[keep] & (spaces == 0) & ~only[keep]
    kept = pc.binary_join_element_wise(pc.binary_repeat(pa.scalar(" ", kept.type), pa.array(spaces)), kept, pa.scalar("", kept.type))
    kept = pc.if_else(pa.array(lone), pa.scalar(MARK, kept.type), kept)
    return kept, np.r_[0, np.cumsum(keep)][bounds]


def encoded(text: Column | str, model_file: str) -> Column:
    """The ids of a text, without begin and end ids, as array<int>; null counts as empty and has none."""
    with open(model_file, "rb") as f:
        model = f.read()
    by_word = splits_at_words(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = [], [np.zeros(1, np.int64)]
        for part in portions(texts):
            if by_word:
                found, at = _table(model).ids(*marked_words(part))
            else:
                whole = [np.array(x, np.int32) for x in _processor(model).encode(part.to_pylist(), num_threads=1)]
                found, at = np.concatenate(whole), np.r_[0, np.cumsum([len(x) for x in whole])]
            ids.append(found)
            ends.append(ends[-1][-1] + at[1:])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)]), pa.int32()))

    return encode(text)


def decoded(ids: Column | str, model_file: str) -> Column:
    """The text that ids stand for; null ids give null."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        flat, known = pc.fill_null(ids.flatten(), 0).to_numpy(), ids.is_valid().to_pylist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        each = np.split(flat, ends[:-1])
        return pa.array([_processor(model).decode(x.tolist()) if k else None for x, k in zip(each, known, strict=True)], pa.string())

    return decode(ids)
