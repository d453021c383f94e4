"""A table of distinct text chunks and their token ids.

Where no token can span the gap between two chunks, a text's ids are its chunks' ids side by side. Most chunks are words
that come again and again, so each distinct one is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Characters of distinct chunks that a table keeps, with 64 for each chunk's own cost; then those that came only once go.
TABLE_CHARS = 32_000_000
ENCODED_AT_ONCE, JOINED_AT_ONCE = 4000, 50_000
#: The session setting for how much text a Python worker gets at once, and its value here.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of a few megabytes, however long they are, unless the session sets a size."""
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)


def release_unused() -> None:
    """Give back the memory that Arrow has freed but keeps, even while its worker waits or runs other tasks."""
    pa.default_memory_pool().release_unused()


class ChunkTable:
    """Token ids of distinct chunks; ``encode`` gives the ids of each chunk in a list."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._chunks = pa.array([], pa.large_string())
        self._chars = 0
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int32)

    def _drop_rare(self) -> None:
        """Keep the chunks that came again since the last time, or none if they fill half of the table."""
        kept, sizes = self._uses > 1, np.diff(self._ends)
        costs = pc.binary_length(self._chunks).to_numpy() + 64
        if costs[kept].sum() > TABLE_CHARS // 2:
            kept[:] = False
        self._chunks = self._chunks.filter(pa.array(kept))
        self._chars = int(costs[kept].sum())
        self._ids = self._ids[np.repeat(kept, sizes)]
        self._ends = np.r_[0, np.cumsum(sizes[kept])]
        self._uses = np.ones(len(self._chunks), np.int32)

    def _rows_of(self, chunks: pa.Array) -> np.ndarray:
        """The table's rows of distinct chunks; new ones are added."""
        known = pc.index_in(chunks, value_set=self._chunks)
        rows = pc.fill_null(known, -1).to_numpy().astype(np.int64)
        if known.null_count:
            new = chunks.filter(known.is_null())
            self._chars += pc.sum(pc.binary_length(new)).as_py() + 64 * len(new)
            if self._chars > TABLE_CHARS and len(self._chunks):
                self._drop_rare()
                return self._rows_of(chunks)
            ids, sizes = [self._ids], []
            for at in range(0, len(new), ENCODED_AT_ONCE):
                found = self._encode(new.slice(at, ENCODED_AT_ONCE).to_pylist())
                sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(sizes[-1].sum())))
            rows[rows < 0] = np.arange(len(self._chunks), len(self._chunks) + len(new))
            self._chunks = pa.concat_arrays([self._chunks, new])
            self._ids = np.concatenate(ids)
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(sizes))])
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int32)])
        self._uses[rows] += 1
        return rows

    def ids(self, chunks: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts made of ``chunks[bounds[i]:bounds[i + 1]]``, side by side, and where each text's ids start."""
        coded = chunks.dictionary_encode()
        rows = self._rows_of(coded.dictionary.cast(pa.large_string()))[coded.indices.to_numpy()]
        first, sizes = self._ends[rows], self._ends[rows + 1] - self._ends[rows]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = np.empty(ends[-1], np.int32)
        # in parts, as the places of ids take several times their memory
        for a in range(0, len(rows), JOINED_AT_ONCE):
            b = min(a + JOINED_AT_ONCE, len(rows))
            at = np.arange(ends[a], ends[b]) + np.repeat(first[a:b] - ends[a:b], sizes[a:b])
            ids[ends[a] : ends[b]] = self._ids[at]
        return ids, ends[bounds]


def portions(texts: pa.Array, most_bytes: int = 2_000_000) -> list[pa.Array]:
    """A string array in slices of about ``most_bytes``; null becomes empty, and a longer text has a slice of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    out, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, side="right")))
        out.append(texts.slice(at, to - at))
        at = to
    return out


def split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What lies between single spaces, flat, and where each text's parts start."""
    parts = pc.split_pattern(texts, " ")
    return parts.flatten(), np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy())]
