"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Each task indexes its codes by segment. Codes within distance m * (r + 1) - 1 of a query differ in at most r bits in one
of m segments. So the search looks up segments at radius 0, 1, 2, ... and ends once the k-th verified distance lies within
what is covered. The best k of all tasks are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BITS = 64
#: Queries that are sent to the tasks together, and codes that a task indexes together.
QUERY_ROWS, INDEX_ROWS = 100_000, 1_000_000


def sign_code(vector: Column | str) -> Column:
    """The signs of a vector's numbers as a long; null for vectors that are null or hold nulls or non-numbers.

    A vector of more than 64 numbers gives the signs of 64 fixed random projections of all of them.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    bit = lambda x, i: F.when(x.isNull() | F.isnan(x), None).when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    own = F.aggregate(F.transform(vector, bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    wide = F.size(vector) > BITS
    return F.when(wide, _projected_signs(F.when(wide, vector.cast("array<double>")))).otherwise(own)


@F.arrow_udf(LongType())
def _projected_signs(vectors: pa.Array) -> pa.Array:
    """Signs of 64 projections; null for null vectors and such as hold nulls or non-numbers."""
    codes = []
    for vector in vectors:
        x = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.array([np.nan])
        signs = x @ _directions(len(x)) > 0
        codes.append(None if np.isnan(x).any() else int(np.packbits(signs, bitorder="little").view(np.int64)[0]))
    return pa.array(codes, pa.int64())


@cache
def _directions(width: int) -> np.ndarray:
    # this generator's numbers are the same in every version of NumPy
    return np.random.RandomState(width).standard_normal((width, BITS))


class MultiIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        width = int(np.clip(np.log2(len(codes)), 4, 16))
        edges = np.linspace(0, BITS, -(-BITS // width) + 1).astype(int)
        self.segments = []
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            values = self._segment(codes, low, high)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange(2 ** (high - low) + 1))
            self.segments.append((low, high, order, starts))

    @staticmethod
    def _segment(codes: np.ndarray, low: int, high: int) -> np.ndarray:
        return ((codes >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes at most as far as the k-th nearest."""
        seen = np.zeros(len(self.codes), bool)
        for radius in range(BITS + 1):
            for low, high, order, starts in self.segments:
                if radius <= high - low:
                    keys = self._segment(code, low, high) ^ _flips(high - low, radius)
                    first, sizes = starts[keys], starts[keys + 1] - starts[keys]
                    at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                    seen[order[at]] = True
            rows = np.flatnonzero(seen)
            far = np.bitwise_count(self.codes[rows] ^ code).astype(np.int64)
            covered = len(self.segments) * (radius + 1) - 1
            if len(rows) == len(self.codes) or np.count_nonzero(far <= covered) >= k:
                break
        limit = np.partition(far, k - 1)[k - 1] if len(far) > k else BITS
        return rows[far <= limit], far[far <= limit]


_FLIPS: dict[tuple[int, int], np.ndarray] = {}


def _flips(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with ``radius`` of them set."""
    if (width, radius) not in _FLIPS:
        _FLIPS[width, radius] = np.array([sum(1 << i for i in c) for c in combinations(range(width), radius)], np.int64)
    return _FLIPS[width, radius]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The k nearest rows (query_id, rank, neighbor_id, distance) of each query, a query's own row included.

    Codes are longs of 64 bits. Equal distances rank by id. Rows without id or code are no neighbours and no queries;
    repeated rows of ``codes`` count each, repeated queries once. With fewer than k codes, all are returned.
    """
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("code")).dropna()
    codes, queries = pick(codes), pick(queries).dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    found = None
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        part = codes.mapInArrow(_search(asked, k), "query_id long, neighbor_id long, distance int")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "neighbor_id", "distance")


def _search(asked: pa.Table, k: int):
    ids = asked.column("id").to_numpy()
    wanted = asked.column("code").to_numpy().view(np.uint64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches):
            index, own = MultiIndex(part.column("code").to_numpy().view(np.uint64)), part.column("id").to_numpy()
            for query, code in zip(ids, wanted, strict=True):
                rows, far = index.nearest(code, k)
                best = np.lexsort((own[rows], far))[:k]
                columns = [np.full(len(best), query), own[rows[best]], far[best].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "neighbor_id", "distance"])

    return search


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= INDEX_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
