"""Similarity join of embeddings by a subspace pigeonhole.

Unit vectors with cosine c lie at squared distance 2 - 2c. After a rotation, which spreads a difference evenly, the
coordinates are cut into blocks. If two vectors are close, then in at least one block their squared distance is at most
that block's share of the budget. Each block is joined on a grid over two of its coordinates, where a copy of the whole
vector in single bytes already rules out most pairs that are close in that block alone.

The union of what the blocks find makes families, in which all links are confirmed on the original numbers in double
precision. A vector's links are counted where they are found; what leaves a task is a row for each vector, not for each
pair, so thousands of near copies of one vector do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.groups import dealt_by, in_pair_blocks, smallest_linked, whole_groups
from eddy.llm.shingles import mixed
from eddy.session import stored

BLOCK_DIMS, BLOCK_ROWS = 8, 1000


def linked_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """One row (id_col, n_links, component_id, kept) for each vector.

    n_links counts the other rows with the same label and at least the given cosine; component_id is the smallest id that
    links lead to. Vectors that are null, empty, zero or hold null or non-finite numbers, and rows without a label or id,
    link with nothing. Vectors of different lengths never link. Equal vectors are compared once and counted each.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    valid = F.coalesce(finite & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    rows = rows.withColumn("label", F.when(valid, F.col("label")))
    classes = rows.filter("label is not null").groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "vector-classes")
    links = stored(_confirmed(components(_candidates(classes, cosine), "a", "b"), classes, cosine), "vector-links")
    others = links.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    joined = components(links, "a", "b").withColumnRenamed("node", "rep")
    found = classes.join(others, "rep", "left").join(joined, "rep", "left")
    found = found.select("label", "vector", "rep", "component", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (
        rows.join(found, ["label", "vector"], "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "rep", "id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col(id_col))
    )


def _candidates(classes: DataFrame, cosine: float) -> DataFrame:
    """As few links as join all classes with one label that are close in some block and may be close as a whole."""

    def share(blocks: int) -> float:
        return (2 - 2 * cosine) / blocks + 1e-6  # for rounding to single precision

    def in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            labels = batch.column("label").to_numpy().view(np.uint64)
            ids = batch.column("rep").to_numpy()
            for dims in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dims)
                x = np.array(lists.take(pa.array(own)).flatten()).reshape(-1, dims)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True) @ np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]
                blocks = max(1, dims // BLOCK_DIMS)
                radius = share(blocks) ** 0.5
                whole = np.rint(x * 127).astype(np.int8)
                for b, at in enumerate(np.array_split(np.arange(dims), blocks)):
                    part = x[:, at]
                    # vectors within the radius touch a common cell if each reaches half of it to both sides
                    low, high = (np.floor((part[:, :2] + side * radius / 2) / (2 * radius)).astype(np.int64) for side in (-1, 1))
                    for moved in np.ndindex(*[2] * low.shape[1]):
                        here = np.where(np.array(moved, bool), high, low)
                        new = ~((low == high) & np.array(moved, bool)).any(axis=1)
                        cell = labels[own] + np.uint64(b + 1000 * dims)
                        for c in here.T:
                            cell = mixed(cell) + c.view(np.uint64)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(mixed(cell).view(np.int64)[new]),
                                pa.array(ids[own][new]),
                                pa.array([p.tobytes() for p in part[new].astype(np.float32)], pa.binary()),
                                pa.array([p.tobytes() for p in whole[new]], pa.binary()),
                            ],
                            ["cell", "rep", "part", "whole"],
                        )

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "cell"):
            ids, parts, wholes = table.column("rep").to_numpy(), table.column("part").to_pylist(), table.column("whole").to_pylist()
            for at, to in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
                dims = len(wholes[at])
                part = np.frombuffer(b"".join(parts[at:to]), np.float32).reshape(to - at, -1)
                whole = np.frombuffer(b"".join(wholes[at:to]), np.int8).reshape(to - at, -1).astype(np.float32) / 127
                # rounding moves each of two vectors by half a step in every coordinate at most
                most = ((2 - 2 * cosine) ** 0.5 + dims**0.5 / 127 + 1e-3) ** 2
                i, j = np.nonzero((_squares(part) <= share(max(1, dims // BLOCK_DIMS))) & (_squares(whole) <= most))
                root = smallest_linked(to - at, i, j)
                moved = np.flatnonzero(root != np.arange(to - at))
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at:to][moved]), pa.array(ids[at:to][root[moved]])], ["a", "b"])

    cells = classes.select(F.xxhash64("label").alias("label"), "vector", "rep").mapInArrow(in_cells, "cell long, rep long, part binary, whole binary")
    met = in_pair_blocks(cells, "cell", "rep", BLOCK_ROWS).drop("own", "other")
    return dealt_by(met, "cell").mapInArrow(near, "a long, b long")


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances of all rows from each other."""
    square = (x * x).sum(axis=1)
    return square[:, None] + square - 2 * x @ x.T


def _confirmed(families: DataFrame, classes: DataFrame, cosine: float) -> DataFrame:
    """Rows (a, b, n): class a has n links to vectors of other classes, and they lead to class b."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "family"):
            for at, to in zip(starts.tolist(), [*starts[1:].tolist(), len(table)], strict=True):
                rows = table.slice(at, to - at).combine_chunks()
                ids, copies, own, other = (rows.column(c).to_numpy() for c in ("rep", "copies", "own", "other"))
                x = np.stack(rows.column("vector").to_numpy())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                square = (x * x).sum(axis=1)
                linked = (x @ x.T / np.sqrt(np.outer(square, square)) >= cosine) & (other[:, None] == own)
                np.fill_diagonal(linked, False)
                root = smallest_linked(len(ids), *np.nonzero(linked))
                n = linked @ copies
                found = np.flatnonzero(n)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(n[found])], ["a", "b", "n"])

    # hashes put vectors of one label and length into a cell; the key makes that certain
    family = F.xxhash64("component", "label", F.size("vector")).alias("family")
    members = stored(classes.join(families, F.col("rep") == F.col("node")).select(family, "rep", "vector", "copies"), "vector-families")
    return dealt_by(in_pair_blocks(members, "family", "rep", BLOCK_ROWS), "family").mapInArrow(link, "a long, b long, n long")
