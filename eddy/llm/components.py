"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eddy.llm.groups import smallest_linked
from eddy.llm.shingles import mixed, unmixed
from eddy.session import stored


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch, replaced by as few that join the same nodes: all lead to the first node of a part."""
    for batch in batches:
        ends = np.stack([c.to_numpy() for c in batch.columns])
        nodes, at = np.unique(ends, return_inverse=True)
        at = at.reshape(ends.shape)
        root = smallest_linked(len(nodes), at[0], at[1])
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Thinned links between codes of the nodes. Codes are one to one, and their order has nothing to do with the ids'."""
    code = lambda c: pa.array(mixed(c.to_numpy().view(np.uint64)).view(np.int64))
    return _thinned(pa.RecordBatch.from_arrays([code(c) for c in batch.columns], ["a", "b"]) for batch in batches)


@F.arrow_udf(LongType())
def _node(codes: pa.Array) -> pa.Array:
    return pa.array(unmixed(codes.to_numpy().view(np.uint64)).view(np.int64))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) for each node of a link; component is the smallest node that links lead to.

    Each round lets every node take the name of its first neighbour in a random order, which shrinks the link table by a
    constant factor even for long chains. Links are thinned in the same order, so that a part which has become a star has
    its first node in the middle and is done in one more round. Links with a null end are left out.
    """
    ends = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
    apart = "a is not null and b is not null and a != b"
    rest = stored(ends.filter(apart).mapInArrow(_coded, "a long, b long").distinct(), "links")
    named = None
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("name")), "names")
        moved = rest.join(first, "a").select("b", F.col("name").alias("a2"))
        moved = moved.join(first.select(F.col("a").alias("b"), F.col("name").alias("b2")), "b")
        moved = moved.select(F.col("a2").alias("a"), F.col("b2").alias("b")).filter("a != b")
        rest = stored(moved.mapInArrow(_thinned, "a long, b long").distinct(), "links")
        if named is None:
            named = first.select(F.col("a").alias("node"), "name")
        else:
            step = first.select(F.col("a").alias("name"), F.col("name").alias("next"))
            named = named.join(step, "name", "left").select("node", F.coalesce("next", "name").alias("name"))
    if named is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = stored(named.select(_node("node").alias("node"), "name"), "named")
    least = named.groupBy("name").agg(F.min("node").alias("component"))
    return named.join(least, "name").select("node", "component")
