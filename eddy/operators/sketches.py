"""Count-min sketch of item frequencies, built and queried with DataFrame operations.

The sketch is ``depth`` rows of ``width`` counters. Every occurrence adds one to one counter per row, chosen by
a seeded hash; an item's estimate is its smallest counter. Estimates never undercount and, with probability
at least ``1 - delta``, overcount by at most ``eps`` times the number of occurrences. Building it is a
``groupBy(row, bucket)`` whose map-side partial step keeps at most depth * width counters per task, so the
shuffle is bounded by the sketch size, not the data; the sketch table itself has a fixed size bound and is
broadcast to answer the lookups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(width, depth) for additive error ``eps`` (a share of all occurrences) with confidence 1 - delta."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _buckets(items: DataFrame, col: str, width: int, depth: int, seed: int) -> DataFrame:
    rows = items.select(F.col(col).alias("item"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn("bucket", F.pmod(F.xxhash64(F.col("item"), F.col("row") + F.lit(seed)), F.lit(width)))


def count_min(items: DataFrame, col: str, eps: float = 0.001, delta: float = 0.01, seed: int = 17) -> DataFrame:
    """The sketch: (row, bucket, count) for every non-empty counter."""
    width, depth = sketch_shape(eps, delta)
    return _buckets(items.filter(F.col(col).isNotNull()), col, width, depth, seed).groupBy("row", "bucket").agg(
        F.count(F.lit(1)).alias("count")
    )


def estimate_counts(items: DataFrame, col: str, eps: float = 0.001, delta: float = 0.01, seed: int = 17,
                    name: str = "est_count") -> DataFrame:
    """One row per distinct item with its count-min estimate."""
    width, depth = sketch_shape(eps, delta)
    sketch = count_min(items, col, eps, delta, seed)
    distinct = items.filter(F.col(col).isNotNull()).select(col).distinct()
    probes = _buckets(distinct, col, width, depth, seed)
    looked = probes.join(F.broadcast(sketch), ["row", "bucket"], "inner")
    return looked.groupBy(F.col("item").alias(col)).agg(F.min("count").alias(name))
