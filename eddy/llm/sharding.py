"""Weighted rendezvous hashing of stable record keys, with gapless positions inside each shard."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.names import free_name

#: Rows that one task numbers at a time.
BLOCK_ROWS = 20_000


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard (0 for the first weight) that wins the key's draw; a shard wins in proportion to its weight.

    Only the key and the weights decide. A further shard takes rows from the others and moves none between them. All rows
    whose key is null are in one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")
    draw = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + 0.5) / F.lit(2.0**53)
    bids = [F.struct((-F.lit(float(w)) / F.ln(draw(i))).alias("bid"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def sharded(rows: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with their shard and their position in it, counted from 0 without gaps.

    Existing columns of these two names are replaced. A shard is numbered in blocks: each block's rows in key order, after
    the rows of the blocks before it. Repeated rows keep a slot each.
    """
    blocks = max(1, math.ceil(rows.count() / (BLOCK_ROWS * len(weights))))
    placed = rows.drop(slot).withColumn(shard, rendezvous_shard(key, weights))
    block, within, size, of, of_shard, before = (free_name(placed, c) for c in ("block", "within", "size", "of", "of_shard", "before"))
    placed = placed.withColumn(block, F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int"))
    sizes = placed.groupBy(F.col(shard).alias(of_shard), F.col(block).alias(of)).agg(F.count(F.lit(1)).alias(size))
    sizes = sizes.select(of_shard, of, (F.sum(size).over(Window.partitionBy(of_shard).orderBy(of)) - F.col(size)).alias(before))
    numbered = placed.withColumn(within, F.row_number().over(Window.partitionBy(shard, block).orderBy(key)) - 1)
    numbered = numbered.join(sizes, (F.col(shard) == F.col(of_shard)) & (F.col(block) == F.col(of)))
    return numbered.withColumn(slot, F.col(before) + F.col(within)).drop(of_shard, of, block, before, within)
