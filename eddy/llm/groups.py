"""Comparing the members of groups without gathering a large group in one task.

A candidate group (a hash bucket, a grid cell, a family of similar texts) may hold a large share of all rows.
:func:`in_pair_blocks` deals a group over as many blocks as its size asks for and forms one small group for every two
blocks, so each pair of members still meets exactly once or inside its own block. :func:`whole_groups` hands the
resulting groups to vectorised code inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored

#: Bits of the filter that goes to all executors before a join: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def likely_in(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``column`` is among ``keys``, and a few others: what need not be shuffled for a join goes beforehand.

    Keys are hashed to bits of a fixed number. The more keys there are, the more other rows stay; none that match go.
    """
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(spot(key)).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot(key))).alias("_bits"))
    place = F.bitmap_bit_position(spot(column)).cast("int")
    octet = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.join(F.broadcast(bits), F.bitmap_bucket_number(spot(column)) == F.col("_part"))
    return met.filter(F.getbit(octet, place.bitwiseAND(7)) == 1).drop("_part", "_bits")


def in_pair_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Rows of groups with at least two rows, under group keys that hold at most about ``2 * block_rows`` rows each.

    A group of n rows becomes k = ceil(n / block_rows) blocks by the hash of ``member``; a row is copied k times, once
    for each block that its own one meets. Group keys are longs. Columns ``own`` and ``other`` name a row's block and the
    one it meets there: rows p and q with own(q) = other(p) meet in no second group, so that pairs can be counted.
    """
    sizes = rows.groupBy(F.col(group).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    sizes = stored(sizes, "group-sizes")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    met = F.xxhash64("_key", F.least("own", "other"), F.greatest("own", "other"))
    return (
        likely_in(rows, group, sizes, "_key")
        .join(sizes.select("_key", blocks.alias("_blocks")), F.col(group) == F.col("_key"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn(group, F.when(F.col("_blocks") == 1, F.col("_key")).otherwise(met))
        .drop("_key", "_blocks")
    )


def dealt_by(rows: DataFrame, group: str) -> DataFrame:
    """Rows of one group side by side in one task."""
    return rows.repartition(group).sortWithinPartitions(group)


def whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``group``: tables that end where a group ends, with the row at which each group starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(group).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and (cut or held[-1].column(group)[-1].as_py() != keys[0]):
            yield _started(pa.Table.from_batches([*held, batch.slice(0, cut)]), group)
            held = []
        elif cut:
            yield _started(pa.Table.from_batches([batch.slice(0, cut)]), group)
        held.append(batch.slice(cut))
    if held:
        yield _started(pa.Table.from_batches(held), group)


def _started(table: pa.Table, group: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(group).to_numpy()
    return table, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def pairs_within(starts: np.ndarray, rows: int, most: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of rows in the same group, in portions of about ``most`` pairs."""
    ends = np.repeat(np.r_[starts[1:], rows], np.diff(np.r_[starts, rows]))
    partners = ends - np.arange(rows) - 1
    total = np.cumsum(partners)
    at = 0
    while at < rows:
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
        count = partners[at:to]
        left = np.repeat(np.arange(at, to), count)
        first = np.cumsum(count) - count
        yield left, left + 1 + np.arange(len(left)) - np.repeat(first, count)
        at = to


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while (new != (jumped := new[new])).any():
            new = jumped
        if (new == label).all():
            return label
        label = new
