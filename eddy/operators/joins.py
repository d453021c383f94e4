"""Joins: equi-joins inside a tumbling window, and as-of lookups of the latest rule before each event.

The as-of join is a tagged union of events and rules in one time order followed by a running "last rule"
scan, so it needs no range predicate, never pairs an event with more than one rule, and stays parallel even
when one key (or no key at all) covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import Running, running, time_bucket


def window_join(
    left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, size: str, on: list[str]
) -> DataFrame:
    """Inner equi-join of rows that share ``on`` and fall in the same epoch-aligned window of ``size``.

    The window start becomes part of the join key, so the shuffle is on (keys, window) and AQE can split a
    skewed key; all pairs per key and window are returned. Output keeps ``window_start``.
    """
    lw = left.withColumn("window_start", F.window(left_ts, size).start)
    rw = right.withColumn("window_start", F.window(right_ts, size).start)
    return lw.join(rw, on=["window_start", *on], how="inner")


def asof_latest(
    events: DataFrame,
    rules: DataFrame,
    event_ts: str,
    rule_ts: str,
    rule_order: str,
    value: str,
    event_key: str | None = None,
    rule_key: str | None = None,
    event_order: str | None = None,
    name: str = "rule_value",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Attach to each event the ``value`` of the latest rule at or before its time.

    Rules at the same instant as an event apply; among rules at one instant the greatest ``rule_order`` wins.
    With keys, only rules of the event's key count (exact equality). Events with no earlier rule get null.
    """
    keyed = event_key is not None
    ev = events.withColumns(
        {
            "__t": F.col(event_ts),
            "__tag": F.lit(1),
            "__o": F.col(event_order) if event_order else F.lit(0).cast("long"),
            "__rule": F.lit(None).cast(rules.schema[value].dataType),
        }
    )
    if keyed:
        ev = ev.withColumn("__key", F.col(event_key))
    rl = rules.select(
        *([F.col(rule_key).alias("__key")] if keyed else []),
        F.col(rule_ts).alias("__t"),
        F.lit(0).alias("__tag"),
        F.col(rule_order).cast("long").alias("__o"),
        F.col(value).alias("__rule"),
    )
    for c in ev.columns:
        if c not in rl.columns:
            rl = rl.withColumn(c, F.lit(None).cast(ev.schema[c].dataType))
    both = ev.unionByName(rl.select(*ev.columns))
    keys = ["__key"] if keyed else []
    scanned = running(
        both, keys, ["__t", "__tag", "__o"], time_bucket("__t", bucket_seconds),
        [Running(name, "last", F.col("__rule"))],
    )
    return scanned.filter(F.col("__tag") == 1).drop("__t", "__tag", "__o", "__rule", *keys)
