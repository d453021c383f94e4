"""Skew-safe running aggregates: the batch form of keyed running state.

A running aggregate per key in a total order is a window ``partitionBy(key).orderBy(order)``. Spark runs each
window partition in one task, so a key holding a third of the rows (or no key at all) would serialise the job.
:func:`running` splits each key's sequence into buckets of the order column and computes:

1. the aggregate inside each ``(key, bucket)`` with an ordinary window (bounded task size), and
2. one summary row per ``(key, bucket)``, whose prefix over earlier buckets is the offset carried in.

Both steps are associative folds (count, sum, max, min, last non-null), so the combined value equals the
single-window result while no task ever holds more than one bucket of one key. The summary table has one row
per bucket, so its own window is small, and AQE broadcasts it to the join when it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("count", "sum", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``value`` over the frame.

    ``inclusive`` frames end at the current row; exclusive ones end just before it.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def id_bucket(col: str | Column, width: int = 1 << 16) -> Column:
    """Bucket of an integer order column: consecutive ranges of ``width`` values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def time_bucket(col: str | Column, seconds: int = 60) -> Column:
    """Bucket of a timestamp order column: epoch-aligned ranges of ``seconds``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def _in_bucket(kind: str, v: Column, w) -> Column:
    if kind == "count":
        return F.count(v).over(w)
    if kind == "sum":
        return F.sum(v).over(w)
    if kind == "max":
        return F.max(v).over(w)
    if kind == "min":
        return F.min(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _bucket_summary(kind: str, v: Column, order_key: Column) -> Column:
    if kind == "count":
        return F.count(v)
    if kind == "sum":
        return F.sum(v)
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    return F.max_by(v, F.when(v.isNotNull(), order_key))


def _carried(kind: str, s: Column, w) -> Column:
    if kind in ("count", "sum"):
        return F.sum(s).over(w)
    if kind == "max":
        return F.max(s).over(w)
    if kind == "min":
        return F.min(s).over(w)
    return F.last(s, ignorenulls=True).over(w)


def _combine(kind: str, inside: Column, carried: Column) -> Column:
    if kind == "count":
        return inside + F.coalesce(carried, F.lit(0))
    if kind == "sum":
        return F.when(inside.isNull() & carried.isNull(), F.lit(None)).otherwise(
            F.coalesce(inside, F.lit(0)) + F.coalesce(carried, F.lit(0))
        )
    if kind == "max":
        return F.greatest(inside, carried)
    if kind == "min":
        return F.least(inside, carried)
    return F.coalesce(inside, carried)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    specs: list[Running],
) -> DataFrame:
    """Add one column per :class:`Running` spec, computed per ``keys`` in ``order`` (which must be total).

    ``bucket`` must be non-decreasing in ``order`` within a key (see :func:`id_bucket`, :func:`time_bucket`).
    With ``keys=[]`` the whole table is one sequence and still runs in parallel, one task per bucket.
    """
    for s in specs:
        if s.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {s.kind!r}")
    b = "__bucket"
    vals = {f"__v{i}": s.value for i, s in enumerate(specs)}
    staged = df.withColumn(b, bucket).withColumns(vals)

    part = [*keys, b]
    w_in = Window.partitionBy(*part).orderBy(*order)
    inside = {}
    for i, s in enumerate(specs):
        frame = w_in.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        inside[f"__in{i}"] = _in_bucket(s.kind, F.col(f"__v{i}"), frame)
    scanned = staged.withColumns(inside)

    order_key = F.struct(*[F.col(c) for c in order])
    summary = staged.groupBy(*part).agg(
        *[_bucket_summary(s.kind, F.col(f"__v{i}"), order_key).alias(f"__s{i}") for i, s in enumerate(specs)]
    )
    w_prior = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(b)
    w_prior = w_prior.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *[F.col(k).alias(f"__k{j}") for j, k in enumerate(keys)],
        F.col(b).alias("__ob"),
        *[_carried(s.kind, F.col(f"__s{i}"), w_prior).alias(f"__c{i}") for i, s in enumerate(specs)],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k{j}")) for j, k in enumerate(keys)] + [F.col(b) == F.col("__ob")]
    joined = scanned.join(offsets, on=cond, how="left")
    out = joined.withColumns(
        {s.name: _combine(s.kind, F.col(f"__in{i}"), F.col(f"__c{i}")) for i, s in enumerate(specs)}
    )
    drop = [b, "__ob", *vals, *inside, *[f"__k{j}" for j in range(len(keys))], *[f"__c{i}" for i in range(len(specs))]]
    return out.drop(*drop)


def since_mark(df: DataFrame, keys: list[str], order: list[str], bucket: Column, mark: Column, sums: dict[str, Column],
               opening: dict[str, float] | None = None) -> DataFrame:
    """Add sums over the earlier rows back to the last marked one, which counts too, or back to the key's first row.

    ``sums`` maps each new column to the numbers that it adds up; without any it is 0. ``opening`` gives what was summed
    before the first row, for a sequence that goes on from an earlier batch. Only sums since the last mark are ever added, so
    no precision is lost on long sequences. As in :func:`running`, a task holds one bucket of one key.
    """
    b, opening = "__bucket", opening or {}
    part = [*keys, b]
    rows = Window.partitionBy(*part).orderBy(*order)
    stretch = Window.partitionBy(*part, "__marks").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = df.withColumns({b: bucket, "__mark": F.coalesce(mark, F.lit(False)).cast("int")})
    inside = inside.withColumns({f"__v_{n}": F.coalesce(v, F.lit(0)) for n, v in sums.items()})
    inside = inside.withColumn("__marks", F.sum("__mark").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    inside = inside.withColumns({f"__s_{n}": F.sum(f"__v_{n}").over(stretch) for n in sums})

    # what each bucket leaves open, added up since the last bucket with a mark
    position = F.struct(*order)
    ends = inside.groupBy(*part).agg(F.max("__marks").alias("__any"), *[F.max_by(f"__s_{n}", position).alias(f"__e_{n}") for n in sums])
    buckets = Window.partitionBy(*keys).orderBy(b)
    before = buckets.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("__run", F.count(F.when(F.col("__any") > 0, 1)).over(buckets))
    open_run = Window.partitionBy(*keys, "__run").orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumns({f"__o_{n}": F.sum(f"__e_{n}").over(open_run) + F.when(F.col("__run") == 0, F.lit(opening.get(n, 0))).otherwise(0) for n in sums})
    carried = ends.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(b).alias("__ob"),
                          *[F.coalesce(F.last(f"__o_{n}").over(before), F.lit(opening.get(n, 0))).alias(f"__c_{n}") for n in sums])

    same = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [F.col(b).eqNullSafe(F.col("__ob"))]
    inside = inside.withColumns({"__open": F.col("__marks") - F.col("__mark") == 0, **{f"__p_{n}": F.coalesce(F.lag(f"__s_{n}").over(rows), F.lit(0)) for n in sums}})
    joined = inside.join(carried, on=same, how="left")
    return joined.select(*df.columns, *[(F.col(f"__p_{n}") + F.when(F.col("__open"), F.col(f"__c_{n}")).otherwise(0)).alias(n) for n in sums])
