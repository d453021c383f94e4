"""Keyed running state in batch form: one output row per input row, as the record-at-a-time jobs emit.

Every operator takes the key columns, a total ``order`` and a ``bucket`` Column that is non-decreasing in that
order (see :mod:`eddy.operators.scan`); none of them runs an unpartitioned or key-only window over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import Running, running, since_mark


def running_count(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "running_count") -> DataFrame:
    """Occurrences of the key so far, the current row included."""
    return running(df, keys, order, bucket, [Running(name, "count", F.lit(1))])


def running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, name: str = "total") -> DataFrame:
    """Cumulative sum of ``value`` per key, the current row included."""
    return running(df, keys, order, bucket, [Running(name, "sum", F.col(value))])


def running_average(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, name: str = "avg_value") -> DataFrame:
    """Cumulative mean of ``value`` per key, the current row included."""
    out = running(
        df,
        keys,
        order,
        bucket,
        [Running("__rs", "sum", F.col(value).cast("double")), Running("__rc", "count", F.col(value))],
    )
    return out.withColumn(name, F.try_divide(F.col("__rs"), F.col("__rc"))).drop("__rs", "__rc")


def running_max_first(
    df: DataFrame, keys: list[str], order: str, bucket: Column, value: str, label: str,
    max_name: str = "max_value", label_name: str = "label_of_max",
) -> DataFrame:
    """Highest ``value`` so far per key and the ``label`` of the earliest row that reached it.

    One scan of a struct maximum: (value, -order) picks the highest value and, among equals, the earliest row.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("o"), F.col(label).alias("l"))
    out = running(df, keys, [order], bucket, [Running("__best", "max", F.when(F.col(value).isNotNull(), best))])
    return out.withColumns({max_name: F.col("__best.v"), label_name: F.col("__best.l")}).drop("__best")


def rows_since_breach(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, breach: Column, name: str = "rows_since"
) -> DataFrame:
    """Breach rows only, each with the number of non-breach rows since the previous breach (or the start)."""
    counted = since_mark(df.withColumn("__breach", breach), keys, order, bucket, F.col("__breach"),
                         {name: F.when(F.col("__breach"), 0).otherwise(1).cast("long")})
    return counted.filter("__breach").drop("__breach")


def count_blocks(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, size: int, rn: str = "__rn"
) -> DataFrame:
    """Number each row within its key and cut the sequence into consecutive blocks of ``size`` rows.

    Adds ``block_no`` (from 1) and ``slot`` (1..size, the row's place in its block).
    """
    numbered = running_count(df, keys, order, bucket, rn)
    return numbered.withColumns(
        {
            "block_no": (F.floor((F.col(rn) - 1) / size) + 1).cast("long"),
            "slot": ((F.col(rn) - 1) % size + 1).cast("int"),
        }
    ).drop(rn)


def speed_alerts(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str,
    limit: float = 65.0, over: str = "EXCEEDED!!", within: str = "IN LIMIT",
) -> DataFrame:
    """Label each reading against ``limit`` (``>=`` breaches) with the count and mean of all earlier readings."""
    v = F.col(value)
    out = running(
        df, keys, order, bucket,
        [Running("prior_count", "count", v, inclusive=False), Running("__ps", "sum", v, inclusive=False)],
    )
    return out.withColumns(
        {
            "status": F.when(v >= F.lit(limit), F.lit(over)).otherwise(F.lit(within)),
            "prior_avg": F.try_divide(F.col("__ps"), F.col("prior_count")),
        }
    ).drop("__ps")


def speed_alerts_reset(
    df: DataFrame, order: list[str], bucket: Column, value: str,
    limit: float = 65.0, over: str = "EXCEEDED", within: str = "IN LIMIT", opening: tuple[int, float] = (0, 0.0),
) -> DataFrame:
    """As :func:`speed_alerts` over one global sequence, but each breach closes the running state and the
    breaching reading starts the next segment.

    ``opening`` is the count and sum of the segment that an earlier batch left open.
    """
    v = F.col(value)
    out = since_mark(df, [], order, bucket, v >= F.lit(limit), {"prior_count": F.when(v.isNotNull(), 1).cast("long"), "__sum": v.cast("double")},
                     {"prior_count": opening[0], "__sum": opening[1]})
    return out.withColumns(
        {
            "status": F.when(v >= F.lit(limit), F.lit(over)).otherwise(F.lit(within)),
            "prior_avg": F.when(F.col("prior_count") > 0, F.col("__sum") / F.col("prior_count")),
        }
    ).drop("__sum")
