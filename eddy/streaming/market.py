"""Bars and averages of a stream of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.streaming import batches

_TICK = "struct<event_ms:bigint,tick_id:bigint,price:double>"
PARTIAL_BARS = f"bar_start timestamp, ticker string, first {_TICK}, last {_TICK}, high double, low double, volume long, traded double, n_ticks long"


def partial_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars of some ticks, in a form that can be merged with bars of other ticks of the same minute."""
    tick = F.struct("event_ms", "tick_id", "price")
    start = F.timestamp_millis(F.col("event_ms") - F.pmod("event_ms", F.lit(60_000))).alias("bar_start")
    return ticks.filter("price is not null").groupBy(start, "ticker").agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("size").alias("volume"), F.sum(F.col("price") * F.col("size")).alias("traded"), F.count("price").alias("n_ticks"),
    )


def merged_bars(partial: DataFrame) -> DataFrame:
    """Whole bars from partial ones: first and last price by event time, then tick_id."""
    whole = partial.groupBy("bar_start", "ticker").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("traded").alias("traded"), F.sum("n_ticks").alias("n_ticks"),
    )
    return whole.select("bar_start", "ticker", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                        "volume", F.try_divide("traded", "volume").alias("vwap"), "n_ticks")


def start_minute_bars(ticks: DataFrame, folder: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Keep one-minute bars of a tick stream below ``folder``; :func:`minute_bars` reads them.

    Each batch writes the bars of its own new ticks once and touches no others, however late its ticks are.
    """
    spark = ticks.sparkSession
    batches.create(spark, f"{folder}/bars", PARTIAL_BARS)
    batches.create(spark, f"{folder}/ids", "tick_id long")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(batches.DATE, F.to_date(F.timestamp_millis("event_ms")))
        if batch_id:  # the first one finds no earlier ticks, and is read once
            batch.persist()
        new = batches.unseen(batch, batches.read(spark, f"{folder}/ids", "tick_id long"), batch_id, ["tick_id"]).persist()
        try:
            batches.replace(partial_bars(new).withColumn(batches.DATE, F.to_date("bar_start")), f"{folder}/bars", batch_id)
            batches.replace(new.select("tick_id", batches.DATE), f"{folder}/ids", batch_id)
        finally:
            new.unpersist()
            batch.unpersist()

    used = ticks.select("tick_id", "ticker", "event_ms", "price", "size")
    return used.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def minute_bars(spark, folder: str) -> DataFrame:
    """The bars so far."""
    return merged_bars(batches.read(spark, f"{folder}/bars", PARTIAL_BARS))


def window_averages_stream(ticks: DataFrame, size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Mean price per ticker and event-time window of a tick stream, given out once a window is over.

    A window is over when a batch has brought a tick later than its end by ``delay``. Ticks that reach it after that are dropped.
    """
    timed = ticks.filter("price is not null").select("ticker", "price", F.timestamp_millis("event_ms").alias("event_ts"))
    g = timed.withWatermark("event_ts", delay).groupBy(F.window("event_ts", size).alias("w"), "ticker")
    means = g.agg(F.avg("price").alias("avg_price"), F.count("price").alias("n_ticks"))
    return means.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ticker", "avg_price", "n_ticks")


def start_window_averages(ticks: DataFrame, path: str, checkpoint: str, size: str = "10 seconds", delay: str = "0 seconds",
                          every: str = "1 second") -> StreamingQuery:
    """Append :func:`window_averages_stream` to a Parquet table."""
    out = window_averages_stream(ticks, size, delay).writeStream.format("parquet").option("path", path)
    return out.option("checkpointLocation", checkpoint).outputMode("append").trigger(processingTime=every).start()
