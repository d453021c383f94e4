"""A speeding report kept up to date from two streams: readings, and the limits that apply to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.joins import asof_latest
from eddy.streaming import batches
from eddy.streaming.batches import DATE

MESSAGES = "kind string, id long, brand string, event_ts timestamp, value double"
REPORT = "hour_start timestamp, car string, readings long, over_limit long, over_share double, worst_excess double"


def speeding_report(readings: DataFrame, limits: DataFrame, default: int = 90) -> DataFrame:
    """Per hour and brand: readings, how many were over the brand's limit at their time, and the worst excess.

    Both tables have ``id, brand, event_ts, value``. Without an earlier limit, ``default`` applies.
    """
    judged = asof_latest(readings, limits, "event_ts", "event_ts", "id", "value", "brand", "brand", "id", name="found")
    excess = F.col("value") - F.coalesce("found", F.lit(float(default)))
    hours = judged.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"), F.col("brand").alias("car")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(excess > 0).alias("over_limit"), F.max(F.when(excess > 0, excess)).alias("worst_excess"),
    )
    return hours.select("hour_start", "car", "readings", "over_limit", (F.col("over_limit") / F.col("readings")).alias("over_share"), "worst_excess")


def start_speeding_report(readings: DataFrame, limits: DataFrame, folder: str, checkpoint: str, default: int = 90,
                          every: str = "1 second") -> StreamingQuery:
    """Keep the report below ``folder`` right as readings and limits arrive, in any order; :func:`current_report` reads it.

    Messages are stored by date. A batch works out anew the days of its readings and those on which its limits were in force,
    so a late limit corrects what was reported before it came. Copies of messages and readings without speed don't count.
    """
    spark = readings.sparkSession
    messages, report = f"{folder}/messages", f"{folder}/report"
    batches.create(spark, messages, MESSAGES)
    spark.createDataFrame([], f"{REPORT}, {DATE} date").write.mode("append").partitionBy(DATE).parquet(report)
    shaped = lambda df, kind, id_col, brand, value: df.filter(F.col(value).isNotNull()).select(
        F.lit(kind).alias("kind"), F.col(id_col).cast("long").alias("id"), F.col(brand).alias("brand"), "event_ts", F.col(value).cast("double").alias("value"))
    both = shaped(readings, "reading", "reading_id", "car", "speed").unionByName(shaped(limits, "limit", "limit_id", "brand", "speed_limit"))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(DATE, F.to_date("event_ts")).persist()
        try:
            new = batches.unseen(batch, batches.read(spark, messages, MESSAGES), batch_id, ["kind", "id"])
            batches.replace(new, messages, batch_id)
        finally:
            batch.unpersist()
        known = batches.read(spark, messages, MESSAGES)
        days = _changed_days(known, batch_id)
        if days:
            of_days = known.filter((F.col("kind") == "reading") & F.col(DATE).isin(days))
            earlier = known.filter((F.col("kind") == "limit") & (F.col(DATE) <= max(days)))
            fields = ["id", "brand", "event_ts", "value"]
            rows = speeding_report(of_days.select(fields), earlier.select(fields), default).withColumn(DATE, F.to_date("hour_start"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(report)

    return both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def _changed_days(known: DataFrame, batch_id: int) -> list:
    """Days whose readings a batch has added to, or that lie between one of its limits and the brand's next one."""
    following = F.lead("event_ts").over(Window.partitionBy("brand").orderBy("event_ts", "id"))
    limits = known.filter("kind = 'limit'").withColumn("until", F.to_date(following)).filter(F.col(batches.BATCH) == batch_id)
    span = limits.agg(F.min(DATE).alias("first"), F.max(F.coalesce("until", F.lit("9999-12-31").cast("date"))).alias("last")).first()
    mine = F.col(batches.BATCH) == batch_id
    if span["first"]:
        mine = mine | F.col(DATE).between(span["first"], span["last"])
    return batches.dates_of(known.filter((F.col("kind") == "reading") & mine))


def current_report(spark, folder: str) -> DataFrame:
    """The report so far."""
    return spark.read.schema(f"{REPORT}, {DATE} date").parquet(f"{folder}/report").drop(DATE)
