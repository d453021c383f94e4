"""Tables that micro-batches write exactly once, split by date.

A batch that is replayed after a failure replaces what it wrote before. Rows that a source delivers again are known by their
keys; only the dates that a batch touches are searched for them, so the cost of a batch does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE, BATCH = "event_date", "batch"


def create(spark: SparkSession, path: str, schema: str) -> None:
    """Make the folder of an empty table, unless it is there."""
    spark.createDataFrame([], f"{schema}, {DATE} date, {BATCH} long").write.mode("append").partitionBy(DATE, BATCH).parquet(path)


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a table, with their date and batch."""
    return spark.read.schema(f"{schema}, {DATE} date, {BATCH} long").parquet(path)


def dates_of(rows: DataFrame) -> list:
    """The distinct dates of rows: a few, even for a large table."""
    return [r[0] for r in rows.select(DATE).distinct().collect()]


def replace(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows under their dates, in place of what an earlier run of the same batch wrote there."""
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE, BATCH).parquet(path)


def unseen(batch: DataFrame, known: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
    """Rows of a batch whose keys no other batch has written to ``known``, each once.

    Rows with equal keys must be copies, as they are then of one date. The batch's dates are only looked up if other batches
    have written something; it is read twice then.
    """
    once, before = batch.dropDuplicates(keys), known.filter(F.col(BATCH) != batch_id)
    if before.isEmpty():
        return once
    return once.join(before.filter(F.col(DATE).isin(dates_of(batch))).select(DATE, *keys), [DATE, *keys], "left_anti")
