"""Database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the rows of ``df``."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when bounds are given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
