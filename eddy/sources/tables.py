"""Loading the input tables.

Tables are Parquet folders or files named ``<name>.parquet`` below a tables folder. Timestamps stored without a
zone are UTC wall times; they are turned into instants so windows and zone conversions behave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from eddy.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Cast every zone-less timestamp column to a UTC instant (session clock is UTC)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with instants for its time columns."""
    use_utc(spark)
    return as_instants(spark.read.parquet(table_path(tables_dir, name)))


def read_schema(spark: SparkSession, tables_dir: str, name: str):
    """The stored schema of a table, for streaming reads that need it up front."""
    return spark.read.parquet(table_path(tables_dir, name)).schema


def dedup_by(df: DataFrame, *keys: str) -> DataFrame:
    """Drop redelivered copies: rows equal in ``keys`` are copies of one record.

    One shuffle on the keys with a map-side partial step; the surviving copy is arbitrary, which is safe
    only because copies are equal in every column.
    """
    return df.dropDuplicates(list(keys))
