"""Naming columns, registering views and querying them with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, name: str, columns: list[str], query: str) -> DataFrame:
    """Name the fields of ``df``, register it as temporary view ``name`` and run ``query`` on the session."""
    named = df.toDF(*columns)
    named.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
