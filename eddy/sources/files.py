"""File sinks: CSV folders, text with a header, one file set per window, previews."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace a CSV folder with the rows of ``df``."""
    df.write.mode("overwrite").option("header", header).option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of CSV files that start with a header, every column as text; quotes inside values are doubled."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)


def _headed(header: str, group: str | None):
    """Per-partition function that puts ``header`` before the first line of each file (each group)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = object()
        for b in batches:
            if b.empty:
                continue
            if group is None:
                if last is not None:
                    top = pd.DataFrame({"value": [header]})
                    b = pd.concat([top, b[["value"]]], ignore_index=True)
                    last = None
                yield b[["value"]]
                continue
            parts = []
            for key, rows in b.groupby(group, sort=False):
                if key != last:
                    parts.append(pd.DataFrame({group: [key], "value": [header]}))
                    last = key
                parts.append(rows[[group, "value"]])
            yield pd.concat(parts, ignore_index=True)

    return run


def write_text(df: DataFrame, path: str, line: Column, header: str | None = None, shards: int | None = None,
               order: list[str] | None = None) -> None:
    """Write one text line per row into ``shards`` files (default: as partitioned), replacing the folder.

    With ``header`` every file starts with that line verbatim. Rows are sorted within their file only.
    """
    body = df.select(*(order or []), line.alias("value"))
    if shards:
        body = body.repartition(shards)
    if order:
        body = body.sortWithinPartitions(*order)
    body = body.select("value")
    if header is not None:
        body = body.mapInPandas(_headed(header, None), "value string")
    body.write.mode("overwrite").text(path)


def write_per_window(df: DataFrame, path: str, window_col: str, line: Column, header: str | None = None,
                     order: list[str] | None = None) -> None:
    """One file set per window below ``path``/window=<start>; with ``header`` each file starts with it.

    Rows are clustered by window (one shuffle), so each window's file is written by one task.
    """
    tagged = df.select(F.date_format(F.col(window_col), "yyyy-MM-dd'T'HH:mm:ss").alias("window"), *(order or []),
                       line.alias("value"))
    clustered = tagged.repartition("window").sortWithinPartitions("window", *(order or [])).select("window", "value")
    if header is not None:
        clustered = clustered.mapInPandas(_headed(header, "window"), "window string, value string")
    clustered.write.mode("overwrite").partitionBy("window").text(path)


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order`` when given)."""
    return (df.orderBy(*order) if order else df).limit(n)
