"""A keyed cell table (row key, column family, qualifier, value, version) on a Parquet table.

The table keeps, per cell, the write with the greatest version (greater value on equal versions, null lowest), so
applying the same writes again, in any order, changes nothing. Families are fixed when the table is created; writes to other families are rejected.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.scan import Running, id_bucket, running

_VERSION = "written long, path string"
CELL_SCHEMA = "row_key string, qualifier string, value string, version bigint, family string"


def create_keyed_table(spark: SparkSession, name: str, location: str, families: list[str]) -> None:
    """Create the table (partitioned by family) unless it exists; its families are a table property.

    Each write leaves a whole new version below ``location``. A session whose catalog is new finds the last one there.
    """
    spark.createDataFrame([], _VERSION).write.mode("append").json(f"{location}/versions")  # the folder itself
    spark.createDataFrame([], CELL_SCHEMA).write.mode("append").partitionBy("family").parquet(f"{location}/empty")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({CELL_SCHEMA}) USING parquet PARTITIONED BY (family) "
        f"LOCATION '{location}/empty' TBLPROPERTIES ('families' = '{','.join(families)}', 'home' = '{location}')"
    )
    last = spark.read.schema(_VERSION).json(f"{location}/versions").orderBy(F.desc("written")).first()
    if last:
        _switch(spark, name, last.path)


def _switch(spark: SparkSession, name: str, path: str) -> None:
    """Let the table show the version at ``path``."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    for family in families_of(spark, name):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (family = '{family}')")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _property(spark: SparkSession, name: str, key: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('{key}')").first().value


def families_of(spark: SparkSession, name: str) -> list[str]:
    return [f for f in _property(spark, name, "families").split(",") if f]


def put_cells(spark: SparkSession, name: str, cells: DataFrame) -> DataFrame:
    """Apply the writes to known families; returns the rejected writes (unknown family).

    The table's new version is written beside the current one, which stays in place until that is done.
    """
    fams = families_of(spark, name)
    known = F.col("family").isin(fams)
    columns = ["row_key", "qualifier", "value", "version", "family"]
    new = cells.filter(known).select(columns)
    merged = resolve(spark.table(name).select(columns).unionByName(new)).select(columns)
    home, written = _property(spark, name, "home"), time.time_ns()
    path = f"{home}/{written}-{uuid.uuid4().hex[:12]}"
    merged.write.partitionBy("family").parquet(path)
    # the new version counts from here on; a write that fails before leaves the table as it was
    spark.createDataFrame([(written, path)], _VERSION).coalesce(1).write.mode("append").json(f"{home}/versions")
    _switch(spark, name, path)
    return cells.filter(~known)


def current_cells(spark: SparkSession, name: str) -> DataFrame:
    """One row per cell with its newest write: greatest version, then greatest value (null lowest)."""
    return resolve(spark.table(name))


def resolve(cells: DataFrame) -> DataFrame:
    """Newest write per (row_key, family, qualifier); a map-side partial max absorbs hot row keys."""
    best = F.max(F.struct(F.col("version"), F.col("value"))).alias("__best")
    g = cells.groupBy("row_key", "family", "qualifier").agg(best)
    return g.select("row_key", "family", "qualifier", F.col("__best.value").alias("value"), F.col("__best.version").alias("version"))


def get_rows(current: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Current cells of the requested row keys, one row per (row_key, family) with a qualifier -> value map."""
    wanted = current.join(keys.select(F.col(key).alias("row_key")).distinct(), "row_key", "left_semi")
    return wanted.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def history(writes: DataFrame) -> DataFrame:
    """The periods in which each cell kept its value: valid_from, and valid_to, which is null for the current one.

    Of writes with equal versions the greater value counts, null lowest. Both ends come from running scans in buckets of versions,
    so a cell with very many writes is not held in one task.
    """
    cell = ["row_key", "family", "qualifier"]
    kept = writes.groupBy(*cell, "version").agg(F.max(F.struct("value")).alias("v"))
    width = 1 << 32
    before = running(kept, cell, ["version"], id_bucket("version", width), [Running("was", "last", F.col("v"), inclusive=False)])
    changed = before.filter(F.col("was").isNull() | ~F.col("v.value").eqNullSafe(F.col("was.value"))).withColumn("back", -F.col("version"))
    until = running(changed, cell, ["back"], id_bucket("back", width), [Running("valid_to", "last", F.col("version"), inclusive=False)])
    return until.select(*cell, F.col("version").alias("valid_from"), "valid_to", F.col("v.value").alias("value"))


def cells_at(periods: DataFrame, version: int) -> DataFrame:
    """The cells as they were at a time, from their :func:`history`."""
    return periods.filter((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
