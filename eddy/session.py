"""Session helpers: a UTC session clock and the shared folder used for checkpoints and written tables.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``. A session on a single machine that
names none (a laptop or a unit test) gets a private folder; on a cluster that would scatter files over machines,
so there :func:`work_root` raises instead.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: every time column in the tables is a UTC wall time."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local-cluster") or not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="eddy-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared folder for one run of one job."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/eddy/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared folder that keeps its name across runs (tables, models)."""
    return f"{work_root(spark)}/eddy/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it back, which cuts its lineage.

    Unlike a cached table it survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
