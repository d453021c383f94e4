"""Topic records: reading topics, choosing partitions and publishing.

A topic record has ``topic, key, value, partition`` (plus offset and time when read). With a broker address the
writers use Spark's ``kafka`` format; without one they append the same records to a Parquet topic log folder,
partitioned by topic, which downstream jobs read back as a replayable source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("topic", "key", "value", "partition")


def read_topic(records: DataFrame, topic: str, topic_col: str = "topic") -> DataFrame:
    """Records of one topic."""
    return records.filter(F.col(topic_col) == F.lit(topic))


def read_topics(records: DataFrame, pattern: str, topic_col: str = "topic") -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (case-sensitive)."""
    return records.filter(F.col(topic_col).rlike(f"^(?:{pattern})$"))


def assign_partition(
    df: DataFrame, key: str, n: int, reserved: str, hash_of: Column | None = None, name: str = "partition"
) -> DataFrame:
    """Partition per record: the reserved hot key gets partition n-1 alone, others share 0..n-2 by hash.

    Equal keys always share a partition; a null key fails the job, as a keyed producer would.
    """
    if n < 2:
        raise ValueError("need at least two partitions")
    k = F.col(key)
    h = hash_of if hash_of is not None else F.xxhash64(k)
    part = (
        F.when(k.isNull(), F.raise_error(F.lit(f"null {key} cannot be assigned a partition")))
        .when(k == F.lit(reserved), F.lit(n - 1))
        .otherwise(F.pmod(h, F.lit(n - 1)))
    )
    return df.withColumn(name, part.cast("int"))


def topic_records(df: DataFrame, topic: str | Column, value: Column, key: Column | None = None, partition: Column | None = None) -> DataFrame:
    """Shape rows as topic records (strings for key and value)."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(
        t.alias("topic"),
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        value.cast("string").alias("value"),
        (partition if partition is not None else F.lit(None)).cast("int").alias("partition"),
    )


def write_topic(records: DataFrame, log_dir: str | None = None, servers: str | None = None) -> None:
    """Publish topic records in one batch: to a broker when ``servers`` is given, else to a topic log folder."""
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    if not log_dir:
        raise ValueError("need a broker address or a topic log folder")
    records.write.mode("append").partitionBy("topic").parquet(log_dir)


def read_topic_log(spark, log_dir: str) -> DataFrame:
    """Read back a topic log folder written by :func:`write_topic`."""
    return spark.read.parquet(log_dir)
