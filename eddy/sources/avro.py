"""Avro-encoded topic records through Spark's ``to_avro`` / ``from_avro`` (needs the spark-avro package)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def avro_available(spark) -> bool:
    """Whether the session can run the Avro functions (the spark-avro jar is on the classpath)."""
    try:
        spark.range(1).select(_to_avro(F.struct(F.lit(1).alias("x")))).collect()
        return True
    except Exception:
        return False


def _to_avro(col: Column, schema: str | None = None) -> Column:
    from pyspark.sql.avro.functions import to_avro

    return to_avro(col, schema) if schema else to_avro(col)


def encode_records(df: DataFrame, key: str, fields: list[str], topic: str, avro_schema: str | None = None) -> DataFrame:
    """Topic records with a long key and the chosen fields as an Avro-encoded value."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("long").alias("key"),
        _to_avro(F.struct(*[F.col(f) for f in fields]), avro_schema).alias("value"),
    )


def decode_records(records: DataFrame, avro_schema: str, skip_prefix_bytes: int = 0) -> DataFrame:
    """Typed rows back from Avro values, with the records' topic, partition and offset.

    ``skip_prefix_bytes`` drops a schema-registry header (5 bytes in the common wire format) before decoding.
    """
    from pyspark.sql.avro.functions import from_avro

    value = F.col("value")
    if skip_prefix_bytes:
        value = F.expr(f"substring(value, {skip_prefix_bytes + 1}, length(value))")
    decoded = records.select("topic", "partition", "offset", from_avro(value, avro_schema).alias("record"))
    return decoded.select("topic", "partition", "offset", "record.*")
