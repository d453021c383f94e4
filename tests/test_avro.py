"""Avro round trip of topic records; skipped where the spark-avro package is not on the classpath."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eddy.sources.avro import avro_available, decode_records, encode_records


def test_round_trip(spark):
    if not avro_available(spark):
        pytest.skip("spark-avro is not on this session's classpath")
    rows = spark.createDataFrame([(i, f"name-{i}") for i in range(1, 100)], "id long, name string")
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": "name", "type": ["null", "string"]}]})
    enc = encode_records(rows, "id", ["name"], "avro-topic", schema)
    recs = enc.withColumn("partition", F.lit(0)).withColumn("offset", F.col("key"))
    back = decode_records(recs, schema)
    assert sorted(r.name for r in back.collect()) == sorted(r.name for r in rows.collect())
