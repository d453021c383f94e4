"""Streams, the cell table and the line parser under late copies, long batches, new sessions and odd lines."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eddy.operators.parse import Field, parse_delimited
from eddy.plans import social
from eddy.sources import cells
from eddy.streaming import jobs

RECORD = "msg_id long, topic string, value string"


def test_a_batch_longer_than_the_idle_time_is_finished(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/in")
    seen = []

    def slow(batch, _):
        time.sleep(6)
        seen.append(batch.count())

    stream = spark.readStream.schema("id long").parquet(f"{scratch_dir}/in")
    query = stream.writeStream.foreachBatch(slow).option("checkpointLocation", f"{scratch_dir}/ck").start()
    jobs.run_until_idle(query, idle_seconds=3, poll_seconds=0.5, limit_seconds=60)
    assert seen == [5]


def test_a_copy_in_a_later_batch_is_not_written_again(spark, scratch_dir):
    post = '{"text": "a #tag", "id": 1, "user": {"id": 1, "lang": "en"}}'  # made up for the test
    for _ in range(2):
        spark.createDataFrame([(1, "random-tweets", post)], RECORD).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(RECORD).parquet(f"{scratch_dir}/in")
        jobs.run_available(jobs.start_tweet_fanout(stream, f"{scratch_dir}/index", f"{scratch_dir}/tags", f"{scratch_dir}/ck"))
    assert spark.read.parquet(f"{scratch_dir}/tags").count() == 1


def test_posts_are_parsed_once(spark):
    values = [
        '{"text": "a #b", "user": {"id": 1}}', '{"text": "", "user": null}', '{"text": "no user"}', '{"text": 5, "user": 1}', '{"text": null, "user": 1}',
        '{"user": 1}', '["text", "user"]', '"text"', '{"text": "cut off", "user": 1', "", None, '{"text": "a #b", "user": {"id": 1}}',
    ]  # made up for the test
    found = social.posts(spark.createDataFrame([(i if i else None, "random-tweets", v) for i, v in enumerate(values)], RECORD))
    assert found.columns == ["msg_id", "topic", "value", "text"]
    assert sorted((r.msg_id or 0, r.value, r.text) for r in found.collect()) == [(0, values[0], "a #b"), (1, values[1], ""), (11, values[11], "a #b")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_an_unreadable_tick_table_stops_the_ingest(spark, scratch_dir):
    batch = spark.createDataFrame([(1, "d")], "tick_id long, day string")
    jobs._append_new(batch, f"{scratch_dir}/t", "tick_id", "day")
    jobs._append_new(batch, f"{scratch_dir}/t", "tick_id", "day")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 1
    with pytest.raises(AnalysisException):
        jobs._append_new(batch, f"{scratch_dir}/t", "missing", "day")


def test_cells_are_stored_once_and_seen_by_a_new_catalog(spark, scratch_dir):
    writes = spark.createDataFrame([("r", "a", "x", 1, "f"), ("r", "a", "y", 2, "f"), ("r", "b", "z", 1, "g"), ("r", "b", "z", 1, "other")], cells.CELL_SCHEMA)
    cells.create_keyed_table(spark, "cells_one", f"{scratch_dir}/cells", ["f", "g"])
    for _ in range(2):
        assert cells.put_cells(spark, "cells_one", writes).count() == 1
    assert sorted(map(tuple, spark.table("cells_one").collect())) == [("r", "a", "y", 2, "f"), ("r", "b", "z", 1, "g")]
    cells.create_keyed_table(spark, "cells_two", f"{scratch_dir}/cells", ["f", "g"])  # a name that the catalog has not seen
    cells.put_cells(spark, "cells_two", writes.filter("family = 'g'").withColumn("version", F.lit(5).cast("long")))
    assert {r.version for r in cells.current_cells(spark, "cells_two").collect()} == {2, 5}


def test_decimals_and_field_counts(spark):
    lines = [("home, 12", True), ("home,NaN", False), ("home,0x1p3", False), ("home,1d", False), ("home,1.5e1", True), ("home,3,", False)]
    frame = spark.createDataFrame(lines, "value string, good boolean")
    found = parse_delimited(frame, ",", [Field("page", 1), Field("seconds", 2, "decimal", True)], 2, 2, count_empty=True)
    assert all(r.good == (r.error is None) for r in found.collect())
