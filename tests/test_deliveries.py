"""Delivering jobs write what they return: each is run, and its files and topic records are read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.plans import deliveries, feeds


@pytest.fixture()
def out(scratch_dir):
    return f"{scratch_dir}/out"


def _texts(df) -> list:
    return sorted(r.value for r in df.select("value").collect())


@pytest.mark.parametrize("job,source", [("game_score_running_totals", "scores"), ("running_view_average", "views"), ("student_total_scores", "students")])
def test_each_line_is_a_record_or_refused(spark, mid_dir, out, job, source):
    rows = getattr(deliveries, job)(spark, mid_dir, out)
    refused = spark.read.parquet(f"{out}/quarantine")
    lines = feeds.feed(spark, mid_dir, source)
    if source == "students":
        lines = lines.filter((F.col("value") != "") & (F.col("value") != feeds.STUDENT_HEADER))
    assert (refused.count() > 0 or source == "students") and refused.filter("reason is null").isEmpty()
    assert sorted(r.line_id for r in rows.select("line_id").union(refused.select("line_id")).collect()) == sorted(r.line_id for r in lines.collect())


def test_text_files(spark, mid_dir, out):
    rows = deliveries.char_counts(spark, mid_dir, f"{out}/1")
    # a line feed inside a value would end its line
    assert _texts(spark.read.text(f"{out}/1/text")) == sorted(f"{r.char} : {r.n}" for r in rows.collect())
    rows = deliveries.high_game_scores(spark, mid_dir, f"{out}/2")
    assert _texts(spark.read.text(f"{out}/2/text")) == _texts(rows)
    rows = deliveries.used_car_brand_count(spark, mid_dir, f"{out}/3")
    assert _texts(spark.read.text(f"{out}/3/kept")) == [f"kept {rows.count()}"]
    rows = deliveries.card_value_export(spark, mid_dir, f"{out}/4")
    assert spark.read.csv(f"{out}/4/csv").count() == rows.count()


@pytest.mark.parametrize("job,value", [("running_hashtag_counts", "value"), ("route_tweets_by_term", "value"), ("square_root_messages", "message")])
def test_published_records(spark, mid_dir, out, job, value):
    rows = getattr(deliveries, job)(spark, mid_dir, out)
    assert _texts(spark.read.parquet(f"{out}/topics")) == sorted(r[value] for r in rows.collect())


def test_posts_reach_both_sinks(spark, mid_dir, out):
    rows = deliveries.tweet_text_fanout(spark, mid_dir, out)
    assert _texts(spark.read.text(f"{out}/index")) == sorted(r.document for r in rows.collect())
    assert _texts(spark.read.parquet(f"{out}/topic")) == sorted(r.hashtag for r in deliveries.tweet_hashtags_to_topic(spark, mid_dir).collect())
