"""Stream forms equal the batch jobs, across a stop and restart from the same checkpoint."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from eddy.plans import feeds, market, social, traffic
from eddy.streaming import jobs as S


def _two_files(df, order: str, folder: str, overlap: int = 0):
    """Write ``df`` as two Parquet files split on ``order`` (the second optionally repeating rows of the first)."""
    cut = df.approxQuantile(order, [0.5], 0.0)[0]
    first = df.filter(F.col(order) <= cut)
    second = df.filter(F.col(order) > cut)
    if overlap:
        second = second.unionByName(first.orderBy(F.desc(order)).limit(overlap))
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    second.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    return os.path.join(folder, "part1"), os.path.join(folder, "part2")


def _run_twice(spark, src_dir, parts, schema, start, scratch):
    """Run on the first file, stop, add the second file, restart from the same checkpoint."""
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    ckpt = os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(live, f"{i}-{f}"))
        q = start(S.file_stream(spark, live, schema, max_files_per_trigger=1), ckpt)
        S.run_available(q)
    return ckpt


def test_running_totals_resume(spark, mid_dir, scratch_dir):
    lines = feeds.feed(spark, mid_dir, "scores").select("line_id", "value")
    parts = _two_files(lines, "line_id", os.path.join(scratch_dir, "src"))
    sink = os.path.join(scratch_dir, "sink")
    _run_twice(spark, None, parts, lines.schema, lambda s, c: S.start_running_totals(s, sink, c), scratch_dir)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("line_id", "player", "score", "total").collect())
    want = sorted(tuple(r) for r in feeds.game_score_running_totals(spark, mid_dir).collect())
    assert got == want


def test_speed_alerts_reset_resume(spark, mid_dir, scratch_dir):
    r = traffic.readings(spark, mid_dir).filter("speed IS NOT NULL").select("reading_id", "speed")
    parts = _two_files(r, "reading_id", os.path.join(scratch_dir, "src"))
    sink = os.path.join(scratch_dir, "sink")
    _run_twice(spark, None, parts, r.schema, lambda s, c: S.start_speed_alerts_reset(s, sink, c), scratch_dir)
    got = {x.reading_id: x for x in spark.read.parquet(sink).collect()}
    want = {x.reading_id: x for x in traffic.speed_alerts_reset(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.status, g.prior_count) == (w.status, w.prior_count)
        assert (g.prior_avg is None) == (w.prior_avg is None)
        if w.prior_avg is not None:
            assert abs(g.prior_avg - w.prior_avg) < 1e-9


def test_tick_ingest_exactly_once(spark, mid_dir, scratch_dir):
    raw = spark.read.parquet(f"{mid_dir}/stock_ticks.parquet")
    parts = _two_files(raw, "tick_id", os.path.join(scratch_dir, "src"), overlap=50)
    table, quarantine = os.path.join(scratch_dir, "ticks"), os.path.join(scratch_dir, "quarantine")
    _run_twice(spark, None, parts, raw.schema, lambda s, c: S.start_tick_ingest(s, table, quarantine, c), scratch_dir)
    got = spark.read.parquet(table)
    assert got.count() == got.select("tick_id").distinct().count()
    want = market.ticks(spark, mid_dir).filter("price IS NOT NULL")
    assert got.count() == want.count()
    assert spark.read.parquet(quarantine).count() == market.ticks(spark, mid_dir).filter("price IS NULL").count()
    assert got.select("event_date").distinct().count() > 1


def test_tweet_fanout_feeds_both_sinks(spark, mid_dir, scratch_dir):
    """Posts that come again after a restart reach neither sink twice."""
    raw = spark.read.parquet(f"{mid_dir}/tweet_records.parquet")
    parts = _two_files(raw, "msg_id", os.path.join(scratch_dir, "src"), overlap=200)
    index_dir, topic_dir = os.path.join(scratch_dir, "index"), os.path.join(scratch_dir, "topic")
    _run_twice(spark, None, parts, raw.schema, lambda s, c: S.start_tweet_fanout(s, index_dir, topic_dir, c), scratch_dir)
    docs = sorted(r.value for r in spark.read.text(index_dir).collect())
    assert docs == sorted(r.document for r in social.tweet_text_fanout(spark, mid_dir).collect())
    tags = sorted(r.value for r in spark.read.parquet(topic_dir).collect())
    assert tags == sorted(r.hashtag for r in social.tweet_hashtags_to_topic(spark, mid_dir).collect())


def test_medal_branches_to_rolling_text(spark, mid_dir, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    feeds.feed(spark, mid_dir, "medals").select("value").coalesce(1).write.text(src)
    out = os.path.join(scratch_dir, "out")
    q = S.start_rolling_text(S.medal_branches(S.text_stream(spark, src)), out, os.path.join(scratch_dir, "ck"), "1 second")
    S.run_available(q)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.value for r in feeds.medal_lines(spark, mid_dir).collect())


def test_percent_change_watch_stops_when_idle(spark, mid_dir, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    spark.read.parquet(f"{mid_dir}/price_lines.parquet").select("value").coalesce(1).write.text(src)
    out = os.path.join(scratch_dir, "out")
    q = (S.percent_change_lines(S.text_stream(spark, src)).writeStream.format("text").option("path", out)
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(processingTime="1 second").start())
    began = time.time()
    S.run_until_idle(q, idle_seconds=3, poll_seconds=1, limit_seconds=120)
    assert not q.isActive and time.time() - began < 120
    got = spark.read.text(out).count()
    assert got == market.daily_percent_change(spark, mid_dir).count()
