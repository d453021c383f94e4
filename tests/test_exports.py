"""Output steps write what the jobs promise."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from eddy.plans import exports, feeds, social, traffic
from eddy.sources.topics import read_topic_log


def _files(path, pattern="part-*"):
    return sorted(glob.glob(os.path.join(path, "**", pattern), recursive=True))


def test_student_totals_have_header_in_every_file(spark, mid_dir, scratch_dir):
    out = os.path.join(scratch_dir, "students")
    totals = feeds.student_total_scores(spark, mid_dir)
    exports.write_student_totals(totals, out, shards=3)
    lines = []
    for f in _files(out):
        with open(f, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        if body:
            assert body[0] == "Name, Total"
            lines += body[1:]
    assert sorted(lines) == sorted(f"{r.name},{r.total}" for r in totals.collect())


def test_char_counts_text(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "chars")
    counts = feeds.char_counts(spark, small_dir)
    exports.write_char_counts(counts, out)
    assert spark.read.text(out).count() == counts.count()


def test_partitioned_publish_and_routes(spark, small_dir, scratch_dir):
    log = os.path.join(scratch_dir, "topics")
    exports.publish_partitioned(traffic.brand_partition_assignment(spark, small_dir), "readings", log)
    exports.publish_values(social.route_tweets_by_term(spark, small_dir), None, topic_col="out_topic", log_dir=log)
    recs = read_topic_log(spark, log)
    assert recs.filter("topic = 'readings' AND key = 'Corvan'").select("partition").distinct().collect()[0][0] == 7
    assert recs.filter("topic = 'hashtags'").count() > 0


def test_index_bulk_payload(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "bulk")
    docs = social.tweet_text_fanout(spark, small_dir)
    exports.write_index_bulk(docs, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == 2 * docs.count()
    assert sum(1 for x in lines if x.startswith('{"index"')) == docs.count()
