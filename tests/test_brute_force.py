"""Jobs without DuckDB SQL, checked against plain Python written from their descriptions."""

from __future__ import annotations

import math
import re
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eddy.functions.numbers import _shortest_text
from eddy.plans import feeds, social, traffic, web_analytics


def _jsplit(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def word_lines(spark, mid_dir):
    return [(r.line_id, r.value) for r in feeds.word_lines(spark, mid_dir).collect()]


def test_token_and_char_counts(spark, mid_dir, word_lines):
    tokens = Counter(w.lower() for _, v in word_lines for w in _jsplit(v, " "))
    got = {r.word: r.n for r in feeds.token_counts(spark, mid_dir).collect()}
    assert got == dict(tokens)
    chars = Counter()
    for _, v in word_lines:
        low = v.lower()
        chars.update(list(low) if low else [""])
    got_c = {r.char: r.n for r in feeds.char_counts(spark, mid_dir).collect()}
    assert got_c == dict(chars)


def test_round_numbers_halves_up(spark, mid_dir):
    got = {r.line_id: r.rounded for r in feeds.round_numbers(spark, mid_dir).collect()}
    lines = {r.line_id: r.value for r in feeds.numeric_lines(spark, mid_dir).collect()}
    for line_id, v in lines.items():
        x = float(re.sub("[fFdD]$", "", v.strip()).replace("Infinity", "inf")) if "x" not in v.lower() else float.fromhex(re.sub("[fFdD]$", "", v.strip()))
        want = 0 if math.isnan(x) else (2**63 - 1 if x >= 2**63 else (-(2**63) if x <= -(2**63) else math.floor(x) + (1 if x - math.floor(x) >= 0.5 else 0)))
        assert got[line_id] == want, v


def test_running_view_average_and_sessions(spark, mid_dir):
    views = sorted((r.line_id, r.value) for r in feeds.feed(spark, mid_dir, "views").collect())
    sums, want = defaultdict(lambda: [0.0, 0]), {}
    for line_id, v in views:
        f = _jsplit(v, ",")
        if len(f) != 2:
            continue
        try:
            x = float(f[1].strip())
        except ValueError:
            continue
        if f[1].strip().lower() in ("inf", "nan", "-inf", "+inf", "infinity") and f[1].strip() not in ("Infinity", "-Infinity", "+Infinity"):
            continue
        s = sums[f[0]]
        s[0] += x
        s[1] += 1
        want[line_id] = s[0] / s[1]
    got = {r.line_id: r.avg_value for r in feeds.running_view_average(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


HASHTAG = re.compile(r"#[A-Za-z0-9_]+")


def test_hashtags_and_running_counts(spark, mid_dir):
    import json

    recs = {r.msg_id: r for r in spark.read.parquet(f"{mid_dir}/tweet_records.parquet").filter("topic = 'random-tweets'").collect()}
    want, counts, running = [], Counter(), {}
    for msg_id in sorted(recs):
        try:
            obj = json.loads(recs[msg_id].value)
        except ValueError:
            continue
        if not isinstance(obj, dict) or "user" not in obj or not isinstance(obj.get("text"), str):
            continue
        for i, tag in enumerate(HASHTAG.findall(obj["text"])):
            want.append((msg_id, i, tag))
            counts[tag] += 1
            running[(msg_id, i)] = counts[tag]
    got = sorted(tuple(r) for r in social.tweet_hashtags_to_topic(spark, mid_dir).collect())
    assert got == sorted(want)
    rc = {(r.msg_id, r.position): (r.running_count, r.value) for r in social.running_hashtag_counts(spark, mid_dir).collect()}
    assert {k: v[0] for k, v in rc.items()} == running
    assert all(v[1].endswith("," + str(v[0])) for v in rc.values())


def test_language_window_counts(spark, mid_dir):
    import json

    recs = {r.msg_id: r for r in spark.read.parquet(f"{mid_dir}/tweet_records.parquet").filter("topic = 'random-tweets'").collect()}
    want = Counter()
    for r in recs.values():
        try:
            obj = json.loads(r.value)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        user = obj.get("user")
        lang = user.get("lang") if isinstance(user, dict) and isinstance(user.get("lang"), str) else "unknown"
        ts = r.ingest_ts.timestamp() if hasattr(r.ingest_ts, "timestamp") else r.ingest_ts
        want[(int(ts // 10), lang)] += 1
    got = {(int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() // 10), r.lang): r.n
           for r in social.language_window_counts(spark, mid_dir).collect()}
    assert got == dict(want)


def test_square_root_messages_use_jvm_number_text(spark, mid_dir):
    assert [_shortest_text(v) for v in (2.0, 1e7, 1e-4, 0.001, 123456.789, float("nan"), 3.0e10)] == [
        "2.0", "1.0E7", "1.0E-4", "0.001", "123456.789", "NaN", "3.0E10"]
    rows = {r.msg_id: r.message for r in social.square_root_messages(spark, mid_dir).collect()}
    raw = {r.msg_id: r.value for r in spark.read.parquet(f"{mid_dir}/tweet_records.parquet").filter("topic = 'number-feed'").collect()}
    assert rows.keys() == raw.keys()
    for k, v in raw.items():
        t = v.strip()
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
            x = float(t)
            assert rows[k] == f"Square root of {v}:{'NaN' if x < 0 else _shortest_text(math.sqrt(x))}"
        elif t in ("inf", "nan", "", "12,5") or re.search("[a-mo-zA-HJ-MO-Z]", t.replace("NaN", "").replace("Infinity", "")):
            assert rows[k] == social.INVALID_NUMBER or "x" in t.lower()


def test_approx_hashtag_counts_bounds(spark, mid_dir):
    exact = Counter(r.hashtag for r in social.hashtag_rows(social.merged_posts(spark, mid_dir)).collect())
    est = {r.hashtag: r.est_count for r in social.approx_hashtag_counts(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    total = sum(exact.values())
    assert all(est[k] >= exact[k] for k in exact)
    close = sum(1 for k in exact if est[k] - exact[k] <= 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_approx_distinct_visitors_within_error(spark, mid_dir):
    s = web_analytics.sessions(spark, mid_dir)
    exact = {r.date: (r.v, r.p) for r in s.groupBy("date").agg(
        F.count_distinct("fullVisitorId").alias("v"),
        F.count_distinct(F.when(F.col("totals.transactions").isNotNull(), F.col("fullVisitorId"))).alias("p")).collect()}
    est = {r.date: (r.visitors_est, r.purchasers_est) for r in web_analytics.approx_distinct_visitors(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    ok = sum(1 for d in exact if all((e == 0) == (x == 0) and abs(e - x) <= 0.05 * x for e, x in zip(est[d], exact[d])))
    assert ok >= 0.95 * len(exact)


def test_partition_assignment(spark, mid_dir):
    rows = traffic.brand_partition_assignment(spark, mid_dir).collect()
    by_car = defaultdict(set)
    for r in rows:
        by_car[r.car].add(r.partition)
    assert by_car["Corvan"] == {7}
    assert all(len(p) == 1 and 0 <= min(p) <= 6 for c, p in by_car.items() if c != "Corvan")
    assert len(rows) == traffic.readings(spark, mid_dir).count()


def test_listing_markup_is_float_arithmetic(spark, mid_dir):
    rows = feeds.listing_filter_markup(spark, mid_dir).collect()
    assert rows
    f32 = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    raw = {r.line_id: r.value for r in feeds.feed(spark, mid_dir, "listings").collect()}
    for r in rows:
        price = f32(float(_jsplit(raw[r.line_id], " ")[3].strip()))
        assert r.make == "Corvan" and price < 20000
        assert r.price_out == pytest.approx(f32(price * f32(1.05)), rel=1e-7)
