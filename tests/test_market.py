"""Market jobs against DuckDB and against plain loops written from the job descriptions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from eddy.plans import market as M
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("name", ["mean_tick_price", "ticks_above_price", "ticker_window_average"])
def test_tick_jobs_match_sql(spark, mid_dir, con, name):
    assert_same(getattr(M, name)(spark, mid_dir), con, getattr(M, name.upper() + "_SQL"))


def _parse_prices(rows):
    """Plain parser of price lines from the description."""
    out, num = [], re.compile(r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$")
    for line_id, value in rows:
        t = value.strip(" \t\r\n\x00")
        if t == "" or t == M.PRICE_HEADER:
            continue
        parts = value.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        f = [p.strip(" \t\r\n\x00") for p in parts]
        if len(f) != 8 or not re.match(r"^\d{4}-\d{2}-\d{2}$", f[0]):
            continue
        if not all(num.match(x) for x in f[1:6]) or not re.match(r"^[+-]?[0-9]+$", f[6]):
            continue
        out.append((line_id, f[0], *[float(re.sub("[fFdD]$", "", x)) for x in f[1:6]], int(f[6]), f[7]))
    return sorted(out)


@pytest.fixture(scope="module")
def records(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/price_lines.parquet").select("line_id", "value").collect()
    return _parse_prices([(r.line_id, r.value) for r in raw])


def test_ingest_matches_plain_parser(spark, mid_dir, records):
    got = sorted(tuple(r) for r in M.ingest_daily_prices(spark, mid_dir).collect())
    assert got == records
    bad = M.price_quarantine(spark, mid_dir).count()
    assert bad > 0


def test_running_max_and_breaches(spark, mid_dir, records):
    best, quiet, want_max, want_gap = {}, defaultdict(int), {}, {}
    for line_id, date, _o, _h, _l, _c, adj, _v, name in records:
        if name not in best or adj > best[name][0]:
            best[name] = (adj, date)
        want_max[line_id] = best[name]
        if adj > 180:
            want_gap[line_id] = quiet[name]
            quiet[name] = 0
        else:
            quiet[name] += 1
    got = {r.line_id: (r.max_adj_close, r.date_of_max) for r in M.running_max_adj_close(spark, mid_dir).collect()}
    assert got == want_max
    got_gap = {r.line_id: r.rows_since for r in M.rows_since_price_breach(spark, mid_dir).collect()}
    assert got_gap == want_gap


def test_block_average_and_keys(spark, mid_dir, records):
    seen, want = defaultdict(list), {}
    for line_id, _d, _o, high, *_rest, name in records:
        seen[name].append((line_id, high))
        if len(seen[name]) % 6 == 0:
            block = seen[name][-6:]
            want[(name, len(seen[name]) // 6)] = (block[-1][0], sum(h for _, h in block[:5]) / 5)
    got = {(r.name, r.block_no): (r.emit_line_id, r.avg_high) for r in M.high_price_block_average(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    for k, (emit, avg) in want.items():
        assert got[k][0] == emit and math.isclose(got[k][1], avg, rel_tol=1e-12)
    keys = {r.line_id: r.month_key for r in M.monthly_keyed_adj_close(spark, mid_dir).collect()}
    assert keys == {r[0]: f"{r[8]}-{r[1][5:7]}" for r in records}


def test_percent_change_rounds_half_up(spark, mid_dir, records):
    got = {r.line_id: r.pct_change for r in M.daily_percent_change(spark, mid_dir).collect()}
    for line_id, _d, o, _h, _l, c, *_ in records:
        want = None if o == 0 else math.floor((c - o) / o * 100 * 100 + 0.5) / 100
        assert got[line_id] == pytest.approx(want, abs=1e-9) if want is not None else got[line_id] is None


def _brute_patterns(rows, start_above=1450.0, mean_above=1440.0, within=5 * 86_400_000):
    """All matches and timed-out starts by direct enumeration."""
    by = defaultdict(list)
    for r in rows:
        by[r["ticker"]].append(r)
    matches, timeouts = set(), set()
    for ticker, rs in by.items():
        rs.sort(key=lambda r: (r["event_ms"], r["record_id"]))
        tags = [set(r["tags"] or []) for r in rs]
        q = [("momentum" in t) and "something more" not in t and r["closing_price"] is not None and r["closing_price"] > start_above for r, t in zip(rs, tags)]
        qi = [i for i in range(len(rs)) if q[i]]
        for a in range(len(qi)):
            for b in range(a, len(qi)):
                first, last = qi[a], qi[b]
                if any("something more" in tags[x] for x in range(first + 1, last)):
                    break
                start = [rs[i] for i in qi[a:b + 1]]
                sid = tuple(sorted(r["record_id"] for r in start))
                t0 = rs[first]["event_ms"]
                if rs[last]["event_ms"] - t0 >= within:
                    break
                mean = sum(r["closing_price"] for r in start) / len(start)
                nxt = next((i for i in range(last + 1, len(rs)) if "flat" in tags[i]), None)
                found = False
                if nxt is not None and mean > mean_above:
                    for k in range(nxt + 1, len(rs)):
                        if rs[k]["event_ms"] - t0 >= within:
                            break
                        found = True
                        matches.add((ticker, sid, rs[nxt]["record_id"], tuple(sorted(r["record_id"] for r in rs[nxt + 1:k + 1]))))
                if not found:
                    timeouts.add((ticker, sid))
    return matches, timeouts


@pytest.mark.parametrize("start_above,mean_above", [(1450.0, 1440.0), (1300.0, 1480.0)])
def test_momentum_patterns_match_enumeration(spark, mid_dir, start_above, mean_above):
    rows = [r.asDict() for r in M.tagged_closes(spark, mid_dir).collect()]
    want_m, want_t = _brute_patterns(rows, start_above, mean_above)
    got_m = {(r.ticker, tuple(r.start_ids), r.next_id, tuple(r.middle_ids))
             for r in M.momentum_pattern_matches(spark, mid_dir, start_above, mean_above).collect()}
    got_t = {(r.ticker, tuple(r.start_ids)) for r in M.momentum_pattern_timeouts(spark, mid_dir, start_above, mean_above).collect()}
    assert got_m == want_m
    assert got_t == want_t
    assert want_m or want_t


def test_late_tick_drops_accounts_for_every_priced_tick(spark, mid_dir):
    out = M.late_tick_drops(spark, mid_dir)
    totals = out.selectExpr("sum(n_ticks) AS kept", "sum(n_dropped) AS dropped").first()
    priced = M.ticks(spark, mid_dir).filter("price IS NOT NULL").count()
    assert totals.kept + totals.dropped >= priced
    assert totals.dropped > 0
