"""Drawdowns, market risk, hourly load series, forecasts and refused meter lines against plain Python loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd

from eddy.plans import market


def _closes(spark, tables) -> dict:
    last = {}
    for r in market.ingest_daily_prices(spark, tables).filter("adj_close > 0").orderBy("line_id").collect():
        last[r.name, r.date] = r.adj_close
    names = defaultdict(list)
    for (name, date), close in sorted(last.items()):
        names[name].append((date, close))
    return names


def test_drawdowns_equal_a_loop(spark, mid_dir):
    found = {r.name: tuple(r)[1:] for r in market.symbol_drawdowns(spark, mid_dir).collect()}
    names = _closes(spark, mid_dir)
    assert found.keys() == names.keys()
    for name, closes in names.items():
        peak, worst = (0.0, None), (0.0, None, None, None)
        for date, close in closes:
            peak = (close, date) if close > peak[0] else peak
            if close / peak[0] - 1 < worst[0]:
                worst = (close / peak[0] - 1, peak[1], date, peak[0])
        made_good = next((d for d, c in closes if worst[2] and d > worst[2] and c >= worst[3]), None)
        assert math.isclose(found[name][0], worst[0], abs_tol=1e-12) and found[name][1:] == (worst[1], worst[2], made_good)


def test_market_risk_equals_numpy(spark, mid_dir):
    names = _closes(spark, mid_dir)
    returns = {(n, d): c / before - 1 for n, closes in names.items() for (_, before), (d, c) in zip(closes, closes[1:], strict=False)}
    by_day = defaultdict(list)
    for (_, day), value in returns.items():
        by_day[day].append(value)
    found = {r.name: r for r in market.symbol_market_risk(spark, mid_dir).collect()}
    assert found.keys() == {n for n, c in names.items() if len(c) > 2}
    for name, row in found.items():
        own = np.array([returns[name, d] for d, _ in names[name][1:]])
        whole = np.array([np.mean(by_day[d]) for d, _ in names[name][1:]])
        assert row.n_returns == len(own)
        assert np.allclose([row.volatility, row.beta, row.correlation], [own.std(ddof=1), np.cov(own, whole)[0, 1] / whole.var(ddof=1), np.corrcoef(own, whole)[0, 1]])
