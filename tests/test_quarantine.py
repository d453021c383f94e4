"""Each line is a record or refused for the first thing wrong with it, as plain Python tells."""

from __future__ import annotations

import re
from datetime import date

from eddy.plans import feeds, market
from eddy.sources.tables import read_table

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
BLANKS = "".join(map(chr, range(33)))


def _whole(text: str, bits: int) -> bool:
    return bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def _day(text: str) -> bool:
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)) and bool(date.fromisoformat(text))
    except ValueError:
        return False


def _refused(found) -> list:
    assert found.columns == ["line_id", "value", "reason"]
    return sorted(map(tuple, found.collect()))


def test_scores(spark, mid_dir):
    want = []
    for r in feeds.feed(spark, mid_dir, "scores").collect():
        fields = r.value.split(",")
        if len(fields) < 2 or not _whole(fields[1].strip(BLANKS), 32):
            want.append((r.line_id, r.value, "field_count" if len(fields) < 2 else "score"))
    assert want and _refused(feeds.score_quarantine(spark, mid_dir)) == sorted(want)


def test_prices(spark, mid_dir):
    want = []
    for r in read_table(spark, mid_dir, "price_lines").collect():
        if r.value.strip(BLANKS) in ("", market.PRICE_HEADER):
            continue
        fields = [f.strip(BLANKS) for f in r.value.split(",")]
        if len(fields) != 8:
            want.append((r.line_id, r.value, "field_count"))
            continue
        right = [_day(fields[0]), *(bool(re.fullmatch(DECIMAL, f)) for f in fields[1:6]), _whole(fields[6], 64)]
        if not all(right):
            names = ["date", "open", "high", "low", "close", "adj_close", "volume"]
            want.append((r.line_id, r.value, names[right.index(False)]))
    assert want and _refused(market.price_quarantine(spark, mid_dir)) == sorted(want)
