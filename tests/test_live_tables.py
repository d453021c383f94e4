"""Stream jobs give what a batch over all rows gives, whatever the order of arrival and however often they stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddy.plans import feeds, market
from eddy.streaming import jobs, payroll, traffic
from eddy.streaming import market as bars
from eddy.streaming.jobs import run_available


def _arrive(spark, parts, folder, start) -> None:
    """Add one part after the other to a folder, and run the job on it from its checkpoint each time."""
    for part in parts:
        part.write.mode("append").parquet(folder)
        run_available(start(spark.readStream.schema(part.schema).parquet(folder)))


def test_bars_take_in_late_ticks_and_copies(spark, mid_dir, scratch_dir):
    ticks = spark.read.parquet(f"{mid_dir}/stock_ticks.parquet").filter("tick_id % 5 = 0")
    # each minute's ticks are spread over all parts, and the last part repeats some of the first
    parts = [ticks.filter(F.col("tick_id") % 3 == i) for i in (2, 0)] + [ticks.filter("tick_id % 3 = 1 or tick_id % 21 = 2")]
    _arrive(spark, parts, f"{scratch_dir}/in", lambda s: bars.start_minute_bars(s, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    rows = lambda df: sorted((r.bar_start, r.ticker, r.open, r.high, r.low, r.close, r.volume, round(r.vwap, 6), r.n_ticks) for r in df.collect())
    assert rows(bars.minute_bars(spark, f"{scratch_dir}/out")) == rows(bars.merged_bars(bars.partial_bars(ticks.dropDuplicates(["tick_id"]))))


def test_a_replayed_batch_replaces_its_own_rows(spark, scratch_dir):
    from eddy.streaming import batches

    batches.create(spark, f"{scratch_dir}/t", "id long")
    day = spark.range(4).withColumn(batches.DATE, F.lit("2024-01-01").cast("date"))
    for batch_id in (0, 0, 1, 1):
        new = batches.unseen(day.filter(F.col("id") <= 2 + batch_id), batches.read(spark, f"{scratch_dir}/t", "id long"), batch_id, ["id"])
        batches.replace(new, f"{scratch_dir}/t", batch_id)
    assert sorted((r.id, r.batch) for r in batches.read(spark, f"{scratch_dir}/t", "id long").collect()) == [(0, 0), (1, 0), (2, 0), (3, 1)]


def test_bars_read_only_what_they_use_and_once(spark, scratch_dir):
    """Also of ticks without id, time, ticker, price or size, and of one that comes twice."""
    ticks = [(1, "A", 1_000, 2.0, 3, "x"), (1, "A", 1_000, 2.0, 3, "x"), (None, "A", 2_000, 5.0, 1, "x"), (None, "A", 2_000, 5.0, 1, "x"), (4, None, 3_000, 7.0, None, "x"), (5, "A", None, 9.0, 2, "x"), (6, "A", 4_000, None, 2, "x")]
    spark.createDataFrame(ticks, "tick_id long, ticker string, event_ms long, price double, size long, venue string").coalesce(1).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/in").schema).parquet(f"{scratch_dir}/in")
    query = run_available(bars.start_minute_bars(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    found = {(r.bar_start and r.bar_start.minute, r.ticker, r.open, r.close, r.volume, r.n_ticks) for r in bars.minute_bars(spark, f"{scratch_dir}/out").collect()}
    assert found == {(0, "A", 2.0, 5.0, 4, 2), (0, None, 7.0, 7.0, None, 1), (None, "A", 9.0, 9.0, 2, 1)}
    assert "venue" not in query._jsq.explainInternal(False).split("ReadSchema")[1]


def test_keys_are_only_compared_with_those_of_other_batches(spark, scratch_dir):
    from eddy.streaming import batches

    batches.create(spark, f"{scratch_dir}/t", "id long")
    rows = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id long").withColumn(batches.DATE, F.lit("2024-01-01").cast("date"))
    new = lambda batch_id: batches.unseen(rows, batches.read(spark, f"{scratch_dir}/t", "id long"), batch_id, ["id"])
    for batch_id, joined, ids in ((0, False, {1, None}), (0, False, {1, None}), (1, True, {None})):
        found = new(batch_id)
        assert ("Join" in found._jdf.queryExecution().optimizedPlan().toString()) == joined
        assert {r.id for r in found.collect()} == ids and found.count() == len(ids)
        batches.replace(found, f"{scratch_dir}/t", batch_id)


def test_a_late_limit_corrects_the_report(spark, scratch_dir):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    readings = [(1, "A", "p", 80.0, at(6, 1)), (2, "A", "p", 95.0, at(6, 1)), (3, "A", "p", 80.0, at(7, 5)), (4, "A", "p", None, at(7, 5)), (5, "B", "p", 91.5, at(8, 1)), (1, "A", "p", 80.0, at(6, 1))]
    limits = [(1, "A", 70, at(6, 0)), (2, "A", 85, at(7, 0)), (2, "A", 85, at(7, 0)), (3, "a", 10, at(6, 0))]
    read_schema, limit_schema = "reading_id long, car string, plate string, speed double, event_ts timestamp", "limit_id long, brand string, speed_limit int, event_ts timestamp"
    frames = spark.createDataFrame(readings, read_schema), spark.createDataFrame(limits, limit_schema)
    report = lambda: sorted((r.hour_start.day, r.car, r.readings, r.over_limit, r.over_share, r.worst_excess) for r in traffic.current_report(spark, f"{scratch_dir}/out").collect())

    def step(new_readings, new_limits):
        new_readings.write.mode("append").parquet(f"{scratch_dir}/r")
        new_limits.write.mode("append").parquet(f"{scratch_dir}/l")
        streams = (spark.readStream.schema(f.schema).parquet(f"{scratch_dir}/{n}") for f, n in zip(frames, "rl", strict=True))
        run_available(traffic.start_speeding_report(*streams, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
        return report()

    assert step(frames[0], frames[1].limit(0)) == [(6, "A", 2, 1, 0.5, 5.0), (7, "A", 1, 0, 0.0, None), (8, "B", 1, 1, 1.0, 1.5)]
    # the first limit also holds on the next day, until the second one comes
    assert step(frames[0].filter("reading_id = 1"), frames[1].filter("limit_id = 1")) == [(6, "A", 2, 2, 1.0, 25.0), (7, "A", 1, 1, 1.0, 10.0), (8, "B", 1, 1, 1.0, 1.5)]
    assert step(frames[0].limit(0), frames[1].filter("limit_id > 1")) == [(6, "A", 2, 2, 1.0, 25.0), (7, "A", 1, 0, 0.0, None), (8, "B", 1, 1, 1.0, 1.5)]


def test_streams_are_joined_across_a_restart(spark, mid_dir, scratch_dir):
    lines = spark.read.parquet(f"{mid_dir}/feed_lines.parquet").filter("source in ('salaries', 'departments')")
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    of = lambda s, source: s.withColumn("arrived_at", F.col("arrived_at").cast("timestamp")).filter(F.col("source") == source)
    start = lambda s: payroll.start_matching(of(s, "salaries"), of(s, "departments"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    _arrive(spark, [lines.filter(F.col("line_id") <= cut), lines.filter(F.col("line_id") > cut)], f"{scratch_dir}/in", start)
    pairs = lambda df: sorted((r.salary_line_id, r.dept_line_id, r.salary, r.dept) for r in df.collect())
    assert pairs(spark.read.parquet(f"{scratch_dir}/out")) == pairs(feeds.salary_department_window_join(spark, mid_dir))


def test_a_watermark_drops_known_late_ticks(spark, scratch_dir):
    schema = "ticker string, price double, event_ms long"
    batches = [[("A", 1.0, 5_000)], [("A", 9.0, 61_000)], [("A", 100.0, 7_000), ("A", 3.0, 55_000), ("A", 5.0, 62_000)], [("A", 0.0, 200_000)]]
    parts = [spark.createDataFrame(b, schema) for b in batches]
    _arrive(spark, parts, f"{scratch_dir}/in", lambda s: bars.start_window_averages(s, f"{scratch_dir}/out", f"{scratch_dir}/ck", delay="5 seconds"))
    found = sorted((int(r.window_start.timestamp()), r.avg_price, r.n_ticks) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    # after 61 s minus the delay, the window from 0 s is over and that from 50 s is not
    assert found == [(0, 1.0, 1), (50, 3.0, 1), (60, 7.0, 2)]


def test_a_slow_listing_counts_as_work(monkeypatch):
    """A query that lists its input for long has made no progress yet, but its trigger is active."""

    class Query:
        isActive, lastProgress, calls = True, None, 0

        @property
        def status(self):
            self.calls += 1
            return {"isDataAvailable": False, "isTriggerActive": self.calls <= 30}

        def stop(self):
            self.isActive = False

    clock = iter(range(1000))
    monkeypatch.setattr(jobs.time, "time", lambda: next(clock))
    monkeypatch.setattr(jobs.time, "sleep", lambda _: None)
    query = Query()
    jobs.run_until_idle(query, idle_seconds=10)
    assert query.calls > 30


def test_rows_tagged_something_more_are_in_no_start(spark, scratch_dir):
    day = 86_400_000
    tags = [["momentum"], ["momentum", "something more"], ["flat"], ["x"], ["momentum", "something more"], ["momentum"]]
    rows = [(i, "T", i * day // 4, 1500.0, t) for i, t in enumerate(tags)]
    spark.createDataFrame(rows, "record_id long, ticker string, event_ms long, closing_price float, tags array<string>").write.parquet(f"{scratch_dir}/tagged_closes.parquet")
    found = [(r.start_ids, r.next_id, r.middle_ids) for r in market.momentum_pattern_matches(spark, scratch_dir).collect()]
    assert sorted(found) == [([0], 2, [3]), ([0], 2, [3, 4]), ([0], 2, [3, 4, 5])]
    assert [r.start_ids for r in market.momentum_pattern_timeouts(spark, scratch_dir).collect()] == [[5]]


def test_a_failed_write_leaves_the_cells(spark, scratch_dir):
    from eddy.sources import cells

    cells.create_keyed_table(spark, "cells_safe", f"{scratch_dir}/cells", ["f"])
    good = spark.createDataFrame([("r", "a", "x", 1, "f")], cells.CELL_SCHEMA)
    cells.put_cells(spark, "cells_safe", good)
    with pytest.raises(Exception, match="broken"):
        cells.put_cells(spark, "cells_safe", good.withColumn("value", F.raise_error(F.lit("broken"))).withColumn("version", F.lit(2).cast("long")))
    assert [r.value for r in spark.table("cells_safe").collect()] == ["x"]
