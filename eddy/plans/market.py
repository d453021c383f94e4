"""Market-data jobs: intraday ticks, daily price files and tagged daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.numbers import java_round_places, jtrim
from eddy.operators.parse import Field, parse_delimited, quarantine, records
from eddy.operators.patterns import match_sequences, timed_out_starts
from eddy.operators.running import count_blocks, rows_since_breach, running_max_first
from eddy.operators.scan import Running, id_bucket, running
from eddy.operators.windows import tumbling
from eddy.session import stored
from eddy.sources.tables import dedup_by, read_table

PRICE_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume,Name"
PRICE_FIELDS = [
    Field("date", 1, "date", True), Field("open", 2, "decimal", True), Field("high", 3, "decimal", True),
    Field("low", 4, "decimal", True), Field("close", 5, "decimal", True), Field("adj_close", 6, "decimal", True),
    Field("volume", 7, "long", True), Field("name", 8, "str", True),
]


# ---- ticks ---------------------------------------------------------------------------------------------------

def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock ticks, one row per tick_id."""
    return dedup_by(read_table(spark, tables_dir, "stock_ticks"), "tick_id")


def mean_tick_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price over all ticks (null prices skipped) and the number of prices averaged."""
    return ticks(spark, tables_dir).agg(F.avg("price").alias("mean_price"), F.count("price").alias("n"))


MEAN_TICK_PRICE_SQL = """
WITH t AS (SELECT tick_id, any_value(price) AS price FROM stock_ticks GROUP BY tick_id)
SELECT avg(price) AS mean_price, count(price) AS n FROM t
"""


def ticks_above_price(spark: SparkSession, tables_dir: str, above: float = 1400.0) -> DataFrame:
    """Ticks priced strictly above ``above``."""
    t = read_table(spark, tables_dir, "stock_ticks").select("tick_id", "ticker", "event_ms", "price")
    return dedup_by(t.filter((F.col("price") > F.lit(above)) & ~F.isnan("price")), "tick_id")


TICKS_ABOVE_PRICE_SQL = """
SELECT DISTINCT tick_id, ticker, event_ms, price FROM stock_ticks WHERE price > 1400 AND NOT isnan(price)
"""


def ticker_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-null price per ticker per 10-second event-time window."""
    t = ticks(spark, tables_dir).filter(F.col("price").isNotNull())
    t = t.select("ticker", "price", F.timestamp_millis("event_ms").alias("event_ts"))
    out = tumbling(t, "event_ts", "10 seconds", ["ticker"], [F.avg("price").alias("avg_price"), F.count("price").alias("n_ticks")])
    return out.select("window_start", "window_end", "ticker", "avg_price", "n_ticks")


TICKER_WINDOW_AVERAGE_SQL = """
WITH t AS (SELECT DISTINCT tick_id, ticker, event_ms, price FROM stock_ticks WHERE price IS NOT NULL)
SELECT make_timestamp(CAST(floor(event_ms / 10000) * 10000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(event_ms / 10000) * 10000000 + 10000000 AS BIGINT)) AS window_end,
       ticker, avg(price) AS avg_price, count(price) AS n_ticks
FROM t GROUP BY ALL
"""


def late_tick_drops(spark: SparkSession, tables_dir: str, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """What a zero-delay event-time watermark does to the 10-second window averages.

    Ticks are replayed in arrival order (tick_id). The watermark at a tick's arrival is the greatest event
    time seen before it minus ``delay_ms``; a tick whose window has already ended by then is dropped. One row
    per (window, ticker): the average and count of the kept prices, and the ids of the dropped ticks.
    """
    t = ticks(spark, tables_dir).select("tick_id", "ticker", "event_ms", "price")
    seen = running(t, [], ["tick_id"], id_bucket("tick_id"), [Running("__wm", "max", F.col("event_ms"), inclusive=False)])
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    late = F.coalesce(start + size_ms <= F.col("__wm") - delay_ms, F.lit(False))
    flagged = seen.withColumns({"__start": start, "__late": late})
    kept_price = F.when(~F.col("__late"), F.col("price"))
    g = flagged.groupBy("__start", "ticker").agg(
        F.avg(kept_price).alias("avg_price"),
        F.count(kept_price).alias("n_ticks"),
        F.sort_array(F.collect_list(F.when(F.col("__late"), F.col("tick_id")))).alias("dropped_tick_ids"),
    )
    return g.select(
        F.timestamp_millis("__start").alias("window_start"),
        F.timestamp_millis(F.col("__start") + size_ms).alias("window_end"),
        "ticker", "avg_price", "n_ticks", F.size("dropped_tick_ids").cast("long").alias("n_dropped"),
        "dropped_tick_ids",
    )


# ---- daily price files ---------------------------------------------------------------------------------------

def parsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines typed, with ``error`` set on malformed lines; headers and blank lines removed first."""
    lines = read_table(spark, tables_dir, "price_lines").select("line_id", "file_name", "value")
    t = jtrim(F.col("value"))
    lines = lines.filter((t != "") & (t != PRICE_HEADER))
    return parse_delimited(lines, ",", PRICE_FIELDS, 8, 8, keep=["line_id", "file_name", "value"], count_empty=True)


def ingest_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily records of every price file, repeats kept."""
    return records(parsed_prices(spark, tables_dir)).select(
        "line_id", "date", "open", "high", "low", "close", "adj_close", "volume", "name"
    )


def price_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed price lines with the reason: ``field_count`` or the first field that does not convert."""
    return quarantine(parsed_prices(spark, tables_dir), ["line_id", "value"])


def running_max_adj_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest adjusted close so far per symbol and the date it was first reached."""
    recs = ingest_daily_prices(spark, tables_dir).select("line_id", "name", "date", "adj_close")
    out = running_max_first(recs, ["name"], "line_id", id_bucket("line_id"), "adj_close", "date",
                            "max_adj_close", "date_of_max")
    return out.select("line_id", "name", "date", "adj_close", "max_adj_close", "date_of_max")


def rows_since_price_breach(spark: SparkSession, tables_dir: str, threshold: float = 180.0) -> DataFrame:
    """On each adjusted close above the threshold, the non-breaching records since the previous breach."""
    recs = ingest_daily_prices(spark, tables_dir).select("line_id", "name", "date", "adj_close")
    breach = (F.col("adj_close") > F.lit(threshold)) & ~F.isnan("adj_close")
    out = rows_since_breach(recs, ["name"], ["line_id"], id_bucket("line_id"), breach)
    return out.select("line_id", "name", "date", "adj_close", "rows_since")


def high_price_block_average(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per symbol, mean High of each block of ``n`` records, emitted by the next record, which is discarded."""
    recs = ingest_daily_prices(spark, tables_dir).select("line_id", "name", "high")
    blocks = count_blocks(recs, ["name"], ["line_id"], id_bucket("line_id"), n + 1)
    g = blocks.groupBy("name", "block_no").agg(
        F.count(F.lit(1)).alias("__size"),
        F.avg(F.when(F.col("slot") <= n, F.col("high"))).alias("avg_high"),
        F.max(F.when(F.col("slot") == n + 1, F.col("line_id"))).alias("emit_line_id"),
    )
    return g.filter(F.col("__size") == n + 1).select("name", "block_no", "emit_line_id", "avg_high")


def monthly_keyed_adj_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record keyed by symbol and two-digit month (no year)."""
    recs = ingest_daily_prices(spark, tables_dir)
    key = F.concat_ws("-", F.col("name"), F.substring("date", 6, 2))
    return recs.select("line_id", key.alias("month_key"), "adj_close")


def percent_change(recs: DataFrame) -> DataFrame:
    """(close - open) / open * 100 rounded to 2 places, halves up; null when open is 0."""
    pct = F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100
    return recs.select("line_id", "name", "date", java_round_places(pct, 2).alias("pct_change"))


def daily_percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change from open to close of every daily record (batch form of the folder watch job)."""
    return percent_change(ingest_daily_prices(spark, tables_dir))


# ---- tagged closes: sequence pattern -------------------------------------------------------------------------

def tagged_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_by(read_table(spark, tables_dir, "tagged_closes"), "record_id")


def _momentum_args(start_above: float, mean_above: float) -> dict:
    tags = F.col("tags")
    return dict(
        key="ticker", ts_ms="event_ms", row_id="record_id", price="closing_price",
        qualifies=F.array_contains(tags, "momentum") & ~F.array_contains(tags, "something more") & (F.col("closing_price") > F.lit(start_above)),
        stop=F.array_contains(tags, "something more"),
        pivot=F.array_contains(tags, "flat"),
        mean_above=mean_above,
    )


def momentum_pattern_matches(spark: SparkSession, tables_dir: str, start_above: float = 1450.0,
                             mean_above: float = 1440.0) -> DataFrame:
    """Every momentum run over 1450, its next flat close and the closes right after it, within five days."""
    return match_sequences(tagged_closes(spark, tables_dir), **_momentum_args(start_above, mean_above))


def momentum_pattern_timeouts(spark: SparkSession, tables_dir: str, start_above: float = 1450.0,
                              mean_above: float = 1440.0) -> DataFrame:
    """Momentum runs that found no complete match within five days."""
    return timed_out_starts(tagged_closes(spark, tables_dir), **_momentum_args(start_above, mean_above))


def ingest_ticks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tick topic into a tick table partitioned by event date, then return the table's content.

    Copies never give a second row and ticks without a price go to a quarantine table; the stream checkpoints
    every second and a restart from the same checkpoint adds nothing twice.
    """
    from eddy.session import run_dir
    from eddy.sources.tables import read_schema, table_path
    from eddy.streaming.jobs import TICK_COLUMNS, file_stream, run_available, start_tick_ingest

    out = run_dir(spark, "tick_ingest")
    source = file_stream(spark, table_path(tables_dir, "stock_ticks"), read_schema(spark, tables_dir, "stock_ticks"))
    run_available(start_tick_ingest(source, f"{out}/ticks", f"{out}/quarantine", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/ticks").select(*TICK_COLUMNS)


INGEST_TICKS_STREAM_SQL = """
SELECT DISTINCT tick_id, ticker, make_timestamp(event_ms * 1000) AS event_ts, price, size, venue, received_at
FROM stock_ticks WHERE price IS NOT NULL
"""


def tick_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tick topic into a table of one-minute bars per symbol, and return the bars."""
    from eddy.session import run_dir
    from eddy.sources.tables import read_schema, table_path
    from eddy.streaming.jobs import file_stream, run_available
    from eddy.streaming.market import minute_bars, start_minute_bars

    out = run_dir(spark, "minute_bars")
    source = file_stream(spark, table_path(tables_dir, "stock_ticks"), read_schema(spark, tables_dir, "stock_ticks"))
    run_available(start_minute_bars(source, out, f"{out}/checkpoint"))
    return minute_bars(spark, out)


TICK_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT tick_id, ticker, event_ms, price, size FROM stock_ticks WHERE price IS NOT NULL)
SELECT make_timestamp(CAST(floor(event_ms / 60000) * 60000000 AS BIGINT)) AS bar_start, ticker,
       first(price ORDER BY event_ms, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_ms, tick_id) AS close, CAST(sum(size) AS BIGINT) AS volume,
       sum(price * size) / nullif(sum(size), 0) AS vwap, count(*) AS n_ticks
FROM t GROUP BY ALL
"""


# ---- risk ----------------------------------------------------------------------------------------------------

def daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, date, day, adj_close): one positive adjusted close per symbol and date, the one of the last line."""
    recs = ingest_daily_prices(spark, tables_dir).filter("adj_close > 0")
    last = recs.groupBy("name", "date").agg(F.max_by("adj_close", "line_id").alias("adj_close"))
    return last.select("name", "date", F.unix_date(F.to_date("date")).alias("day"), "adj_close")


def symbol_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest fall of each symbol from an earlier peak: when it peaked, bottomed out and was made good."""
    closes = stored(daily_closes(spark, tables_dir), "daily-closes")
    peaks = running_max_first(closes, ["name"], "day", id_bucket("day", 512), "adj_close", "date", "peak", "peak_date")
    fall = F.struct((F.col("adj_close") / F.col("peak") - 1).alias("fall"), "day", "date", "peak", "peak_date")
    worst = peaks.groupBy("name").agg(F.min(fall).alias("w"))
    after = closes.join(worst, "name").filter((F.col("day") > F.col("w.day")) & (F.col("adj_close") >= F.col("w.peak")))
    recovered = after.groupBy("name").agg(F.min("date").alias("recovery_date"))
    fell = lambda c: F.when(F.col("w.fall") < 0, F.col(c))
    return worst.join(recovered, "name", "left").select(
        "name", F.col("w.fall").alias("max_drawdown"), fell("w.peak_date").alias("peak_date"), fell("w.date").alias("trough_date"),
        fell("recovery_date").alias("recovery_date"))


def symbol_market_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility of each symbol's daily returns, and their beta and correlation with the mean return of all symbols."""
    closes = running(daily_closes(spark, tables_dir), ["name"], ["day"], id_bucket("day", 512),
                     [Running("before", "last", F.col("adj_close"), inclusive=False)])
    returns = stored(closes.filter("before is not null").select("name", "day", (F.col("adj_close") / F.col("before") - 1).alias("own")), "returns")
    both = returns.join(returns.groupBy("day").agg(F.avg("own").alias("market")), "day")
    g = both.groupBy("name").agg(
        F.count("own").alias("n_returns"), F.stddev_samp("own").alias("volatility"), F.covar_pop("own", "market").alias("c"),
        F.var_pop("market").alias("v"), (F.max("market") > F.min("market")).alias("moves"), (F.max("own") > F.min("own")).alias("varies"))
    correlation = F.col("c") / F.sqrt("v") / (F.col("volatility") * F.sqrt((F.col("n_returns") - 1) / F.col("n_returns")))
    return g.filter("n_returns > 1").select(
        "name", "n_returns", "volatility", F.when(F.col("moves"), F.col("c") / F.col("v")).alias("beta"),
        F.when(F.col("moves") & F.col("varies"), correlation).alias("correlation"))
