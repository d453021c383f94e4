"""Jobs that hand on what they compute: text and CSV files, topic records, index documents and refused lines.

Each works its rows out once, writes them to ``out/rows``, delivers them from there, and returns them. ``out`` is a new folder
below the shared one unless the caller names a folder. Refused lines go to ``out/quarantine`` with the reason.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eddy.operators.parse import quarantine
from eddy.plans import energy, exports, feeds, market, records, social, traffic
from eddy.session import run_dir
from eddy.sources.tables import read_schema, table_path
from eddy.streaming import jobs

log = logging.getLogger(__name__)


def _deliver(rows: DataFrame, name: str, out: str | None, write: Callable[[DataFrame, str], None] | None = None, refused: DataFrame | None = None) -> DataFrame:
    out = out or run_dir(rows.sparkSession, name)
    rows.write.parquet(f"{out}/rows")
    kept = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")
    if refused is not None:
        refused.write.parquet(f"{out}/quarantine")
    if write:
        write(kept, out)
    log.info("%s: results are in %s", name, out)
    return kept


def _topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return jobs.file_stream(spark, table_path(tables_dir, table), read_schema(spark, tables_dir, table))


# ---- refused lines -------------------------------------------------------------------------------------------

def game_score_running_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running total per player; refused score lines are kept apart."""
    return _deliver(feeds.game_score_running_totals(spark, tables_dir), "score_totals", out, refused=feeds.score_quarantine(spark, tables_dir))


def running_view_average(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running mean of view seconds per page; refused lines are kept apart."""
    refused = quarantine(feeds.parsed_views(spark, tables_dir), ["line_id", "value"])
    return _deliver(feeds.running_view_average(spark, tables_dir), "view_averages", out, refused=refused)


def listing_filter_markup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Marked-up listings of one make; refused lines are kept apart."""
    refused = quarantine(feeds.parsed_listings(spark, tables_dir), ["line_id", "value"])
    return _deliver(feeds.listing_filter_markup(spark, tables_dir), "listings", out, refused=refused)


def ingest_daily_prices(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed daily price records; refused lines are kept apart."""
    return _deliver(market.ingest_daily_prices(spark, tables_dir), "daily_prices", out, refused=market.price_quarantine(spark, tables_dir))


# ---- files ---------------------------------------------------------------------------------------------------

def meter_daily_windows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Meter readings by UTC day, also as one headed CSV file set per day in ``out/windows``; refused lines are kept apart."""
    write = lambda rows, to: exports.write_meter_windows(rows, f"{to}/windows")
    return _deliver(energy.meter_daily_windows(spark, tables_dir), "meter_windows", out, write, energy.meter_quarantine(spark, tables_dir))


def student_total_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Total score of each student line, also as headed text in ``out/text``; refused lines are kept apart."""
    refused = quarantine(feeds.parsed_students(spark, tables_dir), ["line_id", "value"])
    return _deliver(feeds.student_total_scores(spark, tables_dir), "student_totals", out, lambda rows, to: exports.write_student_totals(rows, f"{to}/text"), refused)


def char_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count of each character, also as text in ``out/text``."""
    return _deliver(feeds.char_counts(spark, tables_dir), "char_counts", out, lambda rows, to: exports.write_char_counts(rows, f"{to}/text"))


def high_game_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Scores above 100; a stream of the same lines writes them to text files rolled by time in ``out/text``."""

    def write(_: DataFrame, to: str) -> None:
        lines = _topic(spark, tables_dir, "feed_lines").filter("source = 'scores'")
        jobs.run_available(jobs.start_high_scores(lines, f"{to}/text", f"{to}/checkpoint"))

    return _deliver(feeds.high_game_scores(spark, tables_dir), "high_scores", out, write)


def used_car_brand_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Used cars of one brand; their number is counted as they are written, and reported in ``out/kept`` and the log."""
    counted = Observation()

    def report(_: DataFrame, to: str) -> None:
        kept = counted.get["kept"]
        log.info("used cars kept: %d", kept)
        spark.createDataFrame([(f"kept {kept}",)], "value string").coalesce(1).write.text(f"{to}/kept")

    return _deliver(feeds.used_car_brand_count(spark, tables_dir, observation=counted), "used_cars", out, report)


def card_value_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Card rows with their value in units, also as CSV without header in ``out/csv``; five rows are shown."""
    return _deliver(records.card_values(spark, tables_dir), "card_values", out, lambda rows, to: records.export_card_values(rows, f"{to}/csv"))


# ---- topics and indexes --------------------------------------------------------------------------------------

def brand_partition_assignment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Topic partition of each reading; the records are published to it in the topic log ``out/topics``."""
    write = lambda rows, to: exports.publish_partitioned(rows, "readings", f"{to}/topics")
    return _deliver(traffic.brand_partition_assignment(spark, tables_dir), "brand_partitions", out, write)


def running_hashtag_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count of each hashtag so far, published to the topic ``hashtag-counts``."""
    write = lambda rows, to: exports.publish_values(rows, "hashtag-counts", log_dir=f"{to}/topics")
    return _deliver(social.running_hashtag_counts(spark, tables_dir), "hashtag_counts", out, write)


def route_tweets_by_term(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Posts by tracked term, each published to its term's topic."""
    write = lambda rows, to: exports.publish_values(rows, None, topic_col="out_topic", log_dir=f"{to}/topics")
    return _deliver(social.route_tweets_by_term(spark, tables_dir), "routed_posts", out, write)


def square_root_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Square roots of the number feed, published to the topic ``square-roots``."""
    write = lambda rows, to: exports.publish_values(rows, "square-roots", value="message", log_dir=f"{to}/topics")
    return _deliver(social.square_root_messages(spark, tables_dir), "square_roots", out, write)


def _fan_out(spark: SparkSession, tables_dir: str) -> Callable[[DataFrame, str], None]:
    """One stream over the posts that feeds the index folder and the hashtag topic."""

    def write(_: DataFrame, to: str) -> None:
        source = _topic(spark, tables_dir, "tweet_records")
        jobs.run_available(jobs.start_tweet_fanout(source, f"{to}/index", f"{to}/topic", f"{to}/checkpoint"))

    return write


def tweet_text_fanout(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Index documents of all posts; a stream writes them to ``out/index`` and their hashtags to ``out/topic`` in one read."""
    return _deliver(social.tweet_text_fanout(spark, tables_dir), "post_fanout", out, _fan_out(spark, tables_dir))


def tweet_hashtags_to_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hashtags of all posts; a stream publishes them to ``out/topic``."""
    return _deliver(social.tweet_hashtags_to_topic(spark, tables_dir), "hashtags", out, _fan_out(spark, tables_dir))
