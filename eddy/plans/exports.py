"""Output steps of the jobs: text files with headers, per-window CSV sets, topic records, index documents.

Each function takes a job's result and a destination below the shared folder (or a broker), and writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.sources.files import write_per_window, write_text
from eddy.sources.topics import topic_records, write_topic


def write_student_totals(totals: DataFrame, path: str, shards: int | None = None) -> None:
    """'name,total' lines under the header 'Name, Total' in every file."""
    line = F.concat_ws(",", F.col("name"), F.col("total").cast("string"))
    write_text(totals, path, line, header="Name, Total", shards=shards, order=["line_id"])


def write_char_counts(counts: DataFrame, path: str) -> None:
    """'char : count' lines."""
    write_text(counts, path, F.concat(F.col("char"), F.lit(" : "), F.col("n").cast("string")))


def write_meter_windows(windows: DataFrame, path: str) -> None:
    """One CSV file set per day window, each file headed 'Datetime,MW'."""
    line = F.concat_ws(",", F.date_format("reading_ts", "yyyy-MM-dd HH:mm:ss"), F.col("mw").cast("string"))
    write_per_window(windows, path, "window_start", line, header="Datetime,MW", order=["line_id"])


def publish_partitioned(assigned: DataFrame, topic: str, log_dir: str | None = None, servers: str | None = None) -> None:
    """Publish records keyed by car to their assigned partitions."""
    recs = topic_records(assigned, topic, F.to_json(F.struct("reading_id", "car")), F.col("car"), F.col("partition"))
    write_topic(recs, log_dir, servers)


def publish_values(df: DataFrame, topic: str | None, value: str = "value", key: str | None = None,
                   topic_col: str | None = None, log_dir: str | None = None, servers: str | None = None) -> None:
    """Publish one record per row to ``topic`` (or to the topic named in ``topic_col``)."""
    t = F.col(topic_col) if topic_col else topic
    recs = topic_records(df, t, F.col(value), F.col(key) if key else None)
    write_topic(recs, log_dir, servers)


def write_index_bulk(documents: DataFrame, path: str, index: str = "tweets") -> None:
    """Bulk-index payload lines (action line, then document) per document, written per partition."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    lines = documents.select(F.explode(F.array(action, F.col("document"))).alias("value"))
    lines.write.mode("overwrite").text(path)
