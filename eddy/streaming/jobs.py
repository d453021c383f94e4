"""Streaming jobs.

Every job takes a streaming DataFrame (from :func:`file_stream` over a folder of Parquet or text files, or a
topic) and a checkpoint folder. Sinks are files written either by Spark's file sink (exactly-once through its
metadata log) or from ``foreachBatch`` with writes that are idempotent per batch, so a job stopped at any point
resumes from its checkpoint with no lost and no repeated rows.

Stateful running aggregates use ``applyInPandasWithState``: each key's state is a few numbers, sorted input per
micro-batch is folded into it, and one output row is emitted per input row. They equal the batch operators when
each key's rows arrive in order across micro-batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from eddy.operators.parse import records
from eddy.operators.running import speed_alerts_reset
from eddy.operators.scan import id_bucket
from eddy.sources.tables import as_instants
from eddy.streaming import batches


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayable stream of the files that appear in ``path`` (new files only).

    A path naming a single local file streams that file from its folder.
    """
    import os

    reader = spark.readStream.format(fmt).schema(schema)
    if "://" not in path and not path.startswith("file:") and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_instants(reader.load(path))


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that appear in ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Process everything available now, then stop the query (its checkpoint keeps the position)."""
    query.processAllAvailable()
    query.stop()
    return query


def run_until_idle(query: StreamingQuery, idle_seconds: float = 30.0, poll_seconds: float = 10.0,
                   limit_seconds: float | None = None) -> StreamingQuery:
    """Keep a watching query running until it has had nothing to do for ``idle_seconds``, then stop it.

    A batch that is being processed counts as work, however long it takes.
    """
    started = busy = time.time()
    seen = None
    while query.isActive:
        time.sleep(poll_seconds)
        last = query.lastProgress
        done = last["batchId"] if last and last["numInputRows"] else seen
        # a trigger is active while new files are still being listed, too
        if done != seen or query.status["isDataAvailable"] or query.status["isTriggerActive"]:
            busy, seen = time.time(), done
        if time.time() - busy >= idle_seconds:
            break
        if limit_seconds is not None and time.time() - started >= limit_seconds:
            break
    query.stop()
    return query


# ---- running totals per key ----------------------------------------------------------------------------------

def _running_total_fn(key: str, order: str, value: str, out: str):
    def fold(keys, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = int(state.get[0]) if state.exists else 0
        frame = pd.concat(list(frames), ignore_index=True).sort_values(order)
        sums = frame[value].astype("int64").cumsum() + total
        state.update((int(sums.iloc[-1]),))
        yield pd.DataFrame({order: frame[order].astype("int64"), key: frame[key], value: frame[value].astype("int32"),
                            out: sums.astype("int64")})

    return fold


def running_totals_stream(scores: DataFrame, key: str = "player", order: str = "line_id", value: str = "score",
                          out: str = "total") -> DataFrame:
    """Running sum of ``value`` per ``key`` on a stream, one row per input row (state: the total so far)."""
    schema = f"{order} long, {key} string, {value} int, {out} long"
    return scores.groupBy(key).applyInPandasWithState(
        _running_total_fn(key, order, value, out), schema, "total long", "append", GroupStateTimeout.NoTimeout
    )


def score_lines_stream(lines: DataFrame) -> DataFrame:
    """Valid score records from a stream of feed lines (``line_id``, ``value``) of the scores feed."""
    from eddy.operators.parse import Field, parse_delimited

    parsed = parse_delimited(lines.select("line_id", "value"), ",",
                             [Field("player", 1, "str", True), Field("score", 2, "int", True)], 2, keep=["line_id"], count_empty=True)
    return records(parsed)


def start_running_totals(lines: DataFrame, sink: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Game-score running totals from a line stream into Parquet, checkpointed every ``every``."""
    out = running_totals_stream(score_lines_stream(lines))
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(processingTime=every).start())


# ---- speed alerts with reset ---------------------------------------------------------------------------------

def start_speed_alerts_reset(readings: DataFrame, sink: str, checkpoint: str, every: str = "1 second", limit: float = 65.0,
                             over: str = "EXCEEDED", within: str = "IN LIMIT") -> StreamingQuery:
    """Reset-on-breach alerts from a stream of de-duplicated readings into Parquet, checkpointed every ``every``.

    The sequence has no key, so each micro-batch runs the parallel batch operator, and only the count and sum of the segment
    it leaves open go on to the next, in one row beside the checkpoint. Both writes replace the batch's own folder, so a
    replayed batch overwrites, never doubles.
    """
    segments = f"{checkpoint}/open_segment"

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        opening = tuple(spark.read.parquet(f"{segments}/batch={batch_id - 1}").first()) if batch_id else (0, 0.0)
        rows = batch.filter(F.col("speed").isNotNull()).select("reading_id", "speed")
        alerts = speed_alerts_reset(rows, ["reading_id"], id_bucket("reading_id"), "speed", limit, over, within, opening)
        alerts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        last = (spark.read.schema(alerts.schema).parquet(f"{sink}/batch={batch_id}")
                .agg(F.max_by(F.struct("speed", "prior_count", "prior_avg"), "reading_id")).first()[0])
        if last and last.speed >= limit:
            opening = (1, last.speed)
        elif last:
            opening = (last.prior_count + 1, (last.prior_avg or 0.0) * last.prior_count + last.speed)
        spark.createDataFrame([opening], "count long, total double").write.mode("overwrite").parquet(f"{segments}/batch={batch_id}")

    return readings.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


# ---- tick ingest ---------------------------------------------------------------------------------------------

TICK_COLUMNS = ["tick_id", "ticker", "event_ts", "price", "size", "venue", "received_at"]


def _append_new(batch: DataFrame, path: str, key: str, partition: str) -> None:
    """Append rows whose key is not yet in the table; the anti-join reads only the batch's partitions."""
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    try:
        existing = spark.read.schema(batch.schema).parquet(path).filter(F.col(partition).isin(touched)).select(partition, key)
        fresh = batch.join(existing, [partition, key], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = batch
    fresh.write.mode("append").partitionBy(partition).parquet(path)


def start_tick_ingest(ticks: DataFrame, table: str, quarantine: str, checkpoint: str,
                      every: str = "1 second") -> StreamingQuery:
    """Ingest a tick topic into a tick table partitioned by event date, exactly once per tick_id.

    Each micro-batch drops copies inside itself, then appends only tick_ids the table does not hold yet (an
    anti-join pruned to the batch's event dates); a replayed batch therefore adds nothing twice. Ticks without
    a price go to the quarantine table the same way.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["tick_id"]).withColumn("event_ts", F.timestamp_millis("event_ms"))
        b = b.withColumn("event_date", F.to_date("event_ts")).persist()
        try:
            _append_new(b.filter(F.col("price").isNotNull()).select(*TICK_COLUMNS, "event_date"), table, "tick_id", "event_date")
            _append_new(b.filter(F.col("price").isNull()).select(*TICK_COLUMNS, "event_date"), quarantine, "tick_id", "event_date")
        finally:
            b.unpersist()

    return ticks.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


# ---- one read, two sinks -------------------------------------------------------------------------------------

def start_tweet_fanout(records_stream: DataFrame, index_dir: str, topic_dir: str, checkpoint: str,
                       topic: str = "random-tweets", hashtag_topic: str = "hashtags") -> StreamingQuery:
    """Read the tweets topic once per micro-batch and feed two sinks: index documents and hashtag records.

    Both writes replace the batch's own folder (``batch=<id>``), so a replayed batch overwrites, never doubles.
    Redelivered copies are dropped however late they come. The ids seen so far are a table beside the checkpoint, split by
    date, and a batch reads only those of its own dates.
    """
    from eddy.plans.social import hashtag_rows, index_documents, posts

    spark = records_stream.sparkSession
    seen = f"{checkpoint}/seen_posts"
    batches.create(spark, seen, "msg_id long")

    def fan(batch: DataFrame, batch_id: int) -> None:
        # records without a time share one date
        day = F.to_date("ingest_ts" if "ingest_ts" in batch.columns else F.lit(None))
        dated = batch.withColumn(batches.DATE, F.coalesce(day, F.to_date(F.lit("1970-01-01"))))
        if batch_id:  # the first one finds no earlier posts, and is read once
            dated.persist()
        fresh = batches.unseen(dated, batches.read(spark, seen, "msg_id long"), batch_id, ["msg_id"]).persist()
        p = posts(fresh).select("msg_id", "text").persist()
        try:
            index_documents(p).select("document").write.mode("overwrite").text(f"{index_dir}/batch={batch_id}")
            tags = hashtag_rows(p).select(F.lit(hashtag_topic).alias("topic"), F.col("msg_id").cast("string").alias("key"),
                                          F.col("hashtag").alias("value"))
            tags.write.mode("overwrite").parquet(f"{topic_dir}/batch={batch_id}")
            batches.replace(fresh.select("msg_id", batches.DATE), seen, batch_id)
        finally:
            for kept in (p, fresh, dated):
                kept.unpersist()

    used = [c for c in ("msg_id", "ingest_ts", "value") if c in records_stream.columns]
    read = records_stream.filter(F.col("topic") == topic).select(used)
    return read.writeStream.foreachBatch(fan).option("checkpointLocation", checkpoint).start()


# ---- watched folders and rolling text ------------------------------------------------------------------------

def start_rolling_text(lines: DataFrame, path: str, checkpoint: str, roll: str = "2 minutes") -> StreamingQuery:
    """UTF-8 text files of the ``value`` column; a new file set is started every ``roll``."""
    return (lines.select("value").writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(processingTime=roll).start())


def start_high_scores(lines: DataFrame, path: str, checkpoint: str, above: int = 100, roll: str = "2 minutes") -> StreamingQuery:
    """Score lines above a score, as 'player,score' text lines in files that are started anew every ``roll``."""
    high = score_lines_stream(lines).filter(F.col("score") > above)
    return start_rolling_text(high.select(F.concat_ws(",", "player", F.col("score").cast("string")).alias("value")), path, checkpoint, roll)


def medal_branches(lines: DataFrame, prefix: str = "Rio", contains: str = "Gold:0") -> DataFrame:
    """Union of the two filtered branches of a medal-line stream (a line matching both appears twice)."""
    a = lines.filter(F.col("value").startswith(prefix)).select(F.lit("prefix").alias("branch"), "value")
    b = lines.filter(F.col("value").contains(contains)).select(F.lit("contains").alias("branch"), "value")
    return a.unionByName(b)


def percent_change_lines(lines: DataFrame) -> DataFrame:
    """Percent-change text lines 'name,date,pct' from a stream of daily price CSV lines."""
    from eddy.functions.numbers import java_round_places, jtrim
    from eddy.operators.parse import parse_delimited

    from eddy.plans.market import PRICE_FIELDS, PRICE_HEADER

    t = jtrim(F.col("value"))
    kept = lines.filter((t != "") & (t != PRICE_HEADER)).withColumn("line_id", F.lit(0).cast("long"))
    recs = records(parse_delimited(kept, ",", PRICE_FIELDS, 8, 8, keep=["line_id"]))
    pct = java_round_places(F.try_divide(F.col("close") - F.col("open"), F.col("open")) * 100, 2)
    return recs.select(F.concat_ws(",", "name", "date", pct.cast("string")).alias("value"))
