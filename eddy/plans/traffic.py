"""Traffic jobs over speedometer readings and per-brand speed-limit messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import asof_latest
from eddy.operators.running import speed_alerts as _speed_alerts
from eddy.operators.running import speed_alerts_reset as _speed_alerts_reset
from eddy.operators.scan import id_bucket
from eddy.operators.windows import gap_sessions, sliding, tumbling
from eddy.sources.tables import dedup_by, read_table
from eddy.sources.topics import assign_partition

DEFAULT_LIMIT = 90
ALERT_LIMIT = 65.0


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed readings, one row per reading_id."""
    return dedup_by(read_table(spark, tables_dir, "speed_readings"), "reading_id")


def limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-limit messages, one row per limit_id."""
    return dedup_by(read_table(spark, tables_dir, "speed_limits"), "limit_id")


def speed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled against 65 with the count and mean of all earlier readings (one global order)."""
    r = readings(spark, tables_dir).filter(F.col("speed").isNotNull()).select("reading_id", "speed")
    out = _speed_alerts(r, [], ["reading_id"], id_bucket("reading_id"), "speed", ALERT_LIMIT)
    return out.select("reading_id", "speed", "status", "prior_count", "prior_avg")


SPEED_ALERTS_SQL = """
WITH r AS (
  SELECT reading_id, any_value(speed) AS speed FROM speed_readings GROUP BY reading_id
)
SELECT reading_id, speed,
       CASE WHEN speed >= 65 THEN 'EXCEEDED!!' ELSE 'IN LIMIT' END AS status,
       count(*) OVER w AS prior_count,
       avg(speed) OVER w AS prior_avg
FROM r WHERE speed IS NOT NULL
WINDOW w AS (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def speed_alerts_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed alerts whose running count and mean restart at each breach (batch form of the stream job)."""
    r = readings(spark, tables_dir).filter(F.col("speed").isNotNull()).select("reading_id", "speed")
    out = _speed_alerts_reset(r, ["reading_id"], id_bucket("reading_id"), "speed", ALERT_LIMIT)
    return out.select("reading_id", "speed", "status", "prior_count", "prior_avg")


SPEED_ALERTS_RESET_SQL = """
WITH r AS (
  SELECT reading_id, any_value(speed) AS speed FROM speed_readings GROUP BY reading_id HAVING any_value(speed) IS NOT NULL
), m AS (
  SELECT *, speed >= 65 AS breach,
         sum(CASE WHEN speed >= 65 THEN 1 ELSE 0 END) OVER (ORDER BY reading_id) AS seg
  FROM r
), p AS (
  SELECT *,
         count(*) OVER (PARTITION BY seg ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ic,
         avg(speed) OVER (PARTITION BY seg ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ia
  FROM m
), t AS (SELECT seg + 1 AS nxt, count(*) AS tc, avg(speed) AS ta FROM m GROUP BY seg)
SELECT p.reading_id, p.speed,
       CASE WHEN breach THEN 'EXCEEDED' ELSE 'IN LIMIT' END AS status,
       CASE WHEN breach THEN coalesce(t.tc, 0) ELSE ic END AS prior_count,
       CASE WHEN breach THEN t.ta ELSE ia END AS prior_avg
FROM p LEFT JOIN t ON p.seg = t.nxt
"""


def _over_limit(spark: SparkSession, tables_dir: str, keyed: bool) -> DataFrame:
    r = readings(spark, tables_dir).filter(F.col("speed").isNotNull()).select("reading_id", "car", "speed", "event_ts")
    joined = asof_latest(
        r, limits(spark, tables_dir), "event_ts", "event_ts", "limit_id", "speed_limit",
        event_key="car" if keyed else None, rule_key="brand" if keyed else None,
        event_order="reading_id", name="__limit",
    )
    lim = F.coalesce(F.col("__limit"), F.lit(DEFAULT_LIMIT)).cast("int")
    return joined.withColumn("speed_limit", lim).filter(F.col("speed") > F.col("speed_limit")).select(
        "reading_id", "car", "speed", "event_ts", "speed_limit"
    )


def over_global_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings faster than the latest limit of any brand at their time (90 before the first limit)."""
    return _over_limit(spark, tables_dir, keyed=False)


def over_brand_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings faster than the latest limit of their own brand at their time (90 without one)."""
    return _over_limit(spark, tables_dir, keyed=True)


_OVER_LIMIT_SQL = """
WITH r AS (
  SELECT reading_id, any_value(car) AS car, any_value(speed) AS speed, any_value(event_ts) AS event_ts
  FROM speed_readings GROUP BY reading_id
), l AS (
  SELECT limit_id, any_value(brand) AS brand, any_value(speed_limit) AS speed_limit, any_value(event_ts) AS event_ts
  FROM speed_limits GROUP BY limit_id
), j AS (
  SELECT r.*, coalesce((SELECT l.speed_limit FROM l WHERE l.event_ts <= r.event_ts {cond}
                        ORDER BY l.event_ts DESC, l.limit_id DESC LIMIT 1), 90) AS speed_limit
  FROM r WHERE r.speed IS NOT NULL
)
SELECT reading_id, car, speed, event_ts, speed_limit FROM j WHERE speed > speed_limit
"""
OVER_GLOBAL_LIMIT_SQL = _OVER_LIMIT_SQL.format(cond="")
OVER_BRAND_LIMIT_SQL = _OVER_LIMIT_SQL.format(cond="AND l.brand = r.car")


def brand_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per car per 5-second tumbling event-time window."""
    r = readings(spark, tables_dir).select("car", "event_ts")
    return tumbling(r, "event_ts", "5 seconds", ["car"], [F.count(F.lit(1)).alias("n")])


BRAND_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT reading_id, any_value(car) AS car, any_value(event_ts) AS event_ts FROM speed_readings GROUP BY reading_id)
SELECT make_timestamp(CAST(floor(epoch_us(event_ts) / 5000000) * 5000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_us(event_ts) / 5000000) * 5000000 + 5000000 AS BIGINT)) AS window_end,
       car, count(*) AS n
FROM r GROUP BY ALL
"""


def brand_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per car per 10-second window sliding every 5 seconds, labelled by end minus 1 ms."""
    r = readings(spark, tables_dir).select("car", "event_ts")
    out = sliding(r, "event_ts", "10 seconds", "5 seconds", ["car"], [F.count(F.lit(1)).alias("n")])
    max_ts = F.timestamp_micros(F.unix_micros(F.col("window_end")) - F.lit(1000))
    return out.select("window_start", max_ts.alias("max_ts"), "car", "n")


BRAND_SLIDING_COUNTS_SQL = """
WITH r AS (SELECT reading_id, any_value(car) AS car, any_value(event_ts) AS event_ts FROM speed_readings GROUP BY reading_id),
s AS (
  SELECT car, CAST(floor(epoch_us(event_ts) / 5000000) * 5000000 AS BIGINT) AS s0 FROM r
), w AS (
  SELECT car, s0 AS ws FROM s UNION ALL SELECT car, s0 - 5000000 AS ws FROM s
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000 - 1000) AS max_ts, car, count(*) AS n
FROM w GROUP BY ALL
"""


def brand_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per car per session; a gap of 5 s or more starts a new session."""
    r = readings(spark, tables_dir).select("reading_id", "car", "event_ts")
    out = gap_sessions(r, ["car"], "event_ts", 5, joins_at_gap=False, aggs={"n": ("count", F.lit(1))})
    return out.select("car", "session_start", "session_end", "n")


BRAND_SESSION_COUNTS_SQL = """
WITH r AS (SELECT reading_id, any_value(car) AS car, any_value(event_ts) AS event_ts FROM speed_readings GROUP BY reading_id),
f AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w >= INTERVAL 5 SECOND THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY car ORDER BY event_ts, reading_id)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY car ORDER BY event_ts, reading_id) AS sid FROM f
)
SELECT car, min(event_ts) AS session_start, max(event_ts) + INTERVAL 5 SECOND AS session_end, count(*) AS n
FROM s GROUP BY car, sid
"""


def brand_partition_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic partition per reading keyed by car: 'Corvan' gets partition 7 of 8 to itself."""
    r = readings(spark, tables_dir).select("reading_id", "car")
    return assign_partition(r, "car", 8, "Corvan").select("reading_id", "car", "partition")


def hourly_speeding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings and limit messages into an hourly report of how many readings broke the limit in force."""
    from eddy.session import run_dir
    from eddy.sources.tables import read_schema, table_path
    from eddy.streaming.jobs import file_stream, run_available
    from eddy.streaming.traffic import current_report, start_speeding_report

    out = run_dir(spark, "speeding_report")
    topic = lambda name: file_stream(spark, table_path(tables_dir, name), read_schema(spark, tables_dir, name))
    run_available(start_speeding_report(topic("speed_readings"), topic("speed_limits"), out, f"{out}/checkpoint"))
    return current_report(spark, out)


HOURLY_SPEEDING_REPORT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car, speed, event_ts FROM speed_readings WHERE speed IS NOT NULL),
m AS (SELECT brand, event_ts, arg_max(speed_limit, limit_id) AS speed_limit FROM speed_limits GROUP BY 1, 2),
j AS (SELECT r.*, coalesce(m.speed_limit, 90) AS lim FROM r ASOF LEFT JOIN m ON r.car = m.brand AND r.event_ts >= m.event_ts)
SELECT date_trunc('hour', event_ts) AS hour_start, car, count(*) AS readings, count(*) FILTER (speed > lim) AS over_limit,
       count(*) FILTER (speed > lim) / count(*) AS over_share, max(speed - lim) FILTER (speed > lim) AS worst_excess
FROM j GROUP BY 1, 2
"""
