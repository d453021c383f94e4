"""Jobs over topic records of social posts and a number feed (``tweet_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions import posts as P
from eddy.functions.numbers import float_value, java_double_text
from eddy.operators.running import running_count
from eddy.operators.scan import id_bucket
from eddy.operators.sketches import estimate_counts
from eddy.operators.windows import tumbling
from eddy.session import stored
from eddy.sources.tables import dedup_by, read_table
from eddy.sources.topics import read_topic, read_topics

TWEETS_TOPIC = "random-tweets"
TWEET_TOPICS = "random[-a-z0-9]*tweets"
NUMBER_TOPIC = "number-feed"
# Tracked terms and the topic each one is routed to.
ROUTES = [("#hash1", "hash1"), ("#hash2", "hash2"), ("#", "hashtags")]
INVALID_NUMBER = "Invalid entry, input was not a numeric value"


def records(spark: SparkSession, tables_dir: str, topic: str | None = None, topics: str | None = None) -> DataFrame:
    """Records of one topic, or of all whose name matches ``topics``, one row per msg_id.

    Copies carry the same topic, so others are left out in the scan, before copies are dropped.
    """
    found = read_table(spark, tables_dir, "tweet_records")
    found = read_topic(found, topic) if topic else found
    found = read_topics(found, topics) if topics else found
    return dedup_by(found, "msg_id")


def posts(records_df: DataFrame) -> DataFrame:
    """Records whose value is a post, with its text.

    Texts come as the rows of a list of one or none. Spark would move a filter before the parsing, and parse each value anew
    for every condition.
    """
    v = F.col("__v")
    text = F.when(P.is_post(v), P.string_at(v, "$.text"))
    return records_df.withColumn("__v", P.parsed(F.col("value"))).withColumn("text", F.explode(F.array_compact(F.array(text)))).drop("__v")


def hashtag_rows(post_df: DataFrame) -> DataFrame:
    """One row per hashtag match with its 0-based position in the post."""
    return post_df.select("msg_id", F.posexplode(P.hashtags(F.col("text"))).alias("position", "hashtag"))


def tweet_hashtags_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags of the posts of the tweets topic, in order within each post."""
    return hashtag_rows(posts(records(spark, tables_dir, topic=TWEETS_TOPIC)))


def running_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hashtag occurrence, that hashtag's count so far, formatted 'tag,count'."""
    tags = tweet_hashtags_to_topic(spark, tables_dir)
    out = running_count(tags, ["hashtag"], ["msg_id", "position"], id_bucket("msg_id"), "running_count")
    value = F.concat(F.col("hashtag"), F.lit(","), F.col("running_count").cast("string"))
    return out.select("msg_id", "position", "hashtag", "running_count", value.alias("value"))


def language_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON messages per user language per 10-second window of broker time."""
    recs = records(spark, tables_dir, topic=TWEETS_TOPIC).withColumn("__v", P.parsed(F.col("value")))
    objs = recs.filter(P.is_object(F.col("__v"))).select("ingest_ts", P.user_lang(F.col("__v")).alias("lang"))
    return tumbling(objs, "ingest_ts", "10 seconds", ["lang"], [F.count(F.lit(1)).alias("n")])


def index_documents(post_df: DataFrame) -> DataFrame:
    """Search-index documents {"data": text}, one per post, with no document id."""
    return post_df.select("msg_id", F.to_json(F.struct(F.col("text").alias("data"))).alias("document"))


def tweet_text_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents of the tweets topic; the hashtag branch is :func:`tweet_hashtags_to_topic`."""
    return index_documents(posts(records(spark, tables_dir, topic=TWEETS_TOPIC)))


def merged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(records(spark, tables_dir, topics=TWEET_TOPICS))


def merged_tweet_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts from every topic named random[-a-z0-9]*tweets."""
    return merged_posts(spark, tables_dir).select("msg_id", "topic", "text")


MERGED_TWEET_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT msg_id, topic, value FROM tweet_records
           WHERE regexp_full_match(topic, 'random[-a-z0-9]*tweets')),
j AS (SELECT msg_id, topic, try_cast(value AS JSON) AS v FROM r)
SELECT msg_id, topic, v ->> 'text' AS text FROM j
WHERE json_type(v) = 'OBJECT' AND json_exists(v, '$.user') AND json_type(v, '$.text') = 'VARCHAR'
"""


def route_tweets_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post, unchanged, once per tracked term its text contains, with the term's topic.

    The route list is a parameter of a few rows, so it is broadcast; the join is a substring test per route.
    """
    routes = spark.createDataFrame(ROUTES, "term string, out_topic string")
    p = merged_posts(spark, tables_dir).select("msg_id", "text", "value")
    joined = p.join(F.broadcast(routes), F.col("text").contains(F.col("term")), "inner")
    return joined.select("msg_id", "out_topic", "value")


ROUTE_TWEETS_BY_TERM_SQL = """
WITH r AS (SELECT DISTINCT msg_id, topic, value FROM tweet_records
           WHERE regexp_full_match(topic, 'random[-a-z0-9]*tweets')),
j AS (SELECT msg_id, value, try_cast(value AS JSON) AS v FROM r),
p AS (SELECT msg_id, value, v ->> 'text' AS text FROM j
      WHERE json_type(v) = 'OBJECT' AND json_exists(v, '$.user') AND json_type(v, '$.text') = 'VARCHAR'),
routes(term, out_topic) AS (VALUES ('#hash1', 'hash1'), ('#hash2', 'hash2'), ('#', 'hashtags'))
SELECT msg_id, out_topic, value FROM p JOIN routes ON contains(text, term)
"""


def square_root_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Square root of <value>:<root>' for numeric messages of the number feed, else the invalid-entry text."""
    recs = records(spark, tables_dir, topic=NUMBER_TOPIC).select("msg_id", "value")
    x = float_value(F.col("value"))
    msg = F.when(
        x.isNotNull(), F.concat(F.lit("Square root of "), F.col("value"), F.lit(":"), java_double_text(F.sqrt(x)))
    ).otherwise(F.lit(INVALID_NUMBER))
    return recs.select("msg_id", msg.alias("message"))


def approx_hashtag_counts(spark: SparkSession, tables_dir: str, eps: float = 0.001, delta: float = 0.01) -> DataFrame:
    """Count-min estimates of hashtag occurrences over all matching tweet topics."""
    tags = hashtag_rows(merged_posts(spark, tables_dir))
    return estimate_counts(tags, "hashtag", eps, delta)


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags of each day whose use rose most since the day before.

    A day's uses are also counted as those before the next day's, in the same aggregate. Spark keeps the best ``k`` of each task
    before it brings a day's hashtags together.
    """
    p = merged_posts(spark, tables_dir).select(F.to_date("ingest_ts").alias("day"), F.explode(P.hashtags(F.col("text"))).alias("hashtag"))
    used = p.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct("day", F.col("n"), F.lit(0).cast("long").alias("n_before")), F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("n"), F.col("n").alias("n_before")))
    days = used.select("hashtag", F.inline(both)).groupBy("day", "hashtag").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before")).filter("n > 0")
    risen = days.withColumn("rise", F.col("n") - F.col("n_before"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("n"), "hashtag"))
    return risen.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", "rank", "hashtag", "n", "n_before", "rise")


TRENDING_HASHTAGS_SQL = """
WITH r AS (SELECT DISTINCT msg_id, ingest_ts, value FROM tweet_records WHERE regexp_full_match(topic, 'random[-a-z0-9]*tweets')),
j AS (SELECT ingest_ts, try_cast(value AS JSON) AS v FROM r),
h AS (SELECT CAST(ingest_ts AS DATE) AS day, unnest(regexp_extract_all(v ->> 'text', '#[A-Za-z0-9_]+')) AS hashtag FROM j
      WHERE json_type(v) = 'OBJECT' AND json_exists(v, '$.user') AND json_type(v, '$.text') = 'VARCHAR'),
c AS (SELECT day, hashtag, count(*) AS n FROM h GROUP BY 1, 2),
d AS (SELECT c.day, c.hashtag, c.n, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS rise
      FROM c LEFT JOIN c b ON b.hashtag = c.hashtag AND b.day = c.day - 1)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, n DESC, hashtag) AS INTEGER) AS rank, hashtag, n, n_before, rise
FROM d QUALIFY rank <= 10
"""


def search_posts(spark: SparkSession, tables_dir: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` posts that answer each phrase best, by BM25 over space-separated words in lower case.

    Only words of the phrases are counted per post, so what is shuffled grows with their occurrences, not with all words.
    """
    words = lambda c: F.array_remove(F.split(F.lower(c), " "), "")
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    p = stored(merged_posts(spark, tables_dir).select("msg_id", "text", words(F.col("text")).alias("words")), "posts")
    size = p.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("words")).alias("words")).first()
    # the phrases are a short list
    found = p.select("msg_id", F.size("words").alias("d"), F.explode("words").alias("word")).join(F.broadcast(asked.select("word").distinct()), "word")
    found = found.groupBy("word", "msg_id", "d").agg(F.count(F.lit(1)).alias("f"))
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (size["posts"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    part = rarity * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("d") / F.lit(size["words"])))
    scores = found.join(held, "word").join(F.broadcast(asked), "word").groupBy("phrase", "msg_id").agg(F.round(F.sum(part), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "msg_id"))
    best = scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    return p.select("msg_id", "text").join(best, "msg_id").select("phrase", "rank", "msg_id", "score", "text")
