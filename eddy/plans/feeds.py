"""Jobs over lines received from sockets and small files (``feed_lines``), one feed per ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eddy.functions.numbers import float_value, is_float_text, java_round, jtrim
from eddy.functions.text import field, jsplit
from eddy.operators import words as W
from eddy.operators.joins import window_join
from eddy.operators.parse import Field, drop_header, parse_delimited, quarantine, records
from eddy.operators.running import running_average, running_sum
from eddy.operators.scan import id_bucket
from eddy.operators.windows import gap_sessions, tumbling
from eddy.sources.tables import read_table
from eddy.streaming.payroll import department_lines, payroll, salary_lines, start_matching

STUDENT_HEADER = "id,name,physics,chemistry,math,english,biology,history"
USED_CAR_HEADER = "brand,model,year,price,miles"
COURSES = ("Math", "Physics", "Chemistry", "English")


def feed(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Lines of one feed; the filter on ``source`` is pushed into the Parquet scan."""
    return read_table(spark, tables_dir, "feed_lines").filter(F.col("source") == F.lit(source))


# ---- scores -------------------------------------------------------------------------------------------------

def parsed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score lines 'player,score': at least two fields, the score a 32-bit integer once trimmed."""
    lines = feed(spark, tables_dir, "scores").select("line_id", "arrived_at", "value")
    return parse_delimited(
        lines, ",", [Field("player", 1, "str", trim=True), Field("score", 2, "int", trim=True)], min_fields=2, count_empty=True
    )


def game_score_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total score per player, one row per valid score line in line order."""
    scores = records(parsed_scores(spark, tables_dir)).select("line_id", "player", "score")
    out = running_sum(scores.withColumn("__s", F.col("score").cast("long")), ["player"], ["line_id"], id_bucket("line_id"), "__s", "total")
    return out.select("line_id", "player", "score", "total")


def score_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score lines that failed to parse, with the reason: ``field_count`` or ``score``."""
    return quarantine(parsed_scores(spark, tables_dir), ["line_id", "value"])


_SCORES_SQL = """
WITH l AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ',') , ',') END AS t
  FROM feed_lines WHERE source = 'scores'
), v AS (
  SELECT line_id, trim(t[1], chr(0) || chr(9) || chr(10) || chr(13) || ' ') AS player,
         trim(t[2], chr(0) || chr(9) || chr(10) || chr(13) || ' ') AS s
  FROM l WHERE len(t) >= 2
), s AS (
  SELECT line_id, player, TRY_CAST(s AS INTEGER) AS score FROM v WHERE regexp_full_match(s, '[+-]?[0-9]+')
)
"""

GAME_SCORE_RUNNING_TOTALS_SQL = _SCORES_SQL + """
SELECT line_id, player, score, sum(score) OVER (PARTITION BY player ORDER BY line_id) AS total
FROM s WHERE score IS NOT NULL
"""


def high_game_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scores above 100, formatted 'player,score' for rolling text output."""
    scores = records(parsed_scores(spark, tables_dir)).filter(F.col("score") > 100)
    return scores.select(
        "line_id", "player", "score", F.concat_ws(",", F.col("player"), F.col("score").cast("string")).alias("value")
    )


HIGH_GAME_SCORES_SQL = _SCORES_SQL + """
SELECT line_id, player, score, player || ',' || CAST(score AS VARCHAR) AS value FROM s WHERE score > 100
"""


# ---- views and page views ------------------------------------------------------------------------------------

def parsed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'page,seconds' lines: exactly two fields, the second a decimal number once trimmed."""
    lines = feed(spark, tables_dir, "views").select("line_id", "value")
    return parse_delimited(lines, ",", [Field("page", 1), Field("seconds", 2, "decimal", True)], 2, 2, count_empty=True)


def running_view_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean of view seconds per page."""
    views = records(parsed_views(spark, tables_dir))
    out = running_average(views, ["page"], ["line_id"], id_bucket("line_id"), "seconds", "avg_value")
    return out.select("line_id", "page", "avg_value")


def page_view_session_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum view value per user and page per arrival-time session (gap 10 s, exactly 10 s joins)."""
    lines = feed(spark, tables_dir, "pageviews").select("line_id", "arrived_at", "value")
    parsed = parse_delimited(lines, " ", [Field("user", 1), Field("page", 2), Field("view", 3, "decimal")], 3, 3, count_empty=True)
    out = gap_sessions(
        records(parsed), ["user", "page"], "arrived_at", 10, joins_at_gap=True, aggs={"max_value": ("max", F.col("view"))},
    )
    return out.select("user", "page", "session_start", "session_end", "max_value")


# ---- window joins --------------------------------------------------------------------------------------------

def salary_department_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary and department lines with equal names inside one 30-second arrival window."""
    sal = salary_lines(feed(spark, tables_dir, "salaries")).withColumnRenamed("arrived_at", "__ts_s")
    dep = department_lines(feed(spark, tables_dir, "departments")).withColumnRenamed("arrived_at", "__ts_d")
    out = window_join(sal, dep, "__ts_s", "__ts_d", "30 seconds", ["name"])
    return out.select("window_start", "salary_line_id", "dept_line_id", "name", "salary", "dept")


SALARY_DEPARTMENT_WINDOW_JOIN_SQL = """
WITH l AS (
  SELECT line_id, source, arrived_at, string_split(value, ' ') AS t FROM feed_lines WHERE source IN ('salaries', 'departments')
), s AS (SELECT * FROM l WHERE source = 'salaries' AND len(t) = 2),
d AS (SELECT * FROM l WHERE source = 'departments' AND len(t) = 2)
SELECT make_timestamp(CAST(floor(epoch_us(s.arrived_at) / 30000000) * 30000000 AS BIGINT)) AS window_start,
       s.line_id AS salary_line_id, d.line_id AS dept_line_id, s.t[1] AS name, s.t[2] AS salary, d.t[2] AS dept
FROM s JOIN d ON s.t[1] = d.t[1]
 AND floor(epoch_us(s.arrived_at) / 30000000) = floor(epoch_us(d.arrived_at) / 30000000)
"""


def department_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll per department, from salary and department lines that are joined as two streams."""
    from eddy.session import run_dir
    from eddy.sources.tables import read_schema, table_path
    from eddy.streaming.jobs import file_stream, run_available

    out = run_dir(spark, "payroll")
    topic = lambda source: file_stream(spark, table_path(tables_dir, "feed_lines"), read_schema(spark, tables_dir, "feed_lines")).filter(F.col("source") == source)
    run_available(start_matching(topic("salaries"), topic("departments"), f"{out}/pairs", f"{out}/checkpoint"))
    return payroll(spark.read.parquet(f"{out}/pairs"))


DEPARTMENT_PAYROLL_SQL = f"""
WITH j AS ({SALARY_DEPARTMENT_WINDOW_JOIN_SQL}),
p AS (SELECT DISTINCT dept, salary_line_id, name, TRY_CAST(salary AS INTEGER) AS paid FROM j WHERE regexp_full_match(salary, '[+-]?[0-9]+'))
SELECT dept, count(*) AS salary_lines, count(DISTINCT name) AS employees, CAST(sum(paid) AS BIGINT) AS total_salary
FROM p WHERE paid IS NOT NULL GROUP BY dept
"""


def employee_details_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal and professional lines with equal ids inside one 10-second arrival window."""
    per = records(parse_delimited(
        feed(spark, tables_dir, "personal").select("line_id", "arrived_at", "value"), ",",
        [Field("id", 1, "int", True), Field("name", 2, "str", True)], 2, 2, count_empty=True,
    )).select(F.col("line_id").alias("personal_line_id"), F.col("arrived_at").alias("__ts_p"), "id", "name")
    pro = records(parse_delimited(
        feed(spark, tables_dir, "professional").select("line_id", "arrived_at", "value"), ",",
        [Field("id", 1, "int", True), Field("role", 2, "str", True), Field("salary", 3, "int", True)], 3, 3, count_empty=True,
    )).select(F.col("line_id").alias("professional_line_id"), F.col("arrived_at").alias("__ts_r"), "id", "role", "salary")
    out = window_join(per, pro, "__ts_p", "__ts_r", "10 seconds", ["id"])
    return out.select("window_start", "personal_line_id", "professional_line_id", "id", "name", "role", "salary")


# ---- students, courses, listings, used cars -----------------------------------------------------------------

def parsed_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = drop_header(feed(spark, tables_dir, "students").select("line_id", "value"), STUDENT_HEADER)
    subjects = [Field(f"s{i}", i, "int") for i in range(3, 9)]
    return parse_delimited(lines, ",", [Field("name", 2), *subjects], 8, 8, count_empty=True)


def student_total_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the six subject scores of each student line; equal names are not merged."""
    good = records(parsed_students(spark, tables_dir))
    total = sum(F.col(f"s{i}").cast("long") for i in range(3, 9))
    return good.select("line_id", "name", total.alias("total"))


STUDENT_TOTAL_SCORES_SQL = """
WITH l AS (
  SELECT line_id, string_split(value, ',') AS t FROM feed_lines
  WHERE source = 'students' AND value <> '' AND value <> 'id,name,physics,chemistry,math,english,biology,history'
)
SELECT line_id, t[2] AS name,
       CAST(t[3] AS BIGINT) + CAST(t[4] AS BIGINT) + CAST(t[5] AS BIGINT) + CAST(t[6] AS BIGINT)
       + CAST(t[7] AS BIGINT) + CAST(t[8] AS BIGINT) AS total
FROM l WHERE len(t) = 8
  AND regexp_full_match(t[3], '[+-]?[0-9]+') AND regexp_full_match(t[4], '[+-]?[0-9]+')
  AND regexp_full_match(t[5], '[+-]?[0-9]+') AND regexp_full_match(t[6], '[+-]?[0-9]+')
  AND regexp_full_match(t[7], '[+-]?[0-9]+') AND regexp_full_match(t[8], '[+-]?[0-9]+')
"""


def course_score_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged 'name s1 s2 s3 s4' lines to one row per present course score."""
    lines = feed(spark, tables_dir, "courses").select("line_id", F.col("value"))
    tokens = lines.select("line_id", jsplit(F.col("value"), " ").alias("t"))
    courses = F.array(*[F.lit(c) for c in COURSES])
    scores = tokens.select(
        "line_id",
        jtrim(field(F.col("t"), 1)).alias("name"),
        F.posexplode(F.slice(F.col("t"), 2, len(COURSES))).alias("i", "raw"),
    )
    out = scores.select(
        "line_id", "name", F.element_at(courses, F.col("i") + 1).alias("course"),
        F.when(jtrim(F.col("raw")).rlike(r"^[+-]?[0-9]+$"), jtrim(F.col("raw")).try_cast("int")).alias("score"),
    )
    return out.filter(F.col("score").isNotNull())


COURSE_SCORE_UNPIVOT_SQL = """
WITH l AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM feed_lines WHERE source = 'courses'
), u AS (
  SELECT line_id, t[1] AS name, ['Math', 'Physics', 'Chemistry', 'English'][i] AS course, t[i + 1] AS raw
  FROM l, range(1, 5) r(i) WHERE len(t) >= i + 1
)
SELECT line_id, name, course, CAST(raw AS INTEGER) AS score FROM u WHERE regexp_full_match(raw, '[+-]?[0-9]+')
"""


def parsed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed(spark, tables_dir, "listings").select("line_id", "value")
    fields = [Field("make", 1, "str", True), Field("model", 2, "str", True), Field("type", 3, "str", True),
              Field("price", 4, "float", True)]
    return parse_delimited(lines, " ", fields, 4)


def listing_filter_markup(spark: SparkSession, tables_dir: str, make: str = "Corvan", below: float = 20000.0,
                          factor: float = 1.05) -> DataFrame:
    """Listings of one make priced strictly below a bound, price marked up in 32-bit float arithmetic."""
    cars = records(parsed_listings(spark, tables_dir))
    kept = cars.filter((F.col("make") == F.lit(make)) & (F.col("price") < F.lit(below)))
    price_out = (F.col("price") * F.lit(factor).cast("float")).cast("float")
    return kept.select("line_id", "make", "model", "type", price_out.alias("price_out"))


def parsed_used_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed(spark, tables_dir, "used_cars").select("line_id", "value").filter(F.col("value") != USED_CAR_HEADER)
    fields = [Field("brand", 1), Field("model", 2), Field("year", 3), Field("price", 4, "int"), Field("miles", 5, "int")]
    return parse_delimited(lines, ",", fields, 5, 5, count_empty=True)


def used_car_brand_count(spark: SparkSession, tables_dir: str, brand: str = "bmw",
                         observation: Observation | None = None) -> DataFrame:
    """Used-car lines of one brand; the number kept is reported through ``observation`` in the same pass."""
    cars = records(parsed_used_cars(spark, tables_dir)).filter(F.col("brand") == F.lit(brand))
    out = cars.select("line_id", "brand", "model", "year", "price", "miles")
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("kept"))
    return out


USED_CAR_BRAND_COUNT_SQL = """
WITH l AS (
  SELECT line_id, string_split(value, ',') AS t FROM feed_lines
  WHERE source = 'used_cars' AND value <> 'brand,model,year,price,miles'
)
SELECT line_id, t[1] AS brand, t[2] AS model, t[3] AS year, CAST(t[4] AS INTEGER) AS price, CAST(t[5] AS INTEGER) AS miles
FROM l WHERE len(t) = 5 AND t[1] = 'bmw'
  AND regexp_full_match(t[4], '[+-]?[0-9]+') AND regexp_full_match(t[5], '[+-]?[0-9]+')
"""


# ---- words ---------------------------------------------------------------------------------------------------

def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir, "words").select("line_id", "arrived_at", "value")


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every prose line split on single spaces, with positions."""
    return W.split_words(word_lines(spark, tables_dir)).select("line_id", "position", "word")


_TOKENS_SQL = """
WITH l AS (
  SELECT line_id, arrived_at, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM feed_lines WHERE source = 'words'
), w AS (
  SELECT line_id, arrived_at, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word FROM l
)
"""

SPLIT_WORDS_SQL = _TOKENS_SQL + "SELECT line_id, position, word FROM w"


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final count of each lower-cased token."""
    return W.token_counts(split_words(spark, tables_dir))


def char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each lower-cased character over all prose lines."""
    return W.char_counts(word_lines(spark, tables_dir))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token, the occurrences of that exact token so far."""
    return W.running_word_count(split_words(spark, tables_dir)).select("line_id", "position", "word", "running_count")


RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT line_id, position, word, count(*) OVER (PARTITION BY word ORDER BY line_id, position) AS running_count FROM w
"""


def count_window_word_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, one row at every second occurrence with n = 2."""
    return W.word_pairs(split_words(spark, tables_dir))


COUNT_WINDOW_WORD_SUMS_SQL = _TOKENS_SQL + """, c AS (
  SELECT line_id, position, word, row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS rc FROM w
)
SELECT word, CAST(rc / 2 AS BIGINT) AS pair_no, line_id, position, CAST(2 AS BIGINT) AS n, word || ':2' AS value
FROM c WHERE rc % 2 = 0
"""


def tumbling_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per 10-second window of arrival time."""
    words = W.split_words(word_lines(spark, tables_dir), keep=["arrived_at"])
    return tumbling(words, "arrived_at", "10 seconds", ["word"], [F.count(F.lit(1)).alias("n")])


TUMBLING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 10000000) * 10000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_us(arrived_at) / 10000000) * 10000000 + 10000000 AS BIGINT)) AS window_end,
       word, count(*) AS n
FROM w GROUP BY ALL
"""



# ---- numbers -------------------------------------------------------------------------------------------------

def numeric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number-feed lines that parse as a floating-point literal, unchanged."""
    lines = feed(spark, tables_dir, "numbers").select("line_id", "value")
    return lines.filter(is_float_text(F.col("value")))


NUMERIC_LINES_SQL = r"""
SELECT line_id, value FROM feed_lines
WHERE source = 'numbers'
  AND regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
      '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)')
"""


def round_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numeric line rounded to the nearest whole number, halves upward."""
    nums = numeric_lines(spark, tables_dir)
    return nums.select("line_id", java_round(float_value(F.col("value"))).alias("rounded"))


# ---- medals and unions ---------------------------------------------------------------------------------------

def medal_lines(spark: SparkSession, tables_dir: str, prefix: str = "Rio", contains: str = "Gold:0") -> DataFrame:
    """Two branches over medal lines, unioned: lines starting with ``prefix`` and lines containing ``contains``.

    A line matching both appears once per branch, so this is a union of two filters, never one OR filter.
    """
    lines = feed(spark, tables_dir, "medals").select("line_id", "value")
    a = lines.filter(F.col("value").startswith(prefix)).select("line_id", F.lit("prefix").alias("branch"), "value")
    b = lines.filter(F.col("value").contains(contains)).select("line_id", F.lit("contains").alias("branch"), "value")
    return a.unionByName(b)


MEDAL_LINES_SQL = """
SELECT line_id, 'prefix' AS branch, value FROM feed_lines WHERE source = 'medals' AND starts_with(value, 'Rio')
UNION ALL
SELECT line_id, 'contains' AS branch, value FROM feed_lines WHERE source = 'medals' AND contains(value, 'Gold:0')
"""


def union_feeds(spark: SparkSession, tables_dir: str, first: str = "salaries", second: str = "departments") -> DataFrame:
    """Two feeds of the same type merged into one, duplicates kept."""
    a = feed(spark, tables_dir, first).select("line_id", "source", "value")
    b = feed(spark, tables_dir, second).select("line_id", "source", "value")
    return a.unionByName(b)


UNION_FEEDS_SQL = """
SELECT line_id, source, value FROM feed_lines WHERE source = 'salaries'
UNION ALL
SELECT line_id, source, value FROM feed_lines WHERE source = 'departments'
"""
