"""Web-analytics jobs over nested visit rows: revenue, conversion, return-buyer labels and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import web as W
from eddy.session import stored
from eddy.sources.tables import read_table

TRAIN_RANGE = ("20160801", "20170430")
EVAL_RANGE = ("20170501", "20170630")
PREDICT_RANGE = ("20170701", "20170801")


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_sessions")


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue per product name and category over every purchase product."""
    return W.product_revenue(sessions(spark, tables_dir))


_PRODUCTS_SQL = """
WITH h AS (SELECT unnest(hits) AS h FROM web_sessions WHERE hits IS NOT NULL),
p AS (SELECT unnest(h.product) AS p FROM h WHERE h.product IS NOT NULL),
r AS (
  SELECT p.v2ProductName AS product_name, p.v2ProductCategory AS product_category,
         sum(p.productQuantity) AS units_sold,
         CAST(round(CAST(sum(p.localProductRevenue) AS DECIMAL(38, 0)) / 1000000, 2) AS DOUBLE) AS revenue
  FROM p GROUP BY 1, 2
)
"""

PRODUCT_REVENUE_SQL = _PRODUCTS_SQL + "SELECT product_name, product_category, CAST(units_sold AS BIGINT) AS units_sold, revenue FROM r"


def top_product_revenue(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked."""
    return W.top_by_revenue(product_revenue(spark, tables_dir), k)


TOP_PRODUCT_REVENUE_SQL = _PRODUCTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST, product_category ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, product_category, CAST(units_sold AS BIGINT) AS units_sold, revenue
FROM r ORDER BY rank LIMIT 5
"""


def visitor_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors, distinct purchasers and their ratio."""
    return W.conversion_rate(sessions(spark, tables_dir))


VISITOR_CONVERSION_RATE_SQL = """
SELECT count(DISTINCT fullVisitorId) AS total_visitors,
       count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS total_purchasers,
       CAST(count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS DOUBLE)
         / NULLIF(count(DISTINCT fullVisitorId), 0) AS conversion_rate
FROM web_sessions
"""


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.return_buyer_labels(sessions(spark, tables_dir))


def return_buyer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: 1 if they bought on a return visit, over all dates."""
    return labels(spark, tables_dir)


_LABELS_SQL = """
WITH lab AS (
  SELECT fullVisitorId,
         CAST(count(*) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) > 0 AS INTEGER) AS will_buy_on_return_visit
  FROM web_sessions GROUP BY fullVisitorId
)
"""

RETURN_BUYER_LABELS_SQL = _LABELS_SQL + "SELECT fullVisitorId, will_buy_on_return_visit FROM lab"


def returning_buyer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per return-buyer label."""
    return W.returning_buyer_counts(labels(spark, tables_dir))


RETURNING_BUYER_COUNTS_SQL = _LABELS_SQL + """
SELECT will_buy_on_return_visit, count(DISTINCT fullVisitorId) AS total_visitors FROM lab GROUP BY 1
"""


def labelled_first_visits(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> DataFrame:
    """First visits in the date range with bounces, time on site and the all-dates label."""
    s = sessions(spark, tables_dir)
    return W.labelled_visits(s, W.return_buyer_labels(s), start, end)


_LABELLED_SQL = _LABELS_SQL + """, fv AS (
  SELECT s.fullVisitorId, s.visitId, CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces,
         CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site, lab.will_buy_on_return_visit
  FROM web_sessions s JOIN lab USING (fullVisitorId)
  WHERE s.totals.newVisits = 1 {range}
)
"""

LABELLED_FIRST_VISITS_SQL = _LABELLED_SQL.format(range="AND s.date BETWEEN '20160801' AND '20170430'") + """
SELECT fullVisitorId, visitId, bounces, time_on_site, will_buy_on_return_visit FROM fv
"""


def longest_first_visits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` first visits (all dates) with the longest time on site, ranked."""
    s = sessions(spark, tables_dir)
    lv = W.labelled_visits(s, W.return_buyer_labels(s))
    order = [F.desc("time_on_site"), F.asc("fullVisitorId"), F.asc("visitId"), F.asc("bounces"), F.asc("will_buy_on_return_visit")]
    top = lv.orderBy(*order).limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *lv.columns)


LONGEST_FIRST_VISITS_SQL = _LABELLED_SQL.format(range="") + """
SELECT CAST(row_number() OVER (ORDER BY time_on_site DESC, fullVisitorId, visitId, bounces, will_buy_on_return_visit) AS INTEGER) AS rank,
       fullVisitorId, visitId, bounces, time_on_site, will_buy_on_return_visit
FROM fv ORDER BY rank LIMIT 10
"""


def feature_rows(spark: SparkSession, tables_dir: str, start: str, end: str, sep: str = "") -> DataFrame:
    s = sessions(spark, tables_dir)
    return W.session_features(s, W.return_buyer_labels(s), start, end, sep)


def session_features(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Training rows: one per first-visit session and feature combination, with the furthest e-commerce step."""
    return feature_rows(spark, tables_dir, start, end)


SESSION_FEATURES_SQL = _LABELS_SQL + """, f AS (
  SELECT s.fullVisitorId || CAST(s.visitId AS VARCHAR) AS unique_session_id, lab.will_buy_on_return_visit,
         list_max(list_transform(s.hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT))) AS progress,
         CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces, CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
         s.totals.pageviews AS pageviews, s.trafficSource.source AS source, s.trafficSource.medium AS medium,
         s.channelGrouping, s.device.deviceCategory AS deviceCategory, coalesce(s.geoNetwork.country, '') AS country
  FROM web_sessions s JOIN lab USING (fullVisitorId)
  WHERE s.totals.newVisits = 1 AND s.date BETWEEN '20160801' AND '20170430' AND len(s.hits) > 0
)
SELECT unique_session_id, will_buy_on_return_visit, max(progress) AS latest_ecommerce_progress, bounces, time_on_site,
       pageviews, source, medium, channelGrouping, deviceCategory, country
FROM f GROUP BY unique_session_id, will_buy_on_return_visit, bounces, time_on_site, pageviews, source, medium,
       channelGrouping, deviceCategory, country
"""


def conversion_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor conversion rate per channel grouping and month."""
    return W.conversion_by_channel(sessions(spark, tables_dir))


CONVERSION_BY_CHANNEL_SQL = """
SELECT substr(date, 1, 6) AS month, channelGrouping, count(DISTINCT fullVisitorId) AS visitors,
       count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS purchasers,
       CAST(count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS DOUBLE)
         / count(DISTINCT fullVisitorId) AS conversion_rate
FROM web_sessions GROUP BY 1, 2
"""


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors and purchasers per day (HyperLogLog++, 2% relative standard deviation)."""
    return W.approx_distinct_visitors(sessions(spark, tables_dir))


def purchase_rows_view(spark: SparkSession, tables_dir: str, view: str = "purchases") -> DataFrame:
    """Purchase tuples with named fields, registered as a view and returned through a SQL query."""
    from eddy.operators.sql import sql_view

    tuples = W.purchase_tuples(sessions(spark, tables_dir))
    return sql_view(tuples, view, ["Name", "Product", "Price", "Store"], f"SELECT * FROM {view}")


PURCHASE_ROWS_VIEW_SQL = """
WITH h AS (SELECT fullVisitorId, channelGrouping, unnest(hits) AS h FROM web_sessions),
p AS (SELECT fullVisitorId, channelGrouping, unnest(h.product) AS p FROM h WHERE h.eCommerceAction.action_type = '6')
SELECT fullVisitorId AS Name, p.v2ProductName AS Product, CAST(trunc(p.localProductRevenue / 1000000) AS INTEGER) AS Price,
       channelGrouping AS Store
FROM p
"""


# ---- baskets, carts, funnels and channels --------------------------------------------------------------------

def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit, with their lift."""
    return W.bought_together(stored(W.baskets(sessions(spark, tables_dir)), "baskets"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM web_sessions),
i AS (SELECT DISTINCT fullVisitorId, visitId, p.v2ProductName AS product
      FROM (SELECT fullVisitorId, visitId, unnest(h.product) AS p FROM h WHERE h.eCommerceAction.action_type = '6') WHERE p.v2ProductName IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT fullVisitorId, visitId FROM i)),
b AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both
      FROM i a JOIN i b ON a.fullVisitorId = b.fullVisitorId AND a.visitId = b.visitId AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, baskets_both, x.n AS baskets_a, y.n AS baskets_b, baskets_both * t.n / (x.n * y.n) AS lift
FROM b JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b, t
"""


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions of each channel get as far as each e-commerce step."""
    return W.checkout_funnel(sessions(spark, tables_dir))


CHECKOUT_FUNNEL_SQL = """
WITH s AS (SELECT channelGrouping, list_max([TRY_CAST(h.eCommerceAction.action_type AS BIGINT) FOR h IN hits
                  IF regexp_full_match(h.eCommerceAction.action_type, '[0-9]+')]) AS progress FROM web_sessions),
n AS (SELECT channelGrouping, CAST(step AS INTEGER) AS step, count(*) FILTER (progress >= step) AS sessions
      FROM s, range(7) r(step) WHERE progress IS NOT NULL GROUP BY 1, 2)
SELECT channelGrouping, step, sessions, sessions / first_value(sessions) OVER w AS share_of_all,
       sessions / nullif(lag(sessions) OVER w, 0) AS share_of_previous
FROM n WINDOW w AS (PARTITION BY channelGrouping ORDER BY step)
"""


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that visitors left in their cart."""
    return W.abandoned_carts(sessions(spark, tables_dir))


ABANDONED_CARTS_SQL = """
WITH h AS (SELECT fullVisitorId, visitId, generate_subscripts(hits, 1) AS pos, unnest(hits) AS h FROM web_sessions),
e AS (SELECT fullVisitorId, visitId, pos, h.eCommerceAction.action_type AS type, unnest(h.product) AS p FROM h WHERE h.eCommerceAction.action_type IN ('3', '4', '6')),
r AS (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, p.v2ProductName ORDER BY visitId DESC, pos DESC, type DESC) AS rn FROM e WHERE p.v2ProductName IS NOT NULL)
SELECT fullVisitorId, p.v2ProductName AS product_name, visitId AS last_visit_id FROM r WHERE rn = 1 AND type = '3'
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the new visitors of each month come back in every later month."""
    return W.visitor_retention(sessions(spark, tables_dir))


VISITOR_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT fullVisitorId, date_trunc('month', strptime(date, '%Y%m%d')) AS month FROM web_sessions WHERE try_strptime(date, '%Y%m%d') IS NOT NULL),
f AS (SELECT fullVisitorId, min(month) AS first FROM m GROUP BY 1),
c AS (SELECT first, month, count(*) AS active FROM m JOIN f USING (fullVisitorId) GROUP BY 1, 2),
g AS (SELECT f.first, n.month, f.cohort_size FROM (SELECT first, active AS cohort_size FROM c WHERE first = month) f
      JOIN (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m) n ON n.month >= f.first)
SELECT strftime(g.first, '%Y%m') AS cohort, CAST(date_diff('month', g.first, g.month) AS INTEGER) AS months_since, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN c ON c.first = g.first AND c.month = g.month
"""


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue credited to each marketing channel by first visit, last visit and equal shares."""
    return W.channel_attribution(sessions(spark, tables_dir))


CHANNEL_ATTRIBUTION_SQL = """
WITH s AS (SELECT row_number() OVER () AS id, fullVisitorId AS v, visitId AS t, channelGrouping AS c,
                  coalesce(list_sum(flatten([[p.localProductRevenue FOR p IN h.product] FOR h IN hits IF h.product IS NOT NULL])), 0) / 1000000 AS revenue FROM web_sessions),
p AS (SELECT p.id, p.revenue, s.c, s.t, count(*) OVER (PARTITION BY p.id) AS touches, row_number() OVER (PARTITION BY p.id ORDER BY s.t, s.c) AS place
      FROM s p JOIN s ON s.v = p.v AND s.t <= p.t WHERE p.revenue <> 0),
a AS (SELECT c, sum(revenue / touches) AS shared, sum(revenue) FILTER (place = 1) AS first FROM p GROUP BY 1)
SELECT s.c AS channelGrouping, count(*) FILTER (s.revenue <> 0) AS purchases, coalesce(any_value(a.first), 0) AS first_revenue,
       sum(s.revenue) AS last_revenue, coalesce(any_value(a.shared), 0) AS shared_revenue
FROM s LEFT JOIN a ON a.c = s.c GROUP BY 1
"""
