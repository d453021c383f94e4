"""Web analytics over nested session rows (totals, traffic source, device, geo, hits[].product[])."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.scan import Running, id_bucket, running


def products(sessions: DataFrame) -> DataFrame:
    """One row per hits[].product[] element; sessions or hits with null or empty arrays contribute nothing."""
    hits = sessions.select(F.explode("hits").alias("hit"))
    return hits.select(F.explode("hit.product").alias("p")).select("p.*")


def product_revenue(sessions: DataFrame) -> DataFrame:
    """Units and revenue per (name, category); revenue in units from millionths, rounded half away from zero."""
    p = products(sessions)
    g = p.groupBy(F.col("v2ProductName").alias("product_name"), F.col("v2ProductCategory").alias("product_category"))
    g = g.agg(F.sum("productQuantity").alias("units_sold"),
              F.sum(F.col("localProductRevenue").cast("decimal(38,0)")).alias("__micros"))
    revenue = F.round(F.col("__micros") / F.lit(1_000_000), 2).cast("double")
    return g.select("product_name", "product_category", "units_sold", revenue.alias("revenue"))


def top_by_revenue(revenue: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` products by revenue (nulls last), then name and category; adds rank 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own top k, one task merges them;
    the rank window then runs over those k rows only.
    """
    ordered = revenue.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_name"),
                              F.asc_nulls_first("product_category")).limit(k)
    return ordered.select(
        F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_name"),
                                           F.asc_nulls_first("product_category"))).cast("int").alias("rank"),
        "product_name", "product_category", "units_sold", "revenue",
    )


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, distinct purchasers (transactions not null) and their ratio, in one aggregate."""
    return sessions.agg(
        F.count_distinct("fullVisitorId").alias("total_visitors"),
        F.count_distinct(F.when(F.col("totals.transactions").isNotNull(), F.col("fullVisitorId"))).alias("total_purchasers"),
    ).withColumn("conversion_rate", F.try_divide(F.col("total_purchasers").cast("double"), F.col("total_visitors")))


def return_buyer_labels(sessions: DataFrame) -> DataFrame:
    """1 when any session of the visitor bought on a return visit (transactions > 0, newVisits null)."""
    bought = (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()
    return sessions.groupBy("fullVisitorId").agg(
        (F.count_if(F.coalesce(bought, F.lit(False))) > 0).cast("int").alias("will_buy_on_return_visit")
    )


def returning_buyer_counts(labels: DataFrame) -> DataFrame:
    """Distinct visitors per label."""
    return labels.groupBy("will_buy_on_return_visit").agg(F.count_distinct("fullVisitorId").alias("total_visitors"))


def first_visits(sessions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Sessions with newVisits = 1, optionally with date in [start, end] (yyyyMMdd text)."""
    cond = F.col("totals.newVisits") == 1
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return sessions.filter(cond)


def labelled_visits(sessions: DataFrame, labels: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """First visits with bounces and time on site (null as 0) and the visitor's label over all dates.

    The date range applies to the visits only, never to the labels.
    """
    fv = first_visits(sessions, start, end).select(
        "fullVisitorId", "visitId",
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("long").alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("long").alias("time_on_site"),
    )
    return fv.join(labels, "fullVisitorId", "inner").select(
        "fullVisitorId", "visitId", "bounces", "time_on_site", "will_buy_on_return_visit"
    )


FEATURE_COLUMNS = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews", "source", "medium",
                   "channelGrouping", "deviceCategory", "country"]


def session_features(sessions: DataFrame, labels: DataFrame, start: str | None, end: str | None, sep: str = "") -> DataFrame:
    """One training row per first-visit session and feature combination.

    latest_ecommerce_progress is the largest integer action type over the group's hits (null and non-integer
    types skipped). Rows that share an id merge in the final ``groupBy``.
    """
    fv = first_visits(sessions, start, end).filter(F.size("hits") > 0)
    action = F.expr("array_max(transform(hits, h -> try_cast(h.eCommerceAction.action_type AS BIGINT)))")
    rows = fv.select(
        F.concat(F.col("fullVisitorId"), F.lit(sep), F.col("visitId").cast("string")).alias("unique_session_id"),
        "fullVisitorId",
        action.alias("__progress"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("long").alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("long").alias("time_on_site"),
        F.col("totals.pageviews").cast("long").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        "channelGrouping",
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
    )
    joined = rows.join(labels, "fullVisitorId", "inner")
    keys = ["unique_session_id", "will_buy_on_return_visit", "bounces", "time_on_site", "pageviews", "source",
            "medium", "channelGrouping", "deviceCategory", "country"]
    g = joined.groupBy(*keys).agg(F.max("__progress").alias("latest_ecommerce_progress"))
    return g.select("unique_session_id", "will_buy_on_return_visit", *FEATURE_COLUMNS)


def conversion_by_channel(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, purchasers and their ratio per (month, channel grouping)."""
    g = sessions.groupBy(F.substring("date", 1, 6).alias("month"), "channelGrouping").agg(
        F.count_distinct("fullVisitorId").alias("visitors"),
        F.count_distinct(F.when(F.col("totals.transactions").isNotNull(), F.col("fullVisitorId"))).alias("purchasers"),
    )
    return g.withColumn("conversion_rate", F.try_divide(F.col("purchasers").cast("double"), F.col("visitors")))


def approx_distinct_visitors(sessions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct visitors and purchasers per day (fixed-size sketches per group)."""
    return sessions.groupBy("date").agg(
        F.approx_count_distinct("fullVisitorId", rsd).alias("visitors_est"),
        F.approx_count_distinct(F.when(F.col("totals.transactions").isNotNull(), F.col("fullVisitorId")), rsd).alias("purchasers_est"),
    )


def purchase_tuples(sessions: DataFrame) -> DataFrame:
    """(visitor, product name, whole revenue units, channel) for every product of a purchase hit (action 6)."""
    hits = sessions.select("fullVisitorId", "channelGrouping", F.explode("hits").alias("h"))
    buys = hits.filter(F.col("h.eCommerceAction.action_type") == "6")
    prods = buys.select("fullVisitorId", "channelGrouping", F.explode("h.product").alias("p"))
    price = (F.col("p.localProductRevenue") / F.lit(1_000_000)).cast("int")
    return prods.select("fullVisitorId", F.col("p.v2ProductName").alias("product"), price.alias("price"), "channelGrouping")


def baskets(sessions: DataFrame) -> DataFrame:
    """(fullVisitorId, visitId, product): each distinct named product that a visit bought, over all rows of the visit."""
    hits = sessions.select("fullVisitorId", "visitId", F.explode("hits").alias("h")).filter(F.col("h.eCommerceAction.action_type") == "6")
    bought = hits.select("fullVisitorId", "visitId", F.explode("h.product.v2ProductName").alias("product"))
    return bought.filter("product is not null").distinct()


def bought_together(items: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of products that share a basket, and their lift: how much more often than if bought independently.

    A basket's products are dealt over blocks of about ``block``, and each block meets the whole basket in a task of its own, so
    a huge basket takes more tasks, not a longer one. Pairs are counted before they are shuffled.
    """
    visit = ["fullVisitorId", "visitId"]
    sized = items.join(items.groupBy(*visit).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), visit)
    left = sized.select(*visit, F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int").alias("part"), F.col("product").alias("product_a"))
    right = sized.select(*visit, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), F.col("product").alias("product_b"))
    pairs = left.join(right, [*visit, "part"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    single = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    total = items.select(*visit).distinct().count()
    lift = F.col("baskets_both") * F.lit(float(total)) / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def checkout_funnel(sessions: DataFrame, steps: int = 7) -> DataFrame:
    """Sessions per channel that got at least as far as each step, with steps that nobody reached."""
    types = F.transform("hits", lambda h: h["eCommerceAction"]["action_type"])
    numbers = F.transform(F.filter(types, lambda t: t.rlike("^[0-9]+$")), lambda t: t.try_cast("long"))
    reached = sessions.select("channelGrouping", F.array_max(numbers).alias("progress")).filter("progress is not null")
    g = reached.groupBy("channelGrouping").agg(F.array(*[F.count_if(F.col("progress") >= i) for i in range(steps)]).alias("n"))
    each = g.select("channelGrouping", "n", F.posexplode("n").alias("step", "sessions"))
    return each.select(
        "channelGrouping", "step", "sessions", (F.col("sessions") / F.col("n")[0]).alias("share_of_all"),
        F.when(F.col("step") > 0, F.try_divide("sessions", F.col("n")[F.greatest(F.col("step") - 1, F.lit(0))])).alias("share_of_previous"))


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """Products that each visitor put in the cart (3) and has not taken out (4) or bought (6) since."""
    hits = sessions.select("fullVisitorId", "visitId", F.posexplode("hits").alias("at", "h"))
    hits = hits.withColumn("type", F.col("h.eCommerceAction.action_type")).filter(F.col("type").isin("3", "4", "6"))
    events = hits.select("fullVisitorId", "visitId", "at", "type", F.explode("h.product.v2ProductName").alias("product_name")).filter("product_name is not null")
    last = events.groupBy("fullVisitorId", "product_name").agg(F.max(F.struct("visitId", "at", "type")).alias("e"))
    return last.filter("e.type = '3'").select("fullVisitorId", "product_name", F.col("e.visitId").alias("last_visit_id"))


def visitor_retention(sessions: DataFrame) -> DataFrame:
    """For the visitors whose first month is the same, how many came in each month from then to the last one."""
    day = F.when(F.col("date").rlike("^[0-9]{8}$"), F.try_to_date("date", "yyyyMMdd"))
    number = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    months = sessions.select("fullVisitorId", number).filter("month is not null").distinct()
    cohorts = months.groupBy("fullVisitorId").agg(F.min("month").alias("first"))
    seen = months.join(cohorts, "fullVisitorId").groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    latest = seen.agg(F.max("month")).first()[0] or 0
    sizes = seen.filter("first = month").select("first", F.col("active").alias("cohort_size"))
    grid = sizes.select("first", "cohort_size", F.explode(F.sequence("first", F.lit(latest))).alias("month"))
    active = F.coalesce("active", F.lit(0).cast("long"))
    name = F.format_string("%04d%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return grid.join(seen, ["first", "month"], "left").select(
        name.alias("cohort"), (F.col("month") - F.col("first")).cast("int").alias("months_since"), "cohort_size",
        active.alias("active"), (active / F.col("cohort_size")).alias("retention"))


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue of each channel by last visit, by first visit, and shared evenly among all visits up to the purchase.

    No purchase is paired with its visits. Going forward, each visit time gets the number of visits so far; going back, the
    revenue per visit of all purchases from then on.
    """
    hits = F.coalesce(F.flatten(F.transform("hits", lambda h: F.coalesce(h["product"]["localProductRevenue"], F.array().cast("array<long>")))), F.array().cast("array<long>"))
    micros = F.aggregate(hits, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x, F.lit(0).cast("long")))
    visits = sessions.select("fullVisitorId", "visitId", "channelGrouping", (micros / 1_000_000).alias("revenue"))
    by_time = visits.groupBy("fullVisitorId", "visitId").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    so_far = running(by_time, ["fullVisitorId"], ["visitId"], id_bucket("visitId", 1 << 22), [Running("touches", "sum", F.col("n"))])
    back = so_far.select("fullVisitorId", "visitId", (-F.col("visitId")).alias("back"), (F.col("revenue") / F.col("touches")).alias("each"))
    credit = running(back, ["fullVisitorId"], ["back"], id_bucket("back", 1 << 22), [Running("credit", "sum", F.col("each"))])
    shared = visits.join(credit.select("fullVisitorId", "visitId", "credit"), ["fullVisitorId", "visitId"])
    shared = shared.groupBy("channelGrouping").agg(
        F.count_if(F.col("revenue") != 0).alias("purchases"), F.sum("revenue").alias("last_revenue"), F.sum("credit").alias("shared_revenue"))
    first = visits.groupBy("fullVisitorId").agg(F.min(F.struct("visitId", "channelGrouping")).alias("f"), F.sum("revenue").alias("revenue"))
    first = first.groupBy(F.col("f.channelGrouping").alias("channelGrouping")).agg(F.sum("revenue").alias("first_revenue"))
    return shared.join(first, "channelGrouping", "left").select(
        "channelGrouping", "purchases", F.coalesce("first_revenue", F.lit(0.0)).alias("first_revenue"), "last_revenue", "shared_revenue")
