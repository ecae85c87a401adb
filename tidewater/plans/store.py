"""Store reports over web sessions: where buyers give up, which channel brought them, and
what the best sales days sold. Rows that are equal in all columns are one session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import map_values
from tidewater.functions.nested import array_at, make_struct
from tidewater.operators.cleaning import dedupe
from tidewater.operators.joins import join_null_safe, materialize
from tidewater.plans.sessions import sessions
from tidewater.session import fresh_dir
from tidewater.sources.warehouse import replace_table_as, unique_name

CHECKOUT = ["Shopping Cart", "Checkout Your Information", "Payment Method", "Checkout Confirmation"]
# Page layout per kind of device.
LAYOUTS = {"desktop": "wide", "tablet": "narrow", "mobile": "narrow"}


def _once(visits: DataFrame, *columns: Column) -> DataFrame:
    """The columns of each different session. Sessions are told apart by a digest of all
    their fields, so the nested ones are not shuffled."""
    whole = F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return visits.select(whole.alias("__session"), *columns).dropDuplicates(["__session"]).drop("__session")


def checkout_funnel(spark: SparkSession, folder: str, pages: list[str] = CHECKOUT) -> DataFrame:
    """Per kind of device, the sessions that reach each checkout page after the ones before
    it, and their share of those that reached the previous page."""
    def first_after(page: str, earlier: Column) -> Column:
        """The number of the first hit on a page after an earlier hit; NULL if there is none."""
        fits = F.filter("hits", lambda h: (h["page"]["pageTitle"] == page) & (h["hitNumber"] > earlier))
        return F.array_min(F.transform(fits, lambda h: h["hitNumber"]))
    at = reduce(lambda found, page: [*found, first_after(page, found[-1])], pages, [F.lit(-1 << 62)])
    steps = F.aggregate(F.array(*[x.isNotNull().cast("int") for x in at[1:]]), F.lit(0), lambda a, b: a + b)
    reached = _once(sessions(spark, folder), F.col("device.deviceCategory").alias("device_category"), steps.alias("steps"))
    counts = reached.groupBy("device_category").agg(*[F.count_if(F.col("steps") >= k).alias(f"n{k}") for k in range(len(pages) + 1)])
    rows = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(page).alias("page"), F.col(f"n{k}").alias("n_sessions"),
                              F.try_divide(f"n{k}", f"n{k - 1}").alias("share")) for k, page in enumerate(pages, 1)])
    return counts.select("device_category", F.inline(rows))


def first_touch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: the visitors it brought first, how many of them ever bought, the revenue
    of all their sessions, and the revenue of the channel's own sessions."""
    revenue = F.coalesce(F.col("totals.transactionRevenue"), F.lit(0))
    visits = materialize(_once(sessions(spark, folder), "fullVisitorId", "visitStartTime", "visitId", "channelGrouping", revenue.alias("revenue"),
                               F.col("totals.transactions").isNotNull().alias("bought")))
    visitors = visits.groupBy("fullVisitorId").agg(
        F.min(F.struct("visitStartTime", "visitId", "channelGrouping")).alias("first"), F.sum("revenue").alias("revenue"), F.max("bought").alias("bought"))
    brought = visitors.groupBy(F.col("first.channelGrouping").alias("channelGrouping")).agg(
        F.count(F.lit(1)).alias("n_visitors"), F.count_if("bought").alias("n_buyers"), F.sum("revenue").alias("brought"))
    own = visits.groupBy("channelGrouping").agg(F.sum("revenue").alias("own"))
    return join_null_safe(own, brought, ["channelGrouping"], "left").select(
        "channelGrouping", F.coalesce("n_visitors", F.lit(0)).alias("n_visitors"), F.coalesce("n_buyers", F.lit(0)).alias("n_buyers"),
        (F.coalesce("brought", F.lit(0)) / 1_000_000).alias("first_touch_revenue"), (F.col("own") / 1_000_000).alias("session_revenue"))


def visitor_profiles(spark: SparkSession, folder: str, layouts: dict[str, str] = LAYOUTS) -> DataFrame:
    """How each visitor was last seen, to greet them on their return: the layout that suits
    their device (NULL for an unknown one), their place, and the pages by which they came and
    left. Of sessions that began at one moment the one with the largest ``visitId`` counts."""
    pages = F.array_sort(F.transform("hits", lambda h: F.struct(h["hitNumber"], F.coalesce(h["page"]["pagePath"], F.lit("")).alias("path"))))
    seen = sessions(spark, folder).select(
        "fullVisitorId", (-F.col("visitStartTime")).alias("age"), (-F.col("visitId")).alias("visit"),
        F.timestamp_seconds("visitStartTime").alias("last_seen"), map_values("device.deviceCategory", layouts).alias("layout"),
        make_struct(country="geoNetwork.country", city="geoNetwork.city").alias("place"), F.coalesce(F.size("hits"), F.lit(0)).alias("n_hits"),
        array_at(pages, 0)["path"].alias("entry_page"), array_at(pages, F.size("hits") - 1)["path"].alias("exit_page"))
    order = [c for c in seen.columns if c != "fullVisitorId"]
    return dedupe(seen, ["fullVisitorId"], order).drop("age", "visit")


def products_of_best_days(visits: DataFrame, days: int = 10) -> DataFrame:
    """What was seen and ordered on the days of a table, partitioned by ``date``, that sold
    most. The join to those few days prunes the partitions that are read for the products."""
    sales = visits.groupBy("date").agg(F.sum("totals.transactionRevenue").alias("revenue")).where("revenue > 0")
    best = sales.orderBy(F.desc("revenue"), "date").limit(days)
    seen = visits.join(F.broadcast(best), "date").select("date", "revenue", F.explode("hits").alias("hit"))
    return (seen.select("date", "revenue", F.explode("hit.product").alias("product"))
            .groupBy("date", F.col("product.v2ProductName").alias("v2ProductName"))
            .agg(F.count(F.lit(1)).alias("n_seen"), F.sum(F.coalesce("product.productQuantity", F.lit(0))).alias("units"),
                 (F.max("revenue") / 1_000_000).alias("day_revenue")))


def best_sales_day_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products met on the ten best sales days, from a table of sessions partitioned by day."""
    visits = sessions(spark, folder).select("date", "totals", "hits", F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).alias("session"))
    table = replace_table_as(spark, unique_name("sessions_by_day"), visits.dropDuplicates(["session"]).repartition("date"),
                             fresh_dir(spark, "sessions-by-day"), "Store sessions by day, each once", ["date"])
    return products_of_best_days(table)


_ONCE = "(SELECT DISTINCT * FROM web_sessions)"

CHECKOUT_FUNNEL_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS id, device.deviceCategory AS device_category, hits FROM {_ONCE}),
h AS (SELECT id, h.hitNumber AS n, h.page.pageTitle AS t FROM (SELECT id, unnest(hits) AS h FROM s)),
a AS (SELECT id, min(n) AS n FROM h WHERE t = '{CHECKOUT[0]}' GROUP BY id HAVING min(n) IS NOT NULL),
b AS (SELECT id, min(h.n) AS n FROM h JOIN a USING (id) WHERE t = '{CHECKOUT[1]}' AND h.n > a.n GROUP BY id),
c AS (SELECT id, min(h.n) AS n FROM h JOIN b USING (id) WHERE t = '{CHECKOUT[2]}' AND h.n > b.n GROUP BY id),
d AS (SELECT id, min(h.n) AS n FROM h JOIN c USING (id) WHERE t = '{CHECKOUT[3]}' AND h.n > c.n GROUP BY id),
k AS (SELECT device_category, count(*) AS n0, count(a.id) AS n1, count(b.id) AS n2, count(c.id) AS n3, count(d.id) AS n4
      FROM s LEFT JOIN a USING (id) LEFT JOIN b USING (id) LEFT JOIN c USING (id) LEFT JOIN d USING (id) GROUP BY 1)
SELECT device_category, 1 AS step, '{CHECKOUT[0]}' AS page, n1 AS n_sessions, n1 / nullif(n0, 0) AS share FROM k
UNION ALL SELECT device_category, 2, '{CHECKOUT[1]}', n2, n2 / nullif(n1, 0) FROM k
UNION ALL SELECT device_category, 3, '{CHECKOUT[2]}', n3, n3 / nullif(n2, 0) FROM k
UNION ALL SELECT device_category, 4, '{CHECKOUT[3]}', n4, n4 / nullif(n3, 0) FROM k
"""

FIRST_TOUCH_REVENUE_SQL = f"""
WITH s AS (SELECT fullVisitorId AS v, channelGrouping AS c, coalesce(totals.transactionRevenue, 0) / 1e6 AS revenue,
    totals.transactions IS NOT NULL AS bought,
    first_value(channelGrouping) OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId, channelGrouping) AS f FROM {_ONCE}),
b AS (SELECT f AS c, count(DISTINCT v) AS n_visitors, count(DISTINCT v) FILTER (bought) AS n_buyers, sum(revenue) AS r FROM s GROUP BY 1)
SELECT s.c AS channelGrouping, coalesce(any_value(n_visitors), 0) AS n_visitors, coalesce(any_value(n_buyers), 0) AS n_buyers,
  coalesce(any_value(r), 0) AS first_touch_revenue, sum(revenue) AS session_revenue
FROM s LEFT JOIN b ON b.c = s.c GROUP BY 1
"""

BEST_SALES_DAY_PRODUCTS_SQL = f"""
WITH s AS {_ONCE},
d AS (SELECT date, sum(totals.transactionRevenue) AS r FROM s GROUP BY 1 HAVING r > 0 ORDER BY r DESC, date LIMIT 10),
h AS (SELECT date, r, unnest(hits) AS h FROM s JOIN d USING (date)), p AS (SELECT date, r, unnest(h.product) AS p FROM h)
SELECT date, p.v2ProductName AS v2ProductName, count(*) AS n_seen, sum(coalesce(p.productQuantity, 0))::BIGINT AS units, any_value(r) / 1e6 AS day_revenue
FROM p GROUP BY 1, 2
"""

# The fields of ``place`` are columns of their own here.
VISITOR_PROFILES_SQL = """
WITH s AS (
  SELECT fullVisitorId, visitStartTime, visitId, make_timestamp(visitStartTime * 1000000) AS last_seen,
    CASE device.deviceCategory WHEN 'desktop' THEN 'wide' WHEN 'tablet' THEN 'narrow' WHEN 'mobile' THEN 'narrow' END AS layout,
    geoNetwork.country AS country, geoNetwork.city AS city, coalesce(len(hits), 0) AS n_hits,
    list_sort(list_transform(hits, lambda h: {'n': h.hitNumber, 'path': coalesce(h.page.pagePath, '')})) AS pages
  FROM web_sessions)
SELECT fullVisitorId, last_seen, layout, n_hits, pages[1].path AS entry_page, pages[len(pages)].path AS exit_page, country, city
FROM s QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime DESC, visitId DESC,
  layout NULLS FIRST, country NULLS FIRST, city NULLS FIRST, n_hits, entry_page NULLS FIRST, exit_page NULLS FIRST) = 1
"""
