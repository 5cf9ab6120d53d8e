"""Dashboard analytics and business questions over cleaned events and segments.

``events`` is the silver event table, ``preds`` the cluster prediction table
(one row per buyer) and ``features`` the customer feature table.  Rankings use
``orderBy(...).limit(n)``, which plans as a per-partition top-n followed by a
merge of at most n rows per task; positions are numbered on those n rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import count_ratio, draw_key, money, money_ratio, money_sum, round_half_away
from clickmart.operators import rollups as _r
from clickmart.operators.cleaning import SILVER_COLUMNS, over_silver

UNKNOWN = "Unknown"
PREDICTION_COLUMNS = [
    "user_id",
    "cluster",
    "cluster_label",
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "rfm_segment",
]


@dataclass(frozen=True)
class Filters:
    """Dashboard filters; None means no filter (the dashboard's 'All')."""

    brand: str | None = None
    category: str | None = None
    cluster_label: str | None = None
    rfm_segment: str | None = None

    @property
    def event_filter(self) -> Column | None:
        cond = None
        for col, value in (("brand", self.brand), ("category_level1", self.category)):
            if value is not None:
                c = F.col(col) == F.lit(value)
                cond = c if cond is None else cond & c
        return cond

    @property
    def segment_filter(self) -> Column | None:
        cond = None
        for col, value in (("cluster_label", self.cluster_label), ("rfm_segment", self.rfm_segment)):
            if value is not None:
                c = F.col(col) == F.lit(value)
                cond = c if cond is None else cond & c
        return cond


def _purchase_revenue() -> Column:
    return money_sum("price", F.col("is_purchase") == 1)


def _positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    # Only used on results already cut to a few rows (top-n lists, cluster counts).
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def headline_kpis(events: DataFrame) -> DataFrame:
    """Distinct users, purchases, revenue (0 dp, NULL without sales) and conversion rate (2 dp)."""
    agg = events.agg(
        F.countDistinct("user_id").alias("users"),
        F.sum("is_purchase").cast("long").alias("purchases"),
        _purchase_revenue().alias("_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "users",
        F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"),
        round_half_away("_revenue", 0).alias("revenue"),
        count_ratio(F.col("purchases") * 100, "_rows", 2).alias("conversion_rate"),
    )


def brand_facet(events: DataFrame, n: int = 100) -> DataFrame:
    """Known brands by event count, most first (ties by brand)."""
    return (
        events.where(F.col("brand") != UNKNOWN)
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("brand").asc())
        .limit(n)
    )


def category_facet(events: DataFrame, brand: str | None = None, n: int = 50) -> DataFrame:
    """Known level-1 categories by event count, optionally within one brand."""
    rows = events.where(F.col("category_level1") != UNKNOWN)
    if brand is not None:
        rows = rows.where(F.col("brand") == F.lit(brand))
    return (
        rows.groupBy("category_level1")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("category_level1").asc())
        .limit(n)
    )


def segment_facets(preds: DataFrame) -> DataFrame:
    """Distinct cluster labels and RFM segments that some buyer has."""
    labels = preds.select(F.lit("cluster_label").alias("facet"), F.col("cluster_label").alias("value"))
    segments = preds.select(F.lit("rfm_segment").alias("facet"), F.col("rfm_segment").alias("value"))
    return labels.unionByName(segments).where(F.col("value").isNotNull()).distinct()


def filter_events(events: DataFrame, preds: DataFrame, filters: Filters) -> DataFrame:
    """Events matching brand and category; segment filters keep only matching buyers' events."""
    out = events
    if filters.event_filter is not None:
        out = out.where(filters.event_filter)
    if filters.segment_filter is not None:
        users = preds.where(filters.segment_filter).select("user_id")
        out = out.join(users, "user_id", "left_semi")
    return out.select(*SILVER_COLUMNS)


def daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue (exact, unrounded; 0 without sales) and orders per date that has events."""
    return (
        events.groupBy("event_date")
        .agg(
            F.coalesce(_purchase_revenue(), F.lit(0).cast("decimal(34,6)")).cast("double").alias("revenue"),
            F.sum("is_purchase").cast("long").alias("orders"),
        )
        .orderBy("event_date")
    )


def event_funnel(events: DataFrame) -> DataFrame:
    """Event count per type, largest first."""
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("event_type").asc())
    )


def top_brands(events: DataFrame, n: int = 10) -> DataFrame:
    """Known brands by revenue rounded to 0 places; zero-revenue brands qualify."""
    return (
        events.where(F.col("brand") != UNKNOWN)
        .groupBy("brand")
        .agg(round_half_away(F.coalesce(_purchase_revenue(), F.lit(0).cast("decimal(34,6)")), 0).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("brand").asc())
        .limit(n)
    )


def top_categories(events: DataFrame, n: int = 10) -> DataFrame:
    """Known level-1 categories by purchase count."""
    return (
        events.where(F.col("category_level1") != UNKNOWN)
        .groupBy("category_level1")
        .agg(F.sum("is_purchase").cast("long").alias("purchases"))
        .orderBy(F.col("purchases").desc(), F.col("category_level1").asc())
        .limit(n)
    )


def filter_customers(preds: DataFrame, events: DataFrame, filters: Filters) -> DataFrame:
    """Buyers matching the segment filters and, for brand/category, owning one event matching both."""
    out = preds
    if filters.segment_filter is not None:
        out = out.where(filters.segment_filter)
    if filters.event_filter is not None:
        users = events.where(filters.event_filter).select("user_id")
        out = out.join(users, "user_id", "left_semi")
    return out.select(*PREDICTION_COLUMNS)


def cluster_distribution(preds: DataFrame) -> DataFrame:
    """Buyers per cluster label, largest first."""
    return (
        preds.groupBy("cluster_label")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("cluster_label").asc())
    )


def rfm_distribution(rfm: DataFrame) -> DataFrame:
    """Buyers per RFM segment, largest first."""
    return (
        rfm.groupBy("rfm_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("rfm_segment").asc())
    )


def customer_sample(features: DataFrame, preds: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """First min(n, buyers) buyers in seeded MD5 order, for the scatter chart."""
    joined = preds.select("user_id", "cluster_label").join(features, "user_id")
    return (
        joined.orderBy(draw_key("user_id", seed))
        .limit(n)
        .select("user_id", "recency_days", "monetary", "frequency", "total_purchases", "cluster_label")
    )


def _cluster_stat_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("recency_days").cast("decimal(20,0)")).alias("_recency"),
        F.sum(F.col("frequency").cast("decimal(20,0)")).alias("_frequency"),
        F.sum(money("monetary")).alias("_monetary"),
        F.sum(money("avg_order_value")).alias("_aov"),
    ]


def _cluster_stat_columns() -> list[Column]:
    return [
        "customers",
        money_ratio("_recency", "customers", 1).alias("avg_recency"),
        money_ratio("_frequency", "customers", 1).alias("avg_frequency"),
        money_ratio("_monetary", "customers", 0).alias("avg_monetary"),
        money_ratio("_aov", "customers", 0).alias("avg_order_value"),
    ]


def cluster_stats(features: DataFrame, preds: DataFrame) -> DataFrame:
    """Per label: buyers, mean recency and frequency (1 dp), mean monetary and order value (0 dp)."""
    joined = preds.select("user_id", "cluster_label").join(features, "user_id")
    return (
        joined.groupBy("cluster_label")
        .agg(*_cluster_stat_aggregates())
        .select("cluster_label", *_cluster_stat_columns())
        .orderBy(F.col("avg_monetary").desc(), F.col("cluster_label").asc())
    )


def summary_kpis(events: DataFrame) -> DataFrame:
    """Revenue (0 dp), users, orders and mean purchase price (2 dp); NULLs without sales."""
    agg = events.agg(
        _purchase_revenue().alias("_revenue"),
        F.countDistinct("user_id").alias("users"),
        F.coalesce(F.sum("is_purchase").cast("long"), F.lit(0).cast("long")).alias("orders"),
    )
    return agg.select(
        round_half_away("_revenue", 0).alias("revenue"),
        "users",
        "orders",
        money_ratio("_revenue", "orders", 2).alias("aov"),
    )


def business_briefing(events: DataFrame, preds: DataFrame, n: int = 5) -> DataFrame:
    """The assistant's facts as (section, position, label, value)."""
    kpis = summary_kpis(events)
    summary = kpis.select(
        F.lit("summary").alias("section"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("label"), F.col(name).cast("double").alias("value"))
                    for i, name in enumerate(["revenue", "users", "orders", "aov"])
                ]
            )
        ).alias("e"),
    ).select("section", "e.position", "e.label", "e.value")
    brands = _positions(
        top_brands(events, n).select(F.col("brand").alias("label"), F.col("revenue").alias("value")),
        [F.col("value").desc(), F.col("label").asc()],
    ).select(F.lit("top_brands").alias("section"), "position", "label", "value")
    cats = _positions(
        top_categories(events, n).select(F.col("category_level1").alias("label"), F.col("purchases").cast("double").alias("value")),
        [F.col("value").desc(), F.col("label").asc()],
    ).select(F.lit("top_categories").alias("section"), "position", "label", "value")
    clusters = _positions(
        cluster_distribution(preds).select(F.col("cluster_label").alias("label"), F.col("customers").cast("double").alias("value")),
        [F.col("value").desc(), F.col("label").asc()],
    ).select(F.lit("clusters").alias("section"), "position", "label", "value")
    return summary.unionByName(brands).unionByName(cats).unionByName(clusters).select(
        "section", F.col("position").cast("int").alias("position"), "label", "value"
    )


def funnel_dropoff(events: DataFrame) -> DataFrame:
    """View-to-cart and cart-to-purchase rates and the weaker step."""
    agg = events.agg(
        F.sum("is_view").cast("long").alias("views"),
        F.sum("is_cart").cast("long").alias("carts"),
        F.sum("is_purchase").cast("long").alias("purchases"),
    ).select(*[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("views", "carts", "purchases")])
    v2c = count_ratio("carts", "views")
    c2p = count_ratio("purchases", "carts")
    worst = (
        F.when(v2c.isNull() & c2p.isNull(), F.lit(None).cast("string"))
        .when(v2c.isNull(), "cart_to_purchase")
        .when(c2p.isNull(), "view_to_cart")
        .when(v2c <= c2p, "view_to_cart")
        .otherwise("cart_to_purchase")
    )
    return agg.select(
        "views",
        "carts",
        "purchases",
        v2c.alias("view_to_cart_rate"),
        c2p.alias("cart_to_purchase_rate"),
        worst.alias("worst_step"),
    )


def view_only_share(users: DataFrame) -> DataFrame:
    """Share of users with a view and no cart."""
    agg = users.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if((F.col("total_views") > 0) & (F.col("total_carts") == 0)).alias("view_only_users"),
    )
    return agg.select("users", "view_only_users", count_ratio("view_only_users", "users").alias("share"))


def traffic_by_time(events: DataFrame) -> DataFrame:
    """Events by UTC weekday (Sunday 0) and hour, with counts by type."""
    return (
        events.groupBy("event_dow", "event_hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("is_view").cast("long").alias("views"),
            F.sum("is_cart").cast("long").alias("carts"),
            F.sum("is_purchase").cast("long").alias("purchases"),
        )
        .orderBy("event_dow", "event_hour")
    )


def top_product_overlap(products: DataFrame, n: int = 10) -> DataFrame:
    """The n most viewed against the n most bought products."""
    def top(col: str, rank_name: str) -> DataFrame:
        top_n = products.orderBy(F.col(col).desc(), F.col("product_id").asc()).limit(n).select("product_id", col)
        return _positions(top_n, [F.col(col).desc(), F.col("product_id").asc()], rank_name).select("product_id", rank_name)

    both = top("total_views", "view_rank").join(top("total_purchases", "purchase_rank"), "product_id", "full")
    # The product table is joined back on at most 2n keys.
    return both.join(products.select("product_id", "total_views", "total_purchases"), "product_id").select(
        "product_id",
        "view_rank",
        "purchase_rank",
        "total_views",
        "total_purchases",
        (F.col("view_rank").isNotNull() & F.col("purchase_rank").isNotNull()).alias("in_both"),
    )


def category_conversion(events: DataFrame) -> DataFrame:
    """Purchases per view for each level-1 category ('Unknown' included)."""
    return (
        events.groupBy("category_level1")
        .agg(
            F.sum("is_view").cast("long").alias("views"),
            F.sum("is_purchase").cast("long").alias("purchases"),
        )
        .select("category_level1", "views", "purchases", count_ratio("purchases", "views").alias("conversion"))
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a user put in the cart and did not buy then or later, with time and price of the last cart event."""
    last_cart = F.max(F.when(F.col("is_cart") == 1, F.struct("event_time", "price")))
    last_purchase = F.max(F.when(F.col("is_purchase") == 1, F.col("event_time")))
    return (
        events.where((F.col("is_cart") == 1) | (F.col("is_purchase") == 1))
        .groupBy("user_id", "product_id")
        .agg(last_cart.alias("cart"), last_purchase.alias("bought_at"))
        .where(F.col("cart").isNotNull() & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("cart.event_time"))))
        .select("user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price")
    )


def segment_revenue_share(features: DataFrame, preds: DataFrame) -> DataFrame:
    """Each cluster's share of buyers and of revenue (monetary)."""
    joined = preds.select("user_id", "cluster_label").join(features.select("user_id", "monetary"), "user_id")
    per = joined.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(money("monetary")).alias("_revenue")
    )
    # The window runs over one row per cluster label.
    everyone = Window.partitionBy()
    total_customers = F.sum("customers").over(everyone)
    total_revenue = F.sum("_revenue").over(everyone)
    return per.select(
        "cluster_label",
        "customers",
        count_ratio("customers", total_customers).alias("customer_share"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.when(total_revenue == 0, F.lit(None).cast("double"))
        .otherwise((F.col("_revenue").cast("double") / total_revenue.cast("double")))
        .alias("revenue_share"),
    )


# Reference SQL (DuckDB dialect) over a view named shop_events.
_REVENUE = "sum(CASE WHEN is_purchase = 1 THEN CAST(price AS DECIMAL(24,6)) END)"

HEADLINE_KPIS_SQL = over_silver(f"""
SELECT count(DISTINCT user_id) AS users, CAST(coalesce(sum(is_purchase), 0) AS BIGINT) AS purchases,
       CAST(round({_REVENUE}, 0) AS DOUBLE) AS revenue,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(round(CAST(100.0 * sum(is_purchase) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) END
           AS conversion_rate
FROM silver""")

BRAND_FACET_SQL = over_silver("""
SELECT brand, count(*) AS events FROM silver WHERE brand <> 'Unknown'
GROUP BY brand ORDER BY events DESC, brand LIMIT 100""")

CATEGORY_FACET_SQL = over_silver("""
SELECT category_level1, count(*) AS events FROM silver WHERE category_level1 <> 'Unknown'
GROUP BY category_level1 ORDER BY events DESC, category_level1 LIMIT 50""")

DAILY_REVENUE_SQL = over_silver(f"""
SELECT event_date, CAST(coalesce({_REVENUE}, 0) AS DOUBLE) AS revenue, CAST(sum(is_purchase) AS BIGINT) AS orders
FROM silver GROUP BY event_date ORDER BY event_date""")

EVENT_FUNNEL_SQL = over_silver("""
SELECT event_type, count(*) AS events FROM silver GROUP BY event_type ORDER BY events DESC, event_type""")

TOP_BRANDS_SQL = over_silver(f"""
SELECT brand, CAST(round(coalesce({_REVENUE}, 0), 0) AS DOUBLE) AS revenue FROM silver
WHERE brand <> 'Unknown' GROUP BY brand ORDER BY revenue DESC, brand LIMIT 10""")

TOP_CATEGORIES_SQL = over_silver("""
SELECT category_level1, CAST(sum(is_purchase) AS BIGINT) AS purchases FROM silver
WHERE category_level1 <> 'Unknown' GROUP BY category_level1 ORDER BY purchases DESC, category_level1 LIMIT 10""")

SUMMARY_KPIS_SQL = over_silver(f"""
SELECT CAST(round({_REVENUE}, 0) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(is_purchase), 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(sum(is_purchase), 0) = 0 THEN NULL
            ELSE CAST(round(CAST({_REVENUE} / sum(is_purchase) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS aov
FROM silver""")

FUNNEL_DROPOFF_SQL = over_silver("""
SELECT views, carts, purchases, v2c AS view_to_cart_rate, c2p AS cart_to_purchase_rate,
       CASE WHEN v2c IS NULL AND c2p IS NULL THEN NULL WHEN v2c IS NULL THEN 'cart_to_purchase'
            WHEN c2p IS NULL THEN 'view_to_cart' WHEN v2c <= c2p THEN 'view_to_cart'
            ELSE 'cart_to_purchase' END AS worst_step
FROM (SELECT *, CASE WHEN views = 0 THEN NULL ELSE carts / views END AS v2c,
                CASE WHEN carts = 0 THEN NULL ELSE purchases / carts END AS c2p
      FROM (SELECT CAST(coalesce(sum(is_view), 0) AS BIGINT) AS views, CAST(coalesce(sum(is_cart), 0) AS BIGINT) AS carts,
                   CAST(coalesce(sum(is_purchase), 0) AS BIGINT) AS purchases FROM silver))""")

VIEW_ONLY_SHARE_SQL = over_silver("""
SELECT count(*) AS users, count(*) FILTER (WHERE total_views > 0 AND total_carts = 0) AS view_only_users,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE total_views > 0 AND total_carts = 0)) / count(*) END AS share
FROM users""", _r.USER_AGG_CTE, _r.USERS_CTE)

TRAFFIC_BY_TIME_SQL = over_silver("""
SELECT event_dow, event_hour, count(*) AS events, CAST(sum(is_view) AS BIGINT) AS views,
       CAST(sum(is_cart) AS BIGINT) AS carts, CAST(sum(is_purchase) AS BIGINT) AS purchases
FROM silver GROUP BY event_dow, event_hour ORDER BY event_dow, event_hour""")

TOP_PRODUCT_OVERLAP_SQL = over_silver("""
SELECT p.product_id, v.view_rank, b.purchase_rank, p.total_views, p.total_purchases,
       v.view_rank IS NOT NULL AND b.purchase_rank IS NOT NULL AS in_both
FROM (SELECT product_id, CAST(row_number() OVER (ORDER BY total_views DESC, product_id) AS INTEGER) AS view_rank
      FROM products ORDER BY total_views DESC, product_id LIMIT 10) v
FULL JOIN (SELECT product_id, CAST(row_number() OVER (ORDER BY total_purchases DESC, product_id) AS INTEGER) AS purchase_rank
           FROM products ORDER BY total_purchases DESC, product_id LIMIT 10) b USING (product_id)
JOIN products p USING (product_id)""", *_r.DOMINANT_CTES, _r.METRICS_CTE, _r.PRODUCTS_CTE)

ABANDONED_CARTS_SQL = over_silver("""
SELECT user_id, product_id, event_time AS carted_at, max(price) AS price
FROM silver c
WHERE is_cart = 1 AND NOT EXISTS (
    SELECT 1 FROM silver l
    WHERE l.user_id = c.user_id AND l.product_id = c.product_id
      AND ((l.is_cart = 1 AND l.event_time > c.event_time) OR (l.is_purchase = 1 AND l.event_time >= c.event_time)))
GROUP BY user_id, product_id, event_time""")

CATEGORY_CONVERSION_SQL = over_silver("""
SELECT category_level1, CAST(sum(is_view) AS BIGINT) AS views, CAST(sum(is_purchase) AS BIGINT) AS purchases,
       CASE WHEN sum(is_view) = 0 THEN NULL ELSE sum(is_purchase) / sum(is_view) END AS conversion
FROM silver GROUP BY category_level1""")
