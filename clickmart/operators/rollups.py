"""Entity rollups and the star schema built from the silver event table.

Products and users are aggregated with partial (map-side) aggregation, so a
product holding a large share of all events costs one small partial row per
task rather than a hot reducer.  Surrogate keys use the distributed numbering
of ``clickmart.operators.numbering``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions import count_ratio, money_ratio, money_sum, round_half_away, yyyymmdd
from clickmart.operators.cleaning import over_silver
from clickmart.operators.numbering import number_rows
from clickmart.sources.tables import BRONZE_COLUMNS

ATTRIBUTE_COLUMNS = ["category_code", "category_level1", "category_level2", "brand"]

PRODUCT_COLUMNS = [
    "product_id",
    "min_price",
    "max_price",
    "avg_price",
    "category_code",
    "category_level1",
    "category_level2",
    "brand",
    "total_events",
    "total_views",
    "total_carts",
    "total_purchases",
]

USER_COLUMNS = [
    "user_id",
    "first_seen_date",
    "last_seen_date",
    "active_days",
    "total_sessions",
    "total_events",
    "total_views",
    "total_carts",
    "total_purchases",
    "total_spent",
    "avg_order_value",
]

FEATURE_COLUMNS = [
    "user_id",
    "total_views",
    "total_carts",
    "total_purchases",
    "total_spent",
    "active_days",
    "total_sessions",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "avg_order_value",
    "recency_days",
    "frequency",
    "monetary",
    "first_purchase_date",
    "last_purchase_date",
]

# Buyer segment by purchase count: upper bounds (inclusive) and names.
BUYER_SEGMENTS = [(0, "Viewer Only"), (2, "Occasional Buyer"), (9, "Regular Buyer")]
TOP_BUYER_SEGMENT = "Heavy Buyer"

def fact_order():
    """Event order of the fact table: time, then the other eight columns, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in BRONZE_COLUMNS]


def _type_counts():
    return [
        F.sum("is_view").cast("long").alias("total_views"),
        F.sum("is_cart").cast("long").alias("total_carts"),
        F.sum("is_purchase").cast("long").alias("total_purchases"),
    ]


def dominant_product_attributes(events: DataFrame) -> DataFrame:
    """Per product, the most frequent (code, level 1, level 2, brand); ties to the smallest code, then brand."""
    counted = events.groupBy("product_id", *ATTRIBUTE_COLUMNS).agg(F.count(F.lit(1)).alias("attribute_events"))
    rank = Window.partitionBy("product_id").orderBy(
        F.col("attribute_events").desc(), F.col("category_code").asc(), F.col("brand").asc(),
        F.col("category_level1").asc(), F.col("category_level2").asc(),
    )
    return (
        counted.withColumn("_rn", F.row_number().over(rank))
        .where(F.col("_rn") == 1)
        .select("product_id", *ATTRIBUTE_COLUMNS, "attribute_events")
    )


def product_metrics(events: DataFrame) -> DataFrame:
    """Per product price range, exact mean price and event counts by type."""
    return events.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price").cast("decimal(24,6)")).cast("double") / F.count("price")).alias("avg_price"),
        F.count(F.lit(1)).alias("total_events"),
        *_type_counts(),
    )


def product_summary(events: DataFrame) -> DataFrame:
    """The silver product table: metrics joined with the dominant attributes."""
    metrics = product_metrics(events)
    attrs = dominant_product_attributes(events).drop("attribute_events")
    return metrics.join(attrs, "product_id", "left").select(*PRODUCT_COLUMNS)


def _user_aggregates():
    return [
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct("user_session").alias("total_sessions"),
        F.count(F.lit(1)).alias("total_events"),
        *_type_counts(),
        F.coalesce(money_sum("price", F.col("is_purchase") == 1), F.lit(0).cast("decimal(34,6)")).alias("_spent"),
    ]


def user_summary(events: DataFrame) -> DataFrame:
    """The silver user table: activity span, sessions, counts, unrounded spend and order value."""
    agg = events.groupBy("user_id").agg(*_user_aggregates())
    return agg.select(
        "user_id",
        "first_seen_date",
        "last_seen_date",
        "active_days",
        "total_sessions",
        "total_events",
        "total_views",
        "total_carts",
        "total_purchases",
        F.col("_spent").cast("double").alias("total_spent"),
        money_ratio("_spent", "total_purchases", 2, zero=0.0).alias("avg_order_value"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: the silver product table without total_events, reordered."""
    return products.select(
        "product_id",
        *ATTRIBUTE_COLUMNS,
        "min_price",
        "max_price",
        "avg_price",
        "total_views",
        "total_carts",
        "total_purchases",
    )


def buyer_segment(purchases_col="total_purchases"):
    p = F.col(purchases_col)
    expr = None
    for upper, label in BUYER_SEGMENTS:
        expr = F.when(p <= upper, label) if expr is None else expr.when(p <= upper, label)
    return expr.otherwise(TOP_BUYER_SEGMENT)


def dim_user(users: DataFrame) -> DataFrame:
    """User dimension: silver users plus a buyer segment by purchase count."""
    return users.select(*USER_COLUMNS, buyer_segment().alias("buyer_segment"))


def dim_date(spark: SparkSession, start: str = "2019-11-01", end: str = "2019-11-30") -> DataFrame:
    """Inclusive daily calendar with key, parts, English names and weekend flag."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = spark.range(0, (last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")
    )
    return calendar(days)


def event_days(events: DataFrame) -> DataFrame:
    """Every day from the first event to the last, days without events included."""
    span = events.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    return span.select(F.explode(F.sequence("first", "last")).alias("date_day"))


def calendar(days: DataFrame) -> DataFrame:
    """The calendar attributes of each ``date_day``."""
    dow = (F.dayofweek("date_day") - 1).cast("int")
    return days.select(
        yyyymmdd("date_day").alias("date_id"),
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        dow.alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def fact_events(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Event facts with a gap-free ``event_sk`` in time order (then the other columns, NULLs last)."""
    facts = [
        "user_id",
        "product_id",
        "date_id",
        "event_type",
        "price",
        "is_view",
        "is_cart",
        "is_purchase",
        "user_session",
        "event_time",
    ]
    # Every column is shuffled to be sorted, so only those of the facts and of their order go in.
    rows = events.withColumn("date_id", yyyymmdd("event_date")).select(*dict.fromkeys([*BRONZE_COLUMNS, *facts]))
    return number_rows(rows, fact_order(), "event_sk", num_partitions=num_partitions, keep=facts).select("event_sk", *facts)


def fact_purchases(facts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Purchase facts renumbered 1..m in ``event_sk`` order, with purchase names."""
    purchases = facts.where(F.col("event_type") == "purchase")
    numbered = number_rows(purchases, ["event_sk"], "purchase_sk", num_partitions=num_partitions)
    return numbered.select(
        "purchase_sk",
        "user_id",
        "product_id",
        "date_id",
        F.col("price").alias("purchase_price"),
        "user_session",
        F.col("event_time").alias("purchased_at"),
    )


def fact_sessions(events: DataFrame) -> DataFrame:
    """Session facts: one row per user and session id, with its span, distinct products, events by type and revenue.

    Events without a session id are left out.  An id that two users share makes two sessions.
    """
    revenue = F.coalesce(money_sum("price", F.col("is_purchase") == 1), F.lit(0).cast("decimal(34,6)"))
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.countDistinct("product_id").alias("products"),
            F.sum("is_view").cast("long").alias("views"),
            F.sum("is_cart").cast("long").alias("carts"),
            F.sum("is_purchase").cast("long").alias("purchases"),
            revenue.cast("double").alias("revenue"),
        )
    )


def customer_features(events: DataFrame, as_of: str = "2019-11-30") -> DataFrame:
    """Per-user features: totals, rounded rates and order value, recency, frequency and monetary."""
    agg = events.groupBy("user_id").agg(*_user_aggregates())
    spent = round_half_away("_spent", 2)
    return agg.select(
        "user_id",
        "total_views",
        "total_carts",
        "total_purchases",
        spent.alias("total_spent"),
        "active_days",
        "total_sessions",
        count_ratio("total_carts", "total_views", 4, zero=0.0).alias("view_to_cart_rate"),
        count_ratio("total_purchases", "total_carts", 4, zero=0.0).alias("cart_to_purchase_rate"),
        money_ratio("_spent", "total_purchases", 2, zero=0.0).alias("avg_order_value"),
        F.datediff(F.lit(dt.date.fromisoformat(as_of)), F.col("last_seen_date")).cast("int").alias("recency_days"),
        F.col("total_purchases").alias("frequency"),
        spent.alias("monetary"),
        F.col("first_seen_date").alias("first_purchase_date"),
        F.col("last_seen_date").alias("last_purchase_date"),
    )


# Reference SQL (DuckDB dialect) for the rollups, over a view named shop_events.
# Money is summed as DECIMAL and quotients are cut to 10 places before rounding half away from zero.

_SPENT = "coalesce(sum(CASE WHEN is_purchase = 1 THEN CAST(price AS DECIMAL(24,6)) END), 0)"


def _rounded_quotient(num: str, den: str, places: int) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE CAST(round(CAST({num} / {den} AS DECIMAL(38,10)), {places}) AS DOUBLE) END"


DOMINANT_CTES = (
    """counted AS (
    SELECT product_id, category_code, category_level1, category_level2, brand, count(*) AS attribute_events
    FROM silver GROUP BY ALL)""",
    """dominant AS (
    SELECT product_id, category_code, category_level1, category_level2, brand, attribute_events
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY attribute_events DESC,
                 category_code, brand, category_level1, category_level2) AS rn FROM counted)
    WHERE rn = 1)""",
)
METRICS_CTE = """metrics AS (
    SELECT product_id, min(price) AS min_price, max(price) AS max_price,
           CAST(avg(CAST(price AS DECIMAL(24,6))) AS DOUBLE) AS avg_price, count(*) AS total_events,
           CAST(sum(is_view) AS BIGINT) AS total_views, CAST(sum(is_cart) AS BIGINT) AS total_carts,
           CAST(sum(is_purchase) AS BIGINT) AS total_purchases
    FROM silver GROUP BY product_id)"""
PRODUCTS_CTE = """products AS (
    SELECT m.product_id, min_price, max_price, avg_price, d.category_code, d.category_level1,
           d.category_level2, d.brand, total_events, total_views, total_carts, total_purchases
    FROM metrics m LEFT JOIN dominant d USING (product_id))"""
USER_AGG_CTE = f"""user_agg AS (
    SELECT user_id, min(event_date) AS first_seen_date, max(event_date) AS last_seen_date,
           CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
           CAST(count(DISTINCT user_session) AS BIGINT) AS total_sessions, count(*) AS total_events,
           CAST(sum(is_view) AS BIGINT) AS total_views, CAST(sum(is_cart) AS BIGINT) AS total_carts,
           CAST(sum(is_purchase) AS BIGINT) AS total_purchases, {_SPENT} AS spent
    FROM silver GROUP BY user_id)"""
USERS_CTE = f"""users AS (
    SELECT user_id, first_seen_date, last_seen_date, active_days, total_sessions, total_events,
           total_views, total_carts, total_purchases, CAST(spent AS DOUBLE) AS total_spent,
           {_rounded_quotient("spent", "total_purchases", 2)} AS avg_order_value
    FROM user_agg)"""
FEATURES_CTE = f"""features AS (
    SELECT user_id, total_views, total_carts, total_purchases, CAST(round(spent, 2) AS DOUBLE) AS total_spent,
           active_days, total_sessions,
           {_rounded_quotient("total_carts", "total_views", 4)} AS view_to_cart_rate,
           {_rounded_quotient("total_purchases", "total_carts", 4)} AS cart_to_purchase_rate,
           {_rounded_quotient("spent", "total_purchases", 2)} AS avg_order_value,
           CAST(date_diff('day', last_seen_date, DATE '2019-11-30') AS INTEGER) AS recency_days,
           total_purchases AS frequency, CAST(round(spent, 2) AS DOUBLE) AS monetary,
           first_seen_date AS first_purchase_date, last_seen_date AS last_purchase_date
    FROM user_agg)"""
FACTS_CTE = """facts AS (
    SELECT row_number() OVER (ORDER BY event_time, event_type, product_id, category_id, category_code,
                              brand, price, user_id, user_session NULLS LAST) AS event_sk,
           user_id, product_id, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_id, event_type, price,
           is_view, is_cart, is_purchase, user_session, event_time
    FROM silver)"""
PURCHASES_CTE = """purchases AS (
    SELECT row_number() OVER (ORDER BY event_sk) AS purchase_sk, user_id, product_id, date_id,
           price AS purchase_price, user_session, event_time AS purchased_at
    FROM facts WHERE event_type = 'purchase')"""
DIM_DATE_CTE = """dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date_day,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
           CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
           strftime(d, '%B') AS month_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS d FROM silver))"""

DOMINANT_PRODUCT_ATTRIBUTES_SQL = over_silver("SELECT * FROM dominant", *DOMINANT_CTES)
PRODUCT_METRICS_SQL = over_silver("SELECT * FROM metrics", METRICS_CTE)
SILVER_PRODUCTS_SQL = over_silver("SELECT * FROM products", *DOMINANT_CTES, METRICS_CTE, PRODUCTS_CTE)
DIM_PRODUCT_SQL = over_silver(
    """SELECT product_id, category_code, category_level1, category_level2, brand, min_price, max_price,
       avg_price, total_views, total_carts, total_purchases FROM products""",
    *DOMINANT_CTES, METRICS_CTE, PRODUCTS_CTE,
)
SILVER_USERS_SQL = over_silver("SELECT * FROM users", USER_AGG_CTE, USERS_CTE)
DIM_USER_SQL = over_silver(
    """SELECT *, CASE WHEN total_purchases = 0 THEN 'Viewer Only'
                      WHEN total_purchases <= 2 THEN 'Occasional Buyer'
                      WHEN total_purchases <= 9 THEN 'Regular Buyer' ELSE 'Heavy Buyer' END AS buyer_segment
       FROM users""",
    USER_AGG_CTE, USERS_CTE,
)
FACT_EVENTS_SQL = over_silver("SELECT * FROM facts", FACTS_CTE)
FACT_SESSIONS_SQL = over_silver(f"""
SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(DISTINCT product_id) AS products, CAST(sum(is_view) AS BIGINT) AS views,
       CAST(sum(is_cart) AS BIGINT) AS carts, CAST(sum(is_purchase) AS BIGINT) AS purchases,
       CAST({_SPENT} AS DOUBLE) AS revenue
FROM silver WHERE user_session IS NOT NULL GROUP BY user_id, user_session""")
FACT_PURCHASES_SQL = over_silver("SELECT * FROM purchases", FACTS_CTE, PURCHASES_CTE)
DIM_DATE_SQL = over_silver("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, monthname(d) AS month_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS d FROM silver)""")
CUSTOMER_FEATURES_SQL = over_silver("SELECT * FROM features", USER_AGG_CTE, FEATURES_CTE)
