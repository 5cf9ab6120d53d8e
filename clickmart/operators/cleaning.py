"""Cleaning: raw (bronze) events into the silver event table.

Order matters and follows the warehouse's rules: normalise attributes, keep
valid rows, count bots on the valid rows (repeats included), drop them, then
remove exact repeats and derive calendar, category and flag columns.

Scale notes: bot counting is a partial (map-side) aggregation on ``user_id``;
the bot list is written first, so that its true size is known when the left-anti
join is planned: a short list is broadcast and the events are not shuffled for it.  The
dedup shuffles on ``user_id``: without bots no user has many rows, and what later steps
group by user needs no further shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import unknown_if_blank, utc_date, utc_hour, utc_month_start
from clickmart.sources.tables import BRONZE_COLUMNS, stored

VALID_EVENT_TYPES = ("view", "cart", "purchase")
DEFAULT_MAX_EVENTS = 1000
# Rows that a task compares at once to find repeats; they take a few hundred MB.
ROWS_PER_PARTITION = 500_000

SILVER_COLUMNS = BRONZE_COLUMNS + [
    "event_date",
    "event_month",
    "event_hour",
    "event_dow",
    "is_weekend",
    "category_level1",
    "category_level2",
    "is_view",
    "is_cart",
    "is_purchase",
]


def normalize_attributes(raw: DataFrame) -> DataFrame:
    """Trim category code and brand (space and no-break space); blank or NULL becomes 'Unknown'.

    Columns beyond the nine of an event are kept as they are.
    """
    return raw.select(
        "event_time",
        "event_type",
        "product_id",
        "category_id",
        unknown_if_blank("category_code").alias("category_code"),
        unknown_if_blank("brand").alias("brand"),
        F.col("price").cast("double").alias("price"),
        "user_id",
        "user_session",
        *[c for c in raw.columns if c not in BRONZE_COLUMNS],
    )


def valid_event_condition() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("price") > 0)
        & F.col("event_type").isin(*VALID_EVENT_TYPES)
    )


def filter_valid_events(df: DataFrame) -> DataFrame:
    """Rows with user, product and time present, positive price and an exact known type."""
    return df.where(valid_event_condition())


def detect_bots(valid: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Users with strictly more than ``max_events`` valid rows (repeats count)."""
    return (
        valid.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("valid_events"))
        .where(F.col("valid_events") > max_events)
    )


def remove_bots(valid: DataFrame, bots: DataFrame) -> DataFrame:
    """Every valid row whose user is not a bot.  Finds and writes the bot list when called."""
    listed = stored(bots.select("user_id"), "bots")
    return valid.join(listed, "user_id", "left_anti").select(*BRONZE_COLUMNS)


def dedupe_events(df: DataFrame) -> DataFrame:
    """Each distinct combination of the nine columns once (NULL equals NULL).

    Repeats are rare, so looking for them before the shuffle would only hold all rows of an
    input split in memory.  Rows are dealt by user first and compared after that.  A task holds
    all its rows at once, so they are counted, and more rows make more partitions.  With their
    number given, Spark does not merge the partitions.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(partitions, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(partitions, "user_id").dropDuplicates(BRONZE_COLUMNS)


def add_time_parts(df: DataFrame) -> DataFrame:
    """UTC date, month start, hour, weekday (Sunday 0) and weekend flag."""
    date = utc_date("event_time")
    dow = (F.dayofweek(date) - 1).cast("int")
    return df.select(
        *df.columns,
        date.alias("event_date"),
        utc_month_start(date).alias("event_month"),
        utc_hour("event_time").alias("event_hour"),
        dow.alias("event_dow"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def split_category(df: DataFrame) -> DataFrame:
    """First and second level of the dotted category code ('' when a level is missing)."""
    return df.select(
        *df.columns,
        F.split_part("category_code", F.lit("."), F.lit(1)).alias("category_level1"),
        F.split_part("category_code", F.lit("."), F.lit(2)).alias("category_level2"),
    )


def add_event_flags(df: DataFrame) -> DataFrame:
    """0/1 flags for view, cart and purchase."""
    return df.select(
        *df.columns,
        *[
            F.when(F.col("event_type") == t, 1).otherwise(0).cast("int").alias(f"is_{t}")
            for t in VALID_EVENT_TYPES
        ],
    )


def clean_events(raw: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """The silver event table: normalise, validate, drop bots, dedup, enrich."""
    valid = filter_valid_events(normalize_attributes(raw))
    kept = remove_bots(valid, detect_bots(valid, max_events))
    return (
        dedupe_events(kept)
        .transform(add_time_parts)
        .transform(split_category)
        .transform(add_event_flags)
        .select(*SILVER_COLUMNS)
    )


# Reference SQL (DuckDB dialect) for the cleaning steps, over a view named shop_events.
# Each constant is a full query; the CTE texts are shared building blocks.
NORMALIZED_CTE = """normalized AS (
    SELECT event_time, event_type, product_id, category_id,
           coalesce(nullif(trim(category_code, ' ' || chr(160)), ''), 'Unknown') AS category_code,
           coalesce(nullif(trim(brand, ' ' || chr(160)), ''), 'Unknown') AS brand,
           CAST(price AS DOUBLE) AS price, user_id, user_session
    FROM shop_events)"""
VALID_CTE = """valid AS (
    SELECT * FROM normalized
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
      AND price > 0 AND event_type IN ('view', 'cart', 'purchase'))"""
BOTS_CTE = """bots AS (
    SELECT user_id, count(*) AS valid_events FROM valid GROUP BY user_id HAVING count(*) > 1000)"""
KEPT_CTE = """kept AS (
    SELECT * FROM valid v WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_id = v.user_id))"""
DEDUPED_CTE = """deduped AS (SELECT DISTINCT * FROM kept)"""
TIMED_CTE = """timed AS (
    SELECT *,
           CAST(timezone('UTC', event_time) AS DATE) AS event_date,
           timezone('UTC', date_trunc('month', timezone('UTC', event_time))) AS event_month,
           CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS event_hour,
           CAST(dayofweek(timezone('UTC', event_time)) AS INTEGER) AS event_dow,
           dayofweek(timezone('UTC', event_time)) IN (0, 6) AS is_weekend
    FROM deduped)"""
SPLIT_CTE = """split AS (
    SELECT *, split_part(category_code, '.', 1) AS category_level1,
              split_part(category_code, '.', 2) AS category_level2
    FROM timed)"""
SILVER_CTE = """silver AS (
    SELECT *,
           CAST(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END AS INTEGER) AS is_view,
           CAST(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END AS INTEGER) AS is_cart,
           CAST(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS INTEGER) AS is_purchase
    FROM split)"""

CLEANING_CTES = [NORMALIZED_CTE, VALID_CTE, BOTS_CTE, KEPT_CTE, DEDUPED_CTE, TIMED_CTE, SPLIT_CTE, SILVER_CTE]


def with_ctes(last: str, body: str, *extra: str) -> str:
    """A query over the cleaning CTEs up to the one named ``last``, then ``extra`` CTEs."""
    names = [c.split(" AS ", 1)[0] for c in CLEANING_CTES]
    ctes = CLEANING_CTES[: names.index(last) + 1] + list(extra)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def over_silver(body: str, *extra: str) -> str:
    """A query whose body reads the cleaned events as ``silver`` (plus ``extra`` CTEs)."""
    return with_ctes("silver", body, *extra)


NORMALIZE_ATTRIBUTES_SQL = with_ctes("normalized", "SELECT * FROM normalized")
FILTER_VALID_EVENTS_SQL = with_ctes("valid", "SELECT * FROM valid")
DETECT_BOTS_SQL = with_ctes("bots", "SELECT user_id, valid_events FROM bots")
REMOVE_BOTS_SQL = with_ctes("kept", "SELECT * FROM kept")
DEDUPE_EVENTS_SQL = with_ctes("deduped", "SELECT * FROM deduped")
ADD_TIME_PARTS_SQL = with_ctes("timed", "SELECT * FROM timed")
SPLIT_CATEGORY_SQL = with_ctes("split", "SELECT * FROM split")
SILVER_EVENTS_SQL = with_ctes("silver", "SELECT * FROM silver")
