"""Products that visitors look at together.

Every session lists its products once, and its pairs are formed inside that list.  Cleaning
removes users with more events than its limit, so no list is longer than that limit.  Pairs
are counted with partial aggregation, and each task cuts its pairs to the best of a product
before they are shuffled, so a product that meets all others makes no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.cleaning import over_silver
from clickmart.sources.tables import stored


def related_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products of highest similarity among those that share a session with it.

    The similarity of two products is the number of sessions that hold both over the number
    that hold at least one.  Ties go to the smaller product id.  Events without a session id
    do not count, and a product that never shares a session has no row.
    """
    sessions = stored(
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products")),
        "session-products",
    )
    held = sessions.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    # Written, because Spark cannot tell from the lists how many pairs they make and might broadcast them.
    together = stored(
        sessions.where(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("place", "a"))
        .select("a", F.explode(later).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("both")),
        "product-pairs",
    )
    either = F.col("sessions_a") + F.col("sessions_b") - F.col("both")
    similar = (
        together.join(held.select(F.col("product_id").alias("a"), F.col("sessions").alias("sessions_a")), "a")
        .join(held.select(F.col("product_id").alias("b"), F.col("sessions").alias("sessions_b")), "b")
        .select("a", "b", (F.col("both") / either).alias("similarity"))
    )
    both_ways = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id")),
    )
    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "related_product_id")
    return (
        similar.select(F.inline(both_ways), "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "related_product_id", "similarity")
    )


# Reference SQL (DuckDB dialect), over a view named shop_events.
RELATED_PRODUCTS_SQL = over_silver(
    """SELECT product_id, CAST(rank AS INTEGER) AS rank, related_product_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS rank FROM pairs)
WHERE rank <= 10""",
    """visits AS (SELECT DISTINCT user_id, user_session, product_id FROM silver WHERE user_session IS NOT NULL)""",
    """held AS (SELECT product_id, count(*) AS n FROM visits GROUP BY product_id)""",
    """together AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS n
    FROM visits a JOIN visits b USING (user_id, user_session) WHERE a.product_id <> b.product_id GROUP BY ALL)""",
    """pairs AS (
    SELECT t.product_id, t.related_product_id, t.n / (a.n + b.n - t.n) AS similarity
    FROM together t JOIN held a ON a.product_id = t.product_id JOIN held b ON b.product_id = t.related_product_id)""",
)
