"""RFM scoring of buyers: recency quintiles, rank quintiles and named segments.

Recency edges are exact percentiles; Spark's exact ``percentile`` keeps one
counter per distinct value, and recency is a day count, so the state stays
tiny.  Frequency and monetary ranks need a gap-free global order, which comes
from the distributed numbering helper rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import money_sum
from clickmart.operators.cleaning import over_silver
from clickmart.operators.numbering import number_rows

MODEL_FEATURES = [
    "recency_days",
    "frequency",
    "monetary",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "avg_order_value",
]

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# RFM segment rules, first match wins: (name, condition on the R, F and M scores).
SEGMENT_RULES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3) & (m >= 3)),
    ("Lost", lambda r, f, m: (r <= 2) & (f <= 2)),
]
DEFAULT_SEGMENT = "Potential"


def buyer_features(features: DataFrame) -> DataFrame:
    """Buyers (at least one purchase) and the six model features, NULL as 0."""
    return features.where(F.col("total_purchases") > 0).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0).cast(features.schema[c].dataType)).alias(c) for c in MODEL_FEATURES]
    )


def recency_edges(buyers: DataFrame) -> list[float]:
    """The four inner quintile edges of recency_days, interpolated, rounded to 9 places."""
    row = buyers.agg(F.percentile(F.col("recency_days").cast("double"), QUINTILES).alias("edges")).first()
    return [round(float(e), 9) for e in (row["edges"] or [])]


def recency_score(buyers: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """R_score: 5 minus the number of inner edges strictly below the buyer's recency."""
    edges = recency_edges(buyers) if edges is None else edges
    below = sum(
        (F.when(F.lit(e) < F.col("recency_days"), 1).otherwise(0) for e in edges), F.lit(0)
    )
    return buyers.select("user_id", "recency_days", (F.lit(5) - below).cast("int").alias("R_score"))


def rank_quintile(rank_col: str, n: int):
    """Quintile of a unique rank r of n: max(1, floor((5(r-1) + n - 2) / (n - 1))), 1 when n = 1."""
    if n <= 1:
        return F.lit(1)
    return F.greatest(
        F.lit(1), F.expr(f"(5 * ({rank_col} - 1) + {n - 2}) div {n - 1}")
    ).cast("int")


def rank_scores(buyers: DataFrame, n: int | None = None) -> DataFrame:
    """F_score and M_score from the unique ranks of frequency and monetary (ties by user_id)."""
    n = buyers.count() if n is None else n
    freq = number_rows(buyers.select("user_id", "frequency"), ["frequency", "user_id"], "_r").select(
        "user_id", rank_quintile("_r", n).alias("F_score")
    )
    mon = number_rows(buyers.select("user_id", "monetary"), ["monetary", "user_id"], "_r").select(
        "user_id", rank_quintile("_r", n).alias("M_score")
    )
    return freq.join(mon, "user_id")


def rfm_segment_column():
    expr = None
    r, f, m = F.col("R_score"), F.col("F_score"), F.col("M_score")
    for name, rule in SEGMENT_RULES:
        c = rule(r, f, m)
        expr = F.when(c, name) if expr is None else expr.when(c, name)
    return expr.otherwise(DEFAULT_SEGMENT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """RFM_score = 100R + 10F + M and the named segment, from R_score, F_score, M_score."""
    return scores.select(
        "user_id",
        "R_score",
        "F_score",
        "M_score",
        (F.col("R_score") * 100 + F.col("F_score") * 10 + F.col("M_score")).cast("int").alias("RFM_score"),
        rfm_segment_column().alias("rfm_segment"),
    )


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores with the RFM score and segment per buyer."""
    r = recency_score(buyers).select("user_id", "R_score")
    fm = rank_scores(buyers)
    return rfm_segments(r.join(fm, "user_id"))


def segment_migration(earlier: DataFrame, later: DataFrame, features: DataFrame) -> DataFrame:
    """Buyers and their ``monetary`` by the RFM segment they had in ``earlier`` and have in ``later``."""
    before = earlier.select("user_id", F.col("rfm_segment").alias("before"))
    return (
        later.select("user_id", F.col("rfm_segment").alias("to_segment"))
        .join(features.select("user_id", "monetary"), "user_id")
        .join(before, "user_id", "left")
        .groupBy(F.coalesce("before", F.lit("Not yet a buyer")).alias("from_segment"), "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"), money_sum("monetary").cast("double").alias("monetary"))
    )


# Reference SQL (DuckDB dialect) over a view named shop_events.
BUYERS_CTE = """buyers AS (
    SELECT user_id, coalesce(recency_days, 0) AS recency_days, coalesce(frequency, 0) AS frequency,
           coalesce(monetary, 0) AS monetary, coalesce(view_to_cart_rate, 0) AS view_to_cart_rate,
           coalesce(cart_to_purchase_rate, 0) AS cart_to_purchase_rate, coalesce(avg_order_value, 0) AS avg_order_value
    FROM features WHERE total_purchases > 0)"""
RECENCY_CTE = """recency AS (
    SELECT b.user_id, b.recency_days,
           CAST(5 - (CAST(e.e1 < b.recency_days AS INTEGER) + CAST(e.e2 < b.recency_days AS INTEGER)
                   + CAST(e.e3 < b.recency_days AS INTEGER) + CAST(e.e4 < b.recency_days AS INTEGER)) AS INTEGER) AS R_score
    FROM buyers b, (SELECT round(quantile_cont(recency_days, 0.2), 9) AS e1, round(quantile_cont(recency_days, 0.4), 9) AS e2,
                           round(quantile_cont(recency_days, 0.6), 9) AS e3, round(quantile_cont(recency_days, 0.8), 9) AS e4
                    FROM buyers) e)"""
RANKS_CTE = """ranks AS (
    SELECT user_id,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS F_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS M_score
    FROM (SELECT user_id, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY frequency, user_id) AS rf,
                 row_number() OVER (ORDER BY monetary, user_id) AS rm FROM buyers))"""
RFM_CTE = """rfm AS (
    SELECT r.user_id, R_score, F_score, M_score, CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score,
           CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
                WHEN R_score >= 3 AND F_score >= 3 THEN 'Loyal Customers'
                WHEN R_score >= 4 AND F_score <= 2 THEN 'New Customers'
                WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
                WHEN R_score <= 2 AND F_score <= 2 THEN 'Lost' ELSE 'Potential' END AS rfm_segment
    FROM recency r JOIN ranks USING (user_id))"""


def _over_buyers(body: str, *extra: str) -> str:
    from clickmart.operators.rollups import FEATURES_CTE, USER_AGG_CTE

    return over_silver(body, USER_AGG_CTE, FEATURES_CTE, BUYERS_CTE, *extra)


BUYER_FEATURES_SQL = _over_buyers("SELECT * FROM buyers")
RECENCY_SCORE_SQL = _over_buyers("SELECT * FROM recency", RECENCY_CTE)
RANK_SCORES_SQL = _over_buyers("SELECT * FROM ranks", RANKS_CTE)
RFM_SCORES_SQL = _over_buyers("SELECT * FROM rfm", RECENCY_CTE, RANKS_CTE, RFM_CTE)
RFM_DISTRIBUTION_SQL = _over_buyers(
    "SELECT rfm_segment, count(*) AS customers FROM rfm GROUP BY rfm_segment ORDER BY customers DESC, rfm_segment",
    RECENCY_CTE, RANKS_CTE, RFM_CTE,
)
SCALED_SELECT = (
    "SELECT user_id, "
    + ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () ELSE 0.0 END AS {c}"
        for c in MODEL_FEATURES
    )
    + " FROM buyers"
)
STANDARDIZE_FEATURES_SQL = _over_buyers(SCALED_SELECT)
