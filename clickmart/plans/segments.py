"""Segmentation jobs: buyer features, RFM scores and k-means clusters from a source folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import analytics, clustering, next_buyers, rollups, scoring
from clickmart.plans.inputs import AS_OF, customer_features, silver_events
from clickmart.session import checkpoint_root, scratch_path
from clickmart.sources.tables import read_segment_names, stored
from clickmart.sources.warehouse import Warehouse

K = 4
SEED = 42
STARTS = 10
MID_MONTH = "2019-11-15"
LAST_WEEK = dt.date(2019, 11, 24)

log = logging.getLogger(__name__)


def buyer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.buyer_features(customer_features(spark, source_dir))


def buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer features, checkpointed: scoring and fitting read them many times."""
    checkpoint_root(spark)
    return buyer_features(spark, source_dir).checkpoint(eager=True)


def recency_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.recency_score(buyers(spark, source_dir))


def rank_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.rank_scores(buyers(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.rfm_scores(buyers(spark, source_dir))


def rfm_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rfm_distribution(rfm_scores(spark, source_dir))


def track_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How buyers moved between RFM segments from mid-month to month's end, and their spending."""
    events = stored(silver_events(spark, source_dir), "silver-events")

    def snapshot(as_of: str) -> DataFrame:
        known = events if as_of == AS_OF else events.where(F.col("event_date") <= F.lit(as_of).cast("date"))
        return stored(scoring.buyer_features(rollups.customer_features(known, as_of)), "buyers")

    earlier, later = snapshot(MID_MONTH), snapshot(AS_OF)
    return scoring.segment_migration(scoring.rfm_scores(earlier), scoring.rfm_scores(later), later)


def predict_next_buyers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish each known user's chance to buy in the month's last week, and log how well it ranks those who did."""
    table = next_buyers.predict_buyers(silver_events(spark, source_dir), LAST_WEEK)
    published = Warehouse(spark, root or scratch_path(spark, "warehouse")).replace("buyer_predictions", table)
    log.info("area under the ROC curve: %s", next_buyers.ranking_quality(published))
    return published


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.standardize_features(buyers(spark, source_dir))


def scaled_buyers(spark: SparkSession, source_dir: str, buyer_table: DataFrame | None = None) -> DataFrame:
    """Standardised buyer features, checkpointed: iterative fitting rereads them many times."""
    checkpoint_root(spark)
    table = buyers(spark, source_dir) if buyer_table is None else buyer_table
    # Six numbers for each buyer: one partition for each core is enough, and every pass starts as few tasks.
    few = spark.sparkContext.defaultParallelism
    return clustering.standardize_features(table).coalesce(few).checkpoint(eager=True)


def fit_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = clustering.fit_clusters(scaled_buyers(spark, source_dir), K, SEED, STARTS)
    return clustering.clustering_table(spark, fit)


def choose_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.choose_k(scaled_buyers(spark, source_dir), range(2, 9), SEED, STARTS)


def predict_clusters(features: DataFrame, names: DataFrame) -> DataFrame:
    """The cluster prediction table of a model trained on all buyers in ``features``."""
    table = stored(scoring.buyer_features(features), "buyers")
    scaled = stored(clustering.standardize_features(table), "scaled-buyers")
    fit = clustering.fit_clusters(scaled, K, SEED, STARTS)
    assigned = clustering.assign_clusters(scaled, fit.centroids)
    return clustering.label_clusters(assigned, fit.centroids, scoring.rfm_scores(table), names)


def segment_customers(
    spark: SparkSession, source_dir: str, root: str | None = None, names_dir: str | None = None
) -> DataFrame:
    """Train k-means and write the cluster prediction table to ``root`` (default: a fresh folder).

    ``names_dir`` holds the cluster names, if ``source_dir`` does not.
    """
    labelled = predict_clusters(customer_features(spark, source_dir), read_segment_names(spark, names_dir or source_dir))
    return Warehouse(spark, root or scratch_path(spark, "warehouse")).replace("cluster_predictions", labelled)
