"""Dashboard and business-question jobs over the cleaned events of a source folder.

Segment-dependent answers take a cluster prediction table; the jobs here that
need one read it from the segmentation job (see ``clickmart.plans.segments``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import utc_date
from clickmart.operators import analytics, restatement
from clickmart.operators.requests import answer_dashboard
from clickmart.plans.ingest import build_warehouse
from clickmart.plans.inputs import silver_events, silver_products, silver_users
from clickmart.plans.recommendations import recommend_to_sample
from clickmart.plans.segments import predict_clusters
from clickmart.sources.event_files import parse_event_lines
from clickmart.sources.tables import read_event_lines, read_segment_names, read_shop_events
from clickmart.sources.warehouse import Warehouse


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.headline_kpis(silver_events(spark, source_dir))


def brand_facet(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.brand_facet(silver_events(spark, source_dir))


def category_facet(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_facet(silver_events(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue(silver_events(spark, source_dir))


def track_restated_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each day's delivered files changed the daily revenue and orders reported before."""
    lines = read_event_lines(spark, source_dir)
    arrived = lines.groupBy(F.col("file_name").alias("source_file")).agg(utc_date(F.min("received_at")).alias("loaded_on"))
    deliveries = parse_event_lines(lines).join(arrived, "source_file")
    return restatement.restated_revenue(read_shop_events(spark, source_dir), deliveries)


def event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.event_funnel(silver_events(spark, source_dir))


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_brands(silver_events(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_categories(silver_events(spark, source_dir))


def summary_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.summary_kpis(silver_events(spark, source_dir))


def funnel_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.funnel_dropoff(silver_events(spark, source_dir))


def view_only_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.view_only_share(silver_users(spark, source_dir))


def traffic_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.traffic_by_time(silver_events(spark, source_dir))


def top_product_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_product_overlap(silver_products(spark, source_dir))


def category_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_conversion(silver_events(spark, source_dir))


def find_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.abandoned_carts(silver_events(spark, source_dir))


def publish_dashboard(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build the warehouse in ``root`` and publish trained segments and recommendations with it."""
    names = read_segment_names(spark, source_dir)
    return build_warehouse(
        spark,
        source_dir,
        root,
        {
            "cluster_predictions": lambda tables: predict_clusters(tables["customer_features"], names),
            "recommendations": lambda tables: recommend_to_sample(tables["silver_events"]),
        },
    )


def answer_requests(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Answer requests on all pages from the tables published in ``root``; no raw event is read."""
    tables = Warehouse(spark, root).tables()
    return answer_dashboard(
        requests,
        *(tables[name] for name in ("silver_events", "cluster_predictions", "customer_features", "recommendations", "dim_product")),
    )
