"""Shared inputs of the jobs: the cleaned event table and its rollups.

A source folder holds either the raw tables or a published warehouse.  Tables that a
warehouse has published are read as they stand; others are derived from the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import cleaning, rollups
from clickmart.sources.tables import read_shop_events
from clickmart.sources.warehouse import Warehouse

AS_OF = "2019-11-30"


def published(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The table ``name``, if ``source_dir`` is a warehouse that has published it."""
    path = Warehouse(spark, source_dir).current().get(name)
    return None if path is None else spark.read.parquet(path)


def cleaned_events(spark: SparkSession, source_dir: str, max_events: int = cleaning.DEFAULT_MAX_EVENTS) -> DataFrame:
    """The raw events, cleaned now."""
    return cleaning.clean_events(read_shop_events(spark, source_dir), max_events)


def silver_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "silver_events") or cleaned_events(spark, source_dir)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    table = published(spark, source_dir, "silver_products")
    return table or rollups.product_summary(silver_events(spark, source_dir))


def silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "silver_users") or rollups.user_summary(silver_events(spark, source_dir))


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    table = published(spark, source_dir, "customer_features")
    return table or rollups.customer_features(silver_events(spark, source_dir), AS_OF)
