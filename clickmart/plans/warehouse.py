"""Warehouse jobs: cleaning, rollups, star schema and data tests, each from a source folder.

Each function takes ``(spark, source_dir)`` where ``source_dir`` holds the raw
tables (``shop_events.parquet`` and friends) and returns the table it builds.
``build_warehouse`` is the full job that also writes every layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import cleaning, quality, rollups
from clickmart.plans.inputs import AS_OF, cleaned_events, published, silver_events, silver_products, silver_users
from clickmart.session import scratch_path
from clickmart.sources.tables import read_shop_events, stored
from clickmart.sources.warehouse import Warehouse

MAX_EVENTS = cleaning.DEFAULT_MAX_EVENTS


def normalize_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_attributes(read_shop_events(spark, source_dir))


def filter_valid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.filter_valid_events(normalize_attributes(spark, source_dir))


def detect_bots(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.detect_bots(filter_valid_events(spark, source_dir), MAX_EVENTS)


def _replaced(spark: SparkSession, root: str | None, name: str, df: DataFrame) -> DataFrame:
    """Write a table to the warehouse folder ``root`` (default: a fresh one) in place of the old one."""
    return Warehouse(spark, root or scratch_path(spark, "warehouse")).replace(name, df)


def remove_bots(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = filter_valid_events(spark, source_dir)
    return cleaning.remove_bots(valid, cleaning.detect_bots(valid, MAX_EVENTS))


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedupe_events(remove_bots(spark, source_dir))


def add_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.add_time_parts(dedupe_events(spark, source_dir))


def split_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.split_category(add_time_parts(spark, source_dir))


def add_event_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.add_event_flags(split_category(spark, source_dir))


def build_silver_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "silver_events", cleaned_events(spark, source_dir, MAX_EVENTS))


def dominant_product_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.dominant_product_attributes(silver_events(spark, source_dir))


def product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.product_metrics(silver_events(spark, source_dir))


def build_silver_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "silver_products", rollups.product_summary(silver_events(spark, source_dir)))


def build_silver_users(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "silver_users", rollups.user_summary(silver_events(spark, source_dir)))


def build_dim_product(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "dim_product", rollups.dim_product(silver_products(spark, source_dir)))


def build_dim_user(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "dim_user", rollups.dim_user(silver_users(spark, source_dir)))


def build_dim_date(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    days = rollups.event_days(silver_events(spark, source_dir))
    return _replaced(spark, root, "dim_date", rollups.calendar(days))


def build_fact_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "fact_events", rollups.fact_events(_events_once(spark, source_dir)))


def build_fact_purchases(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    facts = published(spark, source_dir, "fact_events") or rollups.fact_events(_events_once(spark, source_dir))
    return _replaced(spark, root, "fact_purchases", rollups.fact_purchases(facts))


def build_fact_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _replaced(spark, root, "fact_sessions", rollups.fact_sessions(silver_events(spark, source_dir)))


def build_customer_features(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    features = rollups.customer_features(silver_events(spark, source_dir), AS_OF)
    return _replaced(spark, root, "customer_features", features)


def check_bronze_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_not_null(read_shop_events(spark, source_dir))


def check_accepted_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rejected_event_types(read_shop_events(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_keyed_tables(_events_once(spark, source_dir)))


def warehouse_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _events_once(spark, source_dir)
    facts = rollups.fact_events(events)
    return quality.quality_report(
        _keyed_tables(events)
        | {
            "bronze_events": read_shop_events(spark, source_dir),
            "silver_events": events,
            "fact_events": facts,
            "fact_purchases": rollups.fact_purchases(facts),
        }
    )


def _events_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned events as a written table, for jobs that read them several times."""
    return published(spark, source_dir, "silver_events") or stored(silver_events(spark, source_dir), "silver-events")


def _keyed_tables(events: DataFrame) -> dict[str, DataFrame]:
    """The tables whose keys must be unique, as lazy plans over the cleaned events."""
    products = rollups.product_summary(events)
    users = rollups.user_summary(events)
    return {
        "silver_products": products,
        "silver_users": users,
        "dim_date": rollups.calendar(rollups.event_days(events)),
        "dim_product": rollups.dim_product(products),
        "dim_user": rollups.dim_user(users),
        "customer_features": rollups.customer_features(events),
    }
