"""Loading jobs: delivered files into bronze, and the full warehouse build.

``build_warehouse`` runs the whole flow on shared storage: bronze (the monthly
export plus every delivered file, each once), then every silver and gold table
rebuilt in full, written as one build and published atomically, then the data
tests over the published tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import cleaning, quality, rollups
from clickmart.session import scratch_path
from clickmart.sources import event_files
from clickmart.sources.tables import BRONZE_COLUMNS, read_event_lines, read_if_present, read_shop_events
from clickmart.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger(__name__)

# Table names, each with the function that makes the table from those built before it.
Models = dict[str, Callable[[dict[str, DataFrame]], DataFrame]]


def quarantine_event_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the lines that cannot be loaded to their own table in ``root`` (default: a fresh folder)."""
    lines = event_files.quarantine_event_lines(read_event_lines(spark, source_dir))
    return Warehouse(spark, root or scratch_path(spark, "warehouse")).replace("quarantined_lines", lines)


def load_csv_export(spark: SparkSession, path: str, root: str) -> int:
    """Load a month's CSV export from ``path`` into the bronze table of ``root``; returns the table's rows.

    Creates the table if there is none.  Loading a path again replaces the rows it gave before.
    If the path does not exist, nothing is loaded.
    """
    bronze = f"{root}/bronze_events"
    export = event_files.read_csv_export(spark, path)
    if export is None:
        log.warning("%s does not exist: nothing loaded", path)
    else:
        event_files.write_export(export, path, bronze)
    table = read_if_present(spark, bronze, lambda p: event_files.read_bronze(spark, p))
    total = 0 if table is None else table.count()
    log.info("bronze_events: %d rows", total)
    return total


def load_bronze(spark: SparkSession, source_dir: str, root: str) -> int:
    """Load the export and every delivered file into bronze, each if it was not loaded yet."""
    bronze, manifest = f"{root}/bronze_events", f"{root}/loaded_files"
    event_files.load_export_once(read_shop_events(spark, source_dir), "shop_events", bronze, manifest)
    total = event_files.load_event_files(read_event_lines(spark, source_dir), bronze, f"{root}/quarantined_lines", manifest)
    log.info("bronze_events: %d rows", total)
    return total


def load_event_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the delivered files into a bronze table and return the rows that came from files."""
    root = root or scratch_path(spark, "warehouse")
    load_bronze(spark, source_dir, root)
    return event_files.read_bronze(spark, f"{root}/bronze_events").where(F.col("source_line").isNotNull())


def build_warehouse(spark: SparkSession, source_dir: str, root: str | None = None, models: Models | None = None) -> DataFrame:
    """Load bronze, rebuild and publish every table, run the data tests; returns (table_name, row_count).

    ``models`` names further tables and the functions that make them from those of the build,
    such as predictions; they are published together with the others.
    """
    root = root or scratch_path(spark, "warehouse")
    load_bronze(spark, source_dir, root)
    bronze = event_files.read_bronze(spark, f"{root}/bronze_events").select(*BRONZE_COLUMNS)
    wh = Warehouse(spark, root)
    run = new_run_id()
    tables, counts = {"bronze_events": bronze}, {"bronze_events": bronze.count()}

    def write(name: str, table: DataFrame) -> DataFrame:
        counts[name] = wh.write(name, table, run)
        tables[name] = spark.read.parquet(wh.path(name, run))
        return tables[name]

    events = write("silver_events", cleaning.clean_events(bronze))
    products = write("silver_products", rollups.product_summary(events))
    users = write("silver_users", rollups.user_summary(events))
    write("dim_date", rollups.calendar(rollups.event_days(events)))
    write("dim_product", rollups.dim_product(products))
    write("dim_user", rollups.dim_user(users))
    facts = write("fact_events", rollups.fact_events(events))
    write("fact_purchases", rollups.fact_purchases(facts))
    write("customer_features", rollups.customer_features(events))
    for name, make in (models or {}).items():
        write(name, make(tables))

    # The bronze table keeps its own location; the build publishes a pointer to it.
    published = wh.publish(run, counts, {"bronze_events": f"{root}/bronze_events"})
    for row in quality.quality_report(tables).collect():
        log.info("data test %s.%s %s: %s (%d)", row.table_name, row.column_name, row.test, row.status, row.failures)
    return published
