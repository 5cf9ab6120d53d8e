"""A folder of Parquet tables, replaced as a whole and published atomically.

Each build writes its tables under ``<root>/<table>/run=<run_id>`` and, only
after every table is written, a small pointer dataset
``<root>/_published/run_id=<run_id>`` listing them.  Readers take the newest
pointer, so a failed build leaves the previous tables readable.  For ad hoc SQL,
``register_views`` names them in the session.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.tables import PACKED, read_if_present


log = logging.getLogger(__name__)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def write(self, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> int:
        """Write one table of a build and return its row count (read back from storage)."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.path(name, run_id)
        writer.parquet(target, **PACKED)
        return self.spark.read.parquet(target).count()

    def publish(self, run_id: str, counts: dict[str, int], paths: dict[str, str] | None = None) -> DataFrame:
        """Point readers at this build's tables (or the given paths); returns (table_name, row_count)."""
        paths = paths or {}
        rows = [(name, paths.get(name, self.path(name, run_id)), int(n)) for name, n in counts.items()]
        pointer = self.spark.createDataFrame(rows, "table_name string, path string, row_count bigint")
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_published/run_id={run_id}")
        return self.spark.read.parquet(f"{self.root}/_published/run_id={run_id}").select("table_name", "row_count")

    def current(self) -> dict[str, str]:
        """table name -> path that the newest build of that table published."""
        published = read_if_present(self.spark, f"{self.root}/_published")
        if published is None:
            return {}
        newest = published.groupBy("table_name").agg(F.max_by("path", "run_id").alias("path"))
        return {r["table_name"]: r["path"] for r in newest.collect()}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table on its own, publish it in place of the old one, and return it read back."""
        run = new_run_id()
        count = self.write(name, df, run)
        self.publish(run, {name: count})
        log.info("%s: %d rows", name, count)
        return self.spark.read.parquet(self.path(name, run))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current()[name])

    def tables(self) -> dict[str, DataFrame]:
        """Every published table, all as they stand at this moment."""
        return {name: self.spark.read.parquet(path) for name, path in self.current().items()}

    def register_views(self) -> None:
        """Make every published table a temporary view of its name, in place of other warehouses' views."""
        for name, path in self.current().items():
            self.spark.read.parquet(path).createOrReplaceTempView(name)
