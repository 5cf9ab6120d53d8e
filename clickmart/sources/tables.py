"""Input tables and their schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads select columns by name so Parquet scans prune everything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.session import scratch_path

# The nine columns of a raw (bronze) event, in export order.
BRONZE_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in ("page", "brand", "category", "cluster_label", "rfm_segment")],
        T.StructField("user_id", T.LongType()),
    ]
)

SEGMENT_NAME_COLUMNS = ["cluster_no", "cluster_label", "label_note"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_shop_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event export with the fixed bronze schema (columns cast by name)."""
    df = read_table(spark, root, "shop_events")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields])


def read_event_lines(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "event_lines")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in EVENT_LINES_SCHEMA.fields])


def read_dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dashboard_requests", REQUESTS_SCHEMA.names)


def read_segment_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_names", SEGMENT_NAME_COLUMNS)


def read_if_present(spark: SparkSession, path: str, read: Callable[[str], DataFrame] | None = None) -> DataFrame | None:
    """What ``read`` (default: as Parquet) finds at ``path``, or None if there is nothing yet; any other error is raised."""
    try:
        return (read or spark.read.parquet)(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# Tables of a job are written once and read a few times, so smaller files are worth the packing.
PACKED = {"compression": "zstd"}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that Spark knows its true size."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, **PACKED)
    return df.sparkSession.read.schema(df.schema).parquet(path)
