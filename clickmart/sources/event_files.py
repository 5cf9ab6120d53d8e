"""Event files: the monthly CSV export, and later deliveries stored one row per text line.

Both end up in the bronze table, which is partitioned by ``source_file`` and written with
dynamic partition overwrite: loading a file again, after a stop or in a replayed
micro-batch, replaces its rows instead of adding them once more.

A delivered line is a data row when it has exactly nine CSV fields (double quotes, doubled
inside) and its non-empty time and number fields parse.  Lines that are neither data, nor
empty, nor the header go to quarantine with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA, PACKED, read_if_present

HEADER = ",".join(BRONZE_COLUMNS)

# Possessive repeats: a quoted field of any length is matched without recursion.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
LINE_PATTERN = "^" + ",".join([_FIELD] * len(BRONZE_COLUMNS)) + "$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Quotes are doubled inside quotes; a backslash is text.
CSV_OPTIONS = {"quote": '"', "escape": '"'}
TEXT_FIELDS = ", ".join(f"{name} string" for name in BRONZE_COLUMNS)

LOADED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.IntegerType())])
LOADED_COLUMNS = LOADED_SCHEMA.names
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text", "reason"]

_INTEGER_FIELDS = ("product_id", "category_id", "user_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with the nine typed columns, ``is_data``, and a ``reason`` where a line cannot be loaded.

    Exploding an array of one element gives its value a column of its own.  Otherwise Spark
    would put the splitting of the line into every expression that reads a field.
    """
    # A trailing carriage return is not part of the line.
    text = F.explode(F.array(F.regexp_replace("line_text", "\r$", ""))).alias("text")
    fields = F.when(F.col("text").rlike(LINE_PATTERN), F.from_csv("text", TEXT_FIELDS, CSV_OPTIONS))
    split = lines.select("line_id", "file_name", "line_no", "line_text", text).select(
        "line_id", "file_name", "line_no", "line_text", "text", F.explode(F.array(fields)).alias("f")
    )
    written = {name: F.nullif(F.col(f"f.{name}"), F.lit("")) for name in BRONZE_COLUMNS}
    typed = dict(written)
    time, price = written["event_time"], written["price"]
    typed["event_time"] = F.when(time.rlike(TIME_PATTERN), F.try_to_timestamp(time, F.lit(TIME_FORMAT)))
    typed["price"] = F.when(price.rlike(DECIMAL_PATTERN), price.try_cast("double"))
    for name in _INTEGER_FIELDS:
        typed[name] = F.when(written[name].rlike(INTEGER_PATTERN), written[name].try_cast("bigint"))
    values = F.explode(F.array(F.struct(*[typed[name].alias(name) for name in BRONZE_COLUMNS]))).alias("v")
    read = split.select("*", values)

    def unread(name: str):
        return written[name].isNotNull() & F.col(f"v.{name}").isNull()

    bad_number = unread("price")
    for name in _INTEGER_FIELDS:
        bad_number = bad_number | unread(name)
    passed_over = F.col("text").isin("", HEADER)
    reason = (
        F.when(passed_over, F.lit(None).cast("string"))
        .when(F.col("f").isNull(), "field_count")
        .when(unread("event_time"), "bad_time")
        .when(bad_number, "bad_number")
    )
    return read.select(
        "line_id", "file_name", "line_no", "line_text", reason.alias("reason"), (~passed_over & reason.isNull()).alias("is_data"), "v.*"
    )


def _data_rows(classified: DataFrame) -> DataFrame:
    return classified.where("is_data").select(
        *BRONZE_COLUMNS, F.col("file_name").alias("source_file"), F.col("line_no").cast("int").alias("source_line")
    )


def _rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Data rows of the delivered files: nine bronze columns plus source_file and source_line."""
    return _data_rows(classify_lines(lines))


def quarantine_event_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not empty, not the header and not data rows, with the first broken rule."""
    return _rejected(classify_lines(lines))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of an export's CSV files with the fixed bronze schema; None if ``path`` does not exist.

    Every file starts with a header.  Empty fields are NULL, quoted or not; other text is kept
    as written.  A field that does not parse fails the load.  Files whose quoted fields hold
    line breaks are read whole by one task each; all others are split between tasks.
    """
    lines = read_if_present(spark, path, lambda p: spark.read.text(p, lineSep="\n"))
    if lines is None:
        return None
    file, quotes = F.col("_metadata.file_path"), F.regexp_count("value", F.lit('"'))
    # A line that ends inside quotes has an odd number of them.  One row per such file comes back.
    broken = [r.file for r in lines.where(quotes % 2 == 1).select(file.alias("file")).distinct().collect()]
    options = {**CSV_OPTIONS, "header": True, "enforceSchema": False, "lineSep": "\n"}
    rows = spark.read.csv(path, schema=TEXT_FIELDS, **options).where(~file.isin(broken))
    if broken:
        rows = rows.union(spark.read.csv(path, schema=TEXT_FIELDS, multiLine=True, **options).where(file.isin(broken)))
    written = {name: F.nullif(F.col(name), F.lit("")) for name in BRONZE_COLUMNS}
    return rows.select(
        F.to_timestamp(written["event_time"], TIME_FORMAT).alias("event_time"),
        *[written[f.name].cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields[1:]],
    )


def write_by_file(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path, **PACKED)
    )


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze table; rows of an export have no ``source_line``.

    The schema is given, so a folder that a stopped first load left without data reads as empty.
    """
    return spark.read.schema(LOADED_SCHEMA).parquet(bronze_dir).select(*LOADED_COLUMNS)


def write_export(export: DataFrame, name: str, bronze_dir: str) -> None:
    """Add an export to bronze under ``name``, in place of rows loaded under that name before."""
    rows = export.select(*BRONZE_COLUMNS, F.lit(name).alias("source_file"), F.lit(None).cast("int").alias("source_line"))
    write_by_file(rows, bronze_dir, "source_file")


def loaded_files(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """``file_name`` of everything that was loaded to its end."""
    manifest = read_if_present(spark, manifest_dir, spark.read.schema("file_name string").parquet)
    return spark.createDataFrame([], "file_name string") if manifest is None else manifest.distinct()


def _record(names: DataFrame, manifest_dir: str) -> None:
    names.select("file_name", F.current_timestamp().alias("loaded_at")).write.mode("append").parquet(manifest_dir)


def load_export_once(export: DataFrame, name: str, bronze_dir: str, manifest_dir: str) -> None:
    """Add an export to bronze unless it was loaded to its end before.

    The manifest names it only after its rows are written, so a load that was stopped is repeated.
    """
    spark = export.sparkSession
    if loaded_files(spark, manifest_dir).where(F.col("file_name") == name).isEmpty():
        write_export(export, name, bronze_dir)
        _record(spark.createDataFrame([(name,)], "file_name string"), manifest_dir)


def load_event_files(lines: DataFrame, bronze_dir: str, quarantine_dir: str, manifest_dir: str) -> int:
    """Append the data rows of files not loaded before; quarantine the rest; return bronze's row count.

    Files are recorded in a manifest after their rows are written; a stop in
    between only causes those files to be rewritten in place on the next run.
    """
    spark = lines.sparkSession
    fresh = lines.join(loaded_files(spark, manifest_dir), "file_name", "left_anti")
    classified = classify_lines(fresh).persist()
    try:
        write_by_file(_data_rows(classified), bronze_dir, "source_file")
        write_by_file(_rejected(classified), quarantine_dir, "file_name")
        _record(classified.select("file_name").distinct(), manifest_dir)
    finally:
        classified.unpersist()
    return read_bronze(spark, bronze_dir).count()
