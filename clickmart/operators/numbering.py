"""Gap-free global row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here rows are
range-partitioned on the full sort key, sorted within partitions, and written, one file
for each partition.  A row's number is its place in its file plus the rows of all files
before it.  Files keep that place, so nothing is sorted or counted again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import scratch_path
from clickmart.sources.tables import PACKED

# A partition of the widest table then takes a few hundred MB to sort.
ROWS_PER_PARTITION = 2_000_000
# Below this, a further task costs more than it saves.
FEWEST_ROWS = 10_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: start, start+1, ... in ``order`` with no gaps.

    ``keep`` names the columns of the result (default: all); the others only give the order.

    ``order`` should be a total order (break ties explicitly), otherwise equal
    keys are numbered in an arbitrary but consistent way.  Rows are counted, sampled
    and sorted, so ``df`` should be a written table or cheap to compute.
    """
    spark = df.sparkSession
    if not num_partitions:
        rows = df.count()
        spread = min(spark.sparkContext.defaultParallelism, math.ceil(rows / FEWEST_ROWS))
        num_partitions = max(math.ceil(rows / ROWS_PER_PARTITION), spread, 1)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    path = scratch_path(spark, "numbered-rows")
    kept = df.select(*(keep or df.columns))
    df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(*sort_cols).select(*kept.columns).write.parquet(path, **PACKED)
    partition = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("_part")
    located = spark.read.schema(kept.schema).parquet(path).select("*", partition, F.col("_metadata.row_index").alias("_place"))
    # The window runs over one row for each file.  Spark cannot tell that these are few, and
    # without the hint it might shuffle all rows by file to join them.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = located.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return located.join(F.broadcast(before), "_part").select(*kept.columns, (F.col("_before") + F.col("_place") + start).alias(name))
