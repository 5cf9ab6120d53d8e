"""Near-duplicate vectors within a label, by cosine.

Vectors get long binary codes from learned rotations.  A code is cut into substrings,
and each substring has a table: vectors with the same value in any table are compared
by their original components.  The substrings grow with the logarithm of the table, so
that their buckets stay small, and there are as many tables as it takes to meet any
linked pair in one of them but for ``miss``, the accepted chance for a pair right at
the threshold.

A bucket of any size is cut into blocks, and a task compares two blocks.  What leaves a
task is a link count and the smallest linked vector for each of its vectors, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from clickmart.llm.binary_codes import bits_of, learn_rotations, sample_vectors, usable, usual_dimensions
from clickmart.llm.components import connected_components
from clickmart.sources.tables import stored

MIN_COSINE = 0.98
MISS = 1e-5
BLOCK_ROWS = 256
GROUP_ROWS = 20_000


def code_shape(rows: int, min_cosine: float, miss: float) -> tuple[int, int]:
    """Bits in a substring and number of tables for a table of ``rows`` vectors."""
    width = min(max(math.ceil(math.log2(rows + 1)), 8), 30)
    same_bit = 1 - math.acos(min_cosine) / math.pi
    return width, math.ceil(math.log(miss) / math.log(1 - same_bit**width))


def _substrings(vectors: np.ndarray, rotations: np.ndarray, width: int) -> np.ndarray:
    bits = bits_of(vectors, rotations).reshape(len(vectors), -1, width).astype(np.int64)
    return bits @ (1 << np.arange(width, dtype=np.int64))


def _smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric link matrix is connected to."""
    heads = ids
    while True:
        nearer = np.minimum(heads, np.where(linked, heads, np.iinfo(np.int64).max).min(axis=1))
        if (nearer == heads).all():
            return heads
        heads = nearer


def _compare(cell: pd.DataFrame, table: int, split: bool, min_cosine: float) -> pd.DataFrame:
    """Links among the vectors of a cell that no earlier table has brought together."""
    ids, codes = cell["vec_id"].to_numpy(), np.stack(cell["codes"])
    unit = np.stack(cell["embedding"]).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= min_cosine, 1)
    if split:  # links within either block belong to other cells
        blocks = cell["own"].to_numpy()
        linked &= blocks[:, None] != blocks
    a, b = np.nonzero(linked)
    met_before = (codes[a, :table] == codes[b, :table]).any(axis=1)
    linked[a[met_before], b[met_before]] = False
    linked |= linked.T
    return pd.DataFrame({"vec_id": ids, "n_links": linked.sum(axis=1), "head": _smallest_linked(linked, ids)})


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, miss: float = MISS) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked if their labels are equal and not null and their cosine, in
    double precision, is at least ``min_cosine``.  ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks that one.  Null or zero vectors,
    those with null or non-finite components, and those with another number of components
    than most are linked with nothing and stay.  Rows that share a ``vec_id`` count as
    one vector, the first by label and components.  An empty table gives an empty table.
    """
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("label").isNotNull() & usable(F.col("embedding")))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    dimensions = usual_dimensions(rows)
    rows = rows.where(F.size("embedding") == dimensions)
    count = rows.count()
    width, tables = code_shape(count, min_cosine, miss)
    rotations = learn_rotations(sample_vectors(rows, count), dimensions, width * tables)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _substrings(np.stack(batch["embedding"]).astype(np.float64), rotations, width) if len(batch) else []
            yield batch.assign(codes=list(found))

    coded = stored(rows.mapInPandas(encode, StructType([*rows.schema, StructField("codes", ArrayType(IntegerType()))])), "vector-codes")
    met = coded.select("vec_id", "label", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "table", "code"]
    # Only buckets with company matter; their rows are few, so the vectors join them late.
    shared = met.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    cells = (
        met.withColumn("again", F.hash(*bucket))
        .join(shared.withColumn("again", F.hash(*bucket)), [*bucket, "again"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("vec_id", "table"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "vec_id", "table", "own",
            (F.col("own") != F.col("other")).alias("split"),
            F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        )
    )
    # A block meets itself and each other block once; within one cell of two blocks,
    # the rows of both carry the same cell number.
    cells = stored(cells, "vector-cells")
    groups = max(1, -(-cells.count() // GROUP_ROWS), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [
            _compare(cell, int(cell["table"].iloc[0]), bool(cell["split"].iloc[0]), min_cosine)
            for _, cell in group.groupby("cell")
            if len(cell) > 1
        ]
        found = pd.concat(found) if found else pd.DataFrame({"vec_id": [], "n_links": [], "head": []})
        return found[found["n_links"] > 0]

    links = stored(
        cells.join(coded.select("vec_id", "embedding", "codes"), "vec_id")
        .withColumn("group", F.pmod("cell", F.lit(groups)))
        .groupBy("group")
        .applyInPandas(compare, "vec_id long, n_links long, head long"),
        "vector-links",
    )
    components = connected_components(links.select("vec_id", "head"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("root", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )
