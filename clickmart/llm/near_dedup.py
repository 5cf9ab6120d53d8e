"""Near-duplicate documents by weighted MinHash signatures with darts.

A document is the weighted set of its five-word shingles.  Darts, fixed by hashes, fall
on the region of each element, as wide as its weight, over time; every coordinate of the
signature keeps its earliest dart.  Two documents agree in a coordinate with the
probability of their weighted Jaccard similarity, and the darts needed do not grow with
the document.

Signatures are cut into bands.  Documents that agree in a band are compared with the
smallest document there, by all their shingles.  Where that leaves a band in several
parts, the documents outside its largest part are compared with all others there, block
by block, and only links that join parts leave a task.  A group of n near copies so
takes about n comparisons, and no link between different parts is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.sources.tables import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 30, 6
COORDINATES = BANDS * BAND_ROWS
BLOCK_WEIGHT = 200_000
GROUP_WEIGHT = 1_000_000
# Time runs in steps; a unit of weight gets this many darts in a step on average.
DARTS_PER_STEP = 0.25
_ODD = np.uint64(0x9E3779B97F4A7C15)
_DART_SEEDS = np.arange(1, 13, dtype=np.uint64) * _ODD
# Chances of at least 1, 2, ... darts, for a Poisson count, as thresholds for 53 random bits.
_terms = np.exp(-DARTS_PER_STEP) * np.cumprod([1.0, *(DARTS_PER_STEP / i for i in range(1, 12))])
_AT_LEAST = ((1 - np.cumsum(_terms)).clip(0) * (1 << 53)).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@functools.lru_cache(maxsize=100_000)
def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def shingle_units(text: str | None) -> np.ndarray:
    """A hash for each unit of weight: the shingle and the how-manieth time it occurs, in signed order.

    Words are what white space separates, in lower case.  Fewer words than a shingle make one shingle.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hash, words), dtype=np.uint64, count=len(words))
    length = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        shingles = _mixed(shingles * _ODD + hashes[i : i + len(shingles)])
    shingles.sort()
    first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    starts = np.flatnonzero(first)
    times = np.arange(len(shingles)) - np.repeat(starts, np.diff(np.append(starts, len(shingles))))
    return np.sort(_mixed(shingles + times.astype(np.uint64) * _ODD).view(np.int64)).view(np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two documents given by their units; 1 for two without words."""
    if not len(a) and not len(b):
        return 1.0
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(a) + len(b) - common)


def signature(units: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of every coordinate, as its hash."""
    out, hit = np.zeros(coordinates, dtype=np.uint64), np.zeros(coordinates, dtype=bool)
    if not len(units):
        return out
    # Enough steps at a time that one round mostly hits every coordinate.
    steps = max(1, int(np.ceil(coordinates * (np.log(coordinates) + 2) / (DARTS_PER_STEP * len(units)))))
    start = 0
    while not hit.all():
        step = np.arange(start, start + steps, dtype=np.uint64)
        squares = _mixed(units[:, None] + _mixed(step + np.uint64(1)) * _ODD).ravel()
        chance = squares >> np.uint64(11)
        thrown, at = [], np.flatnonzero(chance < _AT_LEAST[0])
        for seed, enough in zip(_DART_SEEDS, _AT_LEAST):
            at = at[chance[at] < enough]
            if not len(at):
                break
            darts = _mixed(squares[at] + seed)
            thrown.append((at % steps + (darts >> np.uint64(32)) / 2.0**32, darts))
        if thrown:
            time, darts = (np.concatenate(x) for x in zip(*thrown))
            darts = darts[np.argsort(-time, kind="stable")]
            coordinate = ((darts & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)).astype(np.int64)
            new = ~hit[coordinate]
            out[coordinate[new]] = darts[new]  # the last written is the earliest
            hit[coordinate] = True
        start += steps
    return out


def band_keys(units: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    rows, keys = signature(units).reshape(BANDS, BAND_ROWS), np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = _mixed(keys * _ODD + rows[:, i])
    return keys.view(np.int64)


# Both turn one text at a time into a Python string, so a batch of long texts is held only once.
def _sketch(texts: pa.Array) -> pa.Array:
    weights, bands = [], []
    for text in texts:
        units = shingle_units(text.as_py())
        weights.append(len(units))
        bands.append(band_keys(units))
    return pa.StructArray.from_arrays([pa.array(weights, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["weight", "bands"])


def _units(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_units(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _linked(pairs: DataFrame, shingled: DataFrame, min_similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar enough, compared where they were joined."""
    common = F.size(F.array_intersect("units_a", "units_b"))
    return (
        pairs.join(shingled.select(F.col("doc_id").alias("b"), F.col("units").alias("units_b")), "b")
        .join(shingled.select(F.col("doc_id").alias("a"), F.col("units").alias("units_a")), "a")
        .select("a", "b", common.alias("common"), (F.size("units_a") + F.size("units_b")).alias("both"))
        .where((F.col("common") >= min_similarity * (F.col("both") - F.col("common"))))
        .select("a", "b")
    )


def _links_between_parts(cell: pd.DataFrame, min_similarity: float) -> Iterator[tuple[int, int]]:
    """For each document that asks, a link to every other part of the cell that has one."""
    asks = cell["asks"].to_numpy()
    others = cell[~asks]
    if others.empty:
        return
    ids, roots = others["doc_id"].to_numpy(), others["root"].to_numpy()
    sizes = others["weight"].to_numpy()
    units, starts = np.concatenate(list(others["units"])), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for doc_id, root, own in cell.loc[asks, ["doc_id", "root", "units"]].itertuples(index=False):
        at = np.minimum(np.searchsorted(own, units), len(own) - 1)
        common = np.add.reduceat((own[at] == units).astype(np.int64), starts)
        near = (common >= min_similarity * (sizes + len(own) - common)) & (roots != root)
        _, one_each = np.unique(roots[near], return_index=True)
        yield from ((doc_id, other) for other in ids[near][one_each].tolist())


def _linked_across(placed: DataFrame, shingled: DataFrame, min_similarity: float) -> DataFrame:
    """Links between documents of one band that are not connected yet.

    ``placed`` has ``band``, ``doc_id``, ``weight`` and ``root``.  The documents outside a
    band's largest part ask all documents of the band; both sides are cut into blocks of
    bounded weight, and a cell holds one block of each.
    """
    parts = placed.groupBy("band", "root").agg(F.sum("weight").alias("weight"))
    parted = (
        parts.groupBy("band")
        .agg(F.max_by("root", F.struct("weight", "root")).alias("main"), F.max("weight").alias("most"), F.sum("weight").alias("total"), F.count(F.lit(1)).alias("parts"))
        .where(F.col("parts") > 1)
        .select(
            "band", "main", F.hash("band").alias("again"),
            F.ceil((F.col("total") - F.col("most")) / BLOCK_WEIGHT).cast("int").alias("asking_blocks"),
            F.ceil(F.col("total") / BLOCK_WEIGHT).cast("int").alias("blocks"),
        )
    )
    rows = placed.select("band", "doc_id", "root", "weight", F.hash("band").alias("again")).join(parted, ["band", "again"])

    def dealt(side: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.col(own))
        cell = [block, F.col("other")] if asks else [F.col("other"), block]
        return side.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(
            "doc_id", "root", "weight", F.lit(asks).alias("asks"), F.xxhash64("band", *[c.cast("long") for c in cell]).alias("cell")
        )

    cells = stored(
        dealt(rows.where(F.col("root") != F.col("main")), True, "asking_blocks", "blocks").union(
            dealt(rows, False, "blocks", "asking_blocks")
        ),
        "band-cells",
    )
    held = cells.agg(F.sum("weight")).first()[0] or 0
    groups = max(held // GROUP_WEIGHT + 1, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, cell in group.groupby("cell") for link in _links_between_parts(cell, min_similarity)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return (
        cells.join(shingled, "doc_id")
        .withColumn("group", F.pmod("cell", F.lit(groups)))
        .groupBy("group")
        .applyInPandas(compare, "a long, b long")
    )


def _with_roots(ids: DataFrame, column: str, links: DataFrame) -> DataFrame:
    """``ids`` with ``root``, the smallest document that ``column`` is connected to."""
    return ids.join(connected_components(links).withColumnRenamed("node", column), column, "left").withColumn(
        "root", F.coalesce("root", column)
    )


def near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id``, ``kept`` for each ``doc_id`` of ``documents``.

    Documents are linked if the weighted Jaccard similarity of their shingles is at least
    ``min_similarity``; ``group_id`` is the smallest ``doc_id`` reachable by links, and
    ``kept`` marks that one.  Texts that are null, empty or without words are copies of
    each other.  Rows that share a ``doc_id`` count once, with the first text in order.
    Rows without a ``doc_id`` are left out.  An empty table gives an empty table.

    A pair at 0.8 is missed by all bands with a chance of one in ten thousand, and a group
    of more than two has further links to join it.
    """
    text = F.coalesce("text", F.lit(""))
    sketch = F.arrow_udf(_sketch, "weight long, bands array<long>")
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", text.alias("text"))
    sketched = stored(
        rows.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), sketch("text").alias("s")),
        "sketches",
    )
    once = sketched.groupBy("doc_id").agg(F.min(F.struct("h1", "h2", "s")).alias("d")).select("doc_id", "d.*")
    wordless = F.col("s.weight") == 0
    once = once.withColumns({h: F.when(wordless, F.lit(0)).otherwise(F.col(h)) for h in ("h1", "h2")})
    # Exact copies share everything: only the first of each goes on.
    copies = stored(once.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "s")).alias("d")).select("h1", "h2", "d.doc_id", "d.s"), "copies")
    banded = copies.select("doc_id", F.col("s.weight").alias("weight"), F.explode("s.bands").alias("band"))
    shared = (
        banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(F.col("first") < F.col("last"))
    )
    again = F.hash("band").alias("again")
    met = stored(
        banded.select("*", again).join(shared.select("band", "first", again), ["band", "again"]).drop("again"), "shared-bands"
    )
    involved = met.select("doc_id").distinct()
    version = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    shingled = stored(
        rows.join(involved, "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.min_by("text", version).alias("text"))
        .select("doc_id", F.arrow_udf(_units, "array<long>")("text").alias("units")),
        "shared-shingles",
    )

    def close(a: Column, b: Column) -> Column:
        """Documents whose weights differ by more than the similarity allows cannot be linked."""
        return F.least(a, b) >= min_similarity * F.greatest(a, b)

    weights = copies.select(F.col("doc_id").alias("first"), F.col("s.weight").alias("first_weight"))
    to_first = (
        met.where(F.col("first") < F.col("doc_id")).select("first", "doc_id", "weight").distinct()
        .join(weights, "first").where(close(F.col("weight"), F.col("first_weight")))
        .select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    )
    links = stored(_linked(to_first, shingled, min_similarity), "links-to-first")
    placed = stored(_with_roots(met, "doc_id", links), "placed")
    links = links.union(stored(_linked_across(placed, shingled, min_similarity), "links-across"))
    grouped = _with_roots(copies.select("h1", "h2", "doc_id"), "doc_id", links).select("h1", "h2", "root", F.hash("h1").alias("again"))
    return once.select("doc_id", "h1", "h2", F.hash("h1").alias("again")).join(grouped, ["h1", "h2", "again"]).select(
        "doc_id", F.col("root").alias("group_id"), (F.col("root") == F.col("doc_id")).alias("kept")
    )
