"""Nearest neighbours by inner product with multi-index hashing.

Every vector gets a binary code.  The code is split into substrings, and an index of
each substring's values leads to the vectors that hold them.  If two codes differ in at
most r of their bits, one of m substrings differs in at most r / m bits, so probing the
values at that distance finds every code within the radius.

The share of differing bits estimates the angle, and with the vector's length the inner
product.  The radius grows until no vector outside can have one of the largest estimates;
the vectors with these are ranked by their original components.

Vectors and queries are dealt into blocks, and a task searches one block of vectors for
one block of queries, so its memory has a bound whatever the size of the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.binary_codes import bits_of, learn_rotations, sample_vectors, usable, usual_dimensions

CODE_BITS = 256
SUBSTRING_BITS = 8
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 4096
CANDIDATES_PER_NEIGHBOUR = 12
_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint8)


class MultiIndex:
    """Codes (0 and 1, a row each) of vectors of given lengths, indexed by every substring of eight bits."""

    def __init__(self, bits: np.ndarray, lengths: np.ndarray):
        self._rows, self._lengths = bits.shape[0], lengths
        self._cosines = np.cos(np.pi * np.arange(bits.shape[1] + 1) / bits.shape[1])  # by number of differing bits
        self._codes = np.packbits(bits, axis=1)
        self._tables = self._codes.shape[1]
        # For each substring and value, the rows that hold it, as a packed set.
        holders = np.stack([np.packbits(self._codes[:, t] == _VALUES[:, None], axis=1) for t in range(self._tables)])
        self._within = [holders]

    def _holders_within(self, distance: int) -> np.ndarray:
        """The same for values up to ``distance`` bits away: each step joins the sets one flipped bit away."""
        while len(self._within) <= distance:
            near = self._within[-1].copy()
            for bit in range(SUBSTRING_BITS):
                near |= self._within[-1][:, _VALUES ^ np.uint8(1 << bit)]
            self._within.append(near)
        return self._within[distance]

    def likeliest(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """The ``wanted`` rows, and ties, with the largest estimated inner products with a vector of this code."""
        query, tables = np.packbits(code), np.arange(self._tables)
        found = np.zeros(self._within[0].shape[2], dtype=np.uint8)
        rows, estimates, unmet = np.empty(0, dtype=np.int64), np.empty(0), self._lengths.copy()
        for distance in range(SUBSTRING_BITS + 1):
            new = np.bitwise_or.reduce(self._holders_within(distance)[tables, query], axis=0) & ~found
            found |= new
            met = np.flatnonzero(np.unpackbits(new, count=self._rows))
            apart = np.bitwise_count(self._codes[met] ^ query).sum(axis=1, dtype=np.int32)
            rows = np.concatenate([rows, met])
            estimates = np.concatenate([estimates, self._lengths[met] * self._cosines[apart]])
            unmet[met] = 0
            nearest_unmet = min(self._tables * (distance + 1), len(self._cosines) - 1)
            if np.count_nonzero(estimates > unmet.max() * max(self._cosines[nearest_unmet], 0)) >= wanted:
                break
        least = np.partition(estimates, -wanted)[-wanted]
        return rows[estimates >= least - 1e-6 * abs(least)]  # equal lengths differ by rounding


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query row with other rows of ``vectors``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``, ties to the smaller
    ``vec_id``; all other rows if there are fewer than ``k``.  ``is_query`` is a condition
    on the rows.  Null or zero vectors, those with null or non-finite components, and
    those with another number of components than most take no part.  Repeated rows are
    neighbours of each other unless they share a ``vec_id``.  An empty table gives an
    empty table.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")))
    dimensions = usual_dimensions(rows)
    rows = rows.where(F.size("embedding") == dimensions)
    count, queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    rotations = learn_rotations(sample_vectors(rows, count), dimensions, CODE_BITS)
    blocks, query_blocks = max(1, -(-count // BLOCK_ROWS)), max(1, -(-queries // QUERY_BLOCK_ROWS))
    wanted = k * CANDIDATES_PER_NEIGHBOUR

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if block.empty or asked.empty:
            return empty
        ids, held = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(np.float64)
        index = MultiIndex(bits_of(held, rotations), np.linalg.norm(held, axis=1))
        found = []
        questions = np.stack(asked["embedding"]).astype(np.float64)
        for query_id, question, code in zip(asked["vec_id"], questions, bits_of(questions, rotations)):
            near = index.likeliest(code, min(wanted, len(ids)))
            near = near[ids[near] != query_id]
            scores = (held[near] * question).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found)

    def cells(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select(
            "vec_id",
            "embedding",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        )

    data = cells(rows, "block", blocks, "query_block", query_blocks)
    asked = cells(rows.where("is_query"), "query_block", query_blocks, "block", blocks)
    found = (
        data.groupBy("block", "query_block")
        .cogroup(asked.groupBy("block", "query_block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
