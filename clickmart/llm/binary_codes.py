"""Binary codes of vectors by iterative quantisation.

A rotation is learned that brings the vectors of a sample close to the corners of a
cube; the signs of a rotated vector are its code, and vectors at a small angle differ
in few bits.  Longer codes than the vectors have dimensions join several rotations,
each learned on its own half of the sample from its own start.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def usual_dimensions(vectors: DataFrame) -> int:
    """The number of components that most vectors have, the larger of equally common ones; 1 without vectors."""
    sizes = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("dimensions")).first()
    return first["dimensions"] if first else 1


def sample_vectors(vectors: DataFrame, count: int, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """About ``sample_rows`` of the ``count`` vectors, chosen by a hash of ``vec_id``, each of length 1."""
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) / 1_000_003.0
    rows = vectors.where(draw < sample_rows / max(count, 1)).orderBy("vec_id").select("embedding").collect()
    found = np.array([r[0] for r in rows], dtype=np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True) if len(found) else found


def learn_rotations(sample: np.ndarray, dimensions: int, bits: int, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """A matrix (``dimensions`` by ``bits``) whose columns are the axes that the bits are read on."""
    rng, parts = np.random.default_rng(seed), []
    while sum(p.shape[1] for p in parts) < bits:
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        half = sample[rng.random(len(sample)) < 0.5]
        for _ in range(rounds if len(half) else 0):
            # The nearest corners for this rotation, then the best rotation to these corners.
            left, _, right = np.linalg.svd(half.T @ np.sign(half @ rotation))
            rotation = left @ right
        parts.append(rotation)
    return np.hstack(parts)[:, :bits]


def bits_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The codes as an array of 0 and 1, a row for each vector."""
    return (vectors @ rotations > 0).astype(np.uint8)
