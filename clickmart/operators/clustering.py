"""K-means segmentation of buyers on standardised features.

MLlib's ``KMeans`` finds where each fit starts.  All fits then take their Lloyd
steps together, one pass over the buyers for each step, and the one with the best
inertia is refined until every centroid is exactly the mean of its members.  Only model-sized data reaches the driver: feature means
and deviations, centroids (k rows) and per-cluster sums.  Silhouette is exact
for up to ``SILHOUETTE_SAMPLE`` buyers and estimated from a seeded sample
beyond that: each sampled buyer's mean distance to every cluster is computed
against all buyers, partition by partition, with NumPy inside the tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions import draw_key
from clickmart.operators.scoring import MODEL_FEATURES

# Sample size for the silhouette: by Hoeffding's bound, 26,500 draws keep the
# mean of values in [-1, 1] within 0.02 of the exact mean with 99% probability.
SILHOUETTE_SAMPLE = 26500


@dataclass
class Clustering:
    """A fitted clustering: centroids in feature order and its inertia."""

    centroids: list[list[float]]
    inertia: float
    members: list[int]


def fit_standardizer(buyers: DataFrame, cols=MODEL_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column; exactly 0 for a constant column, whatever the rounding."""
    row = buyers.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[
            F.when(F.min(c) == F.max(c), 0.0).otherwise(F.stddev_pop(F.col(c).cast("double"))).alias(f"s_{c}")
            for c in cols
        ],
    ).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standardize_features(buyers: DataFrame, stats: dict | None = None, cols=MODEL_FEATURES) -> DataFrame:
    """z = (x - mean) / sd with the population sd; a constant column gives 0."""
    stats = fit_standardizer(buyers, cols) if stats is None else stats
    out = []
    for c in cols:
        mean, sd = stats[c]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out.append(z.cast("double").alias(c))
    return buyers.select("user_id", *out)


def _distance(cols: list[str], centroid: list[float]) -> Column:
    return F.sqrt(sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centroid)), F.lit(0.0)))


def assign_clusters(scaled: DataFrame, centroids: list[list[float]], cols=MODEL_FEATURES) -> DataFrame:
    """Nearest centroid (Euclidean, ties to the lower index) and the distance to it."""
    dists = [_distance(cols, c) for c in centroids]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for j, d in enumerate(dists):
        cluster = F.when(d == F.col("_best"), j) if cluster is None else cluster.when(d == F.col("_best"), j)
    return (
        scaled.select("*", best.alias("_best"))
        .select("user_id", *cols, cluster.cast("int").alias("cluster"), F.col("_best").alias("distance"))
    )


def _cluster_means(assigned: DataFrame, cols, k: int):
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols], F.sum(F.col("distance") ** 2).alias("sse")
    ).collect()
    by = {r["cluster"]: r for r in rows}
    return by


def refine(scaled: DataFrame, centroids: list[list[float]], cols=MODEL_FEATURES, max_rounds: int = 300) -> Clustering:
    """Lloyd steps until each centroid equals its members' mean (empty clusters keep their centroid)."""
    k = len(centroids)
    current = [list(map(float, c)) for c in centroids]
    for _ in range(max_rounds):
        by = _cluster_means(assign_clusters(scaled, current, cols), cols, k)
        new = [[float(by[j][c]) for c in cols] if j in by else current[j] for j in range(k)]
        shift = max(abs(a - b) for cn, co in zip(new, current) for a, b in zip(cn, co))
        if shift <= 1e-9:
            members = [int(by[j]["n"]) if j in by else 0 for j in range(k)]
            inertia = float(sum(by[j]["sse"] for j in by))
            return Clustering(current, inertia, members)
        current = new
    raise RuntimeError(f"k-means has not converged after {max_rounds} rounds; raise max_rounds")


def _settled(scaled: DataFrame, starts: list[np.ndarray], cols, max_iter: int) -> list[tuple[float, np.ndarray, int]]:
    """Lloyd steps from all ``starts`` at once, one pass over the buyers for each step.

    For each start: its inertia, its centroids and its smallest cluster's size.
    """
    spark = scaled.sparkSession
    current, results = dict(enumerate(starts)), {}
    columns = ["start", "cluster", "n", "sse", *cols]

    def sums(batches: Iterator[pd.DataFrame], shared) -> Iterator[pd.DataFrame]:
        centroids = shared.value
        totals = {i: np.zeros((len(c), 2 + len(cols))) for i, c in centroids.items()}
        for batch in batches:
            x = batch.to_numpy(dtype=float)
            squares = (x**2).sum(axis=1)
            for i, c in centroids.items():
                apart = (c**2).sum(axis=1) - 2.0 * (x @ c.T)
                nearest = apart.argmin(axis=1)
                least = np.clip(squares + apart[np.arange(len(x)), nearest], 0.0, None)
                for at, weights in enumerate([None, least, *x.T]):
                    totals[i][:, at] += np.bincount(nearest, weights, len(c))
        for i, total in totals.items():
            yield pd.DataFrame(np.column_stack([np.full(len(total), i), np.arange(len(total)), total]), columns=columns)

    for step in range(max_iter):
        shared = spark.sparkContext.broadcast(current)
        schema = ", ".join(f"{c} double" for c in columns)
        # A few rows from each task, in the order of the partitions, so that reruns agree.
        parts = scaled.select(*cols).mapInPandas(functools.partial(sums, shared=shared), schema).toPandas()
        shared.unpersist()
        table = parts.groupby(["start", "cluster"]).sum()
        moved = {}
        for i, before in current.items():
            total = table.loc[i].to_numpy()
            n = total[:, :1]
            after = np.where(n > 0, total[:, 2:] / np.maximum(n, 1), before)
            results[i] = (float(total[:, 1].sum()), after, int(n.min()))
            if np.abs(after - before).max() > 1e-9:
                moved[i] = after
        current = moved
        if not current:
            break
    return [results[i] for i in range(len(starts))]


def fit_each(
    scaled: DataFrame,
    ks: Iterable[int],
    seed: int = 42,
    n_init: int = 10,
    cols=MODEL_FEATURES,
    max_iter: int = 300,
    parallel_starts: int = 4,
) -> dict[int, Clustering]:
    """For each number of clusters, the best of ``n_init`` k-means fits, refined to a fixed point.

    MLlib's k-means|| finds where each fit starts (seeds seed, seed+1, ...).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(scaled).select("features", *cols)
    vectors = vectors.persist()

    def start(which: tuple[int, int]) -> np.ndarray:
        k, i = which
        return np.array(KMeans(k=k, seed=seed + i, maxIter=1, tol=0.0, initMode="k-means||").fit(vectors).clusterCenters())

    fits = [(k, i) for k in ks for i in range(n_init)]
    try:
        # Starts are independent Spark jobs; submitting them from a few threads keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=min(len(fits), parallel_starts)) as pool:
            starts = list(pool.map(start, fits))
        settled = _settled(vectors, starts, cols, max_iter)
    finally:
        vectors.unpersist()
    best: dict[int, tuple] = {}
    for (k, i), (cost, centroids, smallest) in zip(fits, settled):
        if len(centroids) == k and smallest > 0 and (k not in best or (cost, i) < best[k][:2]):
            best[k] = (cost, i, centroids)
    missing = [k for k, _ in fits if k not in best]
    if missing:
        raise ValueError(f"no start produced {missing[0]} non-empty clusters")
    return {k: refine(scaled, centroids.tolist(), cols) for k, (_, _, centroids) in best.items()}


def fit_clusters(
    scaled: DataFrame,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
    cols=MODEL_FEATURES,
    max_iter: int = 300,
    parallel_starts: int = 4,
) -> Clustering:
    """Best of ``n_init`` k-means fits (seeds seed, seed+1, ...), refined to a fixed point."""
    return fit_each(scaled, [k], seed, n_init, cols, max_iter, parallel_starts)[k]


def clustering_table(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """One row per cluster: id, centroid, members and the clustering's inertia."""
    rows = [
        (j, [float(v) for v in c], int(m), float(clustering.inertia))
        for j, (c, m) in enumerate(zip(clustering.centroids, clustering.members))
    ]
    schema = "cluster int, centroid array<double>, members bigint, inertia double"
    return spark.createDataFrame(rows, schema)


def inertia(assigned: DataFrame) -> float:
    return float(assigned.agg(F.sum(F.col("distance") ** 2)).first()[0] or 0.0)


def silhouette(assigned: DataFrame, cols=MODEL_FEATURES, sample: int = SILHOUETTE_SAMPLE, seed: int = 42) -> float:
    """Mean Euclidean silhouette; exact up to ``sample`` buyers, a seeded sample estimate beyond."""
    spark = assigned.sparkSession
    picked = assigned.orderBy(draw_key("user_id", seed)).limit(sample).select("cluster", *cols).collect()
    if not picked:
        return 0.0
    points = np.array([[float(r[c]) for c in cols] for r in picked])
    labels = np.array([int(r["cluster"]) for r in picked])
    shared = spark.sparkContext.broadcast((points, labels))
    n_sample = len(picked)

    def partial_sums(batches):
        pts, _ = shared.value
        pts_sq = (pts**2).sum(axis=1)
        block = max(1, 4_000_000 // len(pts))
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for pdf in batches:
            x_all = pdf[list(cols)].to_numpy(dtype=float)
            c_all = pdf["cluster"].to_numpy()
            for start in range(0, len(x_all), block):
                x, c = x_all[start : start + block], c_all[start : start + block]
                sq = pts_sq[:, None] + (x**2).sum(axis=1)[None, :] - 2.0 * (pts @ x.T)
                d = np.sqrt(np.clip(sq, 0.0, None))
                for j in np.unique(c):
                    mask = c == j
                    sums[int(j)] = sums.get(int(j), 0.0) + d[:, mask].sum(axis=1)
                    counts[int(j)] = counts.get(int(j), 0) + int(mask.sum())
        for j, total in sums.items():
            yield pd.DataFrame(
                {
                    "sample_idx": np.arange(len(total), dtype=np.int64),
                    "cluster": np.full(len(total), j, dtype=np.int32),
                    "dist_sum": total,
                    "n": np.full(len(total), counts[j], dtype=np.int64),
                }
            )

    schema = T.StructType(
        [
            T.StructField("sample_idx", T.LongType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("dist_sum", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    # One row per (sampled buyer, cluster) and task; summed per key afterwards.
    partial = assigned.select("cluster", *cols).mapInPandas(partial_sums, schema)
    sums = (
        partial.groupBy("sample_idx", "cluster")
        .agg(F.sum("dist_sum").alias("dist_sum"))
        .toPandas()
    )
    sizes_rows = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()
    shared.unpersist()
    k_sizes = {int(r["cluster"]): int(r["n"]) for r in sizes_rows}
    table = sums.pivot(index="sample_idx", columns="cluster", values="dist_sum").sort_index()
    scores = []
    for i in range(n_sample):
        own = labels[i]
        own_n = k_sizes.get(own, 0)
        if own_n <= 1:
            scores.append(0.0)
            continue
        a = table.loc[i, own] / (own_n - 1)
        others = [table.loc[i, j] / k_sizes[j] for j in table.columns if j != own and k_sizes.get(j, 0) > 0]
        if not others:
            scores.append(0.0)
            continue
        b = min(others)
        denom = max(a, b)
        scores.append(0.0 if denom == 0 else (b - a) / denom)
    return float(np.mean(scores))


def cluster_quality(assigned: DataFrame, k: int, cols=MODEL_FEATURES) -> DataFrame:
    """One row: k, buyers, inertia and mean silhouette of a clustering."""
    spark = assigned.sparkSession
    assigned = assigned.persist()
    try:
        buyers = assigned.count()
        row = (int(k), int(buyers), inertia(assigned), silhouette(assigned, cols))
    finally:
        assigned.unpersist()
    return spark.createDataFrame([row], "k int, buyers bigint, inertia double, silhouette double")


def choose_k(scaled: DataFrame, ks=range(2, 9), seed: int = 42, n_init: int = 10, cols=MODEL_FEATURES) -> DataFrame:
    """(k, inertia, silhouette, is_best) for each k; is_best marks the smallest k with top silhouette."""
    spark = scaled.sparkSession
    scaled = scaled.persist()
    rows = []
    try:
        for k, fit in fit_each(scaled, ks, seed, n_init, cols).items():
            assigned = assign_clusters(scaled, fit.centroids, cols).persist()
            rows.append((int(k), fit.inertia, silhouette(assigned, cols)))
            assigned.unpersist()
    finally:
        scaled.unpersist()
    top = max(r[2] for r in rows)
    best_k = min(r[0] for r in rows if r[2] == top)
    out = [(k, i, s, k == best_k) for k, i, s in rows]
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, is_best boolean")


def cluster_profile(buyers: DataFrame, assigned: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """Per cluster: buyers and the mean of each unscaled feature, 2 places half away from zero."""
    joined = buyers.join(assigned.select("user_id", "cluster"), "user_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("buyers"),
        *[F.round(F.avg(F.col(c).cast("decimal(30,10)")), 2).cast("double").alias(c) for c in cols],
    )


def renumbering(centroids: list[list[float]], cols=MODEL_FEATURES) -> dict[int, int]:
    """Business order of clusters from their centroids.

    0: highest monetary; 3: highest recency of the rest; of the last two, 1 has
    the higher frequency, 2 the other (ties to the lower original index).
    Only defined for four clusters.
    """
    mon, rec, freq = cols.index("monetary"), cols.index("recency_days"), cols.index("frequency")
    left = list(range(len(centroids)))

    def pick(idx):
        best = max(left, key=lambda j: (centroids[j][idx], -j))
        left.remove(best)
        return best

    top = pick(mon)
    slipping = pick(rec)
    engaged = pick(freq)
    quiet = left[0]
    return {top: 0, engaged: 1, quiet: 2, slipping: 3}


def label_clusters(
    assigned: DataFrame, centroids: list[list[float]], rfm: DataFrame, names: DataFrame, cols=MODEL_FEATURES
) -> DataFrame:
    """The cluster prediction table: renumbered cluster, its name and the RFM columns."""
    mapping = renumbering(centroids, cols)
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    renumbered = assigned.select("user_id", lookup[F.col("cluster")].cast("int").alias("cluster"))
    labels = names.select(F.col("cluster_no").cast("int").alias("cluster"), "cluster_label")
    return (
        renumbered.join(labels, "cluster", "left")
        .join(rfm, "user_id")
        .select("user_id", "cluster", "cluster_label", "R_score", "F_score", "M_score", "RFM_score", "rfm_segment")
    )
