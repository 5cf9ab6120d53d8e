"""Numbering, top-k, clustering and TreeSHAP checked against brute force on small inputs."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickmart.operators import clustering
from clickmart.operators.numbering import number_rows


def test_number_rows_is_gap_free_and_ordered(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, 500).tolist()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(5)
    for parts in (1, 3, 8):
        got = number_rows(df, ["v", "id"], "n", num_partitions=parts).orderBy("n").collect()
        assert [r.n for r in got] == list(range(1, 501))
        assert [(r.v, r.id) for r in got] == sorted((v, i) for i, v in enumerate(values))


def test_numbered_rows_are_not_shuffled_again(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the numbered files were too large for Spark to expect a short list of them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(spark.range(100).withColumn("v", F.lit("x")), ["id"], "n", num_partitions=4, keep=["v"])
        assert numbered.columns == ["v", "n"]
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.n for r in numbered.collect()) == list(range(1, 101))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _planted(spark, seed=5):
    rng = np.random.default_rng(seed)
    centers = np.eye(6) * 10
    rows, uid = [], 0
    for c in centers[:4]:
        for _ in range(40):
            rows.append((uid, *(c + rng.normal(0, 0.3, 6)).tolist()))
            uid += 1
    cols = clustering.MODEL_FEATURES
    return spark.createDataFrame(rows, ["user_id", *cols]), rows


def test_planted_clusters_recovered(spark):
    df, rows = _planted(spark)
    fit = clustering.fit_clusters(df, k=4, n_init=3)
    assigned = clustering.assign_clusters(df, fit.centroids).toPandas()
    groups = assigned.groupby(assigned.user_id // 40)["cluster"].nunique()
    assert (groups == 1).all() and assigned.cluster.nunique() == 4
    assert sorted(fit.members) == [40, 40, 40, 40]


def test_silhouette_matches_brute_force(spark):
    df, rows = _planted(spark)
    centroids = [[10 if i == j else 0 for i in range(6)] for j in range(4)]
    assigned = clustering.assign_clusters(df, centroids)
    x = np.array([r[1:] for r in rows])
    lab = np.array([i // 40 for i in range(len(rows))])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        a = d[i, lab == lab[i]].sum() / ((lab == lab[i]).sum() - 1)
        b = min(d[i, lab == j].mean() for j in set(lab) if j != lab[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(clustering.silhouette(assigned), float(np.mean(s)), rel_tol=1e-6)


def test_chosen_k_is_the_number_of_planted_groups(spark):
    df, rows = _planted(spark)
    found = {r.k: r for r in clustering.choose_k(df, ks=(3, 4, 5), n_init=3).collect()}
    assert [k for k, r in found.items() if r.is_best] == [4]
    groups = np.array([r[1:] for r in rows]).reshape(4, 40, 6)
    within = ((groups - groups.mean(axis=1, keepdims=True)) ** 2).sum()
    assert math.isclose(found[4].inertia, within, rel_tol=1e-9)
    # With one cluster fewer, the two groups that are cheapest to join share one.
    joined = [20 * ((groups[i].mean(axis=0) - groups[j].mean(axis=0)) ** 2).sum() for i, j in itertools.combinations(range(4), 2)]
    assert math.isclose(found[3].inertia, within + min(joined), rel_tol=0.05) and found[5].inertia < within


def test_renumbering_of_fixed_centroids():
    cents = [[1.5, -0.3, -0.2, -0.3, 0, -0.2], [-0.5, 2, 2, 0.5, 0.5, 1], [0, -0.4, -0.3, -0.5, -0.5, -0.3],
             [-0.5, 0, -0.3, 1.5, 0, -0.3]]
    assert clustering.renumbering(cents) == {0: 3, 1: 0, 2: 2, 3: 1}


def _brute_shapley(x, tree, m):
    """Shapley values from all 2^m coalitions of the path-dependent value function."""

    def value(subset):
        total = np.zeros(tree.values.shape[1])
        for leaf in range(tree.values.shape[0]):
            w = 1.0
            for d in range(tree.features.shape[1]):
                f = tree.features[leaf, d]
                if f < 0:
                    continue
                if f in subset:
                    ok = x[f] <= tree.thresholds[leaf, d] if tree.go_left[leaf, d] else x[f] > tree.thresholds[leaf, d]
                    w *= float(ok)
                else:
                    w *= tree.ratios[leaf, d]
            total += w * tree.values[leaf]
        return total

    phi = np.zeros((m, tree.values.shape[1]))
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi


def _brute_shapley_full(x, tree):
    for leaf in range(tree.values.shape[0]):
        ok = True
        for d in range(tree.features.shape[1]):
            f = tree.features[leaf, d]
            if f >= 0:
                go = x[f] <= tree.thresholds[leaf, d]
                ok &= bool(go == tree.go_left[leaf, d])
        if ok:
            return tree.values[leaf]
    raise AssertionError("no leaf")


def test_all_starts_take_their_steps_together(spark):
    rows = [(i, *np.random.default_rng(i).random(6).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, ["user_id", *clustering.MODEL_FEATURES]).coalesce(1).localCheckpoint()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(None))
    fit = clustering.fit_clusters(df, k=5, n_init=10)
    assert sum(fit.members) == 300 and min(fit.members) > 0
    # Ten separate fits of some fifteen steps each take far more.
    assert max(jobs(None)) - before < 200
