"""Gym regression and clustering, checked against brute-force numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lectern.operators.clustering import cluster_sse, silhouette_squared_euclidean
from lectern.plans import gym
from tests.helpers import assert_matches_sql


def _brute_silhouette(x: np.ndarray, labels: list) -> float:
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    labs = np.array(labels, dtype=object)
    uniq = list(dict.fromkeys(labels))
    s = []
    for i in range(len(x)):
        own = labs == labs[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, labs == c].mean() for c in uniq if c != labs[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (15, 3)), rng.normal(4, 1, (10, 3)), [[9.0, 9.0, 9.0]]])
    labels = ["a"] * 15 + ["b"] * 10 + ["c"]
    df = spark.createDataFrame([(lab, [float(v) for v in row]) for lab, row in zip(labels, x)],
                               "g STRING, f ARRAY<DOUBLE>")
    got = silhouette_squared_euclidean(df, "f", "g").first()
    assert got.points == 26
    assert got.silhouette == pytest.approx(_brute_silhouette(x, labels), rel=1e-9)
    sse = {r.cluster: r.sse for r in cluster_sse(df, "f", "g").collect()}
    for lab in ("a", "b", "c"):
        pts = x[np.array(labels) == lab]
        assert sse[lab] == pytest.approx(((pts - pts.mean(0)) ** 2).sum(), rel=1e-9, abs=1e-9)


def test_single_cluster_silhouette_is_null(spark):
    df = spark.createDataFrame([("a", [1.0]), ("a", [2.0])], "g STRING, f ARRAY<DOUBLE>")
    assert silhouette_squared_euclidean(df, "f", "g").first().silhouette is None


def test_reps_regression_is_least_squares(spark, small_dir):
    raw = gym._gym(spark, small_dir)
    fit = gym.fit_reps_regression(raw)
    coef = {r.term: r.coefficient for r in fit.coefficients.collect()}
    vecs = gym.feature_vectors_of(raw).orderBy("competitor_id").toPandas()
    x = np.column_stack([np.ones(len(vecs)), np.vstack(vecs.features.to_numpy())])
    beta, *_ = np.linalg.lstsq(x, vecs.label.to_numpy(), rcond=None)
    terms = ["intercept", "age", "height", "weight"] + [t for t in coef if t.startswith("gender=")]
    assert [t for t in coef] == terms
    assert np.allclose([coef[t] for t in terms], beta, rtol=1e-6, atol=1e-6)
    preds = fit.predictions.toPandas()
    assert abs((preds.label - preds.prediction).sum()) < 1e-6 * len(preds) * preds.label.abs().mean()


def test_feature_vectors(spark, small_dir):
    vecs = gym.gym_feature_vectors(spark, small_dir).collect()
    raw = gym._gym(spark, small_dir).dropna(subset=gym.REQUIRED).count()
    assert len(vecs) == raw
    genders = gym._gym(spark, small_dir).dropna(subset=gym.REQUIRED).select("gender").distinct().count()
    assert all(len(r.features) == 3 + genders - 1 for r in vecs)


def test_kmeans_sweep_properties(spark, small_dir):
    sweep = gym.kmeans_sweep(spark, small_dir).collect()
    n = gym._gym(spark, small_dir).dropna(subset=gym.REQUIRED).count()
    for k in range(2, 9):
        rows = [r for r in sweep if r.k == k]
        assert 0 < len(rows) <= k and sum(r.members for r in rows) == n
        assert len({r.silhouette for r in rows}) == 1 and -1 <= rows[0].silhouette <= 1


def test_gender_silhouette_brute_force(spark, small_dir):
    pts = gym.clustering_points_of(gym._gym(spark, small_dir)).toPandas()
    x = np.vstack(pts.features.to_numpy())
    got = gym.gym_gender_silhouette(spark, small_dir).first()
    assert got.points == len(pts)
    assert got.silhouette == pytest.approx(_brute_silhouette(x, list(pts.gender)), rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_matches_sql(gym.gym_cluster_profile(spark, d), d, gym.GYM_CLUSTER_PROFILE_SQL)


@pytest.mark.parametrize("k", [2, 5, 8])
def test_points_belong_to_nearest_centre(spark, small_dir, k):
    points = gym.clustering_points_of(gym._gym(spark, small_dir))
    model, assigned = gym.kmeans_assign(points, k)
    centres = np.array(model.clusterCenters())
    pdf = assigned.select("features", "cluster").toPandas()
    x = np.vstack(pdf.features.to_numpy())
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), pdf.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_sweep_silhouette_brute_force(spark, small_dir):
    raw = gym._gym(spark, small_dir)
    sweep = {r.k: r.silhouette for r in gym.kmeans_sweep_of(raw, ks=[3]).collect()}
    _, assigned = gym.kmeans_assign(gym.clustering_points_of(raw), 3)
    pdf = assigned.select("features", "cluster").toPandas()
    x = np.vstack(pdf.features.to_numpy())
    assert sweep[3] == pytest.approx(_brute_silhouette(x, list(pdf.cluster)), rel=1e-6)


def test_single_gender(spark):
    rows = [(i, "F", 20 + i % 9, 160 + i % 7, 50 + i % 5, 30 + i % 11) for i in range(60)]
    people = spark.createDataFrame(rows, "competitor_id bigint, gender string, age int, height int, "
                                         "weight int, no_of_reps int")
    assert gym.gender_silhouette_of(people).first().silhouette is None
    assert all(len(r.features) == 3 for r in gym.feature_vectors_of(people).collect())
    assert gym.fit_reps_regression(people).coefficients.count() == 4
