"""k-means invariants: centres are member means, points sit with their nearest centre."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.operators import clustering
from slotwise.plans import jobs, network

Z = ("total_space_z", "forecast_2wk_z")


def check_valid(points: np.ndarray, labels: np.ndarray, k: int, tol: float = 1e-6):
    distinct = len({tuple(p) for p in points.tolist()})
    used = sorted(set(labels.tolist()))
    assert used == list(range(min(k, distinct)))
    centres = np.array([points[labels == c].mean(axis=0) for c in used])
    d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(points)), labels]
    assert np.all(own <= d2.min(axis=1) + tol)
    order = [tuple(c) for c in centres]
    assert order == sorted(order)


def test_segment_head_is_a_valid_clustering(spark, data_dir):
    rows = jobs.segment_head(spark, f"{data_dir}/sf0.01").collect()
    pts = np.array([[r["total_space_z"], r["forecast_2wk_z"]] for r in rows])
    check_valid(pts, np.array([r["cluster"] for r in rows]), 6)
    assert {r["merge_status"] for r in rows} == {"both"}


def test_planted_blobs_are_recovered(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[-5.0, -5.0], [0.0, 5.0], [5.0, -5.0]])
    pts = np.vstack([c + rng.normal(0, 0.3, size=(60, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "sku bigint, total_space_z double, forecast_2wk_z double")
    fitted = clustering.kmeans_fit(df, k=3).orderBy("cluster").collect()
    got = np.array([[r["centre_space_z"], r["centre_forecast_z"]] for r in fitted])
    assert np.allclose(got, centres[np.lexsort((centres[:, 1], centres[:, 0]))], atol=0.2)
    assert sum(r["members"] for r in fitted) == len(pts)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 1.0)],
                               "sku bigint, total_space_z double, forecast_2wk_z double")
    fitted = clustering.kmeans_fit(df, k=6).collect()
    assert len(fitted) == 2 and all(r["cost"] == 0.0 for r in fitted)


def test_elbow_cost_at_one_is_total_scatter(spark, data_dir):
    scaled = jobs.scaled_features(spark, f"{data_dir}/sf0.01")
    pts = np.array([[r[z] for z in Z] for r in scaled.collect()])
    rows = {r["k"]: r for r in clustering.kmeans_elbow(scaled, ks=(1, 2, 3)).collect()}
    scatter = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert rows[1]["cost"] == pytest.approx(scatter, rel=1e-9)
    assert rows[3]["cost"] <= rows[2]["cost"] <= rows[1]["cost"]


def test_key_as_a_feature_splits_by_key_range(spark):
    df = spark.createDataFrame([(1, 1.0, -1.0), (2, -1.0, 1.0), (1001, 1.0, -1.0), (1002, -1.0, 1.0)],
                               "sku bigint, total_space double, forecast_2wk double")
    plain = {r["sku"]: r["cluster"] for r in clustering.segment(df, k=2).collect()}
    keyed = {r["sku"]: r["cluster"] for r in clustering.segment(df, k=2, include_key=True).collect()}
    assert plain[1] == plain[1001] and plain[2] == plain[1002] and plain[1] != plain[2]
    assert keyed[1] == keyed[2] and keyed[1001] == keyed[1002] and keyed[1] != keyed[1001]


def test_every_site_gets_its_own_valid_fit(spark, data_dir):
    rows = network.segment_by_site(spark, f"{data_dir}/sf0.01").collect()
    sites = {r["site_number"] for r in rows}
    assert len(sites) > 3
    for site in sites:
        mine = [r for r in rows if r["site_number"] == site]
        pts = np.array([[r["total_space_z"], r["forecast_2wk_z"]] for r in mine])
        check_valid(pts, np.array([r["cluster"] for r in mine]), 6)


def test_pca_components_are_orthonormal_and_signed(spark, data_dir):
    scaled = jobs.scaled_features(spark, f"{data_dir}/sf0.01")
    out = clustering.pca_projection(scaled).collect()
    pts = np.array([[r[z] for z in Z] for r in scaled.collect()])
    centred = pts - pts.mean(axis=0)
    proj = np.array([[r["pc1"], r["pc2"]] for r in out])
    # Projections preserve total variance and are uncorrelated.
    assert np.allclose((proj ** 2).sum(), (centred ** 2).sum())
    assert abs((proj[:, 0] * proj[:, 1]).mean()) < 1e-9
    assert 0.5 <= out[0]["explained"] <= 1.0


def test_profile_rows_equal_the_profile_of_each_segment(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    labelled = jobs.segment_head(spark, base).checkpoint()
    profile = {r["cluster"]: r for r in clustering.cluster_profile(labelled).collect()}
    assert sum(r["usage_pct"] for r in profile.values()) == pytest.approx(100.0, abs=1e-9)
    assert sum(r["volume_pct"] for r in profile.values()) == pytest.approx(100.0, abs=1e-9)
    per = labelled.groupBy("cluster").agg(F.count("sku").alias("n")).collect()
    assert {r["cluster"]: r["n"] for r in per} == {c: r["sku_count"] for c, r in profile.items()}


def _brute_squared_silhouette(points):
    """Mean silhouette over every pair of (x, y, cluster) points, squared distances."""
    def d(p, q):
        return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2
    labels = {p[2] for p in points}
    scores = []
    for i, p in enumerate(points):
        own = [q for j, q in enumerate(points) if j != i and q[2] == p[2]]
        if not own:
            scores.append(0.0)
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in points if q[2] == c) / sum(1 for q in points if q[2] == c)
                for c in labels if c != p[2])
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_squared_silhouette_equals_brute_force(spark):
    # Repeated points, a singleton cluster and a NULL label (ignored).
    pts = [(0.0, 0.0, 0), (0.0, 0.0, 0), (1.0, 0.5, 0), (5.0, 5.0, 1), (6.0, 5.5, 1), (5.5, 7.0, 1),
           (-3.0, 2.0, 2), (9.0, -1.0, 3), (9.0, -1.0, 3)]
    df = spark.createDataFrame(pts + [(1.0, 1.0, None)], "total_space_z double, forecast_2wk_z double, cluster int")
    row = clustering.squared_silhouette(df).first()
    assert (row["points"], row["clusters"]) == (9, 4)
    assert row["silhouette"] == pytest.approx(_brute_squared_silhouette(pts), rel=1e-9)


def test_squared_silhouette_of_one_cluster_is_null(spark):
    df = spark.createDataFrame([(0.0, 1.0, 2), (3.0, 1.0, 2)], "total_space_z double, forecast_2wk_z double, cluster int")
    assert tuple(clustering.squared_silhouette(df).first()) == (2, 1, None)


def test_sweep_fits_are_settled_and_cheapen(spark):
    draw = random.Random(9)
    rows = [(k, draw.gauss(4 * (k % 5), 0.3), draw.gauss(3 * (k % 3), 0.3)) for k in range(300)]
    points = spark.createDataFrame(rows, "sku long, total_space_z double, forecast_2wk_z double")
    fits = clustering.fit_sweep(points, clustering.Z_FEATURES, range(1, 11))
    plane = np.array([r[1:] for r in rows])
    for k, (centres, cost) in fits.items():
        apart = ((plane[:, None] - np.array(centres)[None]) ** 2).sum(2)
        label = apart.argmin(1)
        assert len(centres) == k == len(set(label)) and cost == pytest.approx(apart.min(1).sum())
        assert all(np.allclose(plane[label == i].mean(0), c, atol=1e-6) for i, c in enumerate(centres))
    assert fits[1][1] == pytest.approx(((plane - plane.mean(0)) ** 2).sum())
    assert fits[10][1] < fits[5][1] < fits[1][1]


def test_sweep_of_few_distinct_points(spark):
    schema = "sku long, total_space_z double, forecast_2wk_z double"
    rows = [(k, float(k % 3), 0.0) for k in range(30)]
    found = {r["k"]: (r["centres"], r["cost"]) for r in clustering.kmeans_elbow(spark.createDataFrame(rows, schema)).collect()}
    assert found[2][0] == 2 and found[2][1] > 0
    assert all(found[k] == (3, pytest.approx(0)) for k in range(3, 11))
    none = clustering.kmeans_elbow(spark.createDataFrame([], schema)).collect()
    assert [(r["centres"], r["cost"]) for r in none] == [(0, 0.0)] * 10
