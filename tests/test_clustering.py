"""Density clustering and silhouette against brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargegrid.operators import clustering as cl
from chargegrid.plans import clustering
from chargegrid.plans import common as c
from tests import brute


def _points(spark, data_dir):
    return c.chargers(c.tables(spark, data_dir)).select("point_id", "lat", "lon")


@pytest.mark.parametrize("folder,eps,min_samples", [("sf0001", 300.0, 2), ("odd", 300.0, 2), ("odd", 955.65, 5)])
def test_dbscan_matches_definition(spark, request, folder, eps, min_samples):
    pts = _points(spark, request.getfixturevalue(folder)).collect()
    want = brute.dbscan([p.point_id for p in pts], [p.lat for p in pts], [p.lon for p in pts], eps, min_samples)
    got = {r.point_id: (r.label, r.is_core) for r in cl.dbscan(_points(spark, request.getfixturevalue(folder)), eps, min_samples).collect()}
    assert got == want


def test_dbscan_small_cases(spark):
    # Made-up points: two co-located chargers, a chain crossing many cells,
    # a border point between two clusters, and a lone point.
    rows = [
        ("a1", 48.80, 2.30), ("a2", 48.80, 2.30),
        ("c0", 48.90, 2.30), ("c1", 48.9025, 2.30), ("c2", 48.905, 2.30), ("c3", 48.9075, 2.30), ("c4", 48.91, 2.30),
        ("l1", 48.70, 2.00), ("l2", 48.70, 2.0035), ("b", 48.70, 2.0070), ("r1", 48.70, 2.0105), ("r2", 48.70, 2.0140),
        ("solo", 40.0, 3.0),
    ]
    pts = spark.createDataFrame(rows, "point_id string, lat double, lon double")
    got = {r.point_id: (r.label, r.is_core) for r in cl.dbscan(pts, 300.0, 3).collect()}
    want = brute.dbscan([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], 300.0, 3)
    assert got == want
    assert got["solo"] == ("-1", False)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_silhouette_matches_definition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pts = _points(spark, data_dir)
    labels = cl.dbscan(pts, 300.0, 2).checkpoint()
    coords = {r.point_id: (r.lat, r.lon) for r in pts.collect()}
    lab = {r.point_id: (r.label, r.is_core) for r in labels.collect()}
    want = brute.silhouette(lab, coords)
    got = cl.silhouette(labels, pts).collect()[0].silhouette
    assert got == pytest.approx(want, abs=1e-9)
    small = cl.silhouette_of_sample(labels, pts, tile_sites=7).collect()[0].silhouette
    assert small == pytest.approx(want, abs=1e-9)


def test_silhouette_degenerate_is_null(spark):
    pts = spark.createDataFrame([("a", 48.8, 2.3), ("b", 48.8, 2.3), ("c", 10.0, 10.0)], "point_id string, lat double, lon double")
    labels = cl.dbscan(pts, 300.0, 2)
    assert cl.silhouette(labels, pts).collect()[0].silhouette is None


def test_approx_silhouette_close_to_exact(spark, odd):
    pts = _points(spark, odd)
    labels = cl.dbscan(pts, 300.0, 2).checkpoint()
    exact = cl.silhouette(labels, pts).collect()[0].silhouette
    est = cl.approx_silhouette(labels, pts, min_sample=300).collect()[0]
    assert est.sample_points == 300
    assert abs(est.silhouette_est - exact) <= 0.02 * 3
    full = cl.approx_silhouette(labels, pts).collect()[0]
    assert full.silhouette_est == pytest.approx(exact, abs=1e-9)


def test_champion_rule(spark):
    runs = spark.createDataFrame(
        [
            (1, "m", 1, None), (2, "m", 2, 0.5), (3, "m", 3, 0.5), (4, "m", 4, 0.7), (5, "m", 5, None),
            (6, "M", 1, 0.2), (7, "M", 2, 0.1),
        ],
        "run_id long, model string, version int, silhouette double",
    )
    got = {r.run_id: (r.promoted, r.champion_silhouette, r.is_current) for r in cl.champion_runs(runs).collect()}
    assert got == {
        1: (True, None, False), 2: (True, 0.5, False), 3: (False, 0.5, False), 4: (True, 0.7, True),
        5: (False, 0.7, False), 6: (True, 0.2, True), 7: (False, 0.2, False),
    }


def test_evaluate_clusterings_versions_and_summary(spark, sf0001, store_dir):
    out = clustering.evaluate_clusterings(spark, sf0001, store_dir=store_dir).collect()
    runs = c.tables(spark, sf0001).cluster_runs()
    top = {r.model: r.v for r in runs.groupBy("model").agg(F.max("version").alias("v")).collect()}
    summary = clustering.cluster_summary(spark, sf0001).collect()[0]
    by_model = {r.model: r for r in out}
    assert set(by_model) == {"dbscan_paris", "DBSCAN_paris"}
    for r in out:
        assert r.version == top.get(r.model, 0) + 1
    first = by_model["dbscan_paris"]
    assert (first.n_points, first.clusters, first.noise_points) == (summary.n_points, summary.clusters, summary.noise_points)


def test_evaluations_with_other_settings_are_all_kept(spark, sf0001, store_dir):
    landed = c.tables(spark, sf0001).cluster_runs()
    one, two = (("dbscan_paris", 300.0, 2),), (("dbscan_paris", 500.0, 2),)
    for presets in (one, two, two):
        clustering.evaluate_clusterings(spark, sf0001, store_dir=store_dir, presets=presets)
    runs = c.store(spark, store_dir, sf0001).read("cluster_runs").join(landed, "run_id", "left_anti").orderBy("run_id").collect()
    assert [r.eps_m for r in runs] == [300.0, 500.0]
    assert runs[1].version == runs[0].version + 1
