"""Spatial jobs against brute-force versions of their definitions."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.operators import spatial as sp
from chargegrid.plans import common as c
from chargegrid.plans import siting
from tests import brute


def _grid(spark):
    return {(r.i_lat, r.i_lon): (r.lat, r.lon) for r in sp.candidate_grid(spark).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_point_in_zone_matches_ray_casting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = c.tables(spark, data_dir).district_zones().collect()
    parsed = []
    for z in sorted(zones, key=lambda z: z.feature_index):
        coords = json.loads(z.geometry.coordinates)
        polys = [coords] if z.geometry.type == "Polygon" else coords
        parsed.append((z.properties.c_ar, polys))
    expected = {}
    for key, (lat, lon) in _grid(spark).items():
        for district, polys in parsed:
            if brute.contains(polys, lon, lat):
                expected[key] = district
                break
    got = {(r.i_lat, r.i_lon): r.district for r in siting.point_in_zone(spark, data_dir).collect()}
    assert got == expected


def test_point_in_zone_edges_holes_and_overlaps(spark):
    # Made-up zones: a square with a hole, and a second square overlapping it.
    square = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    other = [[[3.0, 3.0], [6.0, 3.0], [6.0, 6.0], [3.0, 6.0], [3.0, 3.0]]]
    zones = spark.createDataFrame(
        [(1, 0, "Polygon", [square]), (2, 1, "MultiPolygon", [other])],
        "district int, feature_index int, geometry_type string, polygons array<array<array<array<double>>>>",
    )
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 2.0, 1.5), (4, 0.0, 2.0), (5, 3.5, 3.5), (6, 5.0, 5.0), (7, 9.0, 9.0), (8, 1.0, 3.0)],
        "id int, lat double, lon double",
    )
    got = {r.id: r.district for r in sp.point_in_zone(pts, zones, cell_deg=1.0).collect()}
    # 2 lies in the hole, 3 on the hole's edge, 4 on the outer edge, 7 outside;
    # 5 is in both zones and takes the first one.
    assert got == {1: 1, 5: 1, 6: 2, 8: 1}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_nearest_charger_distance_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chargers = c.chargers(c.tables(spark, data_dir)).select("lat", "lon").collect()
    clat = np.array([r.lat for r in chargers])
    clon = np.array([r.lon for r in chargers])
    grid = siting.point_in_zone(spark, data_dir).collect()
    got = {(r.i_lat, r.i_lon): r.distance_m for r in siting.nearest_charger_distance(spark, data_dir).collect()}
    assert len(got) == len(grid)
    for g in grid:
        want = float(np.rint(brute.haversine(g.lat, g.lon, clat, clon).min()))
        assert got[(g.i_lat, g.i_lon)] == want


def test_nearest_distance_without_chargers_is_null(spark):
    pts = spark.createDataFrame([(1, 48.85, 2.35)], "id int, lat double, lon double")
    none = spark.createDataFrame([], "lat double, lon double")
    assert sp.nearest_distance(pts, ["id"], none).collect()[0].distance_m is None


def test_nearest_distance_far_and_across_antimeridian(spark):
    pts = spark.createDataFrame([(1, 0.0, 179.999), (2, 89.9, 0.0), (3, -45.0, 10.0)], "id int, lat double, lon double")
    chargers = spark.createDataFrame([(0.0, -179.999), (89.9, 180.0)], "lat double, lon double")
    got = {r.id: r.distance_m for r in sp.nearest_distance(pts, ["id"], chargers).collect()}
    for pid, lat, lon in [(1, 0.0, 179.999), (2, 89.9, 0.0), (3, -45.0, 10.0)]:
        want = brute.haversine(lat, lon, np.array([0.0, 89.9]), np.array([-179.999, 180.0])).min()
        assert got[pid] == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_radius_neighbours_equals_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pts = c.chargers(c.tables(spark, data_dir)).select("point_id", "lat", "lon").collect()
    ids = [p.point_id for p in pts]
    lat = np.array([p.lat for p in pts])
    lon = np.array([p.lon for p in pts])
    d = brute.haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    want = {(ids[i], ids[j]) for i, j in zip(*np.nonzero(d <= 300.0))}
    rows = siting.radius_neighbours(spark, data_dir).collect()
    got = {(r.point_a, r.point_b) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    assert all((b, a) in got for a, b in got)


def test_chargers_within_radius_counts(spark, sf0001):
    t = c.tables(spark, sf0001)
    ch = c.chargers(t).select("lat", "lon", "station_id").collect()
    clat = np.array([r.lat for r in ch])
    clon = np.array([r.lon for r in ch])
    st = np.array([r.station_id for r in ch], dtype=object)
    got = {(r.i_lat, r.i_lon): (r.chargers, r.stations) for r in siting.chargers_within_radius(spark, sf0001).collect()}
    for g in siting.point_in_zone(spark, sf0001).collect():
        near = brute.haversine(g.lat, g.lon, clat, clon) <= 500.0
        assert got[(g.i_lat, g.i_lon)] == (int(near.sum()), len(set(st[near])))


def test_cell_keys_cover_every_pair_within_radius(spark):
    rng = np.random.default_rng(5)
    lat = np.concatenate([rng.uniform(-89.99, 89.99, 300), rng.uniform(88.0, 89.999, 50)])
    lon = np.concatenate([rng.uniform(-180, 180, 300), rng.uniform(-180, 180, 50)])
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))]
    q = spark.createDataFrame(rows, "qid int, lat double, lon double")
    s = q.select(F.col("qid").alias("sid"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    radius = 400_000.0
    got = {(r.qid, r.sid) for r in sp.pairs_within(q, s, radius).collect()}
    d = brute.haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(d <= radius))}
    assert got == want


def test_a_crowded_cell_is_shared_between_tasks(spark):
    rng = np.random.default_rng(6)
    place = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(48.85 + rng.uniform(0, 1e-3, 400), 2.35 + rng.uniform(0, 1e-3, 400)))]
    q = spark.createDataFrame(place[:50], "qid int, lat double, lon double")
    s = spark.createDataFrame(place, "sid int, s_lat double, s_lon double")
    pairs = sp.pairs_within(q, s, 500.0, cell_rows=20)
    assert pairs.select("qid", "sid").distinct().count() == pairs.count() == 50 * 400
    assert pairs.select(F.spark_partition_id()).distinct().count() > 3


def test_no_pairs_of_chargers_are_shuffled(spark):
    rows = [(str(i), 48.85 + i % 7 * 1e-4, 2.35) for i in range(60)]
    pairs = sp.radius_neighbours(spark.createDataFrame(rows, "point_id string, lat double, lon double"))
    assert pairs.count() == 60 * 60
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [at for at, line in enumerate(plan) if "Join Inner" in line]
    # The one inner join makes the pairs, and all that is dealt out anew lies below it.
    assert len(joins) == 1
    assert all(at > joins[0] for at, line in enumerate(plan) if "Repartition" in line or "Aggregate" in line)
