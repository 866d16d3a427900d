"""Sums of distances to whole clusters: right everywhere on earth, and without all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.operators import clustering as cl
from chargegrid.operators import distance_sums as ds
from tests import brute


def test_silhouette_of_clusters_all_over_the_earth(spark):
    # Made-up clusters: across the antimeridian, around a pole, on the other side of the earth, and with odd coordinates.
    rng = np.random.default_rng(3)
    middles = {"a": (0.0, 180.0, 0.5), "b": (89.9, 10.0, 2.0), "c": (0.3, 0.2, 0.5), "d": (48.8, 2.3, 5.0), "e": (91.0, 200.0, 0.5)}
    rows = [
        (f"{name}{i}", name, float(lat + rng.normal(0, wide / 9)), float(lon + rng.normal(0, wide)))
        for name, (lat, lon, wide) in middles.items()
        for i in range(60)
    ]
    table = spark.createDataFrame(rows, "point_id string, label string, lat double, lon double")
    want = brute.silhouette({r[0]: (r[1], True) for r in rows}, {r[0]: (r[2], r[3]) for r in rows})
    for cell_sites in (2, 30, 1000):
        got = cl.silhouette_of_sample(table.select("point_id", "label"), table, tile_sites=cell_sites).first()
        assert got.silhouette == pytest.approx(want, abs=1e-9)
        assert got.sample_points == len(rows)


def test_distances_looked_at_grow_with_the_sites_and_not_their_square(spark, monkeypatch):
    looked_at = []
    chords = ds._squared_chords
    monkeypatch.setattr(ds, "_squared_chords", lambda a, b: looked_at.append(a.shape[1] * b.shape[1]) or chords(a, b))

    def distances(n: int) -> int:
        rng = np.random.default_rng(4)
        place = [(str(i % 2), float(48.8 + i % 2 / 10 + x / 20), float(2.2 + y / 5), 1) for i, (x, y) in enumerate(rng.random((n, 2)))]
        sites = spark.createDataFrame(place, "label string, lat double, lon double, weight long")
        level = ds.cell_level(sites)
        sites = sites.withColumn("key", F.xxhash64("label", *ds.row_and_column(level)))
        clusters = ds.ClusterCells(ds.cell_moments(sites, level).toPandas(), level)
        rows = sites.toPandas()
        looked_at.clear()
        found = clusters.silhouettes(rows[["key", "lat", "lon"]], rows.rename(columns={"lat": "s_lat", "lon": "s_lon"}))
        assert np.isfinite(found).all()
        return sum(looked_at)

    assert distances(64_000) < 8 * distances(16_000)


def test_the_table_of_cells_stays_small_however_many_sites_there_are(spark, monkeypatch):
    monkeypatch.setattr(ds, "MAX_CELLS", 500)
    grid = spark.range(200_000).selectExpr("48.8 + id % 400 / 4000 lat", "2.2 + floor(id / 400) / 2500 lon")
    level = ds.cell_level(grid, cell_sites=1)
    assert 100 < grid.select(*ds.row_and_column(level)).distinct().count() < 600
