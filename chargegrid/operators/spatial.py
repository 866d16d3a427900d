"""Spatial joins: zones, the candidate lattice, radius pairs and nearest chargers.

All searches are equi-joins on cell keys (see :mod:`chargegrid.functions.geo`)
followed by an exact test, never a nested loop over all pairs. Co-located
points are collapsed into weighted sites before a join, so a place holding
many points costs one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions import round_half_even
from chargegrid.functions.geo import EARTH_RADIUS_M, CellGrid, haversine_m

# The city's bounding box and lattice step for candidate sites, in degrees.
CITY_BBOX = {"lat_start": 48.815, "lat_stop": 48.905, "lon_start": 2.22, "lon_stop": 2.47}
GRID_STEP = 0.003

POLYGONS_TYPE = "array<array<array<array<double>>>>"
_POLYGON_TYPE = "array<array<array<double>>>"

# Sites of one cell that one task of a radius search takes, about.
CELL_ROWS = 5_000
# Cells for the nearest charger: a cell of a level has 8 x 8 cells of the next. The finest are some 600 m wide.
PYRAMID_LEVELS = 5
PYRAMID_SPLIT = 8
PYRAMID_CELL_DEG = 22.5 / PYRAMID_SPLIT ** (PYRAMID_LEVELS - 1)


def load_zones(features: DataFrame) -> DataFrame:
    """One row per zone feature: district, feature order, type and polygons.

    ``polygons`` is a list of polygons, each a list of rings (outer first,
    then holes), each a list of ``[lon, lat]`` pairs; a Polygon is wrapped as
    a one-element MultiPolygon. Unreadable coordinate text gives NULL.
    """
    coords = F.col("geometry.coordinates")
    gtype = F.col("geometry.type")
    polygons = F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON_TYPE))).when(
        gtype == "MultiPolygon", F.from_json(coords, POLYGONS_TYPE)
    )
    polygons = F.when(F.array_contains(F.transform(polygons, lambda p: p.isNull()), True), F.lit(None)).otherwise(
        polygons
    )
    return features.select(
        F.col("properties.c_ar").alias("district"),
        "feature_index",
        gtype.alias("geometry_type"),
        polygons.cast(POLYGONS_TYPE).alias("polygons"),
    )


def _axis(start: float, stop: float, step: float) -> tuple[int, float]:
    """Count and spacing of ``start + i * ((start + step) - start)`` values."""
    return math.ceil((stop - start) / step), (start + step) - start


def candidate_grid(spark: SparkSession, bbox: dict | None = None, step: float = GRID_STEP) -> DataFrame:
    """Regular lattice of candidate sites over a bounding box.

    Each axis has ``ceil((stop - start) / step)`` values ``start + i * d``
    with ``d = (start + step) - start`` in doubles, the same values as a
    NumPy ``arange``. Rows are generated by ``spark.range`` across tasks.
    """
    b = bbox or CITY_BBOX
    n_lat, d_lat = _axis(b["lat_start"], b["lat_stop"], step)
    n_lon, d_lon = _axis(b["lon_start"], b["lon_stop"], step)
    ids = spark.range(n_lat * n_lon)
    i_lat = (F.col("id") / n_lon).cast("int")
    i_lon = (F.col("id") % n_lon).cast("int")
    return ids.select(i_lat.alias("i_lat"), i_lon.alias("i_lon")).select(
        "i_lat",
        "i_lon",
        (F.lit(b["lat_start"]) + F.col("i_lat").cast("double") * F.lit(d_lat)).alias("lat"),
        (F.lit(b["lon_start"]) + F.col("i_lon").cast("double") * F.lit(d_lon)).alias("lon"),
    )


# Even-odd ray casting on one ring R for the point (px, py), and the exact
# on-edge test; edge i joins vertex i to vertex (i + 1) mod n, which also
# closes an unclosed ring.
_CROSSES = """aggregate(sequence(0, size(__RING__) - 1), false, (acc, i) -> acc != (
    ((__RING__[i][1] > __PY__) != (__RING__[(i + 1) % size(__RING__)][1] > __PY__)) AND
    (__PX__ < try_divide((__RING__[(i + 1) % size(__RING__)][0] - __RING__[i][0]) * (__PY__ - __RING__[i][1]),
                     __RING__[(i + 1) % size(__RING__)][1] - __RING__[i][1]) + __RING__[i][0])))"""
_ON_EDGE = """exists(sequence(0, size(__RING__) - 1), i ->
    (__RING__[(i + 1) % size(__RING__)][0] - __RING__[i][0]) * (__PY__ - __RING__[i][1])
      - (__RING__[(i + 1) % size(__RING__)][1] - __RING__[i][1]) * (__PX__ - __RING__[i][0]) = 0
    AND __PX__ BETWEEN least(__RING__[i][0], __RING__[(i + 1) % size(__RING__)][0]) AND greatest(__RING__[i][0], __RING__[(i + 1) % size(__RING__)][0])
    AND __PY__ BETWEEN least(__RING__[i][1], __RING__[(i + 1) % size(__RING__)][1]) AND greatest(__RING__[i][1], __RING__[(i + 1) % size(__RING__)][1]))"""


def _strictly_inside(ring: str) -> str:
    return f"({_CROSSES.replace('__RING__', ring)} AND NOT {_ON_EDGE.replace('__RING__', ring)})"


def _outside_hole(ring: str) -> str:
    return f"(NOT {_CROSSES.replace('__RING__', ring)} AND NOT {_ON_EDGE.replace('__RING__', ring)})"


def contains_expr(polygons: str, lon: str, lat: str) -> F.Column:
    """Whether a MultiPolygon strictly contains the point (edges excluded)."""
    body = (
        f"exists({polygons}, poly -> {_strictly_inside('poly[0]')} AND "
        f"forall(slice(poly, 2, size(poly) - 1), hole -> {_outside_hole('hole')}))"
    )
    return F.expr(body.replace("__PX__", lon).replace("__PY__", lat))


def _zone_cells(zones: DataFrame, cell_deg: float) -> DataFrame:
    """Zones exploded to the coarse cells their bounding box covers."""
    pts = F.flatten(F.flatten(F.col("polygons")))
    lons, lats = F.transform(pts, lambda p: p[0]), F.transform(pts, lambda p: p[1])
    boxed = zones.where(F.col("polygons").isNotNull()).select(
        "district",
        "feature_index",
        "polygons",
        F.floor(F.array_min(lats) / cell_deg).alias("y0"),
        F.floor(F.array_max(lats) / cell_deg).alias("y1"),
        F.floor(F.array_min(lons) / cell_deg).alias("x0"),
        F.floor(F.array_max(lons) / cell_deg).alias("x1"),
    )
    return boxed.select(
        "district",
        "feature_index",
        "polygons",
        F.explode(F.sequence("y0", "y1")).alias("cy"),
        F.col("x0"),
        F.col("x1"),
    ).select("district", "feature_index", "polygons", "cy", F.explode(F.sequence("x0", "x1")).alias("cx"))


def point_in_zone(points: DataFrame, zones: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Each point with the district of the first zone that strictly contains it.

    Points in no zone are dropped. Candidate (point, zone) pairs come from an
    equi-join on coarse cells covering each zone's bounding box; the exact
    test then runs only on those pairs. Among zones containing a point the
    lowest ``feature_index`` wins.
    """
    cells = _zone_cells(zones, cell_deg)
    keyed = points.withColumn("cy", F.floor(F.col("lat") / cell_deg)).withColumn(
        "cx", F.floor(F.col("lon") / cell_deg)
    )
    pairs = keyed.join(cells, ["cy", "cx"]).where(contains_expr("polygons", "lon", "lat"))
    keys = [c for c in points.columns]
    best = pairs.groupBy(*keys).agg(F.min(F.struct("feature_index", "district")).alias("_z"))
    return best.select(*keys, F.col("_z.district").alias("district"))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pairs_within(
    query: DataFrame,
    sites: DataFrame,
    radius_m: float,
    q: tuple[str, str] = ("lat", "lon"),
    s: tuple[str, str] = ("s_lat", "s_lon"),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """All (query row, site row) pairs at most ``radius_m`` apart, with ``distance_m``.

    The query side is exploded to the few cells that can hold a match and
    equi-joined with the sites' own cell; the exact haversine filter follows.
    A cell of more than ``cell_rows`` sites is shared out between tasks.
    """
    grid = CellGrid(radius_m)
    # Distance tests are the costly part: both sides are hash-partitioned on
    # the cell key into the session's shuffle partitions, so the join needs
    # no further exchange and keeps that parallelism even for small inputs.
    n = shuffle_partitions(query.sparkSession)
    cell = ["band", "cell"]
    sk = sites.select("*", grid.band(s[0]).alias("band")).withColumn("cell", grid.cell(F.col("band"), s[1]))
    # Sites of a crowded cell are dealt to several parts, and queries go to each of them.
    crowded = sk.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    sk = sk.join(crowded, cell, "left").withColumn("part", F.pmod(F.xxhash64(*s), parts).cast("int")).drop("parts")
    qk = query.select("*", F.inline(grid.neighbour_keys(*q))).join(crowded, cell, "left")
    qk = qk.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    joined = qk.repartition(n, *cell, "part").join(sk.repartition(n, *cell, "part"), [*cell, "part"]).drop(*cell, "part")
    dist = haversine_m(q[0], q[1], s[0], s[1])
    return joined.withColumn("distance_m", dist).where(F.col("distance_m") <= radius_m)


def charger_sites(chargers: DataFrame, *extra: str) -> DataFrame:
    """Distinct charger locations (and ``extra`` columns) with their point count."""
    return chargers.groupBy(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), *extra).agg(
        F.count(F.lit(1)).alias("weight")
    )


def _pyramid_cell(lat: F.Column, lon: F.Column, level: int) -> list[F.Column]:
    """Row and column of a point's cell; a cell has ``PYRAMID_SPLIT`` squared cells of the next level."""
    finest = [F.floor((x + turn) / PYRAMID_CELL_DEG).cast("long") for x, turn in ((lat, 90.0), (lon, 180.0))]
    shrink = PYRAMID_SPLIT ** (PYRAMID_LEVELS - 1 - level)
    return [F.floor(x / shrink).cast("long") for x in finest]


def nearest_distance(points: DataFrame, keys: Sequence[str], chargers: DataFrame) -> DataFrame:
    """Exact distance in metres from each point to its nearest charger.

    Chargers are found through a pyramid of occupied cells. Each cell shows
    one of its chargers. No charger of a cell can be nearer than that one by
    more than the cell's extent, so from level to level a point goes on only
    to the parts of cells that may hold its nearest charger. A cell has at
    most 64 parts, however many chargers lie there, and the coarsest level
    has 128 cells for the whole earth.

    ``keys`` tell points apart. Points are never dropped: with no charger at
    all, or no coordinates, the distance is NULL.
    """
    keys = list(keys)
    lat, lon = F.col("lat"), F.col("lon")
    sites = chargers.where(lat.isNotNull() & lon.isNotNull()).select(lat, lon).distinct()

    def cells(level: int) -> DataFrame:
        row, column = _pyramid_cell(lat, lon, level)
        shown = sites.groupBy(row.alias("row"), column.alias("column")).agg(F.min(F.struct("lat", "lon")).alias("site"))
        return shown.select("row", "column", F.col("site.lat").alias("s_lat"), F.col("site.lon").alias("s_lon"))

    top = cells(0).agg(F.collect_list(F.struct("row", "column", "s_lat", "s_lon"))).scalar()
    distance = haversine_m("lat", "lon", "s_lat", "s_lon")
    near = points.select(*keys, "lat", "lon", F.inline(top)).withColumn("distance_m", distance)
    for level in range(PYRAMID_LEVELS):
        # Going along a meridian and then a parallel, no two points of a cell are farther apart.
        extent = 2 * EARTH_RADIUS_M * math.radians(PYRAMID_CELL_DEG) * PYRAMID_SPLIT ** (PYRAMID_LEVELS - 1 - level)
        least = F.min("distance_m").over(Window.partitionBy(*keys))
        near = near.withColumn("least", least).where(F.col("distance_m") - 1.001 * extent <= F.col("least"))
        if level + 1 < PYRAMID_LEVELS:
            parts = cells(level + 1)
            above = [F.floor(F.col(name) / PYRAMID_SPLIT).cast("long") for name in ("row", "column")]
        else:
            parts = sites.select(lat.alias("s_lat"), lon.alias("s_lon"))
            parts = parts.withColumns(dict(zip(("row", "column"), _pyramid_cell(F.col("s_lat"), F.col("s_lon"), level), strict=True)))
            above = [F.col("row"), F.col("column")]
        parts = parts.select("row", "column", "s_lat", "s_lon", above[0].alias("row_above"), above[1].alias("column_above"))
        held = near.select(*keys, "lat", "lon", F.col("row").alias("row_above"), F.col("column").alias("column_above"))
        near = held.join(parts, ["row_above", "column_above"]).withColumn("distance_m", distance)
    return points.join(near.groupBy(*keys).agg(F.min("distance_m").alias("distance_m")), keys, "left")


def nearest_charger_distance(grid_in_zone: DataFrame, chargers: DataFrame) -> DataFrame:
    """Distance (whole metres, halves to even) from each grid point to the nearest charger."""
    near = nearest_distance(grid_in_zone, ["i_lat", "i_lon"], chargers)
    return near.select("i_lat", "i_lon", "district", round_half_even("distance_m", 0).alias("distance_m"))


def radius_neighbours(chargers: DataFrame, eps_m: float = 300.0) -> DataFrame:
    """Every ordered pair of chargers within ``eps_m``, each point with itself too.

    The output is all the pairs, so its size is what the definition asks for:
    it grows with the number of chargers times those around each. Pairs are
    therefore made in the last step, and nothing but single chargers is
    shuffled before.
    """
    a = chargers.select(F.col("point_id").alias("point_a"), "lat", "lon")
    b = chargers.select(F.col("point_id").alias("point_b"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    return pairs_within(a, b, eps_m).select("point_a", "point_b", round_half_even("distance_m", 2).alias("distance_m"))


def chargers_within_radius(grid_in_zone: DataFrame, chargers: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per grid point, chargers and distinct stations within ``radius_m`` (inclusive)."""
    sites = charger_sites(chargers, "station_id")
    near = pairs_within(grid_in_zone.select("i_lat", "i_lon", "lat", "lon"), sites, radius_m)
    agg = near.groupBy("i_lat", "i_lon").agg(
        F.sum("weight").alias("chargers"), F.countDistinct("station_id").alias("stations")
    )
    out = grid_in_zone.select("i_lat", "i_lon", "district").join(agg, ["i_lat", "i_lon"], "left")
    return out.select(
        "i_lat",
        "i_lon",
        "district",
        F.coalesce("chargers", F.lit(0)).cast("long").alias("chargers"),
        F.coalesce("stations", F.lit(0)).cast("long").alias("stations"),
    )


def coverage_gaps(distances: DataFrame, gap_m: float = 500.0) -> DataFrame:
    """Per district, the share of grid points at least ``gap_m`` from any charger."""
    d = F.col("distance_m")
    agg = distances.groupBy("district").agg(
        F.count(F.lit(1)).alias("grid_points"),
        F.count_if(d.isNull() | (d >= gap_m)).alias("gap_points"),
        F.max(d).alias("max_distance_m"),
    )
    share = round_half_even(F.col("gap_points") / F.col("grid_points"), 3)
    return agg.select("district", "grid_points", "gap_points", share.alias("gap_share"), "max_distance_m")
