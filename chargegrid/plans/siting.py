"""Jobs locating coverage gaps and ranking sites for new chargers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import metrics
from chargegrid.operators import siting as si
from chargegrid.operators import spatial as sp
from chargegrid.operators.forecast import deficit_projection
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import FEEDS, PRESSURE, SITING, VEHICLES, clustering_ctes, haversine_sql, with_ctes
from chargegrid.sources import RawTables


def _grid_in_zone(spark: SparkSession, t: RawTables) -> DataFrame:
    zones = sp.load_zones(t.district_zones())
    return sp.point_in_zone(sp.candidate_grid(spark), zones)


def _distances(spark: SparkSession, t: RawTables, points: DataFrame | None = None) -> DataFrame:
    grid = _grid_in_zone(spark, t)
    points = points if points is not None else c.materialised_places(t)
    near = sp.nearest_charger_distance(grid, c.usable_chargers(points))
    return near.join(grid.select("i_lat", "i_lon", "lat", "lon"), ["i_lat", "i_lon"])


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """District zones as nested coordinate arrays, one row per feature."""
    return sp.load_zones(c.tables(spark, data_dir).district_zones())


def point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice points with the district zone that strictly contains them."""
    return _grid_in_zone(spark, c.tables(spark, data_dir))


def nearest_charger_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each in-zone lattice point to the nearest charger."""
    return _distances(spark, c.tables(spark, data_dir)).select("i_lat", "i_lon", "district", "distance_m")


def radius_neighbours(spark: SparkSession, data_dir: str, eps_m: float = 300.0) -> DataFrame:
    """All ordered pairs of chargers within ``eps_m`` metres."""
    return sp.radius_neighbours(c.usable_chargers(c.materialised_places(c.tables(spark, data_dir))), eps_m)


def chargers_within_radius(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Chargers and stations within walking distance of each lattice point."""
    t = c.tables(spark, data_dir)
    points = c.usable_chargers(c.materialised_places(t))
    return sp.chargers_within_radius(_grid_in_zone(spark, t), points, radius_m)


def coverage_gaps(spark: SparkSession, data_dir: str, gap_m: float = 500.0) -> DataFrame:
    """Share of each district's lattice points at least ``gap_m`` from a charger."""
    return sp.coverage_gaps(_distances(spark, c.tables(spark, data_dir)), gap_m)


def _candidates(spark, t, eps_m=si.DEFAULT_EPS_M, max_m=si.DEFAULT_MAX_M) -> DataFrame:
    points = c.materialised_places(t)
    pressure = metrics.district_pressure(points, c.vehicles(t))
    return si.candidate_sites(_distances(spark, t, points), pressure, eps_m, max_m)


def candidate_sites(
    spark: SparkSession, data_dir: str, eps_m: float = si.DEFAULT_EPS_M, max_m: float = si.DEFAULT_MAX_M
) -> DataFrame:
    """Lattice points in the coverage-gap band, with their district's pressure."""
    return _candidates(spark, c.tables(spark, data_dir), eps_m, max_m)


def priority_score(spark: SparkSession, data_dir: str, weight: float = si.DEFAULT_WEIGHT) -> DataFrame:
    """Candidate sites scored by coverage gap and district pressure."""
    scored = si.priority_score(_candidates(spark, c.tables(spark, data_dir)), weight)
    return scored.select("i_lat", "i_lon", "district", "distance_m", "pression", "coverage", "demand", "score")


def top_sites(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` best-scored candidate sites."""
    scored = si.priority_score(_candidates(spark, c.tables(spark, data_dir)))
    return si.top_sites(scored, k).select("rank", "i_lat", "i_lon", "lat", "lon", "district", "distance_m", "score")


def candidates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: scored candidates, mean score and largest gap."""
    return si.candidates_by_district(si.priority_score(_candidates(spark, c.tables(spark, data_dir))))


def most_underserved_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidate sites and the district holding the most."""
    return si.most_underserved_district(_candidates(spark, c.tables(spark, data_dir)))


def recommend_sites(
    spark: SparkSession,
    data_dir: str,
    weight: float = si.DEFAULT_WEIGHT,
    k: int = 100,
    use_champion: bool = False,
    model: str | None = None,
    max_m: float = si.DEFAULT_MAX_M,
) -> DataFrame:
    """End-to-end siting: lattice, zones, nearest charger, gap band, score, top ``k``.

    With ``use_champion`` the gap band starts at the ``eps_m`` of the current
    champion clustering run (of ``model`` when given), else at 300 m.
    """
    t = c.tables(spark, data_dir)
    eps = si.champion_eps(t.cluster_runs() if use_champion else None, model)
    scored = si.priority_score(_candidates(spark, t, eps, max_m), weight)
    return si.top_sites(scored, k).select(
        "rank", "lat", "lon", "district", "distance_m", "pression", "coverage", "demand", "score"
    )


def candidate_sites_by_scenario(
    spark: SparkSession, data_dir: str, scenario: str = "central", horizon: int = 3, weight: float = si.DEFAULT_WEIGHT
) -> DataFrame:
    """Candidate sites scored for the demand that a growth scenario projects instead of today's."""
    t = c.tables(spark, data_dir)
    points = c.materialised_places(t)
    pressure = metrics.district_pressure(points, c.vehicles(t)).checkpoint()
    projection = deficit_projection(pressure).where((F.col("scenario") == scenario) & (F.col("horizon_years") == horizon))
    return si.scenario_score(si.candidate_sites(_distances(spark, t, points), pressure).checkpoint(), projection, weight)


def installation_plan(spark: SparkSession, data_dir: str, reach_m: float = si.DEFAULT_EPS_M) -> DataFrame:
    """In which order to build new sites, each for places that the earlier ones leave in a gap."""
    return si.installation_plan(si.priority_score(_candidates(spark, c.tables(spark, data_dir))), reach_m)


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.
_SITING = with_ctes(FEEDS, VEHICLES, PRESSURE, SITING)

REFERENCE_SQL = {
    "load_zones": _SITING + "SELECT district, feature_index, geometry_type, polygons FROM zones",
    "point_in_zone": _SITING + "SELECT * FROM in_zone",
    "nearest_charger_distance": _SITING + "SELECT i_lat, i_lon, district, distance_m FROM nearest",
    "chargers_within_radius": _SITING + """
SELECT g.i_lat, g.i_lon, g.district,
       count(c.point_id) AS chargers, count(DISTINCT c.station_id) AS stations
FROM in_zone g LEFT JOIN site_chargers c ON """ + haversine_sql("g.lat", "g.lon", "c.lat", "c.lon") + """ <= 500.0
GROUP BY g.i_lat, g.i_lon, g.district""",
    "coverage_gaps": _SITING + """
SELECT district, count(*) AS grid_points, count(*) FILTER (WHERE distance_m IS NULL OR distance_m >= 500) AS gap_points,
       round_even(count(*) FILTER (WHERE distance_m IS NULL OR distance_m >= 500) / count(*) * 1000.0, 0) / 1000.0
         AS gap_share,
       max(distance_m) AS max_distance_m
FROM nearest GROUP BY district""",
    "candidate_sites": _SITING + "SELECT * FROM candidates",
    "priority_score": _SITING
    + "SELECT i_lat, i_lon, district, distance_m, pression, coverage, demand, score FROM scored",
    "top_sites": _SITING
    + "SELECT rank, i_lat, i_lon, lat, lon, district, distance_m, score FROM ranked_sites WHERE rank <= 100",
    "candidates_by_district": _SITING + """
SELECT district, count(score) AS n_candidates, avg(score) AS mean_score, max(distance_m) AS max_distance_m
FROM scored GROUP BY district""",
    "most_underserved_district": _SITING + """
SELECT (SELECT count(*) FROM candidates) AS n_candidates,
       (SELECT district FROM candidates GROUP BY district ORDER BY count(*) DESC, district LIMIT 1) AS district""",
    "recommend_sites": _SITING + """
SELECT rank, lat, lon, district, distance_m, pression, coverage, demand, score FROM ranked_sites WHERE rank <= 100""",
    "radius_neighbours": with_ctes(FEEDS, clustering_ctes(300.0, 2))
    + "SELECT a AS point_a, b AS point_b, round_even(d * 100.0, 0) / 100.0 AS distance_m FROM pairs",
}
