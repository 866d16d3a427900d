"""Jobs that refresh, publish and query the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.operators import forecast as fc
from chargegrid.operators import inventory as inv
from chargegrid.operators import metrics
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import ENERGY, FEEDS, PRESSURE, PROJECTION, REFRESHED, VEHICLES, with_ctes
from chargegrid.schemas import RAW_SCHEMAS
from chargegrid.session import default_store
from chargegrid.sources import Store
from chargegrid.sources.feeds import read_with_fallback

DEFAULT_NOW = dt.datetime(2026, 3, 16, 0, 0, tzinfo=dt.timezone.utc)

_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)

# Stored tables published as CSV copies.
CSV_TABLES = ("points", "pressure", "energy", "projections")


def refresh_all(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, year: int = 2022, publish_csv: bool = True
) -> DataFrame:
    """Full refresh: feeds to every stored table, with their row counts.

    Writes points (the inventory), pressure, projections, projection totals,
    vehicles, energy and population. An empty result leaves its previous
    table in place, is reported with 0 rows, and goes on to the later steps
    as it is: districts without a charge point still have their vehicles and
    their deficit. The inventory is written first and re-read by the later
    steps, so the feeds are read once. CSV copies of the published tables
    follow.
    """
    t = c.tables(spark, data_dir)
    store = c.store(spark, store_dir, data_dir)
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        result = store.write(name, df)
        counts.append((name, result.rows))
        return result.frame

    points = put("points", c.inventory(t))
    vehicles = put("vehicles", c.vehicles(t))
    pressure = put("pressure", metrics.district_pressure(points, vehicles))
    projections = put("projections", fc.deficit_projection(pressure))
    put("projection_totals", fc.deficit_totals(projections))
    put("energy", c.energy(t, year))
    put("population", c.population(t))
    if publish_csv:
        for name in CSV_TABLES:
            current = store.read(name)
            if current is not None:
                store.write(f"csv/{name}", current, fmt="csv")
    return spark.createDataFrame(counts, _COUNTS)


def export_csv_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish inventory, pressure, energy and projections as CSV with a header.

    Tables missing from the store are computed from the landed feeds first.
    Returns one row per published table with its folder and row count.
    """
    t = c.tables(spark, data_dir)
    store = c.store(spark, store_dir, data_dir)
    builders = {
        "points": lambda: c.inventory(t),
        "pressure": lambda: c.pressure(t),
        "energy": lambda: c.energy(t),
        "projections": lambda: fc.deficit_projection(c.pressure(t)),
    }
    out = []
    for name in CSV_TABLES:
        current = store.read(name)
        if current is None:
            current = store.write(name, builders[name]()).frame
        result = store.write(f"csv/{name}", current, fmt="csv")
        out.append((name, result.path or "", result.rows))
    schema = "table_name string, path string, row_count long"
    return spark.createDataFrame(out, schema)


def read_feed_with_fallback(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None, force_live: bool = False
) -> DataFrame:
    """Read each landed table from its cached copy when there is one, else live.

    What is read live becomes the cached copy, so the next run does without
    the landing folder; ``force_live`` passes the copies by and renews them. An
    empty live table leaves its last copy in place. Copies are versioned tables
    in ``cache_dir``, by default a folder of the default store. Returns one row
    per table: the path read and its row count.
    """
    t = c.tables(spark, data_dir)
    cache = Store(spark, cache_dir or f"{default_store(spark, data_dir)}/landed")
    found = []
    for feed, schema in RAW_SCHEMAS.items():
        live, copy = t.path(feed), cache.current_path(feed)
        paths = [live] if copy is None else [copy, live]
        frame, used = read_with_fallback(spark, paths, lambda s, p, schema=schema: s.read.schema(schema).parquet(p), force_live)
        found.append((feed, used, cache.write(feed, frame).rows if used == live else frame.count()))
    return spark.createDataFrame(found, "feed string, path string, row_count long")


# Default ad hoc question: districts ranked by pressure with their availability.
DEFAULT_ADHOC_SQL = """
SELECT p.district, p.nb_ve, p.nb_pdc, p.pression, a.available, a.occupied, a.rate
FROM {pressure} p LEFT JOIN {availability} a ON p.district = a.district
ORDER BY p.pression DESC NULLS LAST, p.district
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL, store_dir: str | None = None
) -> DataFrame:
    """Analysts' SQL over the stored tables points, vehicles, pressure, energy and population.

    The SQL names a table in braces, such as ``{points}``; views of the
    session with the same names are left alone. A table that the store does
    not have yet is computed from the landed feeds. ``{availability}`` is
    derived from the points.
    """
    t = c.tables(spark, data_dir)
    store = c.store(spark, store_dir, data_dir)
    builders = {
        "points": c.inventory,
        "vehicles": c.vehicles,
        "pressure": c.pressure,
        "energy": c.energy,
        "population": c.population,
    }
    tables = {}
    for name, build in builders.items():
        stored = store.read(name)
        tables[name] = build(t) if stored is None else stored
    tables["availability"] = metrics.availability_by_district(inv.normalise_status(tables["points"]))
    return spark.sql(sql, **tables)


def upsert_points(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, store_dir: str | None = None
) -> DataFrame:
    """Apply the merged inventory to a national-only inventory; write the new version.

    The counts of updated and inserted rows are the ``action`` column's
    counts in the result.
    """
    t = c.tables(spark, data_dir)
    target = inv.dedupe_by_source_priority(c.national_points(t))
    batch = c.inventory(t)
    merged = inv.upsert_points(target, batch, now)
    return c.store(spark, store_dir, data_dir).write("points_upserted", merged).frame


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.
_PAYLOAD = [
    "station_id", "station_name", "owner", "operator", "power_kw", "lat", "lon",
    "commune_code", "commissioned_at", "source",
]
_UPSERT_COLUMNS = ",\n       ".join(f"CASE WHEN t.t_in THEN t.{c} ELSE b.{c} END AS {c}" for c in _PAYLOAD)

REFERENCE_SQL = {
    "adhoc_sql": with_ctes(FEEDS, VEHICLES, PRESSURE, REFRESHED.replace("SOURCE", "inventory")) + """
SELECT p.district, p.nb_ve, p.nb_pdc, p.pression, a.available, a.occupied, a.rate
FROM pressure p LEFT JOIN availability a ON p.district = a.district""",
    "refresh_all": with_ctes(FEEDS, VEHICLES, PRESSURE, PROJECTION, ENERGY) + """
SELECT 'points' AS table_name, count(*) AS row_count FROM inventory
UNION ALL SELECT 'pressure', count(*) FROM pressure
UNION ALL SELECT 'projections', count(*) FROM projection
UNION ALL SELECT 'projection_totals', count(*) FROM (SELECT DISTINCT scenario, horizon_years FROM projection)
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'energy', count(*) FROM energy
UNION ALL SELECT 'population', count(*) FROM population_clean""",
    "upsert_points": with_ctes(FEEDS) + f"""
, target AS (
  SELECT *, true AS t_in FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id
      ORDER BY source, date_maj DESC NULLS LAST, station_id NULLS FIRST, station_name NULLS FIRST,
               owner NULLS FIRST, operator NULLS FIRST, power_kw NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
               commune_code NULLS FIRST, commissioned_at NULLS FIRST, status NULLS FIRST, district NULLS FIRST) AS rn
    FROM national_points) WHERE rn = 1
), batch AS (SELECT *, true AS b_in FROM inventory)
SELECT CASE WHEN t.t_in THEN t.point_id ELSE b.point_id END AS point_id,
       {_UPSERT_COLUMNS},
       CASE WHEN t.t_in AND b.b_in THEN b.status WHEN b.b_in THEN coalesce(b.status, 'Inconnu') ELSE t.status END
         AS status,
       CASE WHEN t.t_in THEN t.district ELSE b.district END AS district,
       CASE WHEN b.b_in THEN TIMESTAMP '2026-03-16 00:00:00' END AS updated_at,
       CASE WHEN t.t_in AND b.b_in THEN 'updated' WHEN b.b_in THEN 'inserted' ELSE 'kept' END AS action
FROM target t FULL JOIN batch b ON t.point_id IS NOT DISTINCT FROM b.point_id""",
}
