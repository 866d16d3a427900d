"""Jobs over the raw feeds: parsing, harmonising and merging charge points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions import district_from_address as district_of
from chargegrid.functions import district_from_code as district_of_code
from chargegrid.functions import parse_lat_lon, parse_lon_lat_bracketed
from chargegrid.operators import inventory as inv
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import FEEDS as _FEEDS
from chargegrid.plans.sql_common import after_comma, before_comma, district_of_address, number, with_ctes
from chargegrid.schemas import POINT_COLUMNS, RAW_SCHEMAS
from chargegrid.sources.feeds import scan_csv_feed


def ingest_city_feed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Harmonised city points (13 columns) with their newest status; stored as ``city_points``."""
    t = c.tables(spark, data_dir)
    return c.store(spark, store_dir, data_dir).write("city_points", c.city_points(t)).frame


def ingest_national_feed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Harmonised national points of the city; stored as ``national_points``.

    The stored table keeps ``date_maj`` as a 14th column for the merge; the
    result has the 13 harmonised columns.
    """
    t = c.tables(spark, data_dir)
    stored = c.store(spark, store_dir, data_dir).write("national_points", c.national_points(t)).frame
    return stored.select(*POINT_COLUMNS)


def build_inventory(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merged inventory, one row per point id, city feed first; stored as ``points``.

    An empty result leaves the previous stored inventory in place.
    """
    t = c.tables(spark, data_dir)
    return c.store(spark, store_dir, data_dir).write("points", c.inventory(t)).frame


def dedupe_by_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept row's source, power and status per point id."""
    return c.inventory(c.tables(spark, data_dir)).select("point_id", "source", "power_kw", "status")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both harmonised feeds stacked by column name, repeats kept."""
    t = c.tables(spark, data_dir)
    stacked = inv.union_feeds(c.city_points(t), c.national_points(t, keep_published=False))
    return stacked.select("point_id", "source", "district", "status", "power_kw")


def normalise_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory statuses mapped onto the city's labels, raw value alongside."""
    points = c.inventory(c.tables(spark, data_dir))
    return inv.normalise_status(points.withColumn("status_raw", F.col("status"))).select(
        "point_id", "source", "status_raw", "status"
    )


def filter_points(
    spark: SparkSession,
    data_dir: str,
    districts: Sequence[int] = tuple(range(1, 21)),
    statuses: Sequence[str] = ("Disponible", "Occupé (en charge)"),
    kw_min: float = 7.0,
    kw_max: float = 50.0,
) -> DataFrame:
    """Dashboard filter over the normalised inventory."""
    points = c.normalised_inventory(c.tables(spark, data_dir))
    return inv.filter_points(points, districts, statuses, kw_min, kw_max).select(
        "point_id", "district", "status", "power_kw", "source"
    )


def power_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory points with known power, classed slow / normal / fast."""
    points = c.places(c.tables(spark, data_dir))
    return inv.power_class(points).select("point_id", "district", "power_kw", "power_class")


def power_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per district and power class."""
    return inv.power_mix_by_district(c.places(c.tables(spark, data_dir)))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station of the inventory."""
    return inv.station_summary(c.places(c.tables(spark, data_dir)))


def feed_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points in both feeds or one, and whether their power agrees."""
    t = c.tables(spark, data_dir)
    return inv.feed_overlap_report(c.city_points(t, with_status=False), c.national_points(t, with_status=False))


def network_kpis(spark: SparkSession, data_dir: str, districts: Sequence[int] = tuple(range(1, 21))) -> DataFrame:
    """Headline figures of the chosen districts."""
    return inv.network_kpis(c.normalised_inventory(c.tables(spark, data_dir)), districts)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices offered by the dashboard filters."""
    return inv.filter_domains(c.normalised_inventory(c.tables(spark, data_dir)))


def district_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every station row of both feeds, from its address."""
    t = c.tables(spark, data_dir)

    def rows(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            F.col("id_pdc_itinerance").alias("point_id"),
            "adresse_station",
            district_of("adresse_station").alias("district"),
        )

    return rows(t.city_stations(), "city").unionByName(rows(t.national_stations(), "national"))


def district_from_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every national row from its commune code."""
    stations = c.tables(spark, data_dir).national_stations()
    return stations.select(
        F.col("id_pdc_itinerance").alias("point_id"),
        "code_insee_commune",
        district_of_code("code_insee_commune").alias("district"),
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of every station row of both feeds."""
    t = c.tables(spark, data_dir)
    clat, clon = parse_lat_lon("coordonneesxy")
    nlat, nlon = parse_lon_lat_bracketed("coordonneesXY")
    city = t.city_stations().select(
        F.lit("city").alias("feed"),
        F.col("id_pdc_itinerance").alias("point_id"),
        F.col("coordonneesxy").alias("raw"),
        clat.alias("lat"),
        clon.alias("lon"),
    )
    national = t.national_stations().select(
        F.lit("national").alias("feed"),
        F.col("id_pdc_itinerance").alias("point_id"),
        F.col("coordonneesXY").alias("raw"),
        nlat.alias("lat"),
        nlon.alias("lon"),
    )
    return city.unionByName(national)


def filter_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """National rows of the city: by address district, or a ``75ddd`` commune code."""
    stations = c.tables(spark, data_dir).national_stations()
    keep = district_of("adresse_station").isNotNull() | F.coalesce(
        F.col("code_insee_commune").rlike(r"^75[0-9]{3}\z"), F.lit(False)
    )
    return stations.where(keep).select(
        "id_pdc_itinerance",
        "id_station_itinerance",
        "adresse_station",
        "code_insee_commune",
        "puissance_nominale",
        "date_maj",
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of national power per district.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries one small sketch per district and task; with the default
    accuracy the returned values' ranks are within 0.01% of the exact ones.
    """
    stations = c.tables(spark, data_dir).national_stations()
    rows = stations.select(district_of("adresse_station").alias("district"), "puissance_nominale").where(
        F.col("district").isNotNull() & F.col("puissance_nominale").isNotNull()
    )
    return rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("puissance_nominale", 0.5, accuracy).alias("p50_kw"),
        F.percentile_approx("puissance_nominale", 0.9, accuracy).alias("p90_kw"),
    )


def read_csv_feeds(spark: SparkSession, city_path: str, national_path: str) -> DataFrame:
    """Both charge-point feeds as published in CSV files, in one table of common columns.

    Columns are found by their header names, in any order. Returns one row per
    row of the files, with ``feed`` (``city`` or ``national``) and the text of
    the ``coordinates``, which the feeds write in different orders.
    """
    parts = []
    for feed, path, coordinates in (("city", city_path, "coordonneesxy"), ("national", national_path, "coordonneesXY")):
        rows = scan_csv_feed(spark, path, feed, RAW_SCHEMAS[f"{feed}_stations"])
        parts.append(
            rows.select(
                F.lit(feed).alias("feed"),
                "id_pdc_itinerance",
                "id_station_itinerance",
                "nom_station",
                "nom_amenageur",
                "nom_operateur",
                "puissance_nominale",
                "date_mise_en_service",
                "adresse_station",
                F.col(coordinates).alias("coordinates"),
                "nbre_pdc",
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.

_POINT_COLS = (
    "point_id, station_id, station_name, owner, operator, power_kw, lat, lon, commune_code, "
    "commissioned_at, source, status, district"
)

INGEST_CITY_FEED_SQL = with_ctes(_FEEDS) + f"SELECT {_POINT_COLS} FROM city_points"
INGEST_NATIONAL_FEED_SQL = with_ctes(_FEEDS) + f"SELECT {_POINT_COLS} FROM national_points"
BUILD_INVENTORY_SQL = with_ctes(_FEEDS) + "SELECT * FROM inventory"
DEDUPE_BY_SOURCE_PRIORITY_SQL = with_ctes(_FEEDS) + "SELECT point_id, source, power_kw, status FROM inventory"
UNION_FEEDS_SQL = with_ctes(_FEEDS) + (
    "SELECT point_id, source, district, status, power_kw FROM city_points "
    "UNION ALL SELECT point_id, source, district, status, power_kw FROM national_points"
)
NORMALISE_STATUS_SQL = with_ctes(_FEEDS) + (
    "SELECT i.point_id, i.source, i.status AS status_raw, n.status FROM inventory i "
    "JOIN norm_inventory n ON n.point_id IS NOT DISTINCT FROM i.point_id"
)
FILTER_POINTS_SQL = with_ctes(_FEEDS) + (
    "SELECT point_id, district, status, power_kw, source FROM norm_inventory "
    "WHERE district BETWEEN 1 AND 20 AND status IN ('Disponible', 'Occupé (en charge)') "
    "AND (power_kw BETWEEN 7 AND 50 OR power_kw IS NULL)"
)
_POWER_CLASS = (
    "CASE WHEN power_kw > 0 AND power_kw <= 7 THEN 'Lente (≤7 kW)' "
    "WHEN power_kw > 7 AND power_kw <= 22 THEN 'Normale (7-22 kW)' "
    "WHEN power_kw > 22 AND power_kw <= 999 THEN 'Rapide (>22 kW)' END"
)
POWER_CLASS_SQL = with_ctes(_FEEDS) + (
    f"SELECT point_id, district, power_kw, {_POWER_CLASS} AS power_class FROM inventory WHERE power_kw IS NOT NULL"
)
POWER_MIX_BY_DISTRICT_SQL = with_ctes(_FEEDS) + (
    f"SELECT district, pc AS power_class, count(*) AS points FROM "
    f"(SELECT district, {_POWER_CLASS} AS pc FROM inventory WHERE power_kw IS NOT NULL) "
    "WHERE district IS NOT NULL AND pc IS NOT NULL GROUP BY district, pc"
)
FEED_OVERLAP_REPORT_SQL = with_ctes(_FEEDS) + """
SELECT coalesce(c.point_id, n.point_id) AS point_id,
       CASE WHEN c.point_id IS NOT NULL AND n.point_id IS NOT NULL THEN 'both'
            WHEN c.point_id IS NOT NULL THEN 'city_only' ELSE 'national_only' END AS presence,
       CASE WHEN c.point_id IS NOT NULL AND n.point_id IS NOT NULL THEN
         EXISTS (SELECT 1 FROM city_points x JOIN national_points y
                 ON x.point_id = y.point_id AND x.power_kw = y.power_kw WHERE x.point_id = c.point_id) END
         AS power_agrees
FROM (SELECT DISTINCT point_id FROM city_points WHERE point_id IS NOT NULL) c
FULL JOIN (SELECT DISTINCT point_id FROM national_points WHERE point_id IS NOT NULL) n ON c.point_id = n.point_id
"""
NETWORK_KPIS_SQL = with_ctes(_FEEDS) + (
    "SELECT count(DISTINCT station_id) AS stations, count(*) AS points, "
    "count(*) FILTER (WHERE status = 'Disponible') AS available, avg(power_kw) AS mean_kw "
    "FROM norm_inventory WHERE district BETWEEN 1 AND 20"
)
DISTRICT_FROM_ADDRESS_SQL = (
    f"SELECT 'city' AS feed, id_pdc_itinerance AS point_id, adresse_station, "
    f"{district_of_address('adresse_station')} AS district FROM city_stations "
    f"UNION ALL SELECT 'national', id_pdc_itinerance, adresse_station, "
    f"{district_of_address('adresse_station')} FROM national_stations"
)
DISTRICT_FROM_CODE_SQL = """
SELECT id_pdc_itinerance AS point_id, code_insee_commune,
       CASE WHEN regexp_full_match(split_part(code_insee_commune, '.', 1), '751[0-9]{2}')
             AND CAST(substr(split_part(code_insee_commune, '.', 1), 4, 2) AS INTEGER) BETWEEN 1 AND 20
            THEN CAST(substr(split_part(code_insee_commune, '.', 1), 4, 2) AS INTEGER) END AS district
FROM national_stations
"""
_NXY = "translate(\"coordonneesXY\", '[] ', '')"
PARSE_COORDINATES_SQL = (
    f"SELECT 'city' AS feed, id_pdc_itinerance AS point_id, coordonneesxy AS raw, "
    f"{number(before_comma('coordonneesxy'))} AS lat, {number(after_comma('coordonneesxy'))} AS lon FROM city_stations "
    f"UNION ALL SELECT 'national', id_pdc_itinerance, \"coordonneesXY\", "
    f"{number(after_comma(_NXY))}, {number(before_comma(_NXY))} FROM national_stations"
)
FILTER_CITY_ROWS_SQL = (
    "SELECT id_pdc_itinerance, id_station_itinerance, adresse_station, code_insee_commune, puissance_nominale, date_maj "
    f"FROM national_stations WHERE {district_of_address('adresse_station')} IS NOT NULL "
    "OR coalesce(regexp_full_match(code_insee_commune, '75[0-9]{3}'), false)"
)

STATION_SUMMARY_SQL = with_ctes(_FEEDS) + """
SELECT station_id, count(*) AS points, max(power_kw) AS max_kw, min(power_kw) AS min_kw,
       list_sort(list(DISTINCT source)) AS sources, count(DISTINCT district) AS districts, min(district) AS district
FROM inventory WHERE station_id IS NOT NULL GROUP BY station_id"""
FILTER_DOMAINS_SQL = with_ctes(_FEEDS) + """
SELECT list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)) AS districts,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
       CASE WHEN max(power_kw) IS NULL OR max(power_kw) = 0 THEN 350 ELSE CAST(floor(max(power_kw)) AS INTEGER) END
         AS max_kw
FROM norm_inventory"""

REFERENCE_SQL = {
    "station_summary": STATION_SUMMARY_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "ingest_city_feed": INGEST_CITY_FEED_SQL,
    "ingest_national_feed": INGEST_NATIONAL_FEED_SQL,
    "build_inventory": BUILD_INVENTORY_SQL,
    "dedupe_by_source_priority": DEDUPE_BY_SOURCE_PRIORITY_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "normalise_status": NORMALISE_STATUS_SQL,
    "filter_points": FILTER_POINTS_SQL,
    "power_class": POWER_CLASS_SQL,
    "power_mix_by_district": POWER_MIX_BY_DISTRICT_SQL,
    "feed_overlap_report": FEED_OVERLAP_REPORT_SQL,
    "network_kpis": NETWORK_KPIS_SQL,
    "district_from_address": DISTRICT_FROM_ADDRESS_SQL,
    "district_from_code": DISTRICT_FROM_CODE_SQL,
    "parse_coordinates": PARSE_COORDINATES_SQL,
    "filter_city_rows": FILTER_CITY_ROWS_SQL,
}
