"""Jobs producing district tables: vehicles, pressure, availability, energy, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions import district_label as label_of
from chargegrid.operators import forecast as fc
from chargegrid.operators import inventory as inv
from chargegrid.operators import metrics as m
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import ENERGY, FEEDS, PRESSURE, PROJECTION, VEHICLES, round_even, with_ctes


def load_vehicle_stock(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The districts' vehicle series; stored as ``vehicles``."""
    return c.store(spark, store_dir, data_dir).write("vehicles", c.vehicles(c.tables(spark, data_dir))).frame


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle rows of the newest quarter of the series."""
    return m.latest_period(c.vehicles(c.tables(spark, data_dir)))


def demand_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """EVs and all cars per district in the newest quarter."""
    return m.demand_by_district(c.vehicles(c.tables(spark, data_dir)))


def supply_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge points per district of the merged inventory."""
    return m.supply_by_district(c.places(c.tables(spark, data_dir)))


def district_pressure(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """EVs per charge point by district, most pressured first; stored as ``pressure``."""
    return c.store(spark, store_dir, data_dir).write("pressure", c.pressure(c.tables(spark, data_dir))).frame


def fleet_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """EVs, all cars and EV share by quarter and district."""
    return m.fleet_evolution(c.vehicles(c.tables(spark, data_dir)))


def fleet_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter EV growth per district."""
    return m.fleet_growth_rates(m.fleet_evolution(c.vehicles(c.tables(spark, data_dir))))


def availability_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, available, occupied and availability rate per district."""
    return m.availability_by_district(c.normalised_inventory(c.tables(spark, data_dir)))


def load_population(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """District population with adult share; stored as ``population``."""
    return c.store(spark, store_dir, data_dir).write("population", c.population(c.tables(spark, data_dir))).frame


def load_energy(spark: SparkSession, data_dir: str, year: int = 2022, store_dir: str | None = None) -> DataFrame:
    """Flattened energy results of the city for ``year``; stored as ``energy``."""
    return c.store(spark, store_dir, data_dir).write("energy", c.energy(c.tables(spark, data_dir), year)).frame


def energy_by_district(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Electricity use and sites per district."""
    return m.energy_by_district(c.energy(c.tables(spark, data_dir), year))


def energy_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity use per year, district and sector with the sector's share."""
    return m.energy_by_sector(c.tables(spark, data_dir).energy_pages())


def energy_population_pressure(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Each energy row with population, points and pressure of its district."""
    t = c.tables(spark, data_dir)
    return m.energy_population_pressure(c.energy(t, year), c.population(t), c.pressure(t))


def energy_per_capita(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """District electricity use per inhabitant, with points and pressure."""
    return c.energy_per_capita(c.tables(spark, data_dir), year)


def rank_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the districts by pressure, energy, energy per head and population."""
    return m.rank_districts(c.energy_per_capita(c.tables(spark, data_dir)))


def district_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the districts present in the pressure table."""
    pressure = c.pressure(c.tables(spark, data_dir))
    return pressure.select(
        "district", label_of("district").alias("label_short"), label_of("district", long=True).alias("label_long")
    )


def _projection(t) -> DataFrame:
    return fc.deficit_projection(c.pressure(t))


def deficit_projection(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """District x scenario x horizon deficit forecast; stored as ``projections``."""
    proj = _projection(c.tables(spark, data_dir))
    return c.store(spark, store_dir, data_dir).write("projections", proj).frame


def deficit_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """City-wide deficit per scenario and horizon; stored as ``projection_totals``."""
    totals = fc.deficit_totals(_projection(c.tables(spark, data_dir)))
    return c.store(spark, store_dir, data_dir).write("projection_totals", totals).frame


def deficit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deficit totals with one column per scenario."""
    return fc.deficit_pivot(fc.deficit_totals(_projection(c.tables(spark, data_dir))))


def stress_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green / amber / red tag of every projected row."""
    return fc.stress_level(_projection(c.tables(spark, data_dir)))


def scenario_slice(
    spark: SparkSession,
    data_dir: str,
    scenario: str = "central",
    horizon: int = 3,
    districts: Sequence[int] = (),
) -> DataFrame:
    """One scenario and horizon of the projection, with stress level."""
    sl = fc.scenario_slice(_projection(c.tables(spark, data_dir)), scenario, horizon, districts)
    return sl.select(
        "arr_num", "ve_projete", "bornes_actuelles", "deficit_bornes", "pression_projetee", "energie_add_mwh", "niveau"
    )


def stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total missing chargers and red / amber / green counts (central, year 3)."""
    return fc.stress_summary(fc.scenario_slice(_projection(c.tables(spark, data_dir))))


def scenario_sensitivity(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Per district, deficit and stress under the three scenarios."""
    return fc.scenario_sensitivity(_projection(c.tables(spark, data_dir)), horizon)


def top_districts_to_equip(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` districts with the highest projected pressure (central, year 3)."""
    return fc.top_districts_to_equip(fc.scenario_slice(_projection(c.tables(spark, data_dir))), k)


def _uplift(t, scenario: str) -> DataFrame:
    return fc.grid_load_uplift(_projection(t), m.energy_by_district(c.energy(t)), scenario)


def grid_load_uplift(spark: SparkSession, data_dir: str, scenario: str = "central") -> DataFrame:
    """Added electricity need at horizon 3 against current district use."""
    return _uplift(c.tables(spark, data_dir), scenario)


def top_added_energy(spark: SparkSession, data_dir: str, k: int = 10, scenario: str = "central") -> DataFrame:
    """The ``k`` districts needing the most added electricity."""
    t = c.tables(spark, data_dir)
    return fc.top_added_energy(_uplift(t, scenario), fc.stress_level(_projection(t)), k, scenario)


def district_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district 1-20 combining every district figure of the dashboard.

    All inputs are district tables (at most 20 rows each): the joins are
    broadcast hash joins onto the 20-row district spine.
    """
    t = c.tables(spark, data_dir)
    points = c.inventory(t)
    pressure = c.pressure(t)
    availability = m.availability_by_district(inv.normalise_status(points))
    by_district = m.energy_by_district(c.energy(t))
    population = c.population(t)
    per_capita = m.energy_per_capita(by_district, population, pressure)
    pop = population.groupBy("district").agg(F.max("pop_total").alias("pop_total"))
    central = fc.scenario_slice(fc.deficit_projection(pressure))
    spine = spark.range(1, 21).select(F.col("id").cast("int").alias("district"))
    parts = [
        pressure.select("district", "nb_ve", "nb_pdc", "pression"),
        availability.select("district", "rate"),
        per_capita.select("district", "mwh", "mwh_per_capita"),
        pop,
        central.select(F.col("arr_num").alias("district"), "deficit_bornes", "niveau"),
    ]
    out = spine
    for part in parts:
        out = out.join(F.broadcast(part), "district", "left")
    return out


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.
_BASE = with_ctes(FEEDS, VEHICLES, PRESSURE)
_PROJ = with_ctes(FEEDS, VEHICLES, PRESSURE, PROJECTION)
_ALL = with_ctes(FEEDS, VEHICLES, PRESSURE, PROJECTION, ENERGY)

_PER_CAPITA = f"""
SELECT e.district, e.mwh, e.sites, p.pop_total, r.nb_pdc, r.pression,
       CASE WHEN p.pop_total <> 0 THEN {round_even('e.mwh / p.pop_total', 2)} END AS mwh_per_capita
FROM energy_district e
LEFT JOIN (SELECT district, max(pop_total) AS pop_total FROM population_clean GROUP BY district) p ON p.district = e.district
LEFT JOIN pressure r ON r.district = e.district
"""

REFERENCE_SQL = {
    "load_vehicle_stock": with_ctes(VEHICLES) + "SELECT * FROM vehicles",
    "latest_period": with_ctes(VEHICLES) + "SELECT * FROM latest_vehicles",
    "demand_by_district": with_ctes(VEHICLES) + "SELECT * FROM demand",
    "supply_by_district": with_ctes(FEEDS, VEHICLES, PRESSURE) + "SELECT * FROM supply",
    "district_pressure": _BASE + "SELECT * FROM ranked_pressure",
    "fleet_evolution": with_ctes(VEHICLES) + f"""
SELECT date_arrete, district, nb_ve, nb_vp_total,
       CASE WHEN nb_vp_total <> 0 THEN {round_even('(nb_ve * 100) / nb_vp_total', 2)} END AS taux_ve
FROM (SELECT date_arrete, district, CAST(coalesce(sum(nb_ve), 0) AS BIGINT) AS nb_ve,
             CAST(coalesce(sum(nb_vp_total), 0) AS BIGINT) AS nb_vp_total
      FROM vehicles WHERE district IS NOT NULL GROUP BY date_arrete, district)""",
    "fleet_growth_rates": with_ctes(VEHICLES) + f"""
SELECT district, date_arrete, nb_ve, prev_nb_ve,
       CASE WHEN prev_nb_ve <> 0 THEN {round_even('((nb_ve - prev_nb_ve) * 100) / prev_nb_ve', 2)} END AS growth_pct
FROM (SELECT district, date_arrete, nb_ve, lag(nb_ve) OVER (PARTITION BY district ORDER BY date_arrete) AS prev_nb_ve
      FROM (SELECT date_arrete, district, CAST(coalesce(sum(nb_ve), 0) AS BIGINT) AS nb_ve
            FROM vehicles WHERE district IS NOT NULL GROUP BY date_arrete, district))""",
    "availability_by_district": with_ctes(FEEDS) + f"""
SELECT district, total, available, occupied,
       CASE WHEN available + occupied > 0 THEN {round_even('(available * 100) / (available + occupied)', 1)} END AS rate
FROM (SELECT district, count(*) AS total, count(*) FILTER (WHERE status = 'Disponible') AS available,
             count(*) FILTER (WHERE status = 'Occupé (en charge)') AS occupied
      FROM norm_inventory WHERE district IS NOT NULL GROUP BY district)""",
    "load_population": with_ctes(ENERGY) + "SELECT * FROM population_clean",
    "load_energy": with_ctes(ENERGY) + "SELECT * FROM energy",
    "energy_by_district": with_ctes(ENERGY) + "SELECT * FROM energy_district",
    "energy_by_sector": f"""
WITH rows AS (
  SELECT annee, CASE WHEN regexp_full_match(substr(r.code_iris, 1, 5), '751(0[1-9]|1[0-9]|20)')
                     THEN CAST(substr(r.code_iris, 4, 2) AS INTEGER) END AS district,
         r.code_grand_secteur, r.conso_totale_mwh, r.nb_sites
  FROM (SELECT annee, unnest(results) AS r FROM energy_pages WHERE code_departement = '75')
), agg AS (
  SELECT annee, district, code_grand_secteur, coalesce(sum(conso_totale_mwh), 0.0) AS mwh,
         CAST(coalesce(sum(nb_sites), 0) AS BIGINT) AS sites
  FROM rows WHERE district IS NOT NULL GROUP BY annee, district, code_grand_secteur
)
SELECT annee, district, code_grand_secteur, mwh, sites,
       CASE WHEN sum(mwh) OVER (PARTITION BY annee, district) <> 0
            THEN {round_even('(mwh * 100) / sum(mwh) OVER (PARTITION BY annee, district)', 1)} END AS share_pct
FROM agg""",
    "energy_population_pressure": _ALL + """
SELECT e.code_iris, e.district, e.code_grand_secteur, e.conso_totale_mwh, e.nb_sites, p.pop_total, r.nb_pdc, r.pression,
       CASE WHEN p.pop_total <> 0 THEN round(e.conso_totale_mwh / p.pop_total, 2) END AS mwh_per_capita,
       CASE WHEN p.pop_total <> 0 THEN round((e.nb_sites * 1000) / p.pop_total, 1) END AS sites_per_1000
FROM energy e LEFT JOIN population_clean p ON p.district = e.district LEFT JOIN pressure r ON r.district = e.district""",
    "energy_per_capita": _ALL + _PER_CAPITA,
    "rank_districts": _ALL + f"""
SELECT district, pression, mwh, mwh_per_capita, pop_total,
       CAST(row_number() OVER (ORDER BY pression DESC NULLS LAST, district) AS INTEGER) AS rank_pression,
       CAST(row_number() OVER (ORDER BY mwh DESC NULLS LAST, district) AS INTEGER) AS rank_mwh,
       CAST(row_number() OVER (ORDER BY mwh_per_capita DESC NULLS LAST, district) AS INTEGER) AS rank_mwh_per_capita,
       CAST(row_number() OVER (ORDER BY pop_total DESC NULLS LAST, district) AS INTEGER) AS rank_pop_total
FROM ({_PER_CAPITA})""",
    "district_label": _BASE + """
SELECT district, CASE WHEN district = 1 THEN '1er' ELSE CAST(district AS VARCHAR) || 'e' END AS label_short,
       CASE WHEN district = 1 THEN '1er' ELSE CAST(district AS VARCHAR) || 'e' END || ' arr.' AS label_long
FROM pressure""",
    "deficit_projection": _PROJ + "SELECT * FROM projection",
    "deficit_totals": _PROJ + (
        "SELECT scenario, horizon_years, CAST(sum(deficit_bornes) AS BIGINT) AS deficit_total "
        "FROM projection GROUP BY scenario, horizon_years"
    ),
    "deficit_pivot": _PROJ + """
SELECT horizon_years,
       CAST(sum(deficit_bornes) FILTER (WHERE scenario = 'bas') AS BIGINT) AS bas,
       CAST(sum(deficit_bornes) FILTER (WHERE scenario = 'central') AS BIGINT) AS central,
       CAST(sum(deficit_bornes) FILTER (WHERE scenario = 'haut') AS BIGINT) AS haut
FROM projection GROUP BY horizon_years""",
    "stress_level": _PROJ + "SELECT arr_num, scenario, horizon_years, pression_projetee, niveau FROM staged",
    "scenario_slice": _PROJ + (
        "SELECT arr_num, ve_projete, bornes_actuelles, deficit_bornes, pression_projetee, energie_add_mwh, niveau "
        "FROM staged WHERE scenario = 'central' AND horizon_years = 3"
    ),
    "stress_summary": _PROJ + """
SELECT CAST(coalesce(sum(deficit_bornes), 0) AS BIGINT) AS deficit,
       count(*) FILTER (WHERE niveau = 'ROUGE') AS rouge, count(*) FILTER (WHERE niveau = 'AMBRE') AS ambre,
       count(*) FILTER (WHERE niveau = 'VERT') AS vert
FROM staged WHERE scenario = 'central' AND horizon_years = 3""",
    "scenario_sensitivity": _PROJ + """
SELECT arr_num,
       max(deficit_bornes) FILTER (WHERE scenario = 'bas') AS deficit_bas,
       max(deficit_bornes) FILTER (WHERE scenario = 'central') AS deficit_central,
       max(deficit_bornes) FILTER (WHERE scenario = 'haut') AS deficit_haut,
       max(niveau) FILTER (WHERE scenario = 'bas') AS niveau_bas,
       max(niveau) FILTER (WHERE scenario = 'central') AS niveau_central,
       max(niveau) FILTER (WHERE scenario = 'haut') AS niveau_haut,
       max(deficit_bornes) FILTER (WHERE scenario = 'haut') - max(deficit_bornes) FILTER (WHERE scenario = 'bas') AS spread
FROM staged WHERE horizon_years = 3 GROUP BY arr_num""",
    "top_districts_to_equip": _PROJ + """
SELECT CAST(row_number() OVER (ORDER BY pression_projetee DESC NULLS LAST, arr_num) AS INTEGER) AS rank,
       arr_num, pression_projetee, ve_projete, deficit_bornes
FROM staged WHERE scenario = 'central' AND horizon_years = 3
ORDER BY pression_projetee DESC NULLS LAST, arr_num LIMIT 5""",
    "grid_load_uplift": _ALL + f"""
SELECT p.arr_num, p.energie_add_mwh, e.mwh AS mwh_actuel,
       CASE WHEN e.mwh > 0 THEN {round_even('(p.energie_add_mwh * 100) / e.mwh', 1)} END AS uplift_pct
FROM projection p LEFT JOIN energy_district e ON e.district = p.arr_num
WHERE p.scenario = 'central' AND p.horizon_years = 3""",
    "top_added_energy": _ALL + f"""
SELECT CAST(row_number() OVER (ORDER BY p.energie_add_mwh DESC NULLS LAST, p.arr_num) AS INTEGER) AS rank,
       p.arr_num, p.energie_add_mwh, p.niveau,
       CASE WHEN e.mwh > 0 THEN {round_even('(p.energie_add_mwh * 100) / e.mwh', 1)} END AS uplift_pct
FROM staged p LEFT JOIN energy_district e ON e.district = p.arr_num
WHERE p.scenario = 'central' AND p.horizon_years = 3
ORDER BY p.energie_add_mwh DESC NULLS LAST, p.arr_num LIMIT 10""",
    "district_dashboard": _ALL + f"""
SELECT s.district, r.nb_ve, r.nb_pdc, r.pression, a.rate, pc.mwh, pc.mwh_per_capita, pop.pop_total,
       st.deficit_bornes, st.niveau
FROM (SELECT CAST(range AS INTEGER) AS district FROM range(1, 21)) s
LEFT JOIN pressure r ON r.district = s.district
LEFT JOIN (SELECT district,
                  CASE WHEN av + oc > 0 THEN {round_even('(av * 100) / (av + oc)', 1)} END AS rate
           FROM (SELECT district, count(*) FILTER (WHERE status = 'Disponible') AS av,
                        count(*) FILTER (WHERE status = 'Occupé (en charge)') AS oc
                 FROM norm_inventory WHERE district IS NOT NULL GROUP BY district)) a ON a.district = s.district
LEFT JOIN ({_PER_CAPITA}) pc ON pc.district = s.district
LEFT JOIN (SELECT district, max(pop_total) AS pop_total FROM population_clean GROUP BY district) pop
  ON pop.district = s.district
LEFT JOIN (SELECT * FROM staged WHERE scenario = 'central' AND horizon_years = 3) st ON st.arr_num = s.district""",
}
