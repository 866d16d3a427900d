"""Shared DuckDB SQL fragments stating what the jobs compute.

The jobs' reference SQL (``REFERENCE_SQL`` in each jobs module) is written
for DuckDB over the landed tables registered as views under their names;
tests compare every job with it. These fragments are the common table
expressions the statements share: harmonised feeds, inventory, vehicles
and pressure.
"""

from chargegrid.operators.forecast import growth_factors


def district_of_address(col: str) -> str:
    """District from an address: first whole-word 75ddd token, last two digits 1-20."""
    token = rf"regexp_extract({col}, '(?:^|[^\pL\pN_])(75[0-9]{{3}})(?:[^\pL\pN_]|$)', 1)"
    two = f"TRY_CAST(substr({token}, 4, 2) AS INTEGER)"
    return f"(CASE WHEN {two} BETWEEN 1 AND 20 THEN {two} END)"


def number(text: str) -> str:
    """Trimmed text read as a double; unreadable or NaN gives NULL."""
    v = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def before_comma(text: str) -> str:
    return f"split_part({text}, ',', 1)"


def after_comma(text: str) -> str:
    return f"(CASE WHEN strpos({text}, ',') > 0 THEN substr({text}, strpos({text}, ',') + 1) END)"


def round_even(expr: str, digits: int) -> str:
    scale = float(10**digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def instant(text: str) -> str:
    """ISO 8601 text with offset as a UTC timestamp; NULL when unreadable."""
    return f"(TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


_CITY_ADDR = district_of_address("adresse_station")
_NAT_ADDR = district_of_address("adresse_station")
_NAT_XY = "translate(\"coordonneesXY\", '[] ', '')"

FEEDS = f"""
city_log AS (
  SELECT id_pdc, statut_pdc, last_updated, {instant('last_updated')} AS ts FROM city_status
),
city_latest AS (
  SELECT id_pdc, replace(id_pdc, '*', '') AS point_id, ts AS snapshot_at, statut_pdc AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY id_pdc ORDER BY ts DESC, statut_pdc DESC NULLS LAST) AS rn
    FROM city_log WHERE ts IS NOT NULL) WHERE rn = 1
),
nat_latest AS (
  SELECT id_pdc_itinerance, occupation_pdc AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY id_pdc_itinerance
                                 ORDER BY horodatage DESC, occupation_pdc DESC NULLS LAST) AS rn
    FROM national_status WHERE horodatage IS NOT NULL AND id_pdc_itinerance IS NOT NULL) WHERE rn = 1
),
city_raw AS (SELECT *, {_CITY_ADDR} AS d FROM city_stations),
city_points AS (
  SELECT s.id_pdc_itinerance AS point_id, s.id_station_itinerance AS station_id, s.nom_station AS station_name,
         s.nom_amenageur AS owner, s.nom_operateur AS operator, s.puissance_nominale AS power_kw,
         {number(before_comma('s.coordonneesxy'))} AS lat, {number(after_comma('s.coordonneesxy'))} AS lon,
         '751' || lpad(CAST(s.d AS VARCHAR), 2, '0') AS commune_code, s.date_mise_en_service AS commissioned_at,
         'belib' AS source, coalesce(l.status, 'Inconnu') AS status, s.d AS district, CAST(NULL AS DATE) AS date_maj
  FROM city_raw s LEFT JOIN city_latest l ON l.id_pdc = s.id_pdc_local
  WHERE s.d IS NOT NULL
),
nat_raw AS (SELECT *, {_NAT_ADDR} AS d, {_NAT_XY} AS xy FROM national_stations),
national_points AS (
  SELECT s.id_pdc_itinerance AS point_id, s.id_station_itinerance AS station_id, s.nom_station AS station_name,
         s.nom_amenageur AS owner, s.nom_operateur AS operator, s.puissance_nominale AS power_kw,
         {number(after_comma('s.xy'))} AS lat, {number(before_comma('s.xy'))} AS lon,
         '751' || lpad(CAST(s.d AS VARCHAR), 2, '0') AS commune_code, s.date_mise_en_service AS commissioned_at,
         'gireve' AS source, coalesce(l.status, 'Inconnu') AS status, s.d AS district, s.date_maj
  FROM nat_raw s LEFT JOIN nat_latest l ON l.id_pdc_itinerance = s.id_pdc_itinerance
  WHERE s.d IS NOT NULL
),
inventory AS (
  SELECT point_id, station_id, station_name, owner, operator, power_kw, lat, lon, commune_code,
         commissioned_at, source, status, district FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id
      ORDER BY source, date_maj DESC NULLS LAST, station_id NULLS FIRST, station_name NULLS FIRST,
               owner NULLS FIRST, operator NULLS FIRST, power_kw NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
               commune_code NULLS FIRST, commissioned_at NULLS FIRST, status NULLS FIRST, district NULLS FIRST) AS rn
    FROM (SELECT * FROM city_points UNION ALL SELECT * FROM national_points)) WHERE rn = 1
),
norm_inventory AS (
  SELECT * REPLACE (CASE status WHEN 'occupe' THEN 'Occupé (en charge)' WHEN 'libre' THEN 'Disponible'
                                WHEN 'inconnu' THEN 'Inconnu' ELSE status END AS status)
  FROM inventory
)"""

VEHICLES = r"""
vehicles AS (
  SELECT DISTINCT codgeo, CAST(substr(codgeo, 4, 2) AS INTEGER) AS district, date_arrete,
         nb_vp_rechargeables_el AS nb_ve, nb_vp AS nb_vp_total
  FROM vehicle_stock WHERE regexp_full_match(codgeo, '751(0[1-9]|1[0-9]|20)')
),
latest_vehicles AS (SELECT * FROM vehicles WHERE date_arrete = (SELECT max(date_arrete) FROM vehicles)),
demand AS (
  SELECT district, CAST(coalesce(sum(nb_ve), 0) AS BIGINT) AS nb_ve,
         CAST(coalesce(sum(nb_vp_total), 0) AS BIGINT) AS nb_vp_total
  FROM latest_vehicles WHERE district IS NOT NULL GROUP BY district
)"""

PRESSURE = f"""
supply AS (SELECT district, count(point_id) AS nb_pdc FROM inventory WHERE district IS NOT NULL GROUP BY district),
pressure AS (
  SELECT d.district, d.nb_ve, d.nb_vp_total, CAST(coalesce(s.nb_pdc, 0) AS BIGINT) AS nb_pdc,
         CASE WHEN coalesce(s.nb_pdc, 0) > 0 THEN {round_even('d.nb_ve / s.nb_pdc', 1)}
              WHEN d.nb_ve > 0 THEN CAST('inf' AS DOUBLE) END AS pression,
         CASE WHEN d.nb_vp_total <> 0 THEN {round_even('(d.nb_ve * 100) / d.nb_vp_total', 1)} END AS taux_ve
  FROM demand d LEFT JOIN supply s ON s.district = d.district
),
ranked_pressure AS (
  SELECT *, CAST(row_number() OVER (ORDER BY pression DESC NULLS LAST, district) AS INTEGER) AS rank FROM pressure
)"""

_FACTOR_ROWS = ", ".join(f"('{s}', {h}, CAST('{f!r}' AS DOUBLE))" for s, h, f in growth_factors())

PROJECTION = f"""
factors(scenario, horizon_years, factor) AS (VALUES {_FACTOR_ROWS}),
projection0 AS (
  SELECT p.district AS arr_num, f.scenario, f.horizon_years, p.nb_ve AS ve_actuel,
         CAST(floor(CAST(p.nb_ve AS DOUBLE) * f.factor) AS BIGINT) AS ve_projete, p.nb_pdc AS bornes_actuelles
  FROM pressure p, factors f
),
projection1 AS (
  SELECT *, greatest(CAST(floor(ve_projete / 10) AS BIGINT), bornes_actuelles) AS bornes_cible FROM projection0
),
projection AS (
  SELECT arr_num, scenario, CAST(horizon_years AS INTEGER) AS horizon_years, ve_actuel, ve_projete,
         bornes_actuelles, bornes_cible,
         greatest(CAST(0 AS BIGINT), bornes_cible - bornes_actuelles) AS deficit_bornes,
         CASE WHEN bornes_actuelles = 0 THEN 999.0 ELSE {round_even('ve_projete / bornes_actuelles', 1)} END
           AS pression_projetee,
         {round_even('greatest(CAST(0 AS BIGINT), bornes_cible - bornes_actuelles) * 2.5', 1)} AS energie_add_mwh
  FROM projection1
),
staged AS (
  SELECT *, CASE WHEN pression_projetee < 15 THEN 'VERT' WHEN pression_projetee < 35 THEN 'AMBRE'
                 WHEN pression_projetee IS NOT NULL THEN 'ROUGE' END AS niveau FROM projection
)"""

ENERGY = """
energy AS (
  SELECT r.code_iris, r.code_commune, r.nom_commune, r.code_grand_secteur, r.conso_totale_mwh, r.nb_sites,
         CASE WHEN regexp_full_match(substr(r.code_iris, 1, 5), '751(0[1-9]|1[0-9]|20)')
              THEN CAST(substr(r.code_iris, 4, 2) AS INTEGER) END AS district
  FROM (SELECT unnest(results) AS r FROM energy_pages WHERE annee = 2022 AND code_departement = '75')
),
energy_district AS (
  SELECT district, coalesce(sum(conso_totale_mwh), 0.0) AS mwh, CAST(coalesce(sum(nb_sites), 0) AS BIGINT) AS sites
  FROM energy WHERE district IS NOT NULL GROUP BY district
),
population_clean AS (
  SELECT DISTINCT CODGEO, CAST(TRY_CAST(CODGEO AS DOUBLE) - 75100 AS INTEGER) AS district, pop_total,
         pop_majeurs_18plus, pop_mineurs_0_17,
         CASE WHEN pop_total <> 0 THEN (round_even((pop_majeurs_18plus * 100) / pop_total * 10.0, 0) / 10.0) END
           AS pct_majeurs
  FROM population WHERE CODGEO IS NOT NULL AND TRY_CAST(CODGEO AS DOUBLE) - 75100 BETWEEN 1 AND 20
)"""


def with_ctes(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(p.strip("\n") for p in parts) + "\n"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in metres, the same formula as the jobs use."""
    dphi = f"((radians({lat2}) - radians({lat1})) / 2)"
    dlmb = f"((radians({lon2}) - radians({lon1})) / 2)"
    h = f"(sin({dphi}) * sin({dphi}) + cos(radians({lat1})) * cos(radians({lat2})) * sin({dlmb}) * sin({dlmb}))"
    return f"(12742000.0 * asin(least(1.0, sqrt({h}))))"


def clustering_ctes(eps_m: float, min_samples: int) -> str:
    """Chargers, their pairs within ``eps_m`` and DBSCAN labels, by definition."""
    d = haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")
    return f"""
chargers AS (
  SELECT point_id, lat, lon FROM inventory
  WHERE point_id IS NOT NULL AND district IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT a.point_id AS a, b.point_id AS b, {d} AS d FROM chargers a, chargers b WHERE {d} <= {float(eps_m)}
),
core AS (SELECT a AS point_id FROM pairs GROUP BY a HAVING count(*) >= {int(min_samples)}),
core_edges AS (
  SELECT p.a AS src, p.b AS dst FROM pairs p
  JOIN core c1 ON c1.point_id = p.a JOIN core c2 ON c2.point_id = p.b
),
reach(node, label) AS (
  SELECT point_id, point_id FROM core
  UNION SELECT e.dst, r.label FROM reach r JOIN core_edges e ON e.src = r.node
),
core_labels AS (SELECT node AS point_id, min(label) AS label FROM reach GROUP BY node),
border AS (
  SELECT p.a AS point_id, arg_min(l.label, p.b) AS label
  FROM pairs p JOIN core_labels l ON l.point_id = p.b
  WHERE p.a NOT IN (SELECT point_id FROM core) GROUP BY p.a
),
labels AS (
  SELECT c.point_id, coalesce(l.label, b.label, '-1') AS label, l.label IS NOT NULL AS is_core
  FROM chargers c LEFT JOIN core_labels l ON l.point_id = c.point_id LEFT JOIN border b ON b.point_id = c.point_id
)"""


REFRESHED = """
usable_log AS (
  SELECT replace(id_pdc, '*', '') AS point_id, ts, statut_pdc AS status
  FROM city_log WHERE ts IS NOT NULL AND statut_pdc IS NOT NULL
),
newest_usable AS (
  SELECT point_id, ts, status FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY ts DESC, status DESC) AS rn FROM usable_log)
  WHERE rn = 1
),
refreshed AS (
  SELECT i.* REPLACE (coalesce(n.status, i.status) AS status), n.ts AS status_at
  FROM inventory i LEFT JOIN newest_usable n ON n.point_id = i.point_id
),
availability AS (
  SELECT district, total, available, occupied,
         CASE WHEN available + occupied > 0
              THEN round_even((available * 100) / (available + occupied) * 10.0, 0) / 10.0 END AS rate
  FROM (SELECT district, count(*) AS total, count(*) FILTER (WHERE status = 'Disponible') AS available,
               count(*) FILTER (WHERE status = 'Occupé (en charge)') AS occupied
        FROM (SELECT * REPLACE (CASE status WHEN 'occupe' THEN 'Occupé (en charge)' WHEN 'libre' THEN 'Disponible'
                                            WHEN 'inconnu' THEN 'Inconnu' ELSE status END AS status) FROM SOURCE)
        WHERE district IS NOT NULL GROUP BY district)
)"""



def _ring_crosses(r: str) -> str:
    nxt = f"{r}[i % len({r}) + 1]"
    return (
        f"(len(list_filter(range(1, len({r}) + 1), lambda i: (({r}[i][2] > py) != ({nxt}[2] > py)) AND "
        f"(px < ({nxt}[1] - {r}[i][1]) * (py - {r}[i][2]) / ({nxt}[2] - {r}[i][2]) + {r}[i][1]))) % 2 = 1)"
    )


def _ring_touches(r: str) -> str:
    nxt = f"{r}[i % len({r}) + 1]"
    return (
        f"(len(list_filter(range(1, len({r}) + 1), lambda i: "
        f"({nxt}[1] - {r}[i][1]) * (py - {r}[i][2]) - ({nxt}[2] - {r}[i][2]) * (px - {r}[i][1]) = 0 "
        f"AND px BETWEEN least({r}[i][1], {nxt}[1]) AND greatest({r}[i][1], {nxt}[1]) "
        f"AND py BETWEEN least({r}[i][2], {nxt}[2]) AND greatest({r}[i][2], {nxt}[2]))) > 0)"
    )


def contains_sql(polygons: str, lon: str, lat: str) -> str:
    """Strictly inside some polygon's outer ring, outside and off its holes (even-odd rule)."""
    body = (
        f"(len(list_filter({polygons}, lambda poly: {_ring_crosses('poly[1]')} AND NOT {_ring_touches('poly[1]')} "
        f"AND len(list_filter(poly[2:], lambda hole: {_ring_crosses('hole')} OR {_ring_touches('hole')})) = 0)) > 0)"
    )
    return body.replace("px", lon).replace("py", lat)


SITING = f"""
zones AS (
  SELECT properties.c_ar AS district, feature_index, geometry.type AS geometry_type,
         CASE geometry.type WHEN 'Polygon' THEN [TRY_CAST(geometry.coordinates AS DOUBLE[][][])]
                            WHEN 'MultiPolygon' THEN TRY_CAST(geometry.coordinates AS DOUBLE[][][][]) END AS polygons
  FROM district_zones
),
zone_list AS (SELECT * FROM zones WHERE polygons IS NOT NULL AND NOT list_contains(list_transform(polygons, lambda p: p IS NULL), true)),
grid_axes AS (
  SELECT *, CAST(ceil((lat1 - lat0) / step) AS BIGINT) AS n_lat, CAST(ceil((lon1 - lon0) / step) AS BIGINT) AS n_lon,
         (lat0 + step) - lat0 AS d_lat, (lon0 + step) - lon0 AS d_lon
  FROM (SELECT CAST('48.815' AS DOUBLE) AS lat0, CAST('48.905' AS DOUBLE) AS lat1, CAST('2.22' AS DOUBLE) AS lon0,
               CAST('2.47' AS DOUBLE) AS lon1, CAST('0.003' AS DOUBLE) AS step)
),
grid AS (
  SELECT CAST(i.range AS INTEGER) AS i_lat, CAST(j.range AS INTEGER) AS i_lon,
         lat0 + CAST(i.range AS DOUBLE) * d_lat AS lat, lon0 + CAST(j.range AS DOUBLE) * d_lon AS lon
  FROM grid_axes, range(0, (SELECT n_lat FROM grid_axes)) i, range(0, (SELECT n_lon FROM grid_axes)) j
),
in_zone AS (
  SELECT g.i_lat, g.i_lon, g.lat, g.lon, arg_min(z.district, z.feature_index) AS district
  FROM grid g, zone_list z WHERE {contains_sql("z.polygons", "g.lon", "g.lat")}
  GROUP BY g.i_lat, g.i_lon, g.lat, g.lon
),
site_chargers AS (
  SELECT point_id, station_id, lat, lon FROM inventory
  WHERE point_id IS NOT NULL AND district IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
nearest AS (
  SELECT g.i_lat, g.i_lon, g.lat, g.lon, g.district,
         round_even(min({haversine_sql("g.lat", "g.lon", "c.lat", "c.lon")}), 0) AS distance_m
  FROM in_zone g LEFT JOIN site_chargers c ON true
  GROUP BY g.i_lat, g.i_lon, g.lat, g.lon, g.district
),
candidates AS (
  SELECT n.i_lat, n.i_lon, n.lat, n.lon, n.district, n.distance_m, p.pression, p.nb_ve, p.nb_pdc
  FROM nearest n LEFT JOIN pressure p ON p.district = n.district
  WHERE n.distance_m > 300 AND n.distance_m < 500
),
scored AS (
  SELECT *, round_even(((1.0::DOUBLE - 0.9::DOUBLE) * coverage + 0.9::DOUBLE * demand) * 1000.0, 0) / 1000.0 AS score
  FROM (
    SELECT *, round_even((distance_m / max(distance_m) OVER ()) * 1000.0, 0) / 1000.0 AS coverage,
           CASE WHEN pression = CAST('inf' AS DOUBLE) THEN 1.0
                ELSE round_even((pression / max(CASE WHEN pression <> CAST('inf' AS DOUBLE) THEN pression END) OVER ())
                                * 1000.0, 0) / 1000.0 END AS demand
    FROM candidates)
),
ranked_sites AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, i_lat, i_lon) AS INTEGER) AS rank, *
  FROM scored WHERE score IS NOT NULL
)"""
