"""Declared schemas of the raw inputs and of the harmonised point table."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CITY_STATIONS = _struct(
    ("id_pdc_itinerance", S),
    ("id_pdc_local", S),
    ("id_station_itinerance", S),
    ("nom_station", S),
    ("nom_amenageur", S),
    ("nom_operateur", S),
    ("puissance_nominale", D),
    ("date_mise_en_service", S),
    ("adresse_station", S),
    ("coordonneesxy", S),
    ("nbre_pdc", I),
)

NATIONAL_STATIONS = _struct(
    ("id_pdc_itinerance", S),
    ("id_station_itinerance", S),
    ("nom_station", S),
    ("nom_amenageur", S),
    ("nom_operateur", S),
    ("nom_enseigne", S),
    ("nbre_pdc", I),
    ("puissance_nominale", D),
    ("adresse_station", S),
    ("code_insee_commune", S),
    ("coordonneesXY", S),
    ("consolidated_longitude", D),
    ("consolidated_latitude", D),
    ("date_mise_en_service", S),
    ("date_maj", T.DateType()),
)

CITY_STATUS = _struct(("id_pdc", S), ("statut_pdc", S), ("last_updated", S))

NATIONAL_STATUS = _struct(
    ("id_pdc_itinerance", S),
    ("etat_pdc", S),
    ("occupation_pdc", S),
    ("horodatage", T.TimestampType()),
)

VEHICLE_STOCK = _struct(
    ("codgeo", S),
    ("libgeo", S),
    ("epci", S),
    ("date_arrete", T.DateType()),
    ("nb_vp_rechargeables_el", L),
    ("nb_vp_rechargeables_gaz", L),
    ("nb_vp", L),
)

POPULATION = _struct(
    ("CODGEO", S),
    ("LIBGEO", S),
    ("pop_total", L),
    ("pop_majeurs_18plus", L),
    ("pop_mineurs_0_17", L),
)

ENERGY_RESULT = _struct(
    ("code_iris", S),
    ("code_commune", S),
    ("nom_commune", S),
    ("code_grand_secteur", S),
    ("conso_totale_mwh", D),
    ("nb_sites", L),
)

ENERGY_PAGES = _struct(
    ("annee", I),
    ("code_departement", S),
    ("page", I),
    ("total", L),
    ("results", T.ArrayType(ENERGY_RESULT)),
)

DISTRICT_ZONES = _struct(
    ("feature_index", I),
    ("properties", _struct(("c_ar", I), ("l_ar", S), ("surface_m2", D))),
    ("geometry", _struct(("type", S), ("coordinates", S))),
)

CLUSTER_RUNS = _struct(
    ("run_id", L),
    ("model", S),
    ("version", I),
    ("started_at", T.TimestampType()),
    ("eps_m", D),
    ("min_samples", I),
    ("n_points", L),
    ("clusters", L),
    ("noise_points", L),
    ("silhouette", D),
)

# The 13 harmonised columns of a charge point, in publication order.
POINT_COLUMNS = [
    "point_id",
    "station_id",
    "station_name",
    "owner",
    "operator",
    "power_kw",
    "lat",
    "lon",
    "commune_code",
    "commissioned_at",
    "source",
    "status",
    "district",
]

RAW_SCHEMAS = {
    "city_stations": CITY_STATIONS,
    "national_stations": NATIONAL_STATIONS,
    "city_status": CITY_STATUS,
    "national_status": NATIONAL_STATUS,
    "vehicle_stock": VEHICLE_STOCK,
    "population": POPULATION,
    "energy_pages": ENERGY_PAGES,
    "district_zones": DISTRICT_ZONES,
    "cluster_runs": CLUSTER_RUNS,
}
