"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from chargegrid.functions.numeric import round_half_even, round_half_up, ratio
from chargegrid.functions.parsing import (
    commune_code,
    district_from_address,
    district_from_code,
    district_from_iris,
    parse_instant,
    parse_lat_lon,
    parse_lon_lat_bracketed,
    point_id_from_log_id,
)
from chargegrid.functions.labels import (
    district_label,
    normalise_status,
    power_class,
    stress_level,
)
from chargegrid.functions.geo import EARTH_RADIUS_M, haversine_m

__all__ = [
    "round_half_even",
    "round_half_up",
    "ratio",
    "commune_code",
    "district_from_address",
    "district_from_code",
    "district_from_iris",
    "parse_instant",
    "parse_lat_lon",
    "parse_lon_lat_bracketed",
    "point_id_from_log_id",
    "district_label",
    "normalise_status",
    "power_class",
    "stress_level",
    "EARTH_RADIUS_M",
    "haversine_m",
]
