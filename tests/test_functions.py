"""Column expressions on hand-written edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargegrid import functions as fx


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "address,district",
    [
        ("12 rue X 75012 Paris", 12),
        ("75116", 16),
        ("3 place Y 75508 Paris", 8),
        ("75000 Paris", None),
        ("75021 Paris", None),
        ("175012 Paris", None),
        (None, None),
        ("75999 75012", None),
        ("  rue z 75020 paris  ", 20),
        ("Paris 12e", None),
        ("é75012 Paris", None),
        ("Paris-75003", 3),
    ],
)
def test_district_from_address(spark, address, district):
    assert _one(spark, fx.district_from_address, address) == district


@pytest.mark.parametrize(
    "code,district",
    [("75112", 12), ("75112.0", 12), ("75056", None), ("75121", None), ("75012", None), ("751AB", None), (None, None)],
)
def test_district_from_code(spark, code, district):
    assert _one(spark, fx.district_from_code, code) == district


def test_coordinates_both_orders(spark):
    df = spark.createDataFrame([("48.8, 2.3", "[2.3, 48.8]"), ("48.8", "[2.3]"), ("nan, nan", None)], "a string, b string")
    a_lat, a_lon = fx.parse_lat_lon("a")
    b_lat, b_lon = fx.parse_lon_lat_bracketed("b")
    rows = df.select(a_lat.alias("al"), a_lon.alias("ao"), b_lat.alias("bl"), b_lon.alias("bo")).collect()
    assert (rows[0].al, rows[0].ao) == (rows[0].bl, rows[0].bo) == (48.8, 2.3)
    assert (rows[1].al, rows[1].ao, rows[1].bl, rows[1].bo) == (48.8, None, None, 2.3)
    assert (rows[2].al, rows[2].ao) == (None, None)


@pytest.mark.parametrize(
    "kw,label",
    [(0.0, None), (7.0, "Lente (≤7 kW)"), (7.4, "Normale (7-22 kW)"), (22.0, "Normale (7-22 kW)"),
     (22.08, "Rapide (>22 kW)"), (999.0, "Rapide (>22 kW)"), (1000.0, None), (-3.0, None)],
)
def test_power_class(spark, kw, label):
    assert _one(spark, fx.power_class, kw, "double") == label


@pytest.mark.parametrize("p,level", [(14.9, "VERT"), (15.0, "AMBRE"), (34.9, "AMBRE"), (35.0, "ROUGE"), (999.0, "ROUGE")])
def test_stress_level(spark, p, level):
    assert _one(spark, fx.stress_level, p, "double") == level


def test_labels_and_status(spark):
    assert _one(spark, fx.district_label, 1, "int") == "1er"
    assert _one(spark, lambda c: fx.district_label(c, long=True), 2, "int") == "2e arr."
    assert _one(spark, fx.normalise_status, "occupe") == "Occupé (en charge)"
    assert _one(spark, fx.normalise_status, "Libre") == "Libre"


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.25, 0.35, 2.675)], "a double, b double, c double")
    r = df.select(
        fx.round_half_even("a", 1).alias("a_even"),
        fx.round_half_up("a", 1).alias("a_up"),
        fx.round_half_even("b", 1).alias("b_even"),
        fx.round_half_even("c", 2).alias("c_even"),
    ).first()
    # The rule rounds the scaled double: 2.675 * 100 is exactly 267.5, so it
    # gives 2.68 like NumPy (Python's decimal-exact round would give 2.67).
    assert (r.a_even, r.a_up, r.b_even, r.c_even) == (0.2, 0.3, 0.4, 2.68)


def test_instants(spark):
    df = spark.createDataFrame(
        [("2026-03-02T10:15:00+01:00",), ("2026-03-02T09:15:00Z",), ("N/A",), (None,), ("2026-03-02T10:15:00.000000.000000+01:00",)],
        "s string",
    )
    got = [r.t for r in df.select(F.unix_seconds(fx.parse_instant("s")).alias("t")).collect()]
    assert got[0] == got[1] and got[2:] == [None, None, None]


def test_white_space_around_coordinates_is_ignored(spark):
    df = spark.createDataFrame([("\t48.8 ,\xa02.3\n", "[\t2.3 , 48.8\r\n]")], "a string, b string")
    row = df.select(*fx.parse_lat_lon("a"), *fx.parse_lon_lat_bracketed("b")).first()
    assert tuple(row) == (48.8, 2.3, 48.8, 2.3)
