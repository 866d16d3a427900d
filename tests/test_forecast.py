"""Projection formulas on fixed district inputs with known results."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargegrid.operators import forecast as fc

# Published district inputs (EVs, charge points) and the deficit totals
# they give under the three scenarios over five years.
DISTRICTS = [
    (1, 2206, 200), (2, 2192, 212), (3, 870, 66), (4, 755, 342), (5, 1282, 179),
    (6, 1419, 93), (7, 13644, 207), (8, 15338, 2223), (9, 6617, 438), (10, 1623, 540),
    (11, 4133, 141), (12, 4078, 463), (13, 5317, 253), (14, 2912, 423), (15, 9122, 343),
    (16, 10520, 893), (17, 9349, 756), (18, 1682, 230), (19, 2179, 258), (20, 1692, 152),
]
TOTALS = {
    1: (4320, 5789, 7590),
    2: (6095, 10994, 16667),
    3: (8800, 18406, 31313),
    4: (12067, 28868, 55101),
    5: (15990, 43709, 93218),
}


def _pressure(spark, rows=DISTRICTS):
    return spark.createDataFrame(rows, "district int, nb_ve long, nb_pdc long")


def test_deficit_totals_match_published_figures(spark):
    pivot = fc.deficit_pivot(fc.deficit_totals(fc.deficit_projection(_pressure(spark))))
    got = {r.horizon_years: (r.bas, r.central, r.haut) for r in pivot.collect()}
    assert got == TOTALS


def test_central_horizon_three(spark):
    proj = fc.deficit_projection(_pressure(spark))
    sl = fc.scenario_slice(proj)
    summary = fc.stress_summary(sl).first()
    assert (summary.rouge, summary.ambre, summary.vert) == (7, 11, 2)
    top = [r.arr_num for r in fc.top_districts_to_equip(sl).orderBy("rank").collect()]
    assert top == [7, 11, 15, 13, 6]
    d7 = sl.where("arr_num = 7").first()
    assert (d7.ve_projete, d7.bornes_cible, d7.deficit_bornes, d7.pression_projetee, d7.energie_add_mwh) == (
        37439, 3743, 3536, 180.9, 8840.0
    )


def test_truncation_and_no_point_district(spark):
    proj = fc.deficit_projection(_pressure(spark, [(1, 1000, 10), (2, 50, 0)]))
    row = proj.where("arr_num = 1 AND scenario = 'central' AND horizon_years = 2").first()
    assert row.ve_projete == 1959
    assert {r.pression_projetee for r in proj.where("arr_num = 2").collect()} == {999.0}


def test_empty_input_gives_no_rows(spark):
    assert fc.deficit_projection(_pressure(spark, [])).count() == 0


def test_sensitivity_spread(spark):
    out = fc.scenario_sensitivity(fc.deficit_projection(_pressure(spark)))
    assert out.where(F.col("spread") != F.col("deficit_haut") - F.col("deficit_bas")).count() == 0
    assert out.count() == 20
