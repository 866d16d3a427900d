"""Plans for new sites against taking candidates one by one, and scores by scenario. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from chargegrid.operators import siting as si
from chargegrid.plans import siting
from tests import brute

SCORED = "i_lat int, i_lon int, lat double, lon double, district int, distance_m double, score double"


def _one_by_one(rows, reach_m):
    left = sorted((r for r in rows if r[6] is not None), key=lambda r: (-r[6], r[0], r[1]))
    plan = []
    while left:
        best = left[0]
        gone = [r for r in left if brute.haversine(best[2], best[3], r[2], r[3]) <= reach_m]
        plan.append((len(plan) + 1, *best, len(gone)))
        left = [r for r in left if r not in gone]
    return plan


def test_installation_plan_equals_one_by_one(spark):
    rng = np.random.default_rng(4)
    rows = [
        (i, j, 48.8 + 0.002 * i, 2.3 + 0.002 * j, 1, 400.0, None if rng.random() < 0.1 else float(rng.integers(0, 8)) / 10)
        for i in range(12)
        for j in range(12)
        if rng.random() < 0.8
    ]
    found = si.installation_plan(spark.createDataFrame(rows, SCORED)).collect()
    assert sorted(map(tuple, found)) == _one_by_one(rows, 300.0)
    assert si.installation_plan(spark.createDataFrame([], SCORED)).count() == 0


def test_installation_plan_of_landed_tables(spark, sf0001):
    plan = siting.installation_plan(spark, sf0001).collect()
    scored = siting.priority_score(spark, sf0001).where("score is not null").count()
    assert sum(r.relieved for r in plan) == scored
    assert sorted(r["rank"] for r in plan) == list(range(1, len(plan) + 1))


def test_scenario_score(spark):
    candidates = spark.createDataFrame(
        [(0, 0, 1, 400.0), (0, 1, 2, 320.0), (0, 2, 3, 320.0), (0, 3, 4, 480.0)], "i_lat int, i_lon int, district int, distance_m double"
    )
    projection = spark.createDataFrame(
        [(1, 10, 20.0), (2, 5, 5.0), (3, 0, 999.0), (9, 1, 500.0)], "arr_num int, bornes_actuelles long, pression_projetee double"
    )
    got = {r.i_lon: (r.coverage, r.demand, r.score) for r in si.scenario_score(candidates, projection).collect()}
    assert got == {0: (0.833, 1.0, 0.983), 1: (0.667, 0.25, 0.292), 2: (0.667, 1.0, 0.967), 3: (1.0, None, None)}


@pytest.mark.parametrize("horizon", [1, 5])
def test_scenario_scores_cover_all_candidates(spark, sf0001, horizon):
    scored = siting.candidate_sites_by_scenario(spark, sf0001, "haut", horizon)
    assert scored.count() == siting.candidate_sites(spark, sf0001).count()
