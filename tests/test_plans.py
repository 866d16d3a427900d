"""Physical plan shapes: equi-joins for spatial searches, JVM-only jobs, map-side combining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargegrid.operators import spatial as sp
from chargegrid.operators import status as st
from chargegrid.plans import common as c
from chargegrid.plans import districts, feeds, siting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_search_is_an_equi_join(spark, sf0001):
    chargers = c.chargers(c.tables(spark, sf0001))
    plan = _plan(sp.radius_neighbours(chargers, 300.0))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_zone_clipping_is_an_equi_join(spark, sf0001):
    plan = _plan(siting.point_in_zone(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_jobs_stay_in_the_jvm(spark, sf0001):
    for df in [
        districts.district_dashboard(spark, sf0001),
        feeds.build_inventory(spark, sf0001, store_dir=None),
        siting.radius_neighbours(spark, sf0001),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "InPandas" not in plan


def test_newest_status_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(st.latest_city_status(c.tables(spark, sf0001).city_status()))
    assert "partial_max" in plan
    first_exchange = plan.index("Exchange")
    assert plan.index("partial_max") > first_exchange  # printed top-down: partial step sits below the exchange


def test_filters_reach_the_scan(spark, sf0001):
    df = districts.energy_by_district(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(annee), IsNotNull(code_departement), EqualTo(annee,2022)" in plan


def test_hot_point_keeps_exact_results(spark):
    # Made-up log: one point holds most rows, spread over many hours, with
    # late rows and equal times.
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        status = "Occupé (en charge)" if (i // 7) % 2 == 0 else "Disponible"
        rows.append(("HOT*1", status, (base + dt.timedelta(minutes=5 * i)).isoformat()))
    rows.append(("HOT*1", "Réservé", (base + dt.timedelta(minutes=5 * 2999)).isoformat()))
    rows.append(("HOT*1", "Inconnu", (base - dt.timedelta(days=1)).isoformat()))
    rows += [("COLD*1", "Occupé (en charge)", base.isoformat()), ("COLD*1", None, "N/A")]
    log = spark.createDataFrame(rows, "id_pdc string, statut_pdc string, last_updated string")
    latest = {r.id_pdc: r.status for r in st.latest_city_status(log).collect()}
    assert latest == {"HOT*1": "Réservé", "COLD*1": "Occupé (en charge)"}
    sessions = st.charging_sessions(log).where(F.col("id_pdc") == "HOT*1").orderBy("start_at").collect()
    assert len(sessions) == 215
    assert all(s.reports == 7 for s in sessions[:-1])
    assert sessions[0].duration_s == 7 * 300
    # The last run is closed by the reserved report sharing its final instant.
    assert sessions[-1].reports == 4 and sessions[-1].duration_s == 3 * 300
