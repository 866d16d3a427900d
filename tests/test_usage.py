"""Use of charge points, past pressure and forecasts, on rows worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargegrid.operators import status as st
from chargegrid.operators import usage as us
from chargegrid.plans import common as c
from chargegrid.plans import districts, usage

OCCUPIED, FREE = "Occupé (en charge)", "Disponible"
LOG = "id_pdc string, statut_pdc string, last_updated string"
STATIONS = "id_pdc_local string, id_station_itinerance string, adresse_station string, puissance_nominale double"


def _stations(spark):
    rows = [
        ("A*1", "S1", "1 rue X 75001 Paris", 7.0),
        ("A*1", "S1", "1 rue X 75001 Paris", 7.0),
        ("B*1", "S1", "2 rue X 75001 Paris", 50.0),
        ("C*1", "S2", "3 rue X 75002 Paris", None),
        ("D*1", "S3", "no postcode", 7.0),
    ]
    return spark.createDataFrame(rows, STATIONS)


def _log(spark):
    rows = [
        ("A*1", OCCUPIED, "2026-03-02T17:05:00Z"),
        ("A*1", OCCUPIED, "2026-03-02T17:05:00Z"),
        ("A*1", FREE, "2026-03-02T18:40:00+01:00"),
        ("A*1", FREE, "2026-03-03T17:10:00Z"),
        ("B*1", OCCUPIED, "2026-03-02T17:00:00Z"),
        ("C*1", FREE, "2026-03-02T17:00:00Z"),
        ("D*1", OCCUPIED, "2026-03-02T17:00:00Z"),
        ("A*1", OCCUPIED, "17:30"),
        ("A*1", OCCUPIED, "2026-03-04T17:30:00"),
    ]
    return spark.createDataFrame(rows, LOG)


def test_occupancy_by_local_hour(spark):
    got = {(r.district, r.hour_of_day): tuple(r)[2:] for r in us.occupancy_by_hour_of_day(_log(spark), _stations(spark)).collect()}
    assert got == {(1, 18): (3, 2, 2 / 3), (2, 18): (1, 0, 0.0)}


def test_session_durations_and_utilisation(spark):
    log, stations = _log(spark), _stations(spark)
    sessions = st.charging_sessions(log)
    rows = us.session_durations(sessions, stations).collect()
    assert [(r.district, r.sessions, r.median_s, r.p90_s) for r in rows] == [(1, 1, 2100.0, 2100.0)]
    ranked = us.with_rank(us.station_utilisation(log, sessions, stations), F.col("utilisation").desc_nulls_last(), F.col("station_id").asc())
    span = 24 * 3600 + 600
    got = [tuple(r) for r in ranked.orderBy("rank").collect()]
    assert got == [(1, "S3", 1, span, 1.0), (2, "S1", 2, span + 2100, (span + 2100) / (2 * span)), (3, "S2", 1, 0, 0.0)]


def test_poll_takes_the_newest_report(spark):
    def at(hour, minute):
        return dt.datetime(2026, 3, 10, hour, minute, tzinfo=dt.timezone.utc)

    rows = [
        ("A", "en_service", "libre", at(8, 55)),
        ("A", "en_service", "occupe", at(9, 0)),
        ("A", "hors_service", None, at(9, 0)),
        ("B", "en_service", "libre", at(8, 54)),
        ("C", "en_service", "libre", None),
    ]
    log = spark.createDataFrame(rows, "id_pdc_itinerance string, etat_pdc string, occupation_pdc string, horodatage timestamp")
    got = us.poll_national_status(log, at(11, 30)).collect()
    assert [(r.id_pdc_itinerance, r.etat_pdc, r.occupation_pdc) for r in got] == [("A", "en_service", "occupe")]


def test_pressure_history_counts_open_points(spark):
    evolution = spark.createDataFrame(
        [(dt.date(2024, 3, 31), 1, 10), (dt.date(2024, 6, 30), 1, 10), (dt.date(2024, 3, 31), 2, 5), (dt.date(2024, 3, 31), 3, 0)],
        "date_arrete date, district int, nb_ve long",
    )
    starts = ["2024-03-31T23:00:00+01:00", " 01/04/2024 ", "31/02/2024", None, "soon"]
    points = spark.createDataFrame([(f"P{k}", 1, text) for k, text in enumerate(starts)], "point_id string, district int, commissioned_at string")
    got = {(r.district, r.date_arrete.month): (r.nb_pdc, r.pression) for r in us.pressure_history(evolution, points).collect()}
    assert got == {(1, 3): (4, 2.5), (1, 6): (5, 2.0), (2, 3): (0, float("inf")), (3, 3): (0, None)}


def test_backtest_pairs_quarters_a_year_apart(spark):
    evolution = spark.createDataFrame(
        [(dt.date(2023, 3, 31), 1, 100), (dt.date(2024, 3, 31), 1, 140), (dt.date(2025, 3, 31), 1, 0)],
        "date_arrete date, district int, nb_ve long",
    )
    got = {(r.scenario, r.horizon_years): (r.pairs, round(r.mean_error_pct, 6)) for r in us.scenario_backtest(evolution).collect()}
    assert got == {("bas", 1): (1, round(-2000 / 140, 6)), ("central", 1): (1, 0.0), ("haut", 1): (1, round(2000 / 140, 6))}


def test_district_filter_keeps_the_tables_figures(spark, sf0001, store_dir):
    rows = usage.filter_district_tables(spark, sf0001, districts=(1, 12), store_dir=store_dir).collect()
    assert {r.table_name for r in rows} == {"pressure", "population", "energy"} and {r.district for r in rows} == {1, 12}
    whole = {r.district: r.pression for r in districts.district_pressure(spark, sf0001, store_dir).collect()}
    assert all(r.value == whole[r.district] for r in rows if r.table_name == "pressure")
    assert usage.filter_district_tables(spark, sf0001, districts=(), store_dir=store_dir).count() == 0


def test_jobs_without_statuses_do_not_read_the_logs(spark, sf0001):
    for frame in (c.places(c.tables(spark, sf0001)), districts.supply_by_district(spark, sf0001), districts.deficit_pivot(spark, sf0001)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "statut_pdc" not in plan and "occupation_pdc" not in plan


def test_operator_reliability(spark):
    rows = [
        ("A", "en_service", "2026-03-02 10:00:00"),
        ("A", "hors_service", "2026-03-02 22:00:00"),
        ("A", "hors_service", "2026-03-02 22:00:00"),
        ("A", "en_service", "2026-03-02 22:00:00"),  # of two states at one time the greater counts
        ("A", "hors_service", "2026-03-03 04:00:00"),  # the same outage, over midnight
        ("A", "en_service", "2026-03-03 06:00:00"),
        ("A", "inconnu", "2026-03-03 07:00:00"),
        ("A", "hors_service", "2026-03-05 07:00:00"),
        ("B", "hors_service", "2026-03-05 09:00:00"),
        ("B", "inconnu", None),
        ("C", "inconnu", "2026-03-05 08:00:00"),
    ]
    log = spark.createDataFrame(rows, "id_pdc_itinerance string, etat_pdc string, horodatage string")
    log = log.withColumn("horodatage", F.col("horodatage").cast("timestamp"))
    stations = spark.createDataFrame(
        [("A", "old", "2020-01-01"), ("A", None, "2021-01-01"), ("A", "x", "2021-01-01"), ("A", "y", "2021-01-01"), ("C", "x", "2020-01-01")],
        "id_pdc_itinerance string, nom_operateur string, date_maj string",
    ).withColumn("date_maj", F.col("date_maj").cast("date"))
    got = {r.operator: tuple(r)[1:] for r in us.operator_reliability(log.unionByName(log), stations).collect()}
    # A: 8 h out from 22:00 to 06:00, 2 h at the end; 12 h and 1 h in service.
    assert got == {"x": (2, 10.0, 23.0, 10 / 23, 2), None: (1, 0.0, 0.0, None, 1)}


def test_leap_days_and_white_space_count(spark):
    days = spark.createDataFrame([(1, "2020-02-29", 100), (1, "2024-02-29", 146)], "district int, date_arrete string, nb_ve long")
    found = us.scenario_backtest(days.withColumn("date_arrete", F.col("date_arrete").cast("date"))).collect()
    assert {(r.horizon_years, r.pairs) for r in found} == {(4, 1)}
    dates = spark.createDataFrame([("\t2020-01-02\n",), ("\u00a003/02/2020 ",)], "d string").select(us.service_date("d").cast("string"))
    assert [r[0] for r in dates.collect()] == ["2020-01-02", "2020-02-03"]


def test_an_empty_choice_of_districts_is_stored(spark, sf0001, store_dir):
    assert usage.filter_district_tables(spark, sf0001, [1, 2], store_dir).count() > 0
    assert usage.filter_district_tables(spark, sf0001, [], store_dir).count() == 0
    assert c.store(spark, store_dir, sf0001).read("selected_pressure").count() == 0
