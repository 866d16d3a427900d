"""Jobs whose results are estimates or depend on storage, checked against exact versions."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chargegrid.functions import district_from_address, parse_instant
from chargegrid.operators import clustering as cl
from chargegrid.operators import status as st
from chargegrid.plans import clustering, feeds, refresh, status
from chargegrid.plans import common as c
from chargegrid.schemas import RAW_SCHEMAS


def test_power_quantiles_rank_within_one_percent(spark, odd):
    got = {r.district: r for r in feeds.approx_power_quantiles(spark, odd).collect()}
    rows = c.tables(spark, odd).national_stations().select(
        district_from_address("adresse_station").alias("d"), "puissance_nominale"
    ).where("d IS NOT NULL AND puissance_nominale IS NOT NULL").collect()
    by_district: dict[int, list[float]] = {}
    for r in rows:
        by_district.setdefault(r.d, []).append(r.puissance_nominale)
    assert set(got) == set(by_district)
    for d, values in by_district.items():
        v = np.sort(np.array(values))
        n = len(v)
        assert got[d].n == n
        for q, est in [(0.5, got[d].p50_kw), (0.9, got[d].p90_kw)]:
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_points_estimate(spark, sf001):
    got = {(r.district, r.day): r for r in status.approx_distinct_points(spark, sf001).collect()}
    exact = (
        st.city_log_instants(c.tables(spark, sf001).city_status())
        .where(F.col("snapshot_at").isNotNull())
        .dropDuplicates(["id_pdc", "statut_pdc", "last_updated"])
        .join(st.point_districts(c.tables(spark, sf001).city_stations()), "id_pdc")
        .withColumn("day", F.to_date(F.col("snapshot_at")))
        .groupBy("district", "day")
        .agg(F.countDistinct("id_pdc").alias("n"), F.count(F.lit(1)).alias("reports"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        est = got[(r.district, r.day)]
        assert est.reports == r.reports
        if r.n < 100:
            assert est.points_est == r.n
        else:
            assert abs(est.points_est - r.n) <= 0.05 * r.n


def test_status_window_bounds(spark):
    # Made-up log rows around the window edges.
    times = ["2026-03-15T22:57:59Z", "2026-03-15T22:58:00Z", "2026-03-15T23:00:00Z", "2026-03-15T23:00:01Z",
             "2026-03-16T00:58:00Z", "2026-03-16T01:00:00+00:00", "N/A"]
    log = spark.createDataFrame([(f"P*{i}", "Disponible", t) for i, t in enumerate(times)], "id_pdc string, statut_pdc string, last_updated string")
    late_night = dt.datetime(2026, 3, 16, 2, 30, tzinfo=dt.timezone.utc)
    early = dt.datetime(2026, 3, 16, 3, 30, tzinfo=dt.timezone.utc)
    assert sorted(r.id_pdc for r in st.status_window(log, late_night).collect()) == ["P*1", "P*2"]
    assert sorted(r.id_pdc for r in st.status_window(log, early).collect()) == ["P*4", "P*5"]


def test_evaluate_clusterings_promotion_follows_the_rule(spark, odd, store_dir):
    out = {r.model: r for r in clustering.evaluate_clusterings(spark, odd, store_dir=store_dir).collect()}
    runs = c.tables(spark, odd).cluster_runs()
    for model, row in out.items():
        history = runs.where(F.col("model") == model).select("run_id", "model", "version", "silhouette")
        new = spark.createDataFrame([(10**12, model, row.version, row.silhouette)], history.schema)
        replay = cl.champion_runs(history.unionByName(new)).where(F.col("run_id") == 10**12).first()
        assert row.promoted == replay.promoted
    stored = c.store(spark, store_dir, odd).read("cluster_runs")
    assert stored.count() == runs.count() + 2


def test_fallback_and_export_report_paths(spark, sf0001, store_dir, tmp_path):
    fb = {r.feed: r for r in refresh.read_feed_with_fallback(spark, sf0001, cache_dir=str(tmp_path)).collect()}
    assert fb["city_status"].path.endswith("city_status.parquet")
    assert fb["city_status"].row_count == c.tables(spark, sf0001).city_status().count()
    exported = {r.table_name: r for r in refresh.export_csv_tables(spark, sf0001, store_dir=store_dir).collect()}
    assert set(exported) == {"points", "pressure", "energy", "projections"}
    points = spark.read.option("header", True).csv(exported["points"].path)
    assert points.count() == exported["points"].row_count == c.inventory(c.tables(spark, sf0001)).count()
    assert "point_id" in points.columns


def test_live_tables_are_cached_for_the_next_run(spark, odd, tmp_path):
    live, cache = tmp_path / "live", str(tmp_path / "cache")
    live.mkdir()
    for feed in RAW_SCHEMAS:
        shutil.copyfile(f"{odd}/{feed}.parquet", live / f"{feed}.parquet")

    def read(**options):
        return {r.feed: (r.path, r.row_count) for r in refresh.read_feed_with_fallback(spark, str(live), cache, **options).collect()}

    first = read()
    assert set(first) == set(RAW_SCHEMAS) and all(path.startswith(str(live)) for path, _ in first.values())
    # The landed population changes: only a live read sees it, and the copy follows.
    pq.write_table(pq.read_table(live / "population.parquet").slice(0, 1), live / "population.parquet")
    again = read()
    assert all(path.startswith(cache) for path, _ in again.values())
    assert {feed: n for feed, (_, n) in again.items()} == {feed: n for feed, (_, n) in first.items()}
    assert read(force_live=True)["population"] == (f"{live}/population.parquet", 1)
    assert read()["population"][1] == 1


def test_status_window_reads_times_with_a_leading_space(spark):
    log = spark.createDataFrame([("P*1", "Disponible", " 2026-03-10T08:59:00Z")], "id_pdc string, statut_pdc string, last_updated string")
    assert st.status_window(log, dt.datetime(2026, 3, 10, 11, 0, tzinfo=dt.timezone.utc)).count() == 1
