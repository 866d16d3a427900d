"""Versioned store, upsert, readers and sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chargegrid.operators import inventory as inv
from chargegrid.schemas import CITY_STATUS, POINT_COLUMNS
from chargegrid.sources import Store
from chargegrid.sources import feeds as sf


def test_store_versions_and_empty_results(spark, store_dir):
    store = Store(spark, store_dir)
    first = store.write("t", spark.range(3))
    assert first.written and first.rows == 3 and store.versions("t") == [1]
    empty = store.write("t", spark.range(0))
    assert not empty.written and empty.rows == 0 and store.versions("t") == [1]
    assert empty.frame.count() == 0 and empty.frame.columns == ["id"]
    assert store.read("t").count() == 3
    second = store.write("t", spark.range(5))
    assert store.versions("t") == [1, 2] and store.read("t").count() == 5
    assert spark.read.parquet(first.path).count() == 3
    assert not [n for n in os.listdir(os.path.join(store_dir, "t")) if n.startswith("_staging")]
    assert second.path.endswith("v=2")


def _points(spark, rows):
    schema = ", ".join(f"{c} {'double' if c in ('power_kw', 'lat', 'lon') else 'int' if c == 'district' else 'string'}" for c in POINT_COLUMNS)
    full = [tuple([pid, "S", "n", "o", "op", 7.0, 48.8, 2.3, "75101", "2020-01-01", src, status, 1]) for pid, src, status in rows]
    return spark.createDataFrame(full, schema)


def test_upsert_points(spark):
    target = _points(spark, [("A", "gireve", "libre"), ("B", "gireve", "occupe")])
    batch = _points(spark, [("A", "belib", "Disponible"), ("C", "belib", None)])
    now = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    got = {r.point_id: r for r in inv.upsert_points(target, batch, now).collect()}
    assert got["A"].action == "updated" and got["A"].status == "Disponible" and got["A"].source == "gireve"
    assert got["C"].action == "inserted" and got["C"].status == "Inconnu" and got["C"].updated_at is not None
    assert got["B"].action == "kept" and got["B"].updated_at is None and got["B"].status == "occupe"


def test_source_priority_and_newest_publication(spark):
    city = _points(spark, [("A", "belib", "Disponible")])
    nat = _points(spark, [("A", "gireve", "libre"), ("B", "gireve", "old"), ("B", "gireve", "new"), (None, "gireve", "x"), (None, "gireve", "y")])
    dates = {"old": dt.date(2025, 1, 1), "new": dt.date(2025, 6, 1), "libre": dt.date(2025, 1, 1), "x": dt.date(2025, 1, 1), "y": dt.date(2025, 1, 2)}
    nat = nat.withColumn("date_maj", F.create_map(*[F.lit(x) for kv in dates.items() for x in kv])[F.col("status")])
    got = {r.point_id: r for r in inv.dedupe_by_source_priority(inv.union_feeds(city, nat)).collect()}
    assert got["A"].source == "belib"
    assert got["B"].status == "new"
    assert got[None].status == "y" and len(got) == 3


def test_csv_round_trip_with_bom(spark, tmp_path):
    path = str(tmp_path / "feed.csv")
    # Made-up status rows, with a byte-order mark, a quoted separator and a quoted newline.
    text = "﻿id_pdc;statut_pdc;last_updated\nFR*A*1;Disponible;2026-03-02T10:00:00+01:00\n\"FR*B;2\";\"Occupé\n(en charge)\";N/A\n"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    df = sf.scan_csv_feed(spark, path, "city_status", CITY_STATUS)
    rows = df.orderBy("id_pdc").collect()
    assert df.columns == ["id_pdc", "statut_pdc", "snapshot_at"]
    assert [r.id_pdc for r in rows] == ["FR*A*1", "FR*B;2"]
    out = str(tmp_path / "out")
    sf.sink_csv(df, out)
    back = spark.read.option("header", True).option("multiLine", True).csv(out)
    assert back.count() == 2


def test_json_pages_and_geojson(spark, tmp_path):
    pages = tmp_path / "pages.json"
    # Made-up energy pages: two departments and two years.
    docs = [
        {"annee": 2022, "code_departement": "75", "page": 0, "total": 2, "results": [
            {"code_iris": "751010101", "code_commune": "75101", "nom_commune": "P1", "code_grand_secteur": "R", "conso_totale_mwh": 1.5, "nb_sites": 3},
            {"code_iris": None, "code_commune": "75102", "nom_commune": "P2", "code_grand_secteur": "T", "conso_totale_mwh": None, "nb_sites": None}]},
        {"annee": 2021, "code_departement": "75", "page": 0, "total": 1, "results": [{"code_iris": "751020101"}]},
        {"annee": 2022, "code_departement": "01", "page": 0, "total": 1, "results": [{"code_iris": "010010101"}]},
    ]
    pages.write_text("\n".join(json.dumps(d) for d in docs))
    assert sf.scan_json_pages(spark, str(pages), 2022).count() == 2
    geo = tmp_path / "zones.geojson"
    fc_doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"c_ar": 3, "l_ar": "3e"}, "geometry": {"type": "Polygon", "coordinates": [[[2.0, 48.0], [2.1, 48.0], [2.1, 48.1], [2.0, 48.0]]]}},
        {"type": "Feature", "properties": {"c_ar": 4, "l_ar": "4e"}, "geometry": {"type": "MultiPolygon", "coordinates": [[[[2.2, 48.0], [2.3, 48.0], [2.3, 48.1], [2.2, 48.0]]]]}},
    ]}
    geo.write_text(json.dumps(fc_doc, indent=2))
    from chargegrid.operators.spatial import load_zones

    zones = load_zones(sf.scan_geojson_zones(spark, str(geo))).orderBy("feature_index").collect()
    assert [z.district for z in zones] == [3, 4]
    assert zones[0].polygons[0][0][1] == [2.1, 48.0] and len(zones[1].polygons) == 1


def test_read_with_fallback(spark, tmp_path):
    live = str(tmp_path / "live")
    cached = str(tmp_path / "cached")
    spark.range(2).write.parquet(live)
    def reader(s, p):
        return s.read.parquet(p)

    df, used = sf.read_with_fallback(spark, [cached, live], reader)
    assert used == live and df.count() == 2
    spark.range(5).write.parquet(cached)
    assert sf.read_with_fallback(spark, [cached, live], reader)[1] == cached
    assert sf.read_with_fallback(spark, [cached, live], reader, force_live=True)[1] == live


def test_national_code_fallback_is_opt_in(spark, odd):
    from chargegrid.plans import common as c

    t = c.tables(spark, odd)
    plain = inv.harmonise_national_feed(t.national_stations(), t.national_status())
    rescued = inv.harmonise_national_feed(t.national_stations(), t.national_status(), code_fallback=True)
    assert rescued.count() >= plain.count()
    assert plain.exceptAll(rescued).count() == 0
