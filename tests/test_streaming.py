"""Streams equal their batch twins, across batches, late files and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chargegrid.operators import status as st
from chargegrid.plans import common as c
from chargegrid.sources import Store
from chargegrid.streaming import status as ss


def _split_log(spark, data_dir, folder):
    """The city log cut into three files; the last holds the oldest rows (late data)."""
    log = c.tables(spark, data_dir).city_status().withColumn("_k", F.monotonically_increasing_id())
    n = log.count()
    parts = [
        log.where(F.col("_k") % 3 == 1),
        log.where(F.col("_k") % 3 == 2),
        log.where(F.col("_k") % 3 == 0),
    ]
    paths = []
    for i, part in enumerate(parts):
        written = os.path.join(folder, f"written{i}")
        part.drop("_k").coalesce(1).write.parquet(written)
        (single,) = [f for f in os.listdir(written) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part{i}.parquet")
        os.rename(os.path.join(written, single), path)
        paths.append(path)
    return n, paths


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_latest_status_equals_batch_with_restart(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    _, paths = _split_log(spark, sf0001, str(staging))
    store = Store(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "ckpt")
    # First run sees two files, one per micro-batch.
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    stream = ss.city_status_stream(spark, str(landing), "*.parquet", max_files=1)
    ss.run_latest_status(stream, store, checkpoint, "latest")
    assert len(store.versions("latest")) == 2
    # The late file lands after a stop; the restart resumes from the checkpoint.
    os.rename(paths[2], os.path.join(landing, os.path.basename(paths[2])))
    stream = ss.city_status_stream(spark, str(landing), "*.parquet", max_files=1)
    ss.run_latest_status(stream, store, checkpoint, "latest")
    batch = st.latest_city_status(c.tables(spark, sf0001).city_status())
    assert _same(store.read("latest").select(*batch.columns), batch)
    # A rerun with nothing new changes nothing.
    versions = store.versions("latest")
    ss.run_latest_status(ss.city_status_stream(spark, str(landing)), store, checkpoint, "latest")
    assert store.versions("latest") == versions


def test_stream_refresh_points_equals_batch_refresh(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_log(spark, sf0001, str(landing))
    t = c.tables(spark, sf0001)
    store = Store(spark, str(tmp_path / "store"))
    seed = c.inventory(t).withColumn("status_at", F.lit(None).cast("timestamp"))
    store.write("points", seed)
    stream = ss.city_status_stream(spark, str(landing), "*.parquet", max_files=1)
    ss.run_refresh_points(stream, store, str(tmp_path / "ckpt"), "points")
    got = store.read("points").select("point_id", "status")
    usable = t.city_status().where(F.col("statut_pdc").isNotNull())
    want = st.refresh_status(c.inventory(t), st.latest_city_status(usable)).select("point_id", "status")
    assert _same(got, want)
    assert len(store.versions("points")) == 4


def test_stream_jobs_rerun_gives_same_result(spark, sf0001, store_dir):
    from chargegrid.plans import status, streams

    first = streams.stream_latest_status(spark, sf0001, store_dir=store_dir)
    again = streams.stream_latest_status(spark, sf0001, store_dir=store_dir)
    assert _same(first, again)
    assert _same(first.select("id_pdc", "point_id", "snapshot_at", "status"), status.latest_status(spark, sf0001))
    avail = streams.stream_availability_by_district(spark, sf0001, store_dir=store_dir)
    assert avail.count() > 0
