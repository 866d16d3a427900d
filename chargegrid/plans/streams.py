"""Streaming jobs over the city status log, run until the landed files are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import inventory as inv
from chargegrid.operators import metrics
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import FEEDS, REFRESHED, with_ctes
from chargegrid.streaming import status as ss

CITY_LOG_GLOB = "city_status.parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city log as a stream: files landing in the ``city_status.parquet``
    folder when it is one, else that single file in ``data_dir``."""
    log = f"{data_dir.rstrip('/')}/{CITY_LOG_GLOB}"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(log)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return ss.city_status_stream(spark, log, "*.parquet")
    return ss.city_status_stream(spark, data_dir, CITY_LOG_GLOB)


def stream_latest_status(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Newest status per point kept current from the city log read as a stream.

    Progress is checkpointed under the store; a rerun resumes where the
    last run stopped and gives the same table.
    """
    store = c.store(spark, store_dir, data_dir)
    checkpoint = ss.stream_dir(store, "latest_status", data_dir)
    table = "stream_latest_status/" + checkpoint.rsplit("-", 1)[1]
    ss.run_latest_status(_stream(spark, data_dir), store, checkpoint, table)
    current = store.read(table)
    if current is None:
        return spark.createDataFrame([], "id_pdc string, point_id string, snapshot_at timestamp, status string")
    return current


def _refreshed(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    store = c.store(spark, store_dir, data_dir)
    checkpoint = ss.stream_dir(store, "refresh_points", data_dir)
    table = "points_live/" + checkpoint.rsplit("-", 1)[1]
    if not store.exists(table):
        seed = c.inventory(c.tables(spark, data_dir)).withColumn("status_at", F.lit(None).cast("timestamp"))
        store.write(table, seed, skip_empty=False)
    ss.run_refresh_points(_stream(spark, data_dir), store, checkpoint, table)
    return store.read(table)


def stream_refresh_points(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored inventory with statuses refreshed per micro-batch of the city log."""
    return _refreshed(spark, data_dir, store_dir).select("point_id", "status", "status_at")


def stream_availability_by_district(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Availability per district of the stream-refreshed inventory."""
    points = inv.normalise_status(_refreshed(spark, data_dir, store_dir))
    return metrics.availability_by_district(points)


# Reference SQL (DuckDB, landed tables as views): each stream equals its batch twin.
REFERENCE_SQL = {
    "stream_latest_status": with_ctes(FEEDS) + "SELECT id_pdc, point_id, snapshot_at, status FROM city_latest",
    "stream_refresh_points": with_ctes(FEEDS, REFRESHED.replace("SOURCE", "refreshed"))
    + "SELECT point_id, status, status_at FROM refreshed",
    "stream_availability_by_district": with_ctes(FEEDS, REFRESHED.replace("SOURCE", "refreshed"))
    + "SELECT * FROM availability",
}
