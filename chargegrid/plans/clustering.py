"""Jobs clustering the existing chargers and tracking clustering runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import clustering as cl
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import FEEDS, clustering_ctes, haversine_sql, with_ctes

# Clustering presets of the coverage model: (model name, eps in metres, minimum samples).
PRESETS = (("dbscan_paris", 300.0, 2), ("DBSCAN_paris", 955.65, 5))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = c.usable_chargers(c.materialised_places(c.tables(spark, data_dir)))
    return points.select("point_id", "lat", "lon")


def dbscan(spark: SparkSession, data_dir: str, eps_m: float = 300.0, min_samples: int = 2) -> DataFrame:
    """Density clusters of the existing chargers, noise labelled ``-1``."""
    return cl.dbscan(_points(spark, data_dir), eps_m, min_samples)


def cluster_summary(spark: SparkSession, data_dir: str, eps_m: float = 300.0, min_samples: int = 2) -> DataFrame:
    """Clusters, noise points and input points of the clustering."""
    return cl.cluster_summary(cl.dbscan(_points(spark, data_dir), eps_m, min_samples))


def silhouette(spark: SparkSession, data_dir: str, eps_m: float = 300.0, min_samples: int = 2) -> DataFrame:
    """Exact mean silhouette of the clustering."""
    points = _points(spark, data_dir)
    return cl.silhouette(cl.dbscan(points, eps_m, min_samples), points)


def approx_silhouette(
    spark: SparkSession, data_dir: str, eps_m: float = 300.0, min_samples: int = 2, min_sample: int = 10_000
) -> DataFrame:
    """Silhouette estimated from a sample of scored points."""
    points = _points(spark, data_dir)
    return cl.approx_silhouette(cl.dbscan(points, eps_m, min_samples), points, min_sample)


def champion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion rule replayed over the clustering run history."""
    return cl.champion_runs(c.tables(spark, data_dir).cluster_runs())


def evaluate_clusterings(
    spark: SparkSession,
    data_dir: str,
    presets=PRESETS,
    store_dir: str | None = None,
    started_at: dt.datetime | None = None,
) -> DataFrame:
    """Cluster under each preset, record one metrics row per run, apply the champion rule.

    Runs are numbered after the stored run history (``cluster_runs``, which
    begins as the landed one) and appended to it; the champion per model is
    stored as ``champions``. Evaluating the same points with the same settings
    again replaces that evaluation's rows, so a rerun gives the same result.
    """
    landed = c.tables(spark, data_dir).cluster_runs()
    store = c.store(spark, store_dir, data_dir)
    points = _points(spark, data_dir)
    history = store.read("cluster_runs")
    if history is None:
        history = landed
    else:
        settings = spark.createDataFrame([tuple(preset) for preset in presets], "model string, eps_m double, min_samples int")
        again = history.join(landed.select("run_id"), "run_id", "left_anti").where(F.col("n_points") == points.count())
        again = again.join(settings, ["model", "eps_m", "min_samples"], "left_semi").select("run_id")
        history = history.join(again, "run_id", "left_anti")
    new = store.write("cluster_run_batch", cl.evaluate_presets(points, history, presets, started_at=started_at)).frame
    runs = store.write("cluster_runs", history.unionByName(new.drop("promoted"), allowMissingColumns=True)).frame
    champions = cl.champion_runs(runs).where("is_current").join(runs.select("run_id", "eps_m", "min_samples"), "run_id")
    store.write("champions", champions)
    return new.select(
        "model", "version", "eps_m", "min_samples", "n_points", "clusters", "noise_points", "silhouette", "promoted"
    ).withColumn("min_samples", F.col("min_samples").cast("int"))


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.
_DBSCAN = with_ctes(FEEDS, clustering_ctes(300.0, 2))

REFERENCE_SQL = {
    "dbscan": _DBSCAN + "SELECT point_id, label, is_core FROM labels",
    "cluster_summary": _DBSCAN + """
SELECT count(DISTINCT label) FILTER (WHERE label <> '-1') AS clusters,
       count(*) FILTER (WHERE label = '-1') AS noise_points, count(*) AS n_points
FROM labels""",
    "silhouette": _DBSCAN + f"""
, sil_points AS (
  SELECT l.point_id, l.label, c.lat, c.lon FROM labels l JOIN chargers c ON c.point_id = l.point_id WHERE l.label <> '-1'
), sizes AS (SELECT label, count(*) AS n FROM sil_points GROUP BY label),
sums AS (
  SELECT a.point_id, a.label AS own, b.label, sum({haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")}) AS s
  FROM sil_points a, sil_points b GROUP BY a.point_id, a.label, b.label
), per_point AS (
  SELECT m.point_id,
         max(CASE WHEN m.label = m.own THEN CASE WHEN z.n > 1 THEN m.s / (z.n - 1) ELSE 0 END END) AS a,
         min(CASE WHEN m.label <> m.own THEN m.s / z.n END) AS b,
         max(CASE WHEN m.label = m.own THEN z.n END) AS own_n
  FROM sums m JOIN sizes z ON z.label = m.label GROUP BY m.point_id
), scores AS (
  SELECT CASE WHEN own_n = 1 OR b IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS s FROM per_point
)
SELECT CASE WHEN (SELECT count(DISTINCT label) FROM sil_points) < 2 OR (SELECT count(*) FROM sil_points) < 3
             OR (SELECT count(DISTINCT label) FROM sil_points) = (SELECT count(*) FROM sil_points)
            THEN NULL ELSE avg(s) END AS silhouette
FROM scores""",
    "champion_runs": """
WITH r AS (
  SELECT run_id, model, version, silhouette,
         row_number() OVER w = 1 OR (silhouette IS NOT NULL AND (
           max(silhouette) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
           OR silhouette > max(silhouette) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS promoted,
         max(silhouette) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS champion_silhouette
  FROM cluster_runs WINDOW w AS (PARTITION BY model ORDER BY version, run_id)
)
SELECT *, coalesce((version, run_id) = max(CASE WHEN promoted THEN (version, run_id) END) OVER (PARTITION BY model), false)
  AS is_current
FROM r""",
}
