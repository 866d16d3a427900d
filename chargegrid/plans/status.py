"""Jobs over the status logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions import parse_instant
from chargegrid.operators import quality
from chargegrid.operators import status as st
from chargegrid.plans import common as c
from chargegrid.plans.sql_common import FEEDS, with_ctes

DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 0, 0, tzinfo=dt.timezone.utc)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest status of each point of the city log."""
    return st.latest_city_status(c.tables(spark, data_dir).city_status())


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory statuses overwritten by the city log's newest usable status."""
    t = c.tables(spark, data_dir)
    refreshed = st.refresh_status(c.inventory(t), st.latest_city_status(t.city_status()))
    return refreshed.select("point_id", "old_status", "status", "changed")


def stale_points(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, max_age_hours: int = 24
) -> DataFrame:
    """City points whose newest report is older than the cutoff, or missing."""
    t = c.tables(spark, data_dir)
    points = c.places(t).where(F.col("source") == "belib")
    return st.stale_points(points, st.latest_city_status(t.city_status()), as_of, max_age_hours)


def status_window(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, minutes: int = 2
) -> DataFrame:
    """City log rows in the lagged window before ``as_of``."""
    return st.status_window(c.tables(spark, data_dir).city_status(), as_of, minutes)


def hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting, available and occupied points per district and hour."""
    t = c.tables(spark, data_dir)
    return st.hourly_availability(t.city_status(), t.city_stations())


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting points per district and day."""
    t = c.tables(spark, data_dir)
    return st.approx_distinct_points(t.city_status(), t.city_stations())


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive occupied reports per point."""
    return st.charging_sessions(c.tables(spark, data_dir).city_status())


def status_log_quality(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per log and issue, the number of rejected or suspect rows.

    Rows with an unusable time or an unknown point are written to the
    ``status_quarantine`` table.
    """
    t = c.tables(spark, data_dir)
    city_log = quality.with_arrival_order(t.city_status()).withColumn("_ts", parse_instant("last_updated"))
    city_report, city_bad = quality.log_issues(
        city_log,
        t.city_stations().select(F.col("id_pdc_local").alias("id_pdc")),
        "id_pdc",
        "_ts",
        "statut_pdc",
        ["id_pdc", "statut_pdc", "last_updated"],
        "city",
    )
    nat_log = quality.with_arrival_order(t.national_status()).withColumn("_ts", F.col("horodatage"))
    nat_report, nat_bad = quality.log_issues(
        nat_log,
        t.national_stations().select("id_pdc_itinerance"),
        "id_pdc_itinerance",
        "_ts",
        "occupation_pdc",
        ["id_pdc_itinerance", "etat_pdc", "occupation_pdc", "horodatage"],
        "national",
    )
    quarantine = city_bad.select(
        "log",
        F.col("id_pdc").alias("point_id"),
        F.col("statut_pdc").alias("status"),
        F.col("last_updated").alias("time_text"),
        "reason",
    ).unionByName(
        nat_bad.select(
            "log",
            F.col("id_pdc_itinerance").alias("point_id"),
            F.col("occupation_pdc").alias("status"),
            F.col("horodatage").cast("string").alias("time_text"),
            "reason",
        )
    )
    c.store(spark, store_dir, data_dir).write("status_quarantine", quarantine)
    return city_report.unionByName(nat_report)


# Reference SQL (DuckDB, landed tables as views) stating what each job returns.
def _log_issues_sql(log: str, name: str, key: str, ts: str, status: str, raw: str, feed: str, feed_key: str) -> str:
    return f"""
SELECT '{name}' AS log, issue, rows FROM (
  SELECT 'bad_time' AS issue, count(*) FILTER (WHERE {ts} IS NULL) AS rows FROM {log}
  UNION ALL SELECT 'null_status', count(*) FILTER (WHERE {status} IS NULL) FROM {log}
  UNION ALL SELECT 'unknown_point', count(*) FROM {log} l
    WHERE NOT EXISTS (SELECT 1 FROM {feed} f WHERE f.{feed_key} = l.{key})
  UNION ALL SELECT 'repeat', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {log} GROUP BY {raw})
  UNION ALL SELECT 'late', count(*) FROM (
    SELECT {ts} AS t, max({ts}) OVER (PARTITION BY {key} ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM {log}) WHERE t < prior
) WHERE rows >= 1"""


_QUALITY_SQL = (
    "WITH city AS (SELECT *, row_number() OVER () AS rn, "
    "TRY_CAST(last_updated AS TIMESTAMPTZ) AS ts FROM city_status),\n"
    "nat AS (SELECT *, row_number() OVER () AS rn FROM national_status)\n"
    + _log_issues_sql("city", "city", "id_pdc", "ts", "statut_pdc", "id_pdc, statut_pdc, last_updated", "city_stations", "id_pdc_local")
    + "\nUNION ALL"
    + _log_issues_sql(
        "nat", "national", "id_pdc_itinerance", "horodatage", "occupation_pdc",
        "id_pdc_itinerance, etat_pdc, occupation_pdc, horodatage", "national_stations", "id_pdc_itinerance",
    )
)

REFERENCE_SQL = {
    "status_log_quality": _QUALITY_SQL,
    "latest_status": with_ctes(FEEDS) + "SELECT id_pdc, point_id, snapshot_at, status FROM city_latest",
    "refresh_status": with_ctes(FEEDS) + """
SELECT i.point_id, i.status AS old_status, coalesce(l.status, i.status) AS status,
       coalesce(l.status, i.status) IS DISTINCT FROM i.status AS changed
FROM inventory i LEFT JOIN (SELECT point_id, status FROM city_latest WHERE status IS NOT NULL) l
  ON l.point_id = i.point_id""",
    "stale_points": with_ctes(FEEDS) + """
SELECT i.point_id, i.district, n.newest,
       CAST(floor((epoch_us(TIMESTAMP '2026-03-16 00:00:00') - epoch_us(n.newest)) / 3600000000) AS BIGINT) AS age_hours
FROM inventory i LEFT JOIN (SELECT point_id, max(snapshot_at) AS newest FROM city_latest GROUP BY point_id) n
  ON n.point_id = i.point_id
WHERE i.source = 'belib' AND (n.newest IS NULL OR n.newest < TIMESTAMP '2026-03-15 00:00:00')""",
    "status_window": with_ctes(FEEDS) + """
SELECT id_pdc, statut_pdc, last_updated, ts AS snapshot_at FROM city_log
WHERE ts BETWEEN TIMESTAMP '2026-03-15 22:58:00' AND TIMESTAMP '2026-03-15 23:00:00'""",
    "hourly_availability": with_ctes(FEEDS) + """
, located AS (
  SELECT d.district, date_trunc('hour', r.ts) AS hour, r.id_pdc, r.statut_pdc
  FROM (SELECT DISTINCT id_pdc, statut_pdc, last_updated, ts FROM city_log WHERE ts IS NOT NULL) r
  JOIN (SELECT id_pdc_local AS id_pdc, min(d) AS district FROM city_raw WHERE d IS NOT NULL GROUP BY id_pdc_local) d
    ON d.id_pdc = r.id_pdc
)
SELECT district, hour, count(*) AS reports, count(DISTINCT id_pdc) AS points,
       count(DISTINCT id_pdc) FILTER (WHERE statut_pdc = 'Disponible') AS available,
       count(DISTINCT id_pdc) FILTER (WHERE statut_pdc = 'Occupé (en charge)') AS occupied
FROM located GROUP BY district, hour""",
    "charging_sessions": with_ctes(FEEDS) + """
, grouped AS (
  SELECT id_pdc, ts, statut_pdc, count(*) AS n
  FROM (SELECT DISTINCT id_pdc, statut_pdc, last_updated, ts FROM city_log WHERE ts IS NOT NULL)
  GROUP BY id_pdc, ts, statut_pdc
), ordered AS (
  SELECT *, coalesce(statut_pdc = 'Occupé (en charge)', false) AS occ,
         row_number() OVER (PARTITION BY id_pdc ORDER BY ts, statut_pdc NULLS FIRST) AS rn
  FROM grouped
), marked AS (
  SELECT *, sum(CASE WHEN occ AND NOT coalesce(prev_occ, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY id_pdc ORDER BY rn) AS run_no
  FROM (SELECT *, lag(occ) OVER (PARTITION BY id_pdc ORDER BY rn) AS prev_occ FROM ordered)
), runs AS (
  SELECT id_pdc, run_no, min(ts) AS start_at, sum(n) AS reports, max(rn) AS last_rn
  FROM marked WHERE occ GROUP BY id_pdc, run_no
)
SELECT r.id_pdc, r.start_at, x.ts AS end_at, CAST(r.reports AS BIGINT) AS reports,
       CAST(floor((epoch_us(x.ts) - epoch_us(r.start_at)) / 1000000) AS BIGINT) AS duration_s
FROM runs r LEFT JOIN ordered x ON x.id_pdc = r.id_pdc AND x.rn = r.last_rn + 1""",
}
