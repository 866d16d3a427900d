"""Status logs: newest status per point, refreshes, staleness and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import district_from_address, parse_instant, point_id_from_log_id
from chargegrid.functions.labels import AVAILABLE, OCCUPIED


def newest_by_key(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Newest ``value`` per ``key``: greatest ``ts``, ties to the greatest value.

    Written as one aggregate of ``max(struct(ts, value))`` so that every map
    task keeps one row per key before the shuffle: a hot key holding a large
    share of the log costs no more than any other key. NULL times never win;
    NULL values sort first, so a non-NULL value wins a tie.
    """
    return (
        rows.where(F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(ts).alias("ts"), F.col(value).alias("v"))).alias("_m"))
        .select(key, F.col("_m.ts").alias(ts), F.col("_m.v").alias(value))
    )


def city_log_instants(log: DataFrame) -> DataFrame:
    """City log rows with their ``last_updated`` read as an instant."""
    return log.withColumn("snapshot_at", parse_instant("last_updated"))


def latest_city_status(log: DataFrame) -> DataFrame:
    """Newest status of each point of the city log.

    Columns: ``id_pdc``, ``point_id`` (the id without ``*``), ``snapshot_at``,
    ``status``. Late rows win only by time, never by arrival order.
    """
    rows = city_log_instants(log).select("id_pdc", "snapshot_at", F.col("statut_pdc").alias("status"))
    return newest_by_key(rows, "id_pdc", "snapshot_at", "status").select(
        "id_pdc", point_id_from_log_id("id_pdc").alias("point_id"), "snapshot_at", "status"
    )


def latest_national_status(log: DataFrame) -> DataFrame:
    """Newest occupation status per national point id (NULL ids dropped)."""
    rows = log.where(F.col("id_pdc_itinerance").isNotNull()).select(
        "id_pdc_itinerance", F.col("horodatage").alias("snapshot_at"), F.col("occupation_pdc").alias("status")
    )
    return newest_by_key(rows, "id_pdc_itinerance", "snapshot_at", "status")


def refresh_status(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite statuses with the log's newest where it has a usable one.

    ``latest`` is the output of :func:`latest_city_status`; its ``point_id``
    is matched to the inventory's. The log may spell one point's id in several
    ways, so its newest status over all of them counts. Adds ``old_status``
    and ``changed``.
    """
    usable = latest.where(F.col("status").isNotNull())
    newest = newest_by_key(usable, "point_id", "snapshot_at", "status").select(
        "point_id", F.col("status").alias("_new"), F.col("snapshot_at").alias("status_at")
    )
    joined = points.withColumnRenamed("status", "old_status").join(newest, "point_id", "left")
    status = F.coalesce(F.col("_new"), F.col("old_status"))
    return joined.withColumn("status", status).withColumn(
        "changed", ~F.col("status").eqNullSafe(F.col("old_status"))
    ).drop("_new")


def stale_points(points: DataFrame, latest: DataFrame, as_of: dt.datetime, max_age_hours: int = 24) -> DataFrame:
    """Points whose newest report is older than ``as_of - max_age_hours``, or absent."""
    newest = latest.groupBy("point_id").agg(F.max("snapshot_at").alias("newest"))
    cutoff = F.lit(as_of) - F.make_dt_interval(hours=F.lit(max_age_hours))
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest"))
    return (
        points.select("point_id", "district")
        .join(newest, "point_id", "left")
        .where(F.col("newest").isNull() | (F.col("newest") < cutoff))
        .select("point_id", "district", "newest", F.floor(age_us / 3_600_000_000).cast("long").alias("age_hours"))
    )


def lagged_window(as_of: dt.datetime, minutes: int) -> tuple[dt.datetime, dt.datetime]:
    """Start and end of the polling window before ``as_of``.

    End = ``as_of`` truncated to the hour minus 2 h, or 23:00 the day before
    when that hour is 2 or less; start = end minus ``minutes``.
    """
    hour = as_of.replace(minute=0, second=0, microsecond=0)
    if as_of.hour <= 2:
        end = hour.replace(hour=23) - dt.timedelta(days=1)
    else:
        end = hour - dt.timedelta(hours=2)
    return end - dt.timedelta(minutes=minutes), end


def status_window(log: DataFrame, as_of: dt.datetime, minutes: int = 2) -> DataFrame:
    """Log rows inside the :func:`lagged_window`, bounds inclusive.

    A range of the time's text, a day wider on each side because
    offsets differ, reaches the scan and skips files and row groups of other
    days; the exact test on instants follows. Texts that begin with white
    space sort before all digits and are read as well.
    """
    start, end = lagged_window(as_of, minutes)
    day = dt.timedelta(days=1)
    text = F.col("last_updated")
    near = ((text >= str((start - day).date())) & (text < str((end + 2 * day).date()))) | (text < "0")
    rows = city_log_instants(log.where(near))
    return rows.where(F.col("snapshot_at").between(F.lit(start), F.lit(end))).select(
        "id_pdc", "statut_pdc", "last_updated", "snapshot_at"
    )


def _utc_hour(ts: str) -> F.Column:
    # Truncate on epoch seconds, so the session time zone plays no part.
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def point_districts(stations: DataFrame) -> DataFrame:
    """One district per city log id (``id_pdc_local``) from the city feed."""
    return (
        stations.select("id_pdc_local", district_from_address("adresse_station").alias("district"))
        .where(F.col("district").isNotNull())
        .groupBy("id_pdc_local")
        .agg(F.min("district").alias("district"))
        .withColumnRenamed("id_pdc_local", "id_pdc")
    )


def distinct_reports(log: DataFrame) -> DataFrame:
    """Log rows with a readable time, exact repeats once."""
    return city_log_instants(log).where(F.col("snapshot_at").isNotNull()).dropDuplicates(
        ["id_pdc", "statut_pdc", "last_updated"]
    )


def hourly_availability(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and UTC hour: reports, reporting points, available and occupied points.

    Reduced first to one row per point and hour with its flags, and only then
    joined to the districts: a busy point brings one row per hour to the join,
    and the distinct counts are plain sums.
    """
    per_point = (
        distinct_reports(log)
        .withColumn("hour", _utc_hour("snapshot_at"))
        .groupBy("id_pdc", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max((F.col("statut_pdc") == AVAILABLE).cast("int")).alias("a"),
            F.max((F.col("statut_pdc") == OCCUPIED).cast("int")).alias("o"),
        )
        .join(point_districts(stations), "id_pdc")
    )
    return per_point.groupBy("district", "hour").agg(
        F.sum("n").alias("reports"),
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("available"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("occupied"),
    )


def approx_distinct_points(log: DataFrame, stations: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Per district and UTC day: estimated distinct reporting points and exact reports.

    Each group has a theta sketch of its points. It keeps up to
    ``2 ** log2_entries`` of them, so smaller counts are exact; larger ones
    have a relative standard error of 1.6%. Reports are first counted per
    point and day: a busy point brings one row per day to the join.
    """
    per_point = distinct_reports(log).groupBy("id_pdc", _utc_day("snapshot_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return per_point.join(point_districts(stations), "id_pdc").groupBy("district", "day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("id_pdc", log2_entries)).cast("long").alias("points_est"),
        F.sum("n").alias("reports"),
    )


def charging_sessions(log: DataFrame, occupied: str = OCCUPIED, bucket_hours: int = 1) -> DataFrame:
    """Maximal runs of consecutive occupied reports per point.

    Rows are ordered per point by instant, ties by status; unreadable times
    are ignored and exact repeats count once. A session starts at its first
    occupied report and ends at the next report after the run (NULL if none).

    Every occupied row belongs to the run that follows the last non-occupied
    ("free") row before it, so a run is a group keyed by (point, that free
    row) and its length is a plain aggregate. A busy point can hold a large
    share of the log, so no window spans a whole point: rows are windowed
    inside (point, time bucket) groups, and only one summary row per bucket
    is windowed per point to carry the last free row across bucket edges.
    """
    micros = 3600 * bucket_hours * 1_000_000
    parsed = city_log_instants(log).where(F.col("snapshot_at").isNotNull())
    rows = (
        parsed.dropDuplicates(["id_pdc", "statut_pdc", "last_updated"])
        .groupBy("id_pdc", "snapshot_at", "statut_pdc")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("occ", F.coalesce(F.col("statut_pdc") == occupied, F.lit(False)))
        .withColumn("bucket", F.floor(F.unix_micros("snapshot_at") / micros))
        .withColumn("key", F.struct("snapshot_at", "statut_pdc"))
    )
    free_key = F.when(~F.col("occ"), F.col("key"))
    in_bucket = Window.partitionBy("id_pdc", "bucket").orderBy(
        F.col("snapshot_at"), F.col("statut_pdc").asc_nulls_first()
    )
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_free_upto", F.max(free_key).over(upto))

    buckets = rows.groupBy("id_pdc", "bucket").agg(
        F.max(free_key).alias("last_free"), F.min(free_key).alias("first_free")
    )
    per_point = Window.partitionBy("id_pdc").orderBy("bucket")
    buckets = buckets.withColumn(
        "carry_in", F.last("last_free", ignorenulls=True).over(per_point.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "next_first_free", F.first("first_free", ignorenulls=True).over(per_point.rowsBetween(1, Window.unboundedFollowing))
    )

    runs = (
        rows.where("occ")
        .join(buckets.select("id_pdc", "bucket", "carry_in"), ["id_pdc", "bucket"])
        .withColumn("after", F.coalesce(F.col("_free_upto"), F.col("carry_in")))
        .groupBy("id_pdc", "after")
        .agg(F.min("snapshot_at").alias("start_at"), F.sum("n").alias("reports"))
    )

    # The free row that closes a run: the successor of the run's "after" row
    # among free rows, or the point's first free row for a leading run.
    free = rows.where(~F.col("occ")).select("id_pdc", "bucket", "key")
    free_order = Window.partitionBy("id_pdc", "bucket").orderBy(
        F.col("key.snapshot_at"), F.col("key.statut_pdc").asc_nulls_first()
    )
    closers = (
        free.withColumn("_succ", F.lead("key").over(free_order))
        .join(buckets.select("id_pdc", "bucket", "next_first_free"), ["id_pdc", "bucket"])
        .select("id_pdc", F.col("key").alias("after"), F.coalesce("_succ", "next_first_free").alias("closer"))
    )
    leading = buckets.groupBy("id_pdc").agg(F.min("first_free").alias("closer")).select(
        "id_pdc", F.lit(None).cast(rows.schema["key"].dataType).alias("after"), "closer"
    )
    closers = closers.unionByName(leading)

    out = runs.alias("r").join(
        closers.alias("c"),
        (F.col("r.id_pdc") == F.col("c.id_pdc")) & F.col("r.after").eqNullSafe(F.col("c.after")),
        "left",
    )
    end_at = F.col("c.closer.snapshot_at")
    return out.select(
        F.col("r.id_pdc").alias("id_pdc"),
        F.col("r.start_at").alias("start_at"),
        end_at.alias("end_at"),
        F.col("r.reports").cast("long").alias("reports"),
        F.floor((F.unix_micros(end_at) - F.unix_micros(F.col("r.start_at"))) / 1_000_000).cast("long").alias("duration_s"),
    )
