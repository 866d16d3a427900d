"""How charge points are used, and how supply and forecasts kept up with the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import district_from_address, round_half_even
from chargegrid.functions import power_class as power_class_of
from chargegrid.functions.labels import OCCUPIED
from chargegrid.functions.parsing import WHITE_SPACE
from chargegrid.operators.forecast import growth_factors
from chargegrid.operators.status import city_log_instants, distinct_reports, lagged_window, point_districts
from chargegrid.session import ensure_checkpoint_dir

CITY_TIME_ZONE = "Europe/Paris"
IN_SERVICE, OUT_OF_SERVICE = "en_service", "hors_service"


def poll_national_status(log: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """Newest national report of each point in the lagged polling window.

    The time range reaches the scan. Of reports at one instant the greatest
    occupation wins, then the greatest state.
    """
    start, end = lagged_window(as_of, minutes)
    rows = log.where(F.col("horodatage").between(F.lit(start), F.lit(end)))
    newest = rows.groupBy("id_pdc_itinerance").agg(F.max(F.struct("horodatage", "occupation_pdc", "etat_pdc")).alias("r"))
    return newest.select("id_pdc_itinerance", "r.etat_pdc", "r.occupation_pdc", "r.horodatage")


def occupancy_by_hour_of_day(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of reporting points that were occupied, per district and hour of the city's day.

    A point counts once for each clock hour in which it reported, so busy
    points are one row per hour before they meet their district.
    """
    local = F.convert_timezone(None, F.lit(CITY_TIME_ZONE), F.col("snapshot_at").cast("timestamp_ntz"))
    hours = distinct_reports(log).groupBy("id_pdc", F.date_trunc("hour", local).alias("hour")).agg(
        F.max(F.coalesce(F.col("statut_pdc") == OCCUPIED, F.lit(False)).cast("long")).alias("occupied")
    )
    located = hours.join(point_districts(stations), "id_pdc")
    counts = located.groupBy("district", F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("point_hours"), F.sum("occupied").alias("occupied_hours")
    )
    return counts.withColumn("occupancy_rate", F.col("occupied_hours") / F.col("point_hours"))


def session_durations(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Number, median and 90th percentile of session durations per district and power class.

    A point published several times has its smallest district and power.
    """
    power = F.when(~F.isnan("puissance_nominale"), F.col("puissance_nominale"))
    points = stations.groupBy(F.col("id_pdc_local").alias("id_pdc")).agg(
        F.min(district_from_address("adresse_station")).alias("district"), F.min(power).alias("power_kw")
    )
    points = points.where("district is not null").select("id_pdc", "district", power_class_of("power_kw").alias("power_class"))
    ended = sessions.where("duration_s is not null").join(points, "id_pdc")
    return ended.groupBy("district", "power_class").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile("duration_s", 0.5).alias("median_s"),
        F.percentile("duration_s", 0.9).alias("p90_s"),
    )


def station_utilisation(log: DataFrame, sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of the log's time span in which each station's points were occupied.

    A session without an end lasts to the end of the log. Points without a
    readable report are left out.
    """
    times = city_log_instants(log).where("snapshot_at is not null")
    span = times.agg(F.min("snapshot_at").alias("first"), F.max("snapshot_at").alias("last")).first()
    first, last = F.lit(span["first"]).cast("timestamp"), F.lit(span["last"]).cast("timestamp")

    def seconds(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000

    lasted = F.coalesce(F.col("duration_s"), F.floor(seconds(F.col("start_at"), last)).cast("long"))
    occupied = sessions.groupBy("id_pdc").agg(F.sum(lasted).alias("occupied_s"))
    points = times.select("id_pdc").distinct().join(occupied, "id_pdc", "left")
    listed = stations.select(F.col("id_pdc_local").alias("id_pdc"), F.col("id_station_itinerance").alias("station_id")).distinct()
    per_station = points.join(listed, "id_pdc").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("occupied_s"), F.lit(0)).alias("occupied_s")
    )
    return per_station.withColumn(
        "utilisation", F.try_divide(F.col("occupied_s"), F.col("points") * seconds(first, last))
    )


def operator_reliability(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Time that each operator's points were out of service, and how often they failed.

    ``log`` is the national status log: a state holds until the point's next
    report, the newest one until the log's last time; of reports at one
    instant the greatest state counts. An outage is an unbroken run of
    ``hors_service``. A point's operator is that of its newest station row.

    Reports are ordered within a point and day. Only one row per point and day
    is ordered over the whole log, so a point that reports all the time is
    spread over as many tasks as it has days.
    """
    reports = log.where("horodatage is not null").groupBy("id_pdc_itinerance", "horodatage").agg(F.max("etat_pdc").alias("state"))
    day = F.floor(F.unix_seconds("horodatage") / 86400)
    at = F.unix_micros("horodatage")
    reports = reports.select(F.col("id_pdc_itinerance").alias("id"), day.alias("day"), at.alias("at"), "state")
    in_day = Window.partitionBy("id", "day").orderBy("at")
    out = F.col("state") == OUT_OF_SERVICE
    known = F.col("state").isin(OUT_OF_SERVICE, IN_SERVICE)
    held = F.coalesce(F.lead("at").over(in_day) - F.col("at"), F.lit(0))
    begins = out & (F.lag("state").over(in_day) != OUT_OF_SERVICE)
    marked = reports.select("*", held.alias("held"), F.coalesce(begins, F.lit(False)).alias("begins"))
    days = marked.groupBy("id", "day").agg(
        F.sum(F.when(out, F.col("held")).otherwise(0)).alias("out"),
        F.sum(F.when(known, F.col("held")).otherwise(0)).alias("known"),
        F.count_if("begins").alias("outages"),
        F.min(F.struct("at", "state")).alias("first"),
        F.max(F.struct("at", "state")).alias("last"),
    )
    over_days = Window.partitionBy("id").orderBy("day")
    end = log.select(F.unix_micros(F.max("horodatage"))).scalar()
    days = days.select(
        "*",
        (F.coalesce(F.lead("first.at").over(over_days), end) - F.col("last.at")).alias("after"),
        F.coalesce(F.lag("last.state").over(over_days), F.lit("")).alias("before"),
    )
    last_out = F.col("last.state") == OUT_OF_SERVICE
    last_known = F.col("last.state").isin(OUT_OF_SERVICE, IN_SERVICE)
    fails = (F.col("first.state") == OUT_OF_SERVICE) & (F.col("before") != OUT_OF_SERVICE)
    points = days.groupBy("id").agg(
        F.sum(F.col("out") + F.when(last_out, F.col("after")).otherwise(0)).alias("out"),
        F.sum(F.col("known") + F.when(last_known, F.col("after")).otherwise(0)).alias("known"),
        F.sum(F.col("outages") + fails.cast("long")).alias("outages"),
    )
    newest = F.struct((-F.unix_date("date_maj")).alias("age"), F.col("nom_operateur").isNull().alias("unnamed"), "nom_operateur")
    owners = stations.where("id_pdc_itinerance is not null").groupBy(F.col("id_pdc_itinerance").alias("id")).agg(
        F.min(newest)["nom_operateur"].alias("operator")
    )
    hours = {name: F.sum(name) / F.lit(3_600_000_000) for name in ("out", "known")}
    return points.join(owners, "id", "left").groupBy("operator").agg(
        F.count(F.lit(1)).alias("points"),
        hours["out"].alias("out_h"),
        hours["known"].alias("known_h"),
        F.try_divide(F.sum("out"), F.sum("known")).alias("out_share"),
        F.sum("outages").alias("outages"),
    )


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the place from 1 in the given total order.

    Rows are sorted over all tasks by ranges; each range is numbered by itself
    and starts after the rows of the ranges before it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = dealt.withColumn("_place", place).join(F.broadcast(sizes), "_range")
    return ranked.select((F.col("_before") + F.col("_place")).alias("rank"), *rows.columns)


def service_date(text: str) -> Column:
    """Date written as ``YYYY-MM-DD``, also with a time behind it, or as ``DD/MM/YYYY``."""
    trimmed = F.btrim(F.col(text), F.lit(WHITE_SPACE))
    iso = F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}.*)?\z"), F.substring(trimmed, 1, 10))
    day_first = F.when(trimmed.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.regexp_replace(trimmed, r"^(..)/(..)/(....)$", "$3-$2-$1"))
    return F.coalesce(iso, day_first).try_cast("date")


def pressure_history(evolution: DataFrame, points: DataFrame) -> DataFrame:
    """EVs per charge point by district and quarter.

    A point counts from its start of service on, or always if that is
    unknown. Points are counted by district and day before the join.
    """
    opened = points.where("point_id is not null and district is not null").groupBy(
        "district", service_date("commissioned_at").alias("opened")
    ).agg(F.count(F.lit(1)).alias("n"))
    there = (F.col("e.district") == F.col("o.district")) & (F.col("opened").isNull() | (F.col("opened") <= F.col("date_arrete")))
    joined = evolution.alias("e").join(opened.alias("o"), there, "left")
    counted = joined.groupBy("date_arrete", F.col("e.district").alias("district"), "nb_ve").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("nb_pdc")
    )
    pression = F.when(F.col("nb_pdc") > 0, round_half_even(F.col("nb_ve") / F.col("nb_pdc"), 1)).when(
        F.col("nb_ve") > 0, F.lit(float("inf"))
    )
    return counted.select("date_arrete", "district", "nb_ve", "nb_pdc", pression.alias("pression"))


def scenario_backtest(evolution: DataFrame) -> DataFrame:
    """Error of each growth scenario's forecast against the fleet that followed.

    Each quarter is compared with the same day one to five years later.
    """
    grid = F.array(
        *[
            F.struct(F.lit(name).alias("scenario"), F.lit(years).alias("horizon_years"), F.lit(factor).alias("factor"))
            for name, years, factor in growth_factors()
        ]
    )
    # Year and day, not a date: 29 February has no other year's date in most years.
    day = F.date_format("date_arrete", "MM-dd").alias("day")
    forecasts = evolution.select("district", "date_arrete", "nb_ve", F.inline(grid)).select(
        "district",
        "scenario",
        "horizon_years",
        (F.year("date_arrete") + F.col("horizon_years")).alias("year"),
        day,
        F.floor(F.col("nb_ve").cast("double") * F.col("factor")).alias("forecast"),
    )
    actual = evolution.where("nb_ve != 0").select("district", F.year("date_arrete").alias("year"), day, F.col("nb_ve").alias("actual"))
    error = (F.col("forecast") - F.col("actual")) / F.col("actual") * 100
    return forecasts.join(actual, ["district", "year", "day"]).groupBy("district", "scenario", "horizon_years").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(error).alias("mean_error_pct"),
        F.avg(F.abs(error)).alias("mean_abs_error_pct"),
    )
