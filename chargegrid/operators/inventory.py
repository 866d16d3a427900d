"""Charge-point inventory: harmonise both feeds, merge them, and describe it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.functions import (
    commune_code,
    district_from_address,
    district_from_code,
    normalise_status as status_label,
    parse_lat_lon,
    parse_lon_lat_bracketed,
    power_class as power_class_of,
)
from chargegrid.functions.labels import AVAILABLE, UNKNOWN
from chargegrid.operators.status import latest_city_status, latest_national_status
from chargegrid.schemas import POINT_COLUMNS

CITY_SOURCE = "belib"
NATIONAL_SOURCE = "gireve"


def _common_columns(district: F.Column, lat: F.Column, lon: F.Column) -> list[F.Column]:
    return [
        F.col("id_pdc_itinerance").alias("point_id"),
        F.col("id_station_itinerance").alias("station_id"),
        F.col("nom_station").alias("station_name"),
        F.col("nom_amenageur").alias("owner"),
        F.col("nom_operateur").alias("operator"),
        F.col("puissance_nominale").alias("power_kw"),
        lat.alias("lat"),
        lon.alias("lon"),
        commune_code(district).alias("commune_code"),
        F.col("date_mise_en_service").alias("commissioned_at"),
    ]


def _with_status(rows: DataFrame, key: str, latest: DataFrame | None) -> DataFrame:
    """Add ``_s``, the newest status of ``latest`` (``key``, ``_s``); NULL without a log."""
    if latest is None:
        return rows.withColumn("_s", F.lit(None).cast("string"))
    return rows.join(latest, key, "left")


def harmonise_city_feed(stations: DataFrame, status_log: DataFrame | None) -> DataFrame:
    """City feed rows with a district, as the 13 harmonised columns.

    The district comes from the address only; coordinates from ``"lat, lon"``
    text; the status is the newest of the city log for the point's local id
    (``Inconnu`` when the log has none). Repeated rows are kept. Jobs that do
    not use the status pass no log, and every status is ``Inconnu``.
    """
    district = district_from_address("adresse_station")
    lat, lon = parse_lat_lon("coordonneesxy")
    rows = stations.select("id_pdc_local", *_common_columns(district, lat, lon), district.alias("district")).where(
        F.col("district").isNotNull()
    )
    latest = None
    if status_log is not None:
        latest = latest_city_status(status_log).select(F.col("id_pdc").alias("id_pdc_local"), F.col("status").alias("_s"))
    return _with_status(rows, "id_pdc_local", latest).select(
        *POINT_COLUMNS[:10],
        F.lit(CITY_SOURCE).alias("source"),
        F.coalesce(F.col("_s"), F.lit(UNKNOWN)).alias("status"),
        "district",
    )


def harmonise_national_feed(
    stations: DataFrame, status_log: DataFrame | None, keep_published: bool = True, code_fallback: bool = False
) -> DataFrame:
    """National feed rows inside the city, as the 13 harmonised columns.

    As in :func:`harmonise_city_feed`, the log can be left out.

    The district comes from the address; by default the commune code does
    not rescue a row, and with ``code_fallback`` a row without an address
    district takes the district of its commune code. Coordinates come from
    ``"[lon, lat]"``; the status is the newest occupation code of the
    national log. With ``keep_published`` a 14th column, ``date_maj``, keeps
    the publication date that decides between two national rows of one point.
    """
    district = district_from_address("adresse_station")
    if code_fallback:
        district = F.coalesce(district, district_from_code("code_insee_commune"))
    lat, lon = parse_lon_lat_bracketed("coordonneesXY")
    extra = [F.col("date_maj")] if keep_published else []
    rows = stations.select(*_common_columns(district, lat, lon), district.alias("district"), *extra).where(
        F.col("district").isNotNull()
    )
    latest = None
    if status_log is not None:
        latest = latest_national_status(status_log).select(
            F.col("id_pdc_itinerance").alias("point_id"), F.col("status").alias("_s")
        )
    published = ["date_maj"] if keep_published else []
    return _with_status(rows, "point_id", latest).select(
        *POINT_COLUMNS[:10],
        F.lit(NATIONAL_SOURCE).alias("source"),
        F.coalesce(F.col("_s"), F.lit(UNKNOWN)).alias("status"),
        "district",
        *published,
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side is NULL there."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def dedupe_by_source_priority(points: DataFrame) -> DataFrame:
    """One whole row per point id, by source order then newest publication.

    The city feed (``belib``) sorts before the national one (``gireve``);
    among national rows the newest ``date_maj`` wins. Rows are never merged
    field by field. NULL ids form one group.

    Written as ``min(struct(priority..., row))`` per id: each map task keeps
    one candidate per id before the shuffle, so an id repeated many times,
    or the NULL id, does not pile up in one task as a window would.
    """
    if "date_maj" not in points.columns:
        points = points.withColumn("date_maj", F.lit(None).cast(T.DateType()))
    payload = [c for c in POINT_COLUMNS if c != "point_id"]
    newest_first = F.coalesce(-F.unix_date("date_maj"), F.lit(2**31 - 1))
    best = points.groupBy("point_id").agg(
        F.min(F.struct(F.col("source").alias("_src"), newest_first.alias("_age"), *payload)).alias("_b")
    )
    return best.select("point_id", *[F.col(f"_b.{c}").alias(c) for c in payload]).select(*POINT_COLUMNS)


def build_inventory(city_stations, city_status, national_stations, national_status) -> DataFrame:
    """The merged inventory, one row per point id, from the raw feeds."""
    city = harmonise_city_feed(city_stations, city_status)
    national = harmonise_national_feed(national_stations, national_status)
    return dedupe_by_source_priority(union_feeds(city, national))


def normalise_status(points: DataFrame) -> DataFrame:
    """Replace national occupation codes by the city's status labels."""
    return points.withColumn("status", status_label("status"))


def filter_points(
    points: DataFrame,
    districts: Sequence[int],
    statuses: Sequence[str],
    kw_min: float,
    kw_max: float,
) -> DataFrame:
    """Points in the chosen districts and statuses, power in range or unknown."""
    kw = F.col("power_kw")
    return points.where(
        F.col("district").isin(list(districts))
        & F.col("status").isin(list(statuses))
        & (kw.between(kw_min, kw_max) | kw.isNull())
    )


def power_class(points: DataFrame) -> DataFrame:
    """Points with known power, classed slow / normal / fast."""
    return points.where(F.col("power_kw").isNotNull()).withColumn("power_class", power_class_of("power_kw"))


def power_mix_by_district(points: DataFrame) -> DataFrame:
    """Number of points per district and power class."""
    classed = power_class(points).where(F.col("district").isNotNull() & F.col("power_class").isNotNull())
    return classed.groupBy("district", "power_class").agg(F.count(F.lit(1)).alias("points"))


def network_kpis(points: DataFrame, districts: Sequence[int]) -> DataFrame:
    """Stations, points, available points and mean power of chosen districts."""
    chosen = points.where(F.col("district").isin(list(districts)))
    return chosen.agg(
        F.countDistinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("status") == AVAILABLE).alias("available"),
        F.avg("power_kw").alias("mean_kw"),
    )


def filter_domains(points: DataFrame, default_max_kw: int = 350) -> DataFrame:
    """Choices of the dashboard filters: districts, statuses, power maximum."""
    top = F.max("power_kw")
    return points.agg(
        F.sort_array(F.collect_set("district")).alias("districts"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.when(top.isNull() | (top == 0), F.lit(default_max_kw)).otherwise(F.floor(top).cast("int")).alias("max_kw"),
    )


def station_summary(points: DataFrame) -> DataFrame:
    """One row per station: points, power range, feeds and district(s)."""
    return (
        points.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.max("power_kw").alias("max_kw"),
            F.min("power_kw").alias("min_kw"),
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.countDistinct("district").alias("districts"),
            F.min("district").alias("district"),
        )
    )


def feed_overlap_report(city: DataFrame, national: DataFrame) -> DataFrame:
    """Per point id: in both feeds or one, and whether some power agrees.

    Two aggregations keyed by the point id and no join: first one row per
    (id, power) with the feeds it appears in, then one row per id.
    """
    tagged = union_feeds(
        city.select("point_id", "power_kw", F.lit(1).alias("c"), F.lit(0).alias("n")),
        national.select("point_id", "power_kw", F.lit(0).alias("c"), F.lit(1).alias("n")),
    ).where(F.col("point_id").isNotNull())
    per_power = tagged.groupBy("point_id", "power_kw").agg(F.max("c").alias("c"), F.max("n").alias("n"))
    per_id = per_power.groupBy("point_id").agg(
        F.max("c").alias("c"),
        F.max("n").alias("n"),
        F.max(((F.col("c") == 1) & (F.col("n") == 1) & F.col("power_kw").isNotNull()).cast("int")).alias("agree"),
    )
    presence = F.when((F.col("c") == 1) & (F.col("n") == 1), "both").when(F.col("c") == 1, "city_only").otherwise(
        "national_only"
    )
    return per_id.select(
        "point_id",
        presence.alias("presence"),
        F.when(F.col("c") + F.col("n") == 2, F.col("agree") == 1).alias("power_agrees"),
    )


def upsert_points(target: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Apply a batch of points to a stored inventory, keyed by point id.

    A known id keeps every stored column but takes the batch's status, with
    ``updated_at = now``; a new id is inserted whole (status ``Inconnu`` when
    missing) with ``updated_at = now``; other stored rows are kept with NULL
    ``updated_at``. ``action`` is ``updated``, ``inserted`` or ``kept``. The
    NULL id is treated as one id. One full outer join on the id.
    """
    payload = [c for c in POINT_COLUMNS if c != "point_id"]
    t = target.select(F.col("point_id").alias("_tid"), *[F.col(c).alias(f"t_{c}") for c in payload], F.lit(True).alias("_in_t"))
    b = batch.select(F.col("point_id").alias("_bid"), *[F.col(c).alias(f"b_{c}") for c in payload], F.lit(True).alias("_in_b"))
    j = t.join(b, t["_tid"].eqNullSafe(b["_bid"]), "full")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    action = F.when(in_t & in_b, "updated").when(in_b, "inserted").otherwise("kept")
    cols = [F.when(in_t, F.col("_tid")).otherwise(F.col("_bid")).alias("point_id")]
    for c in payload:
        if c == "status":
            value = F.when(in_t & in_b, F.col("b_status")).when(in_b, F.coalesce(F.col("b_status"), F.lit(UNKNOWN))).otherwise(
                F.col("t_status")
            )
        else:
            value = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}"))
        cols.append(value.alias(c))
    cols.append(F.when(in_b, F.lit(now).cast("timestamp")).alias("updated_at"))
    cols.append(action.alias("action"))
    return j.select(*cols)
