"""Building blocks shared by the jobs: the inventory and the district tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.operators import inventory as inv
from chargegrid.operators import metrics
from chargegrid.session import default_store, ensure_checkpoint_dir
from chargegrid.sources import RawTables, Store


def tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def store(spark: SparkSession, store_dir: str | None, data_dir: str | None = None) -> Store:
    """The store in ``store_dir``, or without it the default one for tables made from ``data_dir``."""
    return Store(spark, store_dir or default_store(spark, data_dir))


def city_points(t: RawTables, with_status: bool = True) -> DataFrame:
    return inv.harmonise_city_feed(t.city_stations(), t.city_status() if with_status else None)


def national_points(t: RawTables, keep_published: bool = True, with_status: bool = True) -> DataFrame:
    return inv.harmonise_national_feed(t.national_stations(), t.national_status() if with_status else None, keep_published)


def inventory(t: RawTables) -> DataFrame:
    """The merged inventory (13 columns, one row per point id)."""
    return inv.dedupe_by_source_priority(inv.union_feeds(city_points(t), national_points(t)))


def places(t: RawTables) -> DataFrame:
    """The merged inventory without statuses, for jobs on places, power or counts.

    The status logs are far larger than the station feeds; these jobs do not
    read them.
    """
    feeds = inv.union_feeds(city_points(t, with_status=False), national_points(t, with_status=False))
    return inv.dedupe_by_source_priority(feeds).drop("status")


def normalised_inventory(t: RawTables) -> DataFrame:
    return inv.normalise_status(inventory(t))


def vehicles(t: RawTables) -> DataFrame:
    return metrics.load_vehicle_stock(t.vehicle_stock())


def pressure(t: RawTables) -> DataFrame:
    return metrics.district_pressure(places(t), vehicles(t))


def population(t: RawTables) -> DataFrame:
    return metrics.load_population(t.population())


def energy(t: RawTables, year: int = 2022) -> DataFrame:
    return metrics.load_energy(t.energy_pages(), year)


def energy_per_capita(t: RawTables, year: int = 2022) -> DataFrame:
    by_district = metrics.energy_by_district(energy(t, year))
    return metrics.energy_per_capita(by_district, population(t), pressure(t))


def materialised_places(t: RawTables) -> DataFrame:
    """The inventory without statuses, written once to the checkpoint folder.

    For jobs that run several actions over it (radius rounds, clustering).
    """
    ensure_checkpoint_dir(t.spark)
    return places(t).checkpoint()


def usable_chargers(points: DataFrame) -> DataFrame:
    """Points usable for spatial work: id, district and coordinates known."""
    return points.where(
        points.point_id.isNotNull() & points.district.isNotNull() & points.lat.isNotNull() & points.lon.isNotNull()
    )


def chargers(t: RawTables) -> DataFrame:
    """Inventory points usable for spatial work: id, district and coordinates known."""
    return usable_chargers(places(t))
