"""Landed input tables, read as Parquet with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.schemas import RAW_SCHEMAS


class RawTables:
    """The raw inputs under one folder, one ``NAME.parquet`` per table.

    Each table is read with its declared schema, so a column that drifts in
    type fails loudly instead of changing results, and only the columns a
    job selects are read from storage.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def city_stations(self) -> DataFrame:
        return self.read("city_stations")

    def national_stations(self) -> DataFrame:
        return self.read("national_stations")

    def city_status(self) -> DataFrame:
        return self.read("city_status")

    def national_status(self) -> DataFrame:
        return self.read("national_status")

    def vehicle_stock(self) -> DataFrame:
        return self.read("vehicle_stock")

    def population(self) -> DataFrame:
        return self.read("population")

    def energy_pages(self) -> DataFrame:
        return self.read("energy_pages")

    def district_zones(self) -> DataFrame:
        return self.read("district_zones")

    def cluster_runs(self) -> DataFrame:
        return self.read("cluster_runs")
