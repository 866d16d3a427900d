"""Jobs on the use of charge points, past pressure and past forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import metrics
from chargegrid.operators import status as st
from chargegrid.operators import usage as us
from chargegrid.plans import common as c

POLLED_AT = dt.datetime(2026, 3, 10, 11, 0, tzinfo=dt.timezone.utc)


def poll_national_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = POLLED_AT, minutes: int = 5) -> DataFrame:
    """Newest national status of each point within the polling window before ``as_of``."""
    return us.poll_national_status(c.tables(spark, data_dir).national_status(), as_of, minutes)


def occupancy_rate_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """When in the day each district's points are occupied."""
    t = c.tables(spark, data_dir)
    return us.occupancy_by_hour_of_day(t.city_status(), t.city_stations())


def session_duration_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long charging sessions last, per district and power class."""
    t = c.tables(spark, data_dir)
    return us.session_durations(st.charging_sessions(t.city_status()), t.city_stations())


def station_utilisation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations from the most to the least occupied, to spot saturated sites."""
    t = c.tables(spark, data_dir)
    log = t.city_status()
    used = us.station_utilisation(log, st.charging_sessions(log), t.city_stations())
    return us.with_rank(used, F.col("utilisation").desc_nulls_last(), F.col("station_id").asc())


def operator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how often each operator's charge points were out of service."""
    t = c.tables(spark, data_dir)
    return us.operator_reliability(t.national_status(), t.national_stations())


def pressure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """EVs per charge point by district and quarter."""
    t = c.tables(spark, data_dir)
    return us.pressure_history(metrics.fleet_evolution(c.vehicles(t)), c.places(t))


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each growth scenario would have missed the fleet that followed."""
    return us.scenario_backtest(metrics.fleet_evolution(c.vehicles(c.tables(spark, data_dir))))


def filter_district_tables(
    spark: SparkSession, data_dir: str, districts: Sequence[int] = (1, 12, 16, 20), store_dir: str | None = None
) -> DataFrame:
    """The dashboard's district filter on pressure, population and energy.

    The rows of the chosen districts are stored as ``selected_pressure``,
    ``selected_population`` and ``selected_energy``. Returns for each table and
    district the number of rows and the pressure, inhabitants or MWh.
    """
    t = c.tables(spark, data_dir)
    store = c.store(spark, store_dir, data_dir)
    chosen = F.col("district").isin(list(districts))
    tables = {
        "pressure": (c.pressure(t), F.max("pression")),
        "population": (c.population(t), F.sum("pop_total").cast("double")),
        "energy": (c.energy(t), F.coalesce(F.sum("conso_totale_mwh"), F.lit(0.0))),
    }
    parts = []
    for name, (table, value) in tables.items():
        kept = store.write(f"selected_{name}", table.where(chosen), skip_empty=False).frame
        parts.append(
            kept.groupBy("district")
            .agg(F.count(F.lit(1)).alias("rows"), value.alias("value"))
            .select(F.lit(name).alias("table_name"), "district", "rows", "value")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
