"""District metrics: vehicles, demand, supply, pressure, availability, energy, population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import district_from_iris, ratio, round_half_even, round_half_up
from chargegrid.functions.labels import AVAILABLE, OCCUPIED
from chargegrid.functions.parsing import DISTRICT_CODE_PATTERN

# Districts are numbered 1 to 20, so any table keyed by district alone has
# at most 20 rows: such tables are broadcast, and ranking windows over them
# run on one partition by design.
MAX_DISTRICTS = 20


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def load_vehicle_stock(stock: DataFrame) -> DataFrame:
    """Rows of the 20 districts, exact repeats once, with the district number."""
    return (
        stock.where(F.col("codgeo").rlike(DISTRICT_CODE_PATTERN))
        .select(
            "codgeo",
            F.substring("codgeo", 4, 2).cast("int").alias("district"),
            "date_arrete",
            F.col("nb_vp_rechargeables_el").alias("nb_ve"),
            F.col("nb_vp").alias("nb_vp_total"),
        )
        .distinct()
    )


def latest_period(vehicles: DataFrame) -> DataFrame:
    """Rows of the single newest quarter of the whole series.

    The newest date is a scalar subquery: one small aggregate job, then a
    plain filter on the rows.
    """
    newest = vehicles.select(F.max("date_arrete")).scalar()
    return vehicles.where(F.col("date_arrete") == newest)


def demand_by_district(vehicles: DataFrame) -> DataFrame:
    """EVs and all cars per district in the newest quarter."""
    return (
        latest_period(vehicles)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(_sum0("nb_ve").alias("nb_ve"), _sum0("nb_vp_total").alias("nb_vp_total"))
    )


def supply_by_district(points: DataFrame) -> DataFrame:
    """Charge points per district, whatever their status."""
    return (
        points.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count("point_id").alias("nb_pdc"))
    )


def district_pressure(points: DataFrame, vehicles: DataFrame) -> DataFrame:
    """EVs per charge point and EV share by district, most pressured first.

    ``pression`` is +infinity for EVs without any point and NULL for 0 / 0;
    ``rank`` orders by pression descending (infinity first, NULL last), ties
    by district. Districts with points but no vehicle row are absent.
    """
    demand = demand_by_district(vehicles)
    supply = supply_by_district(points)
    joined = demand.join(F.broadcast(supply), "district", "left").withColumn(
        "nb_pdc", F.coalesce(F.col("nb_pdc"), F.lit(0)).cast("long")
    )
    pression = (
        F.when(F.col("nb_pdc") > 0, round_half_even(F.col("nb_ve") / F.col("nb_pdc"), 1))
        .when(F.col("nb_ve") > 0, F.lit(float("inf")))
    )
    taux = round_half_even(ratio(F.col("nb_ve") * 100, "nb_vp_total"), 1)
    out = joined.select("district", "nb_ve", "nb_vp_total", "nb_pdc", pression.alias("pression"), taux.alias("taux_ve"))
    order = Window.orderBy(F.col("pression").desc_nulls_last(), F.col("district"))
    return out.withColumn("rank", F.row_number().over(order))


def fleet_evolution(vehicles: DataFrame) -> DataFrame:
    """EVs, all cars and EV share (2 dp) by quarter and district."""
    agg = vehicles.where(F.col("district").isNotNull()).groupBy("date_arrete", "district").agg(
        _sum0("nb_ve").alias("nb_ve"), _sum0("nb_vp_total").alias("nb_vp_total")
    )
    return agg.withColumn("taux_ve", round_half_even(ratio(F.col("nb_ve") * 100, "nb_vp_total"), 2))


def fleet_growth_rates(evolution: DataFrame) -> DataFrame:
    """Quarter-on-quarter EV growth per district (gaps skipped, not filled).

    The window is per district and ordered by quarter: its size is the
    number of quarters, not the number of vehicles.
    """
    w = Window.partitionBy("district").orderBy("date_arrete")
    prev = F.lag("nb_ve").over(w)
    out = evolution.select("district", "date_arrete", "nb_ve", prev.alias("prev_nb_ve"))
    growth = round_half_even(ratio((F.col("nb_ve") - F.col("prev_nb_ve")) * 100, "prev_nb_ve"), 2)
    return out.withColumn("growth_pct", growth)


def availability_by_district(points: DataFrame) -> DataFrame:
    """Points, available and occupied per district, and the availability rate.

    The rate is available / (available + occupied), in percent to 1 dp, NULL
    when no point has a known state.
    """
    agg = points.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == AVAILABLE).alias("available"),
        F.count_if(F.col("status") == OCCUPIED).alias("occupied"),
    )
    rate = round_half_even(ratio(F.col("available") * 100, F.col("available") + F.col("occupied")), 1)
    return agg.withColumn("rate", rate)


def load_population(population: DataFrame) -> DataFrame:
    """District population rows, exact repeats once, with the adult share."""
    number = F.col("CODGEO").try_cast("double") - 75100
    return (
        population.where(F.col("CODGEO").isNotNull() & number.between(1, 20))
        .distinct()
        .select(
            "CODGEO",
            number.cast("int").alias("district"),
            "pop_total",
            "pop_majeurs_18plus",
            "pop_mineurs_0_17",
            round_half_even(ratio(F.col("pop_majeurs_18plus") * 100, "pop_total"), 1).alias("pct_majeurs"),
        )
    )


def load_energy(pages: DataFrame, year: int = 2022, department: str = "75") -> DataFrame:
    """One row per result of the department's pages for ``year``, with its district.

    The filter on year and department reaches the Parquet scan, so other
    departments' pages are never exploded.
    """
    chosen = pages.where((F.col("annee") == year) & (F.col("code_departement") == department))
    results = chosen.select(F.inline("results"))
    return results.withColumn("district", district_from_iris("code_iris"))


def energy_by_district(energy: DataFrame) -> DataFrame:
    """Electricity use and sites per district (NULL districts dropped)."""
    return (
        energy.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.coalesce(F.sum("conso_totale_mwh"), F.lit(0.0)).alias("mwh"),
            _sum0("nb_sites").alias("sites"),
        )
    )


def energy_by_sector(pages: DataFrame, department: str = "75") -> DataFrame:
    """Electricity use per year, district and sector, with the sector's share."""
    chosen = pages.where(F.col("code_departement") == department).select("annee", F.inline("results"))
    rows = chosen.withColumn("district", district_from_iris("code_iris")).where(F.col("district").isNotNull())
    agg = rows.groupBy("annee", "district", "code_grand_secteur").agg(
        F.coalesce(F.sum("conso_totale_mwh"), F.lit(0.0)).alias("mwh"),
        _sum0("nb_sites").alias("sites"),
    )
    totals = agg.groupBy("annee", "district").agg(F.sum("mwh").alias("_total"))
    return agg.join(totals, ["annee", "district"]).withColumn(
        "share_pct", round_half_even(ratio(F.col("mwh") * 100, "_total"), 1)
    ).drop("_total")


def energy_population_pressure(energy: DataFrame, population: DataFrame, pressure: DataFrame) -> DataFrame:
    """Each energy row with its district's population and pressure.

    Use per inhabitant (2 dp) and sites per thousand inhabitants (1 dp) round
    half away from zero. Pressure has at most 20 rows and is broadcast;
    population may repeat a district's rows, so its join is left to Spark.
    """
    pop = population.select("district", "pop_total")
    pres = pressure.select("district", "nb_pdc", "pression")
    joined = energy.join(pop, "district", "left").join(F.broadcast(pres), "district", "left")
    return joined.select(
        "code_iris",
        "district",
        "code_grand_secteur",
        "conso_totale_mwh",
        "nb_sites",
        "pop_total",
        "nb_pdc",
        "pression",
        round_half_up(ratio("conso_totale_mwh", "pop_total"), 2).alias("mwh_per_capita"),
        round_half_up(ratio(F.col("nb_sites") * 1000, "pop_total"), 1).alias("sites_per_1000"),
    )


def energy_per_capita(by_district: DataFrame, population: DataFrame, pressure: DataFrame) -> DataFrame:
    """District electricity use per inhabitant, with points and pressure.

    Energy is summed per district first, then the district dimensions are
    joined, so no ``first()`` over repeated rows is needed.
    """
    pop = population.groupBy("district").agg(F.max("pop_total").alias("pop_total"))
    pres = pressure.select("district", "nb_pdc", "pression")
    joined = by_district.join(F.broadcast(pop), "district", "left").join(F.broadcast(pres), "district", "left")
    return joined.select(
        "district",
        "mwh",
        "sites",
        "pop_total",
        "nb_pdc",
        "pression",
        round_half_even(ratio("mwh", "pop_total"), 2).alias("mwh_per_capita"),
    )


def rank_districts(per_capita: DataFrame) -> DataFrame:
    """Rank of every district by pressure, energy, energy per head and population."""
    out = per_capita.select("district", "pression", "mwh", "mwh_per_capita", "pop_total")
    for metric in ["pression", "mwh", "mwh_per_capita", "pop_total"]:
        w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("district"))
        out = out.withColumn(f"rank_{metric}", F.row_number().over(w))
    return out
