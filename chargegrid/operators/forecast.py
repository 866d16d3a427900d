"""Charger-deficit projections under EV growth scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import ratio, round_half_even, stress_level as stress_of

# Growth scenarios: yearly EV growth rate of each.
SCENARIOS = {"bas": 0.20, "central": 0.40, "haut": 0.60}
HORIZONS = (1, 2, 3, 4, 5)
EVS_PER_POINT_TARGET = 10
MWH_PER_NEW_POINT = 2.5
NO_POINT_PRESSURE = 999.0

def growth_factors(scenarios=None, horizons: Sequence[int] = HORIZONS) -> list[tuple[str, int, float]]:
    """``(scenario, horizon, (1 + g) ** h)`` for every scenario and horizon.

    The factor is the double nearest the exact power of the double ``1 + g``
    (computed with fractions, so it does not depend on a platform's ``pow``).
    """
    scenarios = scenarios or SCENARIOS
    out = []
    for name, g in scenarios.items():
        base = Fraction(1.0 + g)
        out.extend((name, int(h), float(base**h)) for h in horizons)
    return out


def deficit_projection(pressure: DataFrame, factors: list[tuple[str, int, float]] | None = None) -> DataFrame:
    """District x scenario x horizon forecast of EVs, target points and deficit.

    ``ve_projete`` truncates ``ev * factor`` in doubles; the target is one point
    per 10 projected EVs (truncated) and never below today's count; projected
    pressure is 999 for a district without points. The scenario grid is a
    literal array exploded on each district row, so no join is planned.
    """
    factors = factors if factors is not None else growth_factors()
    grid = F.array(
        *[
            F.struct(F.lit(s).alias("scenario"), F.lit(h).alias("horizon_years"), F.lit(f).alias("factor"))
            for s, h, f in factors
        ]
    )
    cube = pressure.select(
        F.col("district").alias("arr_num"),
        F.col("nb_ve").alias("ve_actuel"),
        F.col("nb_pdc").alias("bornes_actuelles"),
        F.inline(grid),
    )
    ve = F.floor(F.col("ve_actuel").cast("double") * F.col("factor")).cast("long")
    cube = cube.withColumn("ve_projete", ve)
    target = F.greatest(F.floor(F.col("ve_projete") / EVS_PER_POINT_TARGET).cast("long"), F.col("bornes_actuelles"))
    cube = cube.withColumn("bornes_cible", target)
    cube = cube.withColumn("deficit_bornes", F.greatest(F.lit(0).cast("long"), F.col("bornes_cible") - F.col("bornes_actuelles")))
    pression = F.when(
        F.col("bornes_actuelles") == 0, F.lit(NO_POINT_PRESSURE)
    ).otherwise(round_half_even(F.col("ve_projete") / F.col("bornes_actuelles"), 1))
    energy = round_half_even(F.col("deficit_bornes") * MWH_PER_NEW_POINT, 1)
    return cube.select(
        "arr_num",
        "scenario",
        "horizon_years",
        "ve_actuel",
        "ve_projete",
        "bornes_actuelles",
        "bornes_cible",
        "deficit_bornes",
        pression.alias("pression_projetee"),
        energy.alias("energie_add_mwh"),
    )


def deficit_totals(projection: DataFrame) -> DataFrame:
    """City-wide deficit per scenario and horizon."""
    return projection.groupBy("scenario", "horizon_years").agg(
        F.sum("deficit_bornes").cast("long").alias("deficit_total")
    )


def deficit_pivot(totals: DataFrame) -> DataFrame:
    """One row per horizon, one deficit column per scenario."""
    names = list(SCENARIOS)
    return totals.groupBy("horizon_years").pivot("scenario", names).agg(F.sum("deficit_total").cast("long"))


def stress_level(projection: DataFrame) -> DataFrame:
    """Green / amber / red tag of each projected row."""
    return projection.select(
        "arr_num", "scenario", "horizon_years", "pression_projetee", stress_of("pression_projetee").alias("niveau")
    )


def scenario_slice(
    projection: DataFrame, scenario: str = "central", horizon: int = 3, districts: Sequence[int] = ()
) -> DataFrame:
    """One scenario and horizon, optional district list (empty = all), with stress."""
    cond = (F.col("scenario") == scenario) & (F.col("horizon_years") == horizon)
    if districts:
        cond = cond & F.col("arr_num").isin(list(districts))
    return projection.where(cond).withColumn("niveau", stress_of("pression_projetee"))


def stress_summary(slice_: DataFrame) -> DataFrame:
    """Total missing chargers and count of red, amber and green districts."""
    return slice_.agg(
        F.coalesce(F.sum("deficit_bornes"), F.lit(0)).cast("long").alias("deficit"),
        F.count_if(F.col("niveau") == "ROUGE").alias("rouge"),
        F.count_if(F.col("niveau") == "AMBRE").alias("ambre"),
        F.count_if(F.col("niveau") == "VERT").alias("vert"),
    )


def scenario_sensitivity(projection: DataFrame, horizon: int = 3) -> DataFrame:
    """Per district, deficit and stress level under each scenario at ``horizon``."""
    rows = projection.where(F.col("horizon_years") == horizon).withColumn("niveau", stress_of("pression_projetee"))
    aggs = []
    for name in SCENARIOS:
        hit = F.col("scenario") == name
        aggs.append(F.max(F.when(hit, F.col("deficit_bornes"))).alias(f"deficit_{name}"))
        aggs.append(F.max(F.when(hit, F.col("niveau"))).alias(f"niveau_{name}"))
    out = rows.groupBy("arr_num").agg(*aggs)
    return out.select(
        "arr_num",
        "deficit_bas",
        "deficit_central",
        "deficit_haut",
        "niveau_bas",
        "niveau_central",
        "niveau_haut",
        (F.col("deficit_haut") - F.col("deficit_bas")).alias("spread"),
    )


def top_k(df: DataFrame, k: int, order: list[F.Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a ``rank`` column from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the rank window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_districts_to_equip(slice_: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the highest projected pressure."""
    ranked = top_k(slice_, k, [F.col("pression_projetee").desc_nulls_last(), F.col("arr_num")])
    return ranked.select("rank", "arr_num", "pression_projetee", "ve_projete", "deficit_bornes")


def grid_load_uplift(projection: DataFrame, energy_by_district: DataFrame, scenario: str = "central") -> DataFrame:
    """Added electricity of new chargers at horizon 3 against current district use."""
    rows = projection.where((F.col("scenario") == scenario) & (F.col("horizon_years") == 3))
    current = energy_by_district.select(F.col("district").alias("arr_num"), F.col("mwh").alias("mwh_actuel"))
    joined = rows.join(F.broadcast(current), "arr_num", "left")
    uplift = F.when(
        F.col("mwh_actuel") > 0, round_half_even(ratio(F.col("energie_add_mwh") * 100, "mwh_actuel"), 1)
    )
    return joined.select("arr_num", "energie_add_mwh", "mwh_actuel", uplift.alias("uplift_pct"))


def top_added_energy(uplift: DataFrame, stress: DataFrame, k: int = 10, scenario: str = "central") -> DataFrame:
    """The ``k`` districts needing the most added electricity, with stress and uplift."""
    levels = stress.where((F.col("scenario") == scenario) & (F.col("horizon_years") == 3)).select("arr_num", "niveau")
    joined = uplift.join(F.broadcast(levels), "arr_num", "left")
    ranked = top_k(joined, k, [F.col("energie_add_mwh").desc_nulls_last(), F.col("arr_num")])
    return ranked.select("rank", "arr_num", "energie_add_mwh", "niveau", "uplift_pct")
