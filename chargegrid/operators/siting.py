"""Ranking candidate sites for new chargers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions import round_half_even
from chargegrid.operators.clustering import champion_runs
from chargegrid.operators.forecast import top_k
from chargegrid.operators.spatial import pairs_within
from chargegrid.operators.usage import with_rank
from chargegrid.session import ensure_checkpoint_dir

DEFAULT_EPS_M = 300.0
DEFAULT_MAX_M = 500.0
DEFAULT_WEIGHT = 0.9


def candidate_sites(
    distances: DataFrame, pressure: DataFrame, eps_m: float = DEFAULT_EPS_M, max_m: float = DEFAULT_MAX_M
) -> DataFrame:
    """Grid points in the gap band ``eps_m < distance < max_m``, with district pressure.

    ``distances`` has the rounded nearest-charger distance; the pressure
    table is keyed by district (at most 20 rows) and broadcast.
    """
    band = distances.where((F.col("distance_m") > eps_m) & (F.col("distance_m") < max_m))
    pres = pressure.select("district", "pression", "nb_ve", "nb_pdc")
    return band.join(F.broadcast(pres), "district", "left").select(
        "i_lat", "i_lon", "lat", "lon", "district", "distance_m", "pression", "nb_ve", "nb_pdc"
    )


def priority_score(candidates: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Weighted mix of coverage gap and district pressure, each scaled to [0, 1].

    Coverage is the distance over the greatest candidate distance; demand is
    the pressure over the greatest finite candidate pressure (1.0 for an
    infinite one). Both maxima are scalar subqueries over the candidates.
    """
    max_d = candidates.select(F.max("distance_m")).scalar()
    finite = F.when(F.col("pression") != F.lit(float("inf")), F.col("pression"))
    max_p = candidates.select(F.max(finite)).scalar()
    coverage = round_half_even(F.try_divide(F.col("distance_m"), max_d), 3)
    demand = F.when(F.col("pression") == F.lit(float("inf")), F.lit(1.0)).otherwise(
        round_half_even(F.try_divide(F.col("pression"), max_p), 3)
    )
    scored = candidates.withColumn("coverage", coverage).withColumn("demand", demand)
    score = F.lit(1.0 - weight) * F.col("coverage") + F.lit(weight) * F.col("demand")
    return scored.withColumn("score", round_half_even(score, 3))


def top_sites(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-scored candidates, ties by grid position, ranked from 1."""
    return top_k(scored.where(F.col("score").isNotNull()), k, [F.col("score").desc(), F.col("i_lat"), F.col("i_lon")])


def scenario_score(candidates: DataFrame, projection: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Candidates scored by coverage gap and the pressure projected for their district.

    ``projection`` has one row per district: ``arr_num``, ``bornes_actuelles``
    and ``pression_projetee``. Demand is the pressure over the greatest one of
    candidates in districts with chargers; a district without any has 1.0.
    """
    known = projection.select(F.col("arr_num").alias("district"), "bornes_actuelles", "pression_projetee")
    rows = candidates.select("i_lat", "i_lon", "district", "distance_m").join(F.broadcast(known), "district", "left")
    served = F.when(F.col("bornes_actuelles") > 0, F.col("pression_projetee"))
    greatest = rows.agg(F.max("distance_m").alias("d"), F.max(served).alias("p"))
    greatest_d, greatest_p = (greatest.select(name).scalar() for name in "dp")
    demand = F.when(F.col("bornes_actuelles") == 0, F.lit(1.0)).when(
        greatest_p != 0, round_half_even(F.try_divide("pression_projetee", greatest_p), 3)
    )
    rows = rows.withColumn("coverage", round_half_even(F.try_divide("distance_m", greatest_d), 3)).withColumn("demand", demand)
    score = round_half_even(F.lit(1.0 - weight) * F.col("coverage") + F.lit(weight) * F.col("demand"), 3)
    return rows.select("i_lat", "i_lon", "district", "distance_m", "pression_projetee", "coverage", "demand", score.alias("score"))


def installation_plan(scored: DataFrame, reach_m: float = DEFAULT_EPS_M) -> DataFrame:
    """The order in which to build sites so that each one serves new places.

    The best-scored candidate is built first; it serves all candidates within
    ``reach_m``, which need no site any more. Then comes the best one left,
    and so on. ``relieved`` counts the candidates that a site serves first,
    itself included.

    Sites far from each other do not wait for one another: in each round all
    candidates are chosen that have no better one left within reach. That
    gives the same sites as taking them one by one.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    place = F.struct((-F.col("score")).alias("low"), "i_lat", "i_lon")
    sites = scored.where("score is not null").select(place.alias("site"), "lat", "lon", "district", "distance_m", "score")
    sites = sites.checkpoint()
    others = sites.select(F.col("site").alias("better"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    near = pairs_within(sites.select("site", "lat", "lon"), others, reach_m).where("better < site").select("site", "better").checkpoint()

    left, waiting, rounds = sites.select("site"), near, []
    while not left.isEmpty():
        chosen = left.join(waiting, "site", "left_anti").checkpoint()
        rounds.append(chosen)
        served = waiting.join(chosen.withColumnRenamed("site", "better"), "better", "left_semi").select("site")
        left = left.join(chosen.unionByName(served).distinct(), "site", "left_anti").checkpoint()
        waiting = waiting.join(left, "site", "left_semi").join(left.withColumnRenamed("site", "better"), "better", "left_semi")
    built = reduce(DataFrame.unionByName, rounds, sites.select("site").limit(0))
    first = near.join(built.withColumnRenamed("site", "better"), "better", "left_semi").groupBy("site").agg(F.min("better").alias("by"))
    relieved = first.groupBy(F.col("by").alias("site")).agg(F.count(F.lit(1)).alias("others"))
    plan = sites.join(built, "site", "left_semi").join(relieved, "site", "left").select(
        "site.i_lat", "site.i_lon", "lat", "lon", "district", "distance_m", "score", (F.coalesce("others", F.lit(0)) + 1).alias("relieved")
    )
    ranked = with_rank(plan, F.col("score").desc(), F.col("i_lat").asc(), F.col("i_lon").asc())
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def candidates_by_district(scored: DataFrame) -> DataFrame:
    """Per district: scored candidates, mean score and largest gap distance."""
    return scored.groupBy("district").agg(
        F.count("score").alias("n_candidates"),
        F.avg("score").alias("mean_score"),
        F.max("distance_m").alias("max_distance_m"),
    )


def most_underserved_district(candidates: DataFrame) -> DataFrame:
    """Number of candidates and the district holding most (ties to the lowest)."""
    per = candidates.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_candidates"),
        F.max_by("district", F.struct(F.col("n"), -F.col("district"))).alias("district"),
    )


def champion_eps(runs: DataFrame | None, model: str | None = None, default: float = DEFAULT_EPS_M) -> F.Column:
    """``eps_m`` of the current champion run as a scalar column, else ``default``."""
    if runs is None:
        return F.lit(default)
    current = champion_runs(runs).where("is_current")
    if model is not None:
        current = current.where(F.col("model") == model)
    eps = current.join(runs.select("run_id", "eps_m"), "run_id").orderBy(F.col("version").desc(), "run_id")
    return F.coalesce(eps.select("eps_m").limit(1).scalar(), F.lit(default))
