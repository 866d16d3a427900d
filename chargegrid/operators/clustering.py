"""Density clustering of chargers (DBSCAN), its silhouette and the run history.

DBSCAN (Ester et al., 1996) runs on distinct locations ("sites") weighted by
their number of points, so co-located points cost one row. Neighbours are
counted with the cell equi-join of :mod:`chargegrid.operators.spatial`; cells
of core sites are linked into clusters by connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.geo import EARTH_RADIUS_M, haversine_m
from chargegrid.operators.distance_sums import BLOCK_LEVELS, CELL_SITES, ClusterCells, cell_level, cell_moments, on_map, row_and_column
from chargegrid.operators.graph import connected_components, contracted
from chargegrid.operators.spatial import pairs_within, shuffle_partitions
from chargegrid.session import ensure_checkpoint_dir, ship_package

NOISE = "-1"


def fine_cell(lat: str, lon: str, eps_m: float) -> F.Column:
    """Id of a cell small enough that any two of its points are within ``eps_m``.

    Cells span ``h = 0.999 * eps / (2R)`` radians in latitude and in
    longitude; a path along a meridian then a parallel joins two points of a
    cell in at most ``R * (h + h) < eps``, and the great circle is shorter.
    """
    h = math.degrees(0.999 * eps_m / (2 * EARTH_RADIUS_M))
    iy = F.floor((F.col(lat) + F.lit(90.0)) / F.lit(h))
    ix = F.floor((F.col(lon) + F.lit(180.0)) / F.lit(h))
    return F.xxhash64(iy, ix)


def dbscan(points: DataFrame, eps_m: float = 300.0, min_samples: int = 2) -> DataFrame:
    """DBSCAN labels of points ``(point_id, lat, lon)`` with haversine distance.

    A point is core when at least ``min_samples`` points (itself and
    co-located ones included) lie within ``eps_m``. Cores within ``eps_m``
    share a cluster, labelled by its smallest core ``point_id``; a non-core
    point within ``eps_m`` of a core joins the cluster of the smallest such
    core; other points are noise (``-1``). Returns ``point_id, label, is_core``.

    Work is done on distinct locations (sites) and on fine cells, in which all
    sites are within ``eps_m`` of each other (see :func:`fine_cell`). A cell
    with ``min_samples`` points makes all of them core without a distance
    test; only sites of emptier cells look for their neighbours. Pairs of
    sites are added up as they are found and never stored.
    """
    ensure_checkpoint_dir(points.sparkSession)
    sites = points.groupBy("lat", "lon").agg(
        F.min("point_id").alias("site"), F.count(F.lit(1)).alias("weight")
    ).withColumn("fc", fine_cell("lat", "lon", eps_m)).checkpoint()
    full = sites.groupBy("fc").agg(F.sum("weight").alias("n")).where(F.col("n") >= min_samples)
    others = sites.select(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), F.col("weight").alias("nb_w"))
    looking = sites.join(full, "fc", "left_anti").select("site", "lat", "lon")
    dense = pairs_within(looking, others, eps_m).groupBy("site").agg(F.sum("nb_w").alias("n_nb"))
    dense = dense.where(F.col("n_nb") >= min_samples).select("site")
    core_sites = sites.join(full, "fc", "left_semi").select("site").unionByName(dense).withColumn("is_core", F.lit(True))
    marked = sites.join(core_sites, "site", "left").withColumn("is_core", F.coalesce("is_core", F.lit(False))).checkpoint()

    core = marked.where("is_core").select("site", "lat", "lon", "fc")
    core_label = core.join(_cluster_cells(core, eps_m), "fc").select("site", "lat", "lon", "label").checkpoint()
    near_core = core_label.select(F.col("site").alias("nb"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "label")
    border = pairs_within(marked.where("not is_core").select("site", "lat", "lon"), near_core, eps_m)
    border = border.groupBy("site").agg(F.min(F.struct("nb", "label")).alias("_m")).select("site", F.col("_m.label").alias("label"))
    site_label = core_label.select("site", "label").unionByName(border)
    located = points.join(marked.select("lat", "lon", "site", "is_core"), ["lat", "lon"])
    return located.join(site_label, "site", "left").select("point_id", F.coalesce("label", F.lit(NOISE)).alias("label"), "is_core")


def _cluster_cells(core: DataFrame, eps_m: float) -> DataFrame:
    """``label``, the smallest core site of its cluster, for each fine cell ``fc`` of core sites.

    Cells are linked where their first sites are near enough. That joins
    nearly all that belong together; sites are compared only between cells
    that are close, but still apart after that.
    """
    cells = core.groupBy("fc").agg(F.min(F.struct("site", "lat", "lon")).alias("first")).select("fc", "first.*").checkpoint()
    other = cells.select(F.col("fc").alias("nb_fc"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    # Two near sites are at most a cell's diagonal, below 0.71 * eps, from the first sites of their cells.
    close = pairs_within(cells.select("fc", "lat", "lon"), other, 2.42 * eps_m).where(F.col("fc") < F.col("nb_fc"))
    close = close.select(F.col("fc").alias("src"), F.col("nb_fc").alias("dst"), (F.col("distance_m") <= eps_m).alias("linked")).checkpoint()
    # Once where they lie, once more with what is left brought together: a city is a few stars by then.
    links = contracted(contracted(close.where("linked")).repartition("src"))
    parts = connected_components(links)
    part = cells.select("fc", "site").join(parts.withColumnRenamed("node", "fc"), "fc", "left")
    part = part.select("fc", "site", F.coalesce("label", "fc").alias("part")).checkpoint()

    a = part.select(F.col("fc").alias("src"), F.col("part").alias("part_a"))
    b = part.select(F.col("fc").alias("dst"), F.col("part").alias("part_b"))
    apart = close.where("not linked").select("src", "dst").join(a, "src").join(b, "dst").where("part_a != part_b")
    first = core.select(F.col("fc").alias("src"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    second = core.select(F.col("fc").alias("dst"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    near = haversine_m("lat_a", "lon_a", "lat_b", "lon_b") <= eps_m
    bridges = apart.join(first, "src").join(second, "dst").where(near)
    joined = connected_components(bridges.select(F.col("part_a").alias("src"), F.col("part_b").alias("dst")))
    whole = part.join(joined.withColumnRenamed("node", "part"), "part", "left").withColumn("root", F.coalesce("label", "part"))
    clusters = whole.groupBy("root").agg(F.min("site").alias("label"))
    return whole.select("fc", "root").join(clusters, "root").select("fc", "label")


def cluster_summary(labels: DataFrame) -> DataFrame:
    """Number of clusters, noise points and input points of a labelling."""
    noise = F.col("label") == NOISE
    return labels.agg(
        F.countDistinct(F.when(~noise, F.col("label"))).alias("clusters"),
        F.count_if(noise).alias("noise_points"),
        F.count(F.lit(1)).alias("n_points"),
    )


def silhouette_of_sample(
    labels: DataFrame, points: DataFrame, sample: DataFrame | None = None, tile_sites: int = CELL_SITES
) -> DataFrame:
    """Mean silhouette over the evaluation points.

    ``labels`` is a DBSCAN result, ``points`` gives coordinates. Every
    non-noise point is a reference point; ``sample`` (point ids) restricts
    the evaluation points, all of them when None. a = mean distance to the
    rest of the own cluster, b = smallest mean distance to another cluster;
    s = (b - a) / max(a, b), 0 for a singleton cluster or a = b = 0.

    Distances to a whole cluster are added up by cells of about ``tile_sites``
    sites, see :mod:`chargegrid.operators.distance_sums`: site by site nearby
    and by cells farther away. Evaluation sites are worked on in blocks of
    cells, each with the sites around it, so the work grows with the number of
    sites and not with its square. Returns one row: ``silhouette``, ``sample_points``.
    """
    spark = labels.sparkSession
    ensure_checkpoint_dir(spark)
    # Several actions below read the labels: materialise them once.
    labels = labels.checkpoint()
    places = points.select("point_id", *on_map("lat", "lon"))
    located = labels.where(F.col("label") != NOISE).join(places, "point_id")
    ref = located.groupBy("label", "lat", "lon").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    level = cell_level(ref, tile_sites)
    key = F.xxhash64("label", *row_and_column(level)).alias("key")
    ref = ref.select("*", key)
    cells = cell_moments(ref, level).toPandas()  # some MAX_CELLS rows, however many sites there are
    if cells.empty:
        return spark.range(1).select(F.lit(None).cast("double").alias("silhouette"), F.lit(0).cast("long").alias("sample_points"))

    clusters = spark.sparkContext.broadcast(ClusterCells(cells, level))
    evaluated = located if sample is None else located.join(sample.select("point_id"), "point_id")
    ev = evaluated.groupBy("label", "lat", "lon").agg(F.count(F.lit(1)).alias("eval_weight"))
    block = F.xxhash64(*row_and_column(max(0, level - BLOCK_LEVELS))).alias("block")
    ev = ev.select(block, key, "lat", "lon", "eval_weight").checkpoint()

    def near_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, own in batch.groupby("block"):
                near = clusters.value.near_cells(own["key"].to_numpy())
                yield pd.DataFrame({"block": owner, "key": near})

    def score(places: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        if places.empty:
            return pd.DataFrame({"total": [], "n": []})
        s, n = clusters.value.silhouettes(places, sites), places["eval_weight"]
        return pd.DataFrame({"total": [(s * n).sum()], "n": [n.sum()]})

    ship_package(spark)
    n_tasks = shuffle_partitions(spark)
    around = ev.select("block", "key").distinct().repartition(n_tasks, "block").mapInPandas(near_cells, "block long, key long").distinct()
    sites = ref.join(around, "key").select("block", "key", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "weight")
    # Blocks are CPU-bound: they stay apart however few bytes they have.
    left, right = (side.repartition(n_tasks, "block").groupBy("block") for side in (ev, sites))
    scored = left.cogroup(right).applyInPandas(score, "total double, n long")
    clustered = labels.where(F.col("label") != NOISE)
    k = clustered.select(F.countDistinct("label")).scalar()
    n = clustered.select(F.count(F.lit(1))).scalar()
    degenerate = (k < 2) | (n < 3) | (k == n)
    return scored.agg(F.sum("total").alias("total"), F.coalesce(F.sum("n"), F.lit(0)).alias("sample_points")).select(
        F.when(~degenerate, F.col("total") / F.col("sample_points")).alias("silhouette"), "sample_points"
    )


def silhouette(labels: DataFrame, points: DataFrame) -> DataFrame:
    """Mean silhouette over all non-noise points (one row, ``silhouette``), right to nine digits or more."""
    return silhouette_of_sample(labels, points).select("silhouette")


def approx_silhouette(labels: DataFrame, points: DataFrame, min_sample: int = 10_000, seed: int = 17) -> DataFrame:
    """Silhouette estimated on a random sample of at least ``min_sample`` points.

    The sample only chooses which points are scored; each sampled point's a
    and b are taken against all points. With fewer points than ``min_sample`` every point is scored.
    The sample is the ``min_sample`` points of smallest seeded hash.
    """
    candidates = labels.where(F.col("label") != NOISE).select("point_id")
    sample = candidates.orderBy(F.xxhash64("point_id", F.lit(seed)), "point_id").limit(min_sample)
    out = silhouette_of_sample(labels, points, sample)
    return out.select(F.col("silhouette").alias("silhouette_est"), "sample_points")


def champion_runs(runs: DataFrame) -> DataFrame:
    """Replay the champion rule over a run history, model by model.

    Runs of a model (names compared with case) are taken in version order.
    A run is promoted when no earlier run was, or when it has a silhouette
    and the champion has none or a strictly lower one. The champion's score
    after a run is therefore the running maximum of non-NULL silhouettes.
    Windows are per model: their size is the model's number of runs.
    """
    order = Window.partitionBy("model").orderBy("version", "run_id")
    sil = F.when(~F.isnan("silhouette"), F.col("silhouette"))
    best_before = F.max(sil).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.row_number().over(order) == 1
    promoted = first | (sil.isNotNull() & (best_before.isNull() | (sil > best_before)))
    out = runs.select(
        "run_id",
        "model",
        "version",
        "silhouette",
        promoted.alias("promoted"),
        F.max(sil).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("champion_silhouette"),
    )
    last = Window.partitionBy("model")
    last_promoted = F.max(F.when(F.col("promoted"), F.struct("version", "run_id"))).over(last)
    return out.withColumn("is_current", F.struct("version", "run_id") == last_promoted)


def evaluate_presets(
    points: DataFrame,
    runs: DataFrame,
    presets: Sequence[tuple[str, float, int]],
    run_id_base: int | None = None,
    started_at=None,
) -> DataFrame:
    """One metrics row per preset ``(model, eps_m, min_samples)``, with promotion.

    Each preset is clustered, summarised and scored; its version follows the
    model's history; ``promoted`` replays the champion rule over the history
    plus the new row. The new rows carry ``run_id`` and ``started_at`` so
    they can be appended to the history.
    """
    spark = points.sparkSession
    rows = []
    for model, eps_m, min_samples in presets:
        labels = dbscan(points, eps_m, min_samples).checkpoint()
        summary = cluster_summary(labels)
        sil = silhouette(labels, points).select("silhouette").scalar()
        row = summary.select(
            F.lit(model).alias("model"),
            F.lit(float(eps_m)).alias("eps_m"),
            F.lit(int(min_samples)).alias("min_samples"),
            "n_points",
            "clusters",
            "noise_points",
            sil.alias("silhouette"),
        )
        rows.append(row)
    new = rows[0]
    for r in rows[1:]:
        new = new.unionByName(r)
    base = F.coalesce(runs.select(F.max("run_id")).scalar(), F.lit(0))
    latest = runs.groupBy("model").agg(F.max("version").alias("_v"))
    new = new.join(latest, "model", "left").withColumn("version", (F.coalesce("_v", F.lit(0)) + 1).cast("int")).drop("_v")
    offsets = Window.orderBy("model")
    new = new.withColumn("run_id", (base + F.row_number().over(offsets)).cast("long"))
    new = new.withColumn("started_at", F.current_timestamp() if started_at is None else F.lit(started_at))
    history = runs.select("run_id", "model", "version", "silhouette").unionByName(
        new.select("run_id", "model", "version", "silhouette")
    )
    decided = champion_runs(history).select("run_id", "promoted")
    return new.join(decided, "run_id").select(
        "run_id",
        "started_at",
        "model",
        "version",
        "eps_m",
        "min_samples",
        "n_points",
        "clusters",
        "noise_points",
        "silhouette",
        "promoted",
    )
