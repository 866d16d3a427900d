"""Connected components of a graph given as a table of edges.

The large-star / small-star algorithm (Kiveris et al., 2014): each step is an
aggregate and a join keyed by node, and every round is checkpointed, so the
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.session import ensure_checkpoint_dir, map_in_arrow


def contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges that connect the same nodes; ``src`` and ``dst`` are longs.

    A few thousand edges at a time become stars. Edges that lie together in
    the table should be near each other in the graph: then little is left for
    :func:`connected_components`, which takes all edges at once.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ends = np.unique(np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()]), return_inverse=True)
            a, b = ends[: batch.num_rows], ends[batch.num_rows :]
            root = np.arange(len(nodes))
            while (apart := root[a] != root[b]).any():
                low, high = np.minimum(root[a], root[b])[apart], np.maximum(root[a], root[b])[apart]
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[root[leaves]]), pa.array(nodes[leaves])], ["src", "dst"])

    return map_in_arrow(edges.select("src", "dst"), stars, "src long, dst long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for nodes with an edge.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; rows with
    a null end or two equal ends are ignored. Rounds go on until the edges
    form stars. Returns ``(node, label)``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ee = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    while not _are_stars(ee):
        both = ee.unionByName(ee.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("src", "m"))
        # Large star: every larger neighbour of a node is linked to the node's smallest neighbour.
        large = (
            both.where(F.col("dst") > F.col("src"))
            .join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours are linked to the smallest of them.
        low = large.groupBy("src").agg(F.min("dst").alias("m"))
        star = large.join(low, "src").select(F.col("m").alias("src"), "dst").where(F.col("src") != F.col("dst"))
        ee = star.unionByName(low.select(F.col("m").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    leaves = ee.select(F.col("dst").alias("node"), F.col("src").alias("label"))
    return leaves.unionByName(ee.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has a parent."""
    roles = edges.select(F.col("src").alias("n"), F.lit(1).alias("parent"), F.lit(0).alias("child")).unionByName(
        edges.select(F.col("dst").alias("n"), F.lit(0).alias("parent"), F.lit(1).alias("child"))
    )
    per_node = roles.groupBy("n").agg(F.max("parent").alias("parent"), F.sum("child").alias("child"))
    return per_node.where((F.col("child") > 1) | ((F.col("parent") > 0) & (F.col("child") > 0))).isEmpty()
