"""Near copies among vectors by a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in
order (Amato and Savino, 2008). Vectors close to each other see nearly the
same pivots first, so each pivot has an inverted list of the vectors that name
it, and vectors with enough pivots in common are compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.llm.groups import comparison_units, merge_labels, over_units
from chargegrid.llm.storage import materialise
from chargegrid.operators.graph import connected_components
from chargegrid.session import ship_package

COSINE = 0.93
#: Pivots by which a vector is described, and how many of them two vectors must share.
NEAREST = 6
SHARED = 2
#: Pivots grow as the root of the number of vectors, between these bounds.
PIVOTS = (32, 2048)
#: Rows in a block of a comparison, and rows compared with them at once.
BLOCK_ROWS = 2_000
STRIP_ROWS = 512


def _usable() -> F.Column:
    """Whether a vector can link: a label, and finite components that are not all 0."""
    numbers = F.col("embedding")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first: squares of very large or small components leave the range of doubles.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def describe(vectors: DataFrame, count: int) -> DataFrame:
    """Add ``pivots``, the numbers of the nearest of ``count`` pivots, nearest first.

    Pivots are vectors of the table, drawn by a hash and separately for each
    dimension; vectors of different dimensions never meet.
    """
    spark = vectors.sparkSession
    drawn = vectors.select("embedding").orderBy(F.xxhash64("embedding", F.lit(7)), "embedding").limit(count).toArrow()
    pivots: dict[int, np.ndarray] = {}
    found = drawn["embedding"].combine_chunks()
    sizes = found.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        pivots[size] = _unit(found.filter(pa.array(sizes == size)))
    shared = spark.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            lists: list = [[0]] * len(own)  # dimensions without a pivot have one list each
            for size in np.unique(own).tolist():
                if size in shared.value:
                    rows = np.flatnonzero(own == size)
                    near = _unit(batch["embedding"].take(pa.array(rows))) @ shared.value[size].T
                    for row, order in zip(rows.tolist(), np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].tolist(), strict=True):
                        lists[row] = order
            yield batch.append_column("pivots", pa.array(lists, pa.list_(pa.int32())))

    ship_package(spark)
    schema = T.StructType([*vectors.schema.fields, T.StructField("pivots", T.ArrayType(T.IntegerType()))])
    return vectors.mapInArrow(nearest, schema)


def _links(cosine: float):
    """For each vector of a unit: how many others it links to, and one it is connected with."""

    def link(table: pa.Table, starts: np.ndarray) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        block, pivot = table["_own"].to_numpy(), table["pivot"].to_numpy()
        same_block = table["_low"].to_numpy() == table["_high"].to_numpy()
        own = table["pivots"].combine_chunks()
        width = own.value_lengths().to_numpy(zero_copy_only=False)
        seen = np.full((len(node), NEAREST), -1)
        seen[np.arange(NEAREST) < width[:, None]] = own.flatten().to_numpy()
        vectors = table["embedding"].combine_chunks()
        labels, links = np.arange(len(node)), np.zeros(len(node), dtype=np.int64)
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            rows = _unit(vectors[first:last])
            for low in range(0, last - first, STRIP_ROWS):
                a, b = np.nonzero(rows[low : low + STRIP_ROWS] @ rows[low:].T >= cosine)
                a, b = a + low + first, b + low + first
                # Two blocks meet for the pairs between them; a unit of one block has its own.
                new = (a < b) & (same_block[first] | (block[a] != block[b]))
                a, b = _first_meeting(a[new], b[new], seen, pivot)
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                labels = merge_labels(labels, a, b)
        linked = links > 0
        return pa.table({"src": node[labels[linked]], "dst": node[linked], "links": links[linked]})

    return link


def _first_meeting(a: np.ndarray, b: np.ndarray, seen: np.ndarray, pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with enough pivots in common whose smallest common one has this list."""
    if not len(a):
        return a, b
    keep = np.zeros(len(a), dtype=bool)
    for k in range(0, len(a), 100_000):
        x, y = seen[a[k : k + 100_000]], seen[b[k : k + 100_000]]
        common = (x[:, :, None] == y[:, None, :]).any(axis=2) & (x >= 0)
        least = np.where(common, x, np.iinfo(x.dtype).max).min(axis=1)
        needed = np.minimum(SHARED, (x >= 0).sum(axis=1))
        keep[k : k + 100_000] = (common.sum(axis=1) >= needed) & (least == pivot[a[k : k + 100_000]])
    return a[keep], b[keep]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups of vectors ``(vec_id, embedding, label)`` of equal label that near copies link.

    Two vectors link if the index brings them together and their cosine, in
    double precision, is ``cosine`` or more. Returns a row for each row of
    ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept``, whether that is its own. Vectors link with nothing if they or
    their label are null, if all their components are 0, or if one is null or
    not finite. Equal vectors of a label always link, those of rows with
    a null id too; a vector that only such rows have links with no others. An
    empty table gives no rows. Other columns are ignored.
    """
    usable = F.when(_usable(), F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label").withColumn("same", usable)
    classes = rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("embedding").alias("embedding"),
        F.any_value("label").alias("label"),
    )
    classes = materialise(classes, "vectors")
    count = min(max(PIVOTS[0], round(classes.count() ** 0.5 / 2)), PIVOTS[1])
    described = materialise(describe(classes.where("node is not null").drop("same"), count), "described")
    lists = described.withColumn("pivot", F.explode("pivots")).withColumn(
        "list", F.xxhash64("label", F.size("embedding"), "pivot")
    )
    units = comparison_units(lists.select("list", "node", "copies", "pivot", "pivots", "embedding"), "list", "node", F.lit(1), BLOCK_ROWS)
    found = materialise(over_units(units, "list", "node", _links(cosine), "src long, dst long, links long"), "links")
    totals = found.groupBy(F.col("dst").alias("node")).agg(F.sum("links").alias("links"))
    groups = classes.select("same", "node", "copies").join(totals, "node", "left").join(connected_components(found), "node", "left")
    groups = materialise(
        groups.select(
            "same",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("label", "node").alias("component"),
        ),
        "vector-groups",
    )
    own = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "same").join(groups, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )
