"""Near copies among documents by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is the smallest of
its set (Broder, 1997). Documents that share one of their first sketch values
meet in that value's inverted list, where the union of two sketches gives an
estimate of their similarity. Whoever passes it is compared on full sets.

A list or cluster of near copies is never turned into rows for all its pairs:
tasks compare block by block, and give each document one link to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.groups import comparison_units, merge_labels, over_units, small_side
from chargegrid.llm.storage import materialise
from chargegrid.llm.words import hash_words, mix, not_spaces, shingles, text_slices
from chargegrid.operators.graph import connected_components
from chargegrid.session import map_in_arrow

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
#: Values in a sketch, and how many of them have inverted lists. Two sets of
#: similarity 0.8 share none of the first 10 with a chance of 0.2 ** 10.
SKETCH = 32
LISTED = 10
#: Estimates this far below the threshold still go on to the comparison of full
#: sets: five standard deviations of an estimate from SKETCH values.
MARGIN = 0.36
#: Rows, and shingles, in a block of a comparison.
LIST_ROWS = 4_000
SET_SHINGLES = 2_000_000

_NONE = np.uint32(0xFFFFFFFF)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for first, last in text_slices(texts):
        values, bounds = shingles(hash_words(texts[first:last], not_spaces()), size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(values[a:b])


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, digest and sketch of each document ``(doc_id, text)``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, listed, kept = [], [], [], np.full((batch.num_rows, SKETCH), _NONE)
            for row, values in enumerate(_sets(batch["text"], size)):
                n.append(len(values))
                digests.append((int(values.sum()), int(mix(values).sum())))
                listed.append(values[:LISTED].view(np.int64))
                kept[row, : min(len(values), SKETCH)] = values[:SKETCH] >> np.uint64(32)
            digest = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(n, pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.array(listed, pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in kept], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "digest_2", "listed", "sketch"],
            )

    schema = "doc_id long, n_shingles long, digest long, digest_2 long, listed array<long>, sketch binary"
    return map_in_arrow(docs.select(F.col("doc_id").cast("long"), "text"), sketch, schema)


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets by their sketches, row by row: the share of common
    values among the smallest of the union."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _NONE)
    new = both != _NONE
    new[:, 1:] &= ~again
    rank = np.cumsum(new, axis=1)
    union = np.minimum(rank[:, -1], a.shape[1])
    return (again & (rank[:, 1:] <= a.shape[1])).sum(axis=1) / np.maximum(union, 1)


def _stars(node: np.ndarray, labels: np.ndarray) -> pa.Table:
    """A link from each row to the first of its label."""
    moved = labels != np.arange(len(labels))
    return pa.table({"src": node[labels[moved]], "dst": node[moved]})


def _likely(pct: int):
    """Links within inverted lists that cover all pairs whose estimate is high enough."""

    def link(table: pa.Table, starts: np.ndarray) -> pa.Table:
        node, n = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        values = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint32).reshape(-1, SKETCH)
        end = np.repeat(starts[1:], np.diff(starts))
        labels = np.arange(len(node))
        rows, step = np.arange(len(node)), 1
        # Rows of a unit ascend by set size, so a row's partners are the next ones.
        while len(rows := rows[rows + step < end[rows]]):
            rows = rows[n[rows] * 100 >= n[rows + step] * pct]
            open_ = rows[labels[rows] != labels[rows + step]]
            near = open_[estimates(values[open_], values[open_ + step]) >= pct / 100 - MARGIN]
            labels = merge_labels(labels, near, near + step)
            step += 1
        return _stars(node, labels)

    return link


def _exact(pct: int):
    """Links within clusters that connect what pairs of similarity ``pct`` connect."""

    def link(table: pa.Table, starts: np.ndarray) -> pa.Table:
        node, labels = table["node"].to_numpy(), np.arange(table.num_rows)
        sets = [np.frombuffer(raw, dtype=np.uint64) for raw in table["shingles"].to_pylist()]
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            labels[first:last] = first + linked_sets(sets[first:last], pct)
        return _stars(node, labels)

    return link


def linked_sets(sets: list[np.ndarray], pct: int) -> np.ndarray:
    """First member of each set's group, where links join sets of similarity ``pct`` or more."""
    size = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if 100 * common >= pct * (size.sum() - common) else 1])
    owner = np.repeat(labels, size)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owners = owner[np.argsort(place, kind="stable")]
    count = np.bincount(place, minlength=len(values))
    first = np.cumsum(count) - count
    bounds = np.concatenate([[0], np.cumsum(size)])
    for k in range(len(sets) - 1):
        own = place[bounds[k] : bounds[k + 1]]
        n = count[own]
        # The owners of all of this set's values, one list after another.
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        near = np.flatnonzero((100 * common >= pct * (size[k] + size - common)) & (common > 0))
        groups = np.unique(labels[near])
        if len(groups) > 1:
            labels[np.isin(labels, groups)] = groups[0]
    return labels


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """Groups of documents ``(doc_id, text)`` that near copies link.

    Words are runs of characters other than ASCII white space, with A-Z taken
    as a-z; a document's set has its distinct runs of ``size`` words, or the
    whole sequence if that is shorter. Two documents are linked if their sets'
    Jaccard similarity is ``similarity_pct`` percent or more.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept``, whether that
    is its own. Null and empty texts, and texts without words, link with
    nothing. Rows with equal ids count as one document. A row with a null id
    is kept if no other row has its text's set. Other columns are ignored.
    """
    rows = materialise(sketches(docs, size), "sketches")
    same = ["n_shingles", "digest", "digest_2"]
    sets = rows.where("n_shingles > 0").groupBy(*same)
    sets = materialise(
        sets.agg(F.min("doc_id").alias("node"), F.min_by(F.struct("listed", "sketch"), "doc_id").alias("s")), "sets"
    )
    listed = sets.where("node is not null").select("node", "n_shingles", F.explode("s.listed").alias("value"))
    units = comparison_units(listed, "value", "node", F.lit(1), LIST_ROWS)
    units = units.join(sets.select("node", F.col("n_shingles"), F.col("s.sketch").alias("sketch")), ["node", "n_shingles"])
    clusters = materialise(
        connected_components(over_units(units, "value", "n_shingles", _likely(similarity_pct), "src long, dst long")), "clusters"
    )
    links = over_units(
        comparison_units(_full_sets(docs, clusters, size), "cluster", "node", F.col("n_shingles"), SET_SHINGLES),
        "cluster",
        "n_shingles",
        _exact(similarity_pct),
        "src long, dst long",
    )
    found = connected_components(links)
    groups = materialise(
        sets.join(found, "node", "left").select(*same, F.coalesce("label", "node").alias("component")), "groups"
    )
    own = F.coalesce("component", "doc_id")
    return rows.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def _full_sets(docs: DataFrame, clusters: DataFrame, size: int) -> DataFrame:
    """All shingles of the documents that have a cluster."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["node"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["cluster", "node", "n_shingles", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(clusters), "node")
    return map_in_arrow(texts.select("label", "node", "text"), full, "cluster long, node long, n_shingles long, shingles binary")
