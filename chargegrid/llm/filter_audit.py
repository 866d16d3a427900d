"""How quality filters interact, whatever order they run in.

A document fails some set of filters, its mask. In an order of the filters it
is removed by the first one that it fails. Sorted lexicographically, the
orders that begin with given filters are neighbours: one interval of ranks. So
all orders in which a mask is removed at a step are a few intervals, and its
count is added at their first rank and taken off after their last. A running
sum over the ranks gives the count of every order.

The documents are read once and reduced to a count for each part and mask.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.words import hash_words, mix, not_spaces, text_slices
from chargegrid.session import ship_package

MARKS = b"#$%&*|"
#: Filters by letter, in the order of their bits. E compares documents and is not a test of one text.
LETTERS = "ABCDE"
_COUNTS = ["rows", "good", "toxic"]


def _failures(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    words = hash_words(texts, not_spaces(), fold_case=False)
    n = words.counts
    text = np.repeat(np.arange(len(n)), n)
    # A word of another text is another value, so one sort finds the distinct words of all texts.
    _, firsts = np.unique(mix(words.hashes + text.astype(np.uint64)), return_index=True)
    distinct = np.bincount(text[firsts], minlength=len(n))

    def count(wanted: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``wanted`` holds."""
        return np.diff(np.concatenate([[0], np.cumsum(wanted)])[words.offsets])

    upper = count((words.data >= ord("A")) & (words.data <= ord("Z")))
    characters = count((words.data & 0xC0) != 0x80)
    marks = count(np.isin(words.data, np.frombuffer(MARKS, dtype=np.uint8)))
    failed = [n < 200, 100 * distinct < 50 * n, 100 * upper > 3 * characters, marks > 0]
    return sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failed))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``part``, the text's digest and its mask."""
    for batch in batches:
        for first, last in text_slices(batch["text"]):
            rows = batch.slice(first, last - first)
            digests = [hashlib.sha256(text.as_buffer() or b"").digest() for text in rows["text"].cast(pa.large_binary())]
            columns = [rows["_doc"], rows["part"], pa.array(digests, pa.binary()), pa.array(_failures(rows["text"]), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["_doc", "part", "digest", "mask"])


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``mask``: ``rows``, and those of good quality and toxic ones.

    Copies of a text fail the same filters but E, and are counted together: a
    text's rows are one row per task before they are shuffled, however many
    copies there are.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"),
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("_doc"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ship_package(docs.sparkSession)
    read = texts.mapInArrow(_read, "_doc long, part string, digest binary, mask int")
    same = ["digest", "mask", "part"]
    # One row for each id of a text, so that repeats of a first row are first as well.
    by_id = read.groupBy(*same, "_doc").agg(F.count(F.lit(1)).alias("rows"))
    marked = by_id.join(marks, by_id["_doc"] == marks["_id"], "left").select(
        *same, "_doc", "rows", *[(F.col("rows") * F.coalesce(name, F.lit(0))).alias(name) for name in ("good", "toxic")]
    )
    known = F.when(F.col("_doc").isNotNull(), F.struct("_doc", *_COUNTS))
    unknown = [F.sum(F.when(F.col("_doc").isNull(), F.col(name)).otherwise(0)).alias(f"unknown_{name}") for name in _COUNTS]
    by_part = marked.groupBy(*same).agg(F.min(known).alias("first"), *[F.sum(name).alias(name) for name in _COUNTS], *unknown)
    own = F.struct("part", "first", *_COUNTS, *[f"unknown_{name}" for name in _COUNTS])
    texts = by_part.groupBy("digest", "mask").agg(F.min("first._doc").alias("_low"), F.collect_list(own).alias("parts"))
    rows = texts.select("mask", "_low", F.explode("parts").alias("p")).select("mask", "_low", "p.*")
    is_first = F.coalesce(F.col("first._doc") == F.col("_low"), F.lit(False))
    passing = {n: F.col(f"unknown_{n}") + F.when(is_first, F.col(f"first.{n}")).otherwise(0) for n in _COUNTS}
    once = F.struct(F.col("mask"), *[passing[n].alias(n) for n in _COUNTS])
    again = F.struct((F.col("mask") + 16).alias("mask"), *[(F.col(n) - passing[n]).alias(n) for n in _COUNTS])
    split = rows.select("part", F.explode(F.array(once, again)).alias("m")).select("part", "m.*")
    return split.groupBy("part", "mask").agg(*[F.sum(n).alias(n) for n in _COUNTS])


@lru_cache(maxsize=1)
def _intervals(n: int) -> np.ndarray:
    """``(mask, step, first rank, rank after the last)`` of all orders in which a mask goes at a step."""
    out = []
    for step in range(n):
        for begin in permutations(range(n), step + 1):
            left, rank = list(range(n)), 0
            for at, letter in enumerate(begin):
                rank += left.index(letter) * factorial(n - 1 - at)
                left.remove(letter)
            passed = sum(1 << letter for letter in begin[:-1])
            for mask in range(1 << n):
                if mask >> begin[-1] & 1 and not mask & passed:
                    out.append((mask, step, rank, rank + factorial(n - 1 - step)))
    return np.array(out)


def audit_orders(masks: np.ndarray, letters: str = LETTERS) -> dict[str, np.ndarray]:
    """Counts for all orders of the filters, one row each, and steps.

    ``masks`` has one row for each mask and a column for each kind of count,
    all documents first.
    """
    n = len(letters)
    orders = np.array(list(permutations(range(n))))
    mask, step, first, after = _intervals(n).T
    changes = np.zeros((len(orders) + 1, n, masks.shape[1]), dtype=np.int64)
    np.add.at(changes, (first, step), masks[mask])
    np.subtract.at(changes, (after, step), masks[mask])
    removed = np.cumsum(changes, axis=0)[:-1]
    gone = removed[:, :, 0]
    has = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    failing = masks[:, 0] @ has
    shapley = np.bincount(orders.ravel(), weights=gone.ravel(), minlength=n).astype(np.int64)
    return {
        "kept": masks[:, 0].sum() - np.cumsum(gone, axis=1),
        "removed": gone,
        "redundant": failing[orders] - gone,
        "unique_fails": masks[1 << np.arange(n), 0][orders],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": shapley[orders],
    }


COLUMNS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from documents ``(doc_id, text, lang)``, in all 120 orders.

    A document fails A with under 200 words, B if under half of its words are
    distinct, C if over 3 % of its characters are ``A`` to ``Z``, D if it holds
    any of ``#$%&*|``, and E if a smaller ``doc_id`` anywhere in the table has
    the same text. ``labels`` (``doc_id``, ``quality``, ``toxic``) may cover
    some documents only; of repeated ones a 1 wins.

    Returns for each ``part`` (language), ``filter_order`` and ``step`` (from 1)
    how many documents are ``kept`` after the step and ``removed`` by it,
    ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail
    only its filter), ``good_lost`` and ``toxic_lost`` (of those removed), and
    ``shapley``: what its filter removes, summed over all orders.

    A null text is empty and a null language is the part ``''``. Rows without
    an id are never copies of others, nor others of them; rows repeated with
    their id are not copies of each other. An empty table gives no rows.
    Texts of any length are read whole; other columns are ignored.
    """
    orders = ["".join(order) for order in permutations(LETTERS)]

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, counts in zip(frame["part"], frame["masks"], strict=True):
                masks = np.zeros((1 << len(LETTERS), len(_COUNTS)), dtype=np.int64)
                for one in counts:
                    masks[one["mask"]] = [one[name] for name in _COUNTS]
                columns = {name: values.ravel() for name, values in audit_orders(masks).items()}
                steps = np.tile(np.arange(1, len(LETTERS) + 1), len(orders))
                yield pd.DataFrame({"part": part, "filter_order": np.repeat(orders, len(LETTERS)), "step": steps, **columns})

    ship_package(docs.sparkSession)
    # 32 masks at most for each part.
    parts = count_masks(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", *_COUNTS)).alias("masks"))
    return parts.mapInPandas(audit, COLUMNS)
