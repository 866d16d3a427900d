"""Benchmark items that leaked into documents, by greedy string tiling.

A document and a benchmark item that share a run of ``SEED_WORDS`` words are
compared by greedy string tiling (Wise, 1993): the longest match that touches
no earlier one becomes a tile, again and again, down to the seed's length. The
share of the item under tiles does not depend on the order of its parts, so a
shuffled passage counts as well. Running Karp-Rabin hashes find the matches.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.words import hash_words, letters_and_digits, shingles, text_slices
from chargegrid.session import map_in_arrow

SEED_WORDS = 5
#: Share of an item under tiles from which on a document counts as contaminated.
COVERAGE = 0.6
#: Bytes of benchmark text that go to the executors at once. More text is compared in turns.
BLOCK_BYTES = 16 << 20


@dataclass
class Seeds:
    """All runs of ``SEED_WORDS`` words of some benchmark items, sorted by hash."""

    item_ids: list
    n_words: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    #: For the upper 20 bits of a hash, whether any seed has them.
    maybe: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Seeds:
        words = hash_words(items["text"].combine_chunks(), letters_and_digits())
        values, bounds = shingles(words, SEED_WORDS)
        item = np.repeat(np.arange(len(words.counts)), np.diff(bounds))
        place = np.arange(len(values)) - bounds[item]
        long_enough = words.counts[item] >= SEED_WORDS
        order = np.flatnonzero(long_enough)[np.argsort(values[long_enough], kind="stable")]
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[values[order] >> np.uint64(44)] = True
        return cls(items["item_id"].to_pylist(), words.counts, values[order], item[order], place[order], maybe)

    def matches(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: in ``values``, and among the seeds."""
        at = np.flatnonzero(self.maybe[values >> np.uint64(44)])
        low, high = (np.searchsorted(self.hashes, values[at], side=side) for side in ("left", "right"))
        n = high - low
        return np.repeat(at, n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def tiles(doc_places: np.ndarray, item_places: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy string tiling from the places of equal seeds in two texts.

    Returns (first word in the document, in the item, words), longest first.
    """
    order = np.lexsort((doc_places, doc_places - item_places))
    doc, item = doc_places[order], item_places[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (np.diff(doc) != 1) | (np.diff(item) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(doc))) + SEED_WORDS - 1
    found = [(-n, a, b) for n, a, b in zip(length.tolist(), doc[first].tolist(), item[first].tolist(), strict=True)]
    heapq.heapify(found)
    in_doc, in_item, out = set(), set(), []
    while found:
        n, a, b = heapq.heappop(found)
        free = [a + k not in in_doc and b + k not in in_item for k in range(-n)]
        if all(free):
            out.append((a, b, -n))
            in_doc.update(range(a, a - n))
            in_item.update(range(b, b - n))
            continue
        # What earlier tiles leave of the match may still be one of the next.
        start = None
        for k, one in enumerate([*free, False]):
            if one and start is None:
                start = k
            elif not one and start is not None:
                if k - start >= SEED_WORDS:
                    heapq.heappush(found, (start - k, a + start, b + start))
                start = None
    return out


def _leaks(texts: pa.Array, seeds: Seeds, coverage: float) -> Iterator[tuple[int, int, float, list]]:
    """Row, item, share of the item and its tiles, for each contaminated text."""
    for first, last in text_slices(texts):
        values, bounds = shingles(hash_words(texts[first:last], letters_and_digits()), SEED_WORDS)
        at, seed = seeds.matches(values)
        if not len(at):
            continue
        doc = np.searchsorted(bounds, at, side="right") - 1
        item = seeds.items[seed]
        order = np.lexsort((item, doc))
        at, seed, doc, item = at[order], seed[order], doc[order], item[order]
        edges = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(item) != 0))).tolist()
        for a, b in zip(edges, [*edges[1:], len(at)], strict=True):
            found = tiles(at[a:b] - bounds[doc[a]], seeds.places[seed[a:b]])
            share = sum(n for *_, n in found) / int(seeds.n_words[item[a]])
            if share >= coverage:
                yield first + int(doc[a]), int(item[a]), share, found


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """Seeds of the benchmark, in parts of bounded size."""
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    items = benchmark.where("text is not null").select("item_id", "text")
    for k in range(n):
        yield spark.sparkContext.broadcast(Seeds.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()))


LEAKS = (
    "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: int, item_word: int, words: int>>"
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Benchmark items ``(item_id, text)`` in documents ``(doc_id, text)``.

    Returns a row for each document and item of which ``coverage`` or more is
    in the document: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, the
    shared passages by their first words and length. Words are runs of ASCII
    letters and digits and of characters beyond ASCII, with A-Z taken as a-z.
    Null texts and items under ``SEED_WORDS`` words match nothing. Repeated
    rows are reported as often as they occur, null ids too; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for seeds in _blocks(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], seeds: Broadcast = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(_leaks(batch["text"], seeds.value, coverage))
                ids = batch["doc_id"]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([row for row, *_ in leaks], pa.int64())),
                        pa.array([seeds.value.item_ids[item] for _, item, *_ in leaks], pa.int64()),
                        pa.array([share for *_, share, _ in leaks], pa.float64()),
                        pa.array([[dict(zip(_TILE, tile, strict=True)) for tile in found] for *_, found in leaks], _TILES),
                    ],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

        found = found.unionByName(map_in_arrow(rows, search, LEAKS))
    return found


_TILE = ("doc_word", "item_word", "words")
_TILES = pa.list_(pa.struct([(name, pa.int32()) for name in _TILE]))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, by the rule of :func:`find_leaks`.

    Columns stay as they are; rows with a null text stay.
    """
    for seeds in _blocks(docs, benchmark):

        def keep(batches: Iterator[pa.RecordBatch], seeds: Broadcast = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in _leaks(batch["text"], seeds.value, coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_in_arrow(docs, keep, docs.schema)
    return docs
