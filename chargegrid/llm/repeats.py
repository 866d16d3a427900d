"""Passages that repeat within a corpus, by hashes of runs of clauses.

Lines are cut at the ends of their sentences and clauses, so a passage is found
wherever it was pasted into a text, but for what is left of the clauses that it
begins and ends in. A clause says little by itself, and ordinary ones repeat
everywhere: a unit is the shortest run of clauses with enough words to be a
passage, from the start of each clause on and back from the end of each. So
every clause of a repeated passage is in a unit that repeats. Each unit's
words, without case and punctuation, make a digest; of equal units the earliest
one in the corpus stays, and the others are removed with their places in the
original text on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.storage import materialise
from chargegrid.llm.words import Words, hash_words, letters_and_digits, mix, powers, text_slices
from chargegrid.session import ship_package

#: Shorter passages always stay: set phrases, notices and common lines are ordinary text.
MIN_WORDS = 25

_STOPS = np.isin(np.arange(256), list(b".!?,;:"))
_SPACES = np.isin(np.arange(256), list(b" \t\r\n"))

UNITS = "doc_id long, start int, length int, n_words int, digest long, digest_2 long, again boolean"


def text_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Units of ``min_words`` or more of each document ``(doc_id, text)``.

    ``start`` and ``length`` count characters of the original text; a unit
    reaches from its first word to the end of its last one. Units overlap where
    clauses are short; ``again`` tells whether a unit shares words with an
    equal one that is the first in its text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                yield _units(batch.slice(first, last - first), min_words)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, UNITS)


def _units(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = hash_words(batch["text"], letters_and_digits())
    data, n = words.data, len(words.hashes)
    # A clause ends before a new line, and after a stop with a space behind it.
    stop = data == 0x0A
    stop[:-1] |= _STOPS[data[:-1]] & _SPACES[data[1:]]
    runs = np.unique(_runs(_cuts(words, stop), words.bounds, min_words))
    first, last = np.divmod(runs, n + 1)
    doc = np.searchsorted(words.bounds, first, side="right") - 1
    up, down = powers(n + 1)
    digests = []
    for hashes in (words.hashes, mix(words.hashes + np.uint64(1))):
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * up[:n], out=sums[1:])
        digests.append(mix((sums[last] - sums[first]) * down[first]).view(np.int64))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    start, end = characters[words.starts[first]], characters[words.ends[last - 1]]
    columns = [
        batch["doc_id"].take(pa.array(doc)),
        pa.array(start - characters[words.offsets[doc]], pa.int32()),
        pa.array(end - start, pa.int32()),
        pa.array(last - first, pa.int32()),
        *map(pa.array, digests),
        pa.array(_again(doc, first, last, digests[0])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "n_words", "digest", "digest_2", "again"])


def _cuts(words: Words, marks: np.ndarray) -> np.ndarray:
    """First word of each part that ``marks`` between words divide the texts into, and the number of words."""
    n = len(words.hashes)
    passed = np.concatenate([[0], np.cumsum(marks)])
    new = np.ones(n, dtype=bool)
    new[1:] = passed[words.starts[1:]] != passed[words.starts[:-1]]
    new[words.bounds[:-1][words.counts > 0]] = True
    return np.append(np.flatnonzero(new), n)


def _runs(cuts: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """The shortest runs of parts with ``min_words``, from each part on and back from each.

    ``bounds`` has the texts' first words; no run reaches into another text. A
    run is one number: its first word times the number of words and one, plus
    the word after its last.
    """
    starts, ends = cuts[:-1], cuts[1:]
    on = starts[starts + min_words <= bounds[np.searchsorted(bounds, starts, side="right")]] if len(starts) else starts
    back = ends[ends - min_words >= bounds[np.searchsorted(bounds, ends) - 1]]
    first = np.concatenate([on, cuts[np.searchsorted(cuts, back - min_words, side="right") - 1]])
    last = np.concatenate([cuts[np.searchsorted(cuts, on + min_words)], back])
    return first * (cuts[-1] + 1) + last


def _again(doc: np.ndarray, first: np.ndarray, last: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether each unit overlaps the first one of its text with the same digest."""
    order = np.lexsort((first, digest, doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (digest[order][1:] != digest[order][:-1])
    group_end = last[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    again = np.empty(len(order), dtype=bool)
    again[order] = ~new & (first[order] < group_end)
    return again


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Units of documents ``(doc_id, text)`` that repeat an earlier one.

    Units rank by ``doc_id``, then by place; null ids come first. Returns a
    row for each unit to remove: ``doc_id``, ``start`` and ``length`` in
    characters of the original text, ``n_words``, and ``first_doc_id`` and
    ``first_start``, where the earliest equal unit is. Units to remove may
    overlap. Null and empty texts and an empty table have none; very long texts
    are cut like any other. Rows with equal ids count as one document; other
    columns are ignored.
    """
    units = materialise(text_units(docs, min_words), "units")
    same = ["digest", "digest_2"]
    groups = units.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    groups = materialise(groups.where("n > 1").drop("n"), "repeated")
    # What shares words with the unit that stays is no copy of it.
    stays = F.col("again") | (F.col("start") == F.col("first.start"))
    later = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & stays)
    return units.join(groups, same).where(later).select(
        "doc_id", "start", "length", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the ``passages`` that :func:`repeated_passages` found in them.

    All columns stay as they are but for ``text``.
    """
    cuts = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_cuts"))
    removed, text, none = cuts["_cuts"], docs["text"], F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    left = F.aggregate(
        removed,
        none,
        lambda done, cut: F.struct(
            F.concat(done["kept"], F.substring(text, done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0)))).alias("kept"),
            F.greatest(done["at"], cut["start"] + cut["length"]).alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    new = F.when(removed.isNull(), text).otherwise(left)
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["_id"]), "left")
    return joined.select(*[new.alias(name) if name == "text" else docs[name] for name in docs.columns])
