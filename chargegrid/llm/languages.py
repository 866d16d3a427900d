"""Languages of documents, mixed ones included.

A language is a distribution over byte trigrams within words. A document's
words come from a mixture of languages, whose proportions
expectation-maximisation estimates from the words' likelihoods (Lui, Lau and
Baldwin, 2014). Another language joins the set only if it raises the
document's log-likelihood by more than a penalty that grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.words import Words, buffers, hash_words, letters_and_digits, text_slices
from chargegrid.session import map_in_arrow

UNKNOWN = "und"
#: Trigrams are counted in this many hashed buckets.
BUCKETS = 1 << 16
#: Labelled documents that a model is fitted on, about, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 40_000
ROUNDS = 8
#: Penalty of each further language: this many times the logarithm of the number of words.
PENALTY = 4.0


def _letters() -> np.ndarray:
    """Each byte lower-cased; digits and all that separates words are 0."""
    table = np.where(letters_and_digits(), np.arange(256), 0)
    table[0x30:0x3A] = 0
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table.astype(np.uint32)


_LETTERS = _letters()
_WORD_BYTES = _LETTERS > 0


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around each byte of a word, and the first one of each word."""
    length = words.ends - words.starts
    first = np.cumsum(length) - length
    at = np.repeat(words.starts - first, length) + np.arange(length.sum())
    padded = np.zeros(len(words.data) + 2, dtype=np.uint32)
    padded[1:-1] = _LETTERS[words.data]
    before, after = padded[at], padded[at + 2]
    # A text's first and last bytes have the next text's beside them.
    before[first] = 0
    after[first + length - 1] = 0
    code = (before << np.uint32(16)) | (padded[at + 1] << np.uint32(8)) | after
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), first


@dataclass
class LanguageModel:
    """Log-probability of each trigram bucket in each language."""

    languages: list[str]
    log_p: np.ndarray

    def likelihoods(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        grams, first = _trigrams(words)
        return np.stack([np.add.reduceat(row[grams], first) for row in self.log_p], axis=1)

    def least_fit(self) -> np.ndarray:
        """Log-likelihood of a trigram halfway between text in each language and trigrams at random."""
        own = (np.exp(self.log_p.astype(np.float64)) * self.log_p).sum(axis=1)
        return (own + self.log_p.mean(axis=1)) / 2


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on the text and language of documents ``(doc_id, text, lang)``.

    Rows without a language or text are left out. Of more than ``limit`` rows
    about so many are used, the same ones each time.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = min(1.0, limit / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < round(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                words = hash_words(batch["text"][first:last], _WORD_BYTES)
                if not len(words.hashes):
                    continue
                grams, starts = _trigrams(words)
                bounds = np.append(starts, len(grams))[words.bounds]
                for k, language in enumerate(batch["lang"][first:last].to_pylist()):
                    total = totals.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                    np.add.at(total, grams[bounds[k] : bounds[k + 1]], 1)
        for language, total in totals.items():
            own = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(own), pa.string()), pa.array(own, pa.int32()), pa.array(total[own])],
                ["lang", "gram", "n"],
            )

    counts = map_in_arrow(chosen, count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # a row for each language and bucket at most
    names, place = np.unique(np.array(table["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    total = np.full((len(names), BUCKETS), 0.5)
    total[place, table["gram"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(names.tolist(), np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(p: np.ndarray, first: np.ndarray, n: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of languages in each text, from ``share`` on, and their log-likelihood.

    ``p`` has the words' likelihoods, scaled to 1 for the likeliest language;
    text ``i`` has ``n[i]`` words from ``first[i]`` on.
    """
    for _ in range(ROUNDS):
        joint = p * np.repeat(share, n, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / n[:, None]
    return share, np.add.reduceat(np.log((p * np.repeat(share, n, axis=0)).sum(axis=1)), first)


def mixtures(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Proportion of each language in each text, which ones its set has, and the set's log-likelihood per trigram.

    Texts without words have no language.
    """
    count = len(model.languages)
    share, chosen = np.zeros((len(words.counts), count)), np.zeros((len(words.counts), count), dtype=bool)
    fits = np.full(len(words.counts), -np.inf)
    texts = np.flatnonzero(words.counts)
    if not count or not len(texts):
        return share, chosen, fits
    n = words.counts[texts]
    first = np.cumsum(n) - n
    log_p = model.likelihoods(words)
    single = np.add.reduceat(log_p.astype(np.float64), first, axis=0)
    top = log_p.max(axis=1, keepdims=True)
    # No word rules a language out by itself: names and quotes are everywhere.
    p = np.exp(np.maximum(log_p - top, -12.0))
    base = np.add.reduceat(top[:, 0].astype(np.float64), first)
    found, fit = _mixture(p, first, n, np.full((len(texts), count), 1 / count, dtype=np.float32))
    share[texts] = found
    chosen[texts, single.argmax(axis=1)] = True
    penalty = PENALTY * np.log(n + 1)
    best = single.max(axis=1) - base
    # More languages than one can only pay off where all of them together do.
    open_ = np.flatnonzero(fit - best > penalty)
    order = np.argsort(-found, axis=1, kind="stable")
    for size in range(2, count + 1):
        if not len(open_):
            break
        allowed = np.zeros((len(open_), count), dtype=np.float32)
        np.put_along_axis(allowed, order[open_, :size], 1 / size, axis=1)
        own = np.repeat(first[open_] - np.cumsum(n[open_]) + n[open_], n[open_]) + np.arange(n[open_].sum())
        mixed, fit_here = _mixture(p[own], np.cumsum(n[open_]) - n[open_], n[open_], allowed)
        better = fit_here - (size - 1) * penalty[open_] > best[open_]
        won = open_[better]
        best[won] = (fit_here - (size - 1) * penalty[open_])[better]
        share[texts[won]], chosen[texts[won]] = mixed[better], allowed[better] > 0
    fits[texts] = (best + base) / np.add.reduceat(words.ends - words.starts, first)
    return share, chosen, fits


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, list[str], np.ndarray]:
    """Main language, its proportion, and all languages of each text, and whether these explain its words."""
    main, score, sets, explained = [], np.zeros(len(texts)), [], np.zeros(len(texts), dtype=bool)
    least = model.least_fit()
    for first, last in text_slices(texts):
        part = texts[first:last]
        share, chosen, fits = mixtures(hash_words(part, _WORD_BYTES), model)
        explained[first:last] = fits >= share @ least
        data, offsets = buffers(part)
        plain = np.concatenate([[0], np.cumsum((_LETTERS[data] >= 0x61) & (data < 0x80))])
        letters = plain[offsets[1:]] > plain[offsets[:-1]]
        for k in range(last - first):
            if not chosen[k].any() or not (letters[k] or _has_letter(part[k].as_py())):
                main.append(UNKNOWN)
                sets.append("")
                continue
            best = int(np.argmax(np.where(chosen[k], share[k], -1)))
            main.append(model.languages[best])
            score[first + k] = min(1.0, float(share[k, best]))
            sets.append(",".join(name for name, there in zip(model.languages, chosen[k], strict=True) if there))
    return main, score, sets, explained


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the quarter kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Predict the language of each document ``(doc_id, text)``.

    Without a ``model`` one is fitted on those of ``docs`` that are not held
    out and have a ``lang``. Returns ``doc_id``, ``held_out``, ``lang_pred``
    (``und`` for a text that is null or has no letter, or if there was nothing
    to learn from), ``score`` (the language's share of the text's words) and
    ``languages``, all that the text is written in, comma-joined. Every row of
    ``docs`` gives one row; its other columns are ignored.
    """
    model = model or train(docs.where(~held_out()))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main, score, sets, _ = identify(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(main, pa.string()), pa.array(score), pa.array(sets, pa.string())],
                ["doc_id", "held_out", "lang_pred", "score", "languages"],
            )

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    schema = rows.select("doc_id", "held_out").schema.add("lang_pred", "string").add("score", "double").add("languages", "string")
    return map_in_arrow(rows, predict, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is in languages that the corpus has, one or several.

    The model is fitted on all labelled rows. Texts that are null or without
    letters go, and those whose words their languages explain little better than chance.
    Columns stay as they are. Without any labelled row all rows with a letter stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model.value.languages:
                main, _, _, explained = identify(batch["text"], model.value)
                kept = (np.array(main, dtype=object) != UNKNOWN) & explained
            else:
                kept = np.array([_has_letter(text) for text in batch["text"].to_pylist()], dtype=bool)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return map_in_arrow(docs, keep, docs.schema)
