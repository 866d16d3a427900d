"""Licence statements in documents: fixed phrases and templates with markup.

A template is the wording of a notice with optional regions and replaceable
ones, in the markup of the SPDX matching guidelines:

- ``<<beginOptional>>words<<endOptional>>`` may be left out as a whole;
- ``<<var;words=N>>`` stands for any 0 to N words, such as a name or a year.

All other words are mandatory and must be there exactly, in order. Each
template compiles to an automaton over words, which runs where a notice can
begin in documents that hold the template's mandatory words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.words import Words, hash_phrase, hash_words, letters_and_digits, text_slices
from chargegrid.session import ship_package

#: Phrases that state a licence by themselves, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by label.
TEMPLATES = {
    "mit-notice": [
        "released under the<<beginOptional>> terms of the<<endOptional>> mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this<<var;words=6>> and associated"
        " documentation files the software to deal in the software without restriction",
    ],
    "apache-2-notice": [
        "licensed under the apache license version 2 0<<beginOptional>> the license<<endOptional>>",
    ],
    "cc-by-nc-4-notice": [
        "licensed under<<beginOptional>> a<<endOptional>><<beginOptional>> the<<endOptional>> cc by nc 4 0",
        "licensed under<<beginOptional>> a<<endOptional>><<beginOptional>> the<<endOptional>> creative commons attribution"
        " noncommercial 4 0 international<<beginOptional>> public<<endOptional>> license",
    ],
    "gpl-3-notice": [
        "licensed under the<<beginOptional>> terms of the<<endOptional>> gnu general public license version 3",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free"
        " software foundation either version 3 of the license",
    ],
    "bsd-notice": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
    ],
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>")


@dataclass
class Automaton:
    """States of a template: words lead from one to the next, free steps skip."""

    label: str
    words: list[dict[int, int]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    #: States that any word leads on from.
    wild: dict[int, int] = field(default_factory=dict)
    mandatory: set[int] = field(default_factory=set)

    def _state(self) -> int:
        self.words.append({})
        self.skips.append([])
        return len(self.words) - 1

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        made, state, opened, at = cls(label), 0, [], 0
        for mark in [*_MARKUP.finditer(template), None]:
            text = template[at : mark.start() if mark else None].split()
            for word in hash_phrase(text).tolist() if text else []:
                after = made._state()
                made.words[state][word] = after
                state = after
                if not opened:
                    made.mandatory.add(word)
            if mark is None:
                return made
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(state)
            elif mark[1] == "endOptional":
                after = made._state()
                made.skips[state].append(after)
                made.skips[opened.pop()].append(after)
                state = after
            else:
                passed = [state]
                for _ in range(int(mark[2])):
                    made.wild[passed[-1]] = made._state()
                    passed.append(made.wild[passed[-1]])
                state = made._state()
                for one in passed:
                    made.skips[one].append(state)
        return made

    def _closure(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def first_words(self) -> set[int]:
        """Words that a notice can begin with."""
        return {word for state in self._closure({0}) for word in self.words[state]}

    def accepts(self, words: list[int], at: int) -> bool:
        """Whether a notice begins at word ``at``."""
        states, end = self._closure({0}), len(self.words) - 1
        while end not in states:
            if at == len(words) or not states:
                return False
            word = words[at]
            after = {self.words[s][word] for s in states if word in self.words[s]}
            states = self._closure(after | {self.wild[s] for s in states if s in self.wild})
            at += 1
        return True


def _places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Places in the slice where the words of ``phrase`` stand in one text in order."""
    h = words.hashes
    at = np.flatnonzero(h == phrase[0])
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    at = at[at + len(phrase) <= words.bounds[doc + 1]]
    for k in range(1, len(phrase)):
        at = at[h[at + k] == phrase[k]]
    return at


COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None
) -> DataFrame:
    """Licence statements of each document ``(doc_id, text)``.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, with A-Z taken as a-z. Returns ``doc_id``, ``n_words``, ``n_base``
    (places where a phrase stands), ``first_word`` and ``last_word`` (the
    smallest and largest of these places, words counted from 0; null without
    any), ``base_labels`` (labels of the phrases found), ``labels`` (those and
    the labels of templates that match; both sorted and comma-joined, empty
    without any) and ``score``: 1 if a whole notice matches, 0.5 if only a
    phrase is there, else 0. A null text is empty. Every row of ``docs`` gives
    one row; its other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    known = [(hash_phrase(phrase.split()), label) for phrase, label in phrases.items()]
    automata = [Automaton.compile(label, text) for label, texts in templates.items() for text in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                part = batch.slice(first, last - first)
                words = hash_words(part["text"], letters_and_digits())
                yield _rows(part["doc_id"], words, known, automata)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, COLUMNS)


def _rows(doc_ids: pa.Array, words: Words, phrases: list[tuple[np.ndarray, str]], automata: list[Automaton]) -> pa.RecordBatch:
    n = len(doc_ids)
    count, base, notices = np.zeros(n, dtype=np.int64), [set() for _ in range(n)], [set() for _ in range(n)]
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    for phrase, label in phrases:
        at = _places(words, phrase)
        doc = np.searchsorted(words.bounds, at, side="right") - 1
        np.add.at(count, doc, 1)
        np.minimum.at(low, doc, at - words.bounds[doc])
        np.maximum.at(high, doc, at - words.bounds[doc])
        for k in set(doc.tolist()):
            base[k].add(label)
    for k, automaton in _candidates(words, automata):
        own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
        starts = np.flatnonzero(np.isin(own, np.array(list(automaton.first_words()), dtype=np.uint64)))
        own = own.tolist()
        if any(automaton.accepts(own, at) for at in starts.tolist()):
            notices[k].add(automaton.label)
    none = count == 0
    return pa.RecordBatch.from_arrays(
        [
            doc_ids,
            pa.array(words.counts),
            pa.array(count),
            pa.array(low, mask=none),
            pa.array(high, mask=none),
            pa.array([",".join(sorted(found)) for found in base], pa.string()),
            pa.array([",".join(sorted(a | b)) for a, b in zip(base, notices, strict=True)], pa.string()),
            pa.array([1.0 if b else 0.5 if a else 0.0 for a, b in zip(base, notices, strict=True)], pa.float64()),
        ],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    )


def _candidates(words: Words, automata: list[Automaton]) -> Iterator[tuple[int, Automaton]]:
    """Texts that hold all mandatory words of an automaton."""
    wanted = np.unique(np.array([word for automaton in automata for word in automaton.mandatory], dtype=np.uint64))
    if not len(wanted) or not len(words.hashes):
        return
    row = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
    at = np.flatnonzero(wanted[row] == words.hashes)
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    there = np.zeros((len(words.counts), len(wanted)), dtype=bool)
    there[doc, row[at]] = True
    for automaton in automata:
        columns = np.searchsorted(wanted, np.array(list(automaton.mandatory), dtype=np.uint64))
        for k in np.flatnonzero(there[:, columns].all(axis=1)).tolist():
            yield k, automaton
