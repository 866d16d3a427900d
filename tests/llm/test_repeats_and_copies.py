"""Repeated lines and passages, near copies of texts and vectors, against brute force."""

from __future__ import annotations

import bisect
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.llm import groups, lines, near_copies, repeats, vectors
from tests.llm.samples import ODD_TEXTS, documents, edited, sentence, words
from tests.llm.samples import groups as components

WORD = r"[A-Za-z0-9\x80-\U0010ffff]+"


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(5)
    base = sentence(rng, 120)
    near = [edited(rng, base, rng.choice([0.01, 0.02, 0.05, 0.1])) for _ in range(60)]
    other = [sentence(rng, rng.choice([2, 6, 30, 200])) for _ in range(60)]
    return [*ODD_TEXTS, *near, *other, *(edited(rng, text, 0.02) for text in other), " ".join(other * 3)]


def jaccard_pairs(sets: dict) -> list[tuple]:
    ids = sorted(sets)
    return [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("blocks", [False, True])
def test_near_copies_equal_brute_force(spark, texts, monkeypatch, blocks):
    if blocks:  # groups in several blocks each
        monkeypatch.setattr(near_copies, "LIST_ROWS", 7)
        monkeypatch.setattr(near_copies, "SET_SHINGLES", 900)
    sets = {}
    for k, text in enumerate(texts):
        own = words(text, "[^\x20\x09-\x0d]+")
        sets[k] = {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    label = components(list(sets), jaccard_pairs(sets))
    rows = near_copies.near_copies(documents(spark, texts), size=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row) == (row.doc_id, len(sets[row.doc_id]), label[row.doc_id], label[row.doc_id] == row.doc_id)


def test_near_copies_of_null_and_repeated_ids(spark):
    text = "one two three four five six"
    docs = documents(spark, [text, text, text, "another text of seven words in all", None], [4, 4, None, None, 9])
    rows = sorted(near_copies.near_copies(docs).collect(), key=str)
    assert sorted((str(row.doc_id), str(row.component_id), row.kept) for row in rows) == [
        ("4", "4", True),
        ("4", "4", True),
        ("9", "9", True),
        ("None", "4", False),
        ("None", "None", True),
    ]
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(spark, texts):
    rng = random.Random(6)
    plain = [text for text in texts if text and len(text) > 20]
    made = ["\n".join(edited(rng, line, 0.05) for line in rng.choices(plain, k=rng.randint(1, 5))) for _ in range(60)]
    few = ["yes", "Yes yes", "no more words", "a b c d", "a b c d e", "a b c", "ha ha ha ha ha ha"]
    made = [*ODD_TEXTS, *made, "\n".join(few), "\n\n".join(reversed(few))]
    sets = {
        (k, n): set(line.lower().split())
        for k, text in enumerate(made)
        for n, line in enumerate((text or "").split("\n"))
    }
    later = {b for _, b in jaccard_pairs(sets)}
    docs = documents(spark, made)
    found = lines.repeated_lines(docs)
    rows = found.collect()
    assert {(row.doc_id, row.line) for row in rows} == later and len(rows) == len(later)
    assert all((row.first_doc_id, row.first_line) < (row.doc_id, row.line) and row.similarity >= 0.8 for row in rows)
    left = {row.doc_id: row.text for row in lines.remove_lines(docs, found).collect()}
    for k, text in enumerate(made):
        kept = [line for n, line in enumerate((text or "").split("\n")) if (k, n) not in later]
        if any(key[0] == k for key in later):
            assert left.get(k, "").strip() == "\n".join(kept).strip()
        else:
            assert left[k] == text


@pytest.mark.parametrize("crowded", [False, True])
def test_all_links_between_similar_lines_are_counted(spark, monkeypatch, crowded):
    if crowded:  # likely matches are linked first, and groups have several blocks
        monkeypatch.setattr(lines, "CROWDED", 5)
        monkeypatch.setattr(lines, "BLOCK_WORDS", 150)
    rng = random.Random(31)
    bases = [sentence(rng, n) for n in (5, 9, 20, 40, 150)]
    made = ["\n".join(edited(rng, rng.choice(bases), rng.choice([0, 0.05, 0.12])) for _ in range(rng.randint(1, 5))) for _ in range(70)]
    made += [None, "", "yes\n\nYes", "a b c d\na b c d e\nb c d e f a"]
    sets = {(k, n): set(line.lower().split()) for k, text in enumerate(made) if text is not None for n, line in enumerate(text.split("\n"))}
    links = jaccard_pairs(sets)
    label = components(list(sets), links)
    partners = {place: [] for place in sets}
    for a, b in links:
        partners[a].append(b)
        partners[b].append(a)
    rows = lines.similar_lines(documents(spark, made)).collect()
    assert len(rows) == len(sets)
    for row in rows:
        place = row.doc_id, row.line
        first = min([other for other in partners[place] if other < place], default=(None, None))
        assert (row.n_links, row.group_doc_id, row.group_line) == (len(partners[place]), *label[place])
        assert (row.first_doc_id, row.first_line) == first
        if first[1] is not None:
            assert row.similarity == pytest.approx(len(sets[place] & sets[first]) / len(sets[place] | sets[first]))


def test_lines_meet_on_a_rare_word_only_if_their_sizes_allow_a_link(spark):
    prefix = {n: list(range(n // 5 + 1)) for n in range(4, 200)}
    rows = [(n, None, n, 0, 0, words) for n, words in prefix.items()]
    sets = spark.createDataFrame(rows, "id long, part long, n int, bits long, bits_2 long, prefix array<int>")
    keys = {n: set() for n in prefix}
    for row in lines._entries(sets).collect():
        keys[row.id].add(row.key)
    for a, b in itertools.combinations(prefix, 2):
        if 5 * a >= 4 * b:
            assert keys[a] & keys[b]
        elif b > 2.5 * a:
            assert not keys[a] & keys[b]


def test_repeated_lines_of_null_ids_and_empty_table(spark):
    line = "five words in one line"
    docs = documents(spark, [line, line, f"{line}\nnew"], [None, 3, 5])
    rows = sorted(lines.repeated_lines(docs).collect(), key=str)
    assert [(row.doc_id, row.line, row.first_doc_id) for row in rows] == [(3, 0, None), (5, 0, None)]
    assert {row.doc_id: row.text for row in lines.remove_lines(docs, lines.repeated_lines(docs)).collect()} == {None: line, 5: "new"}
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_have_their_places(spark):
    rng = random.Random(7)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    own = [sentence(rng, 50) for _ in range(4)]
    made = [f"{own[0]} {passage}", f"É {own[1][:-1]} {passage.upper()} {own[2]}", own[3], None, "", "Short. Short. Short."]
    docs = documents(spark, made)
    found = repeats.repeated_passages(docs, min_words=8)
    rows = found.collect()
    assert {row.doc_id for row in rows} == {1} and {row.first_doc_id for row in rows} == {0}
    assert sum(row.n_words for row in rows) >= 48
    for row in rows:
        later, first = made[1][row.start :][: row.length], made[0][row.first_start :][: row.length]
        assert later.lower() == first.lower()
    left = {row.doc_id: row.text for row in repeats.remove_passages(docs, found).collect()}
    assert left[0] == made[0] and own[2] in left[1] and len(left[1]) == len(made[1]) - sum(row.length for row in rows)
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def _passages_by_definition(texts: dict[int, str], min_words: int) -> set[tuple[int, int, int]]:
    """Document, start and length of each run of clauses that an earlier place has."""
    places: dict[tuple, list[tuple[int, int, int]]] = {}
    for doc, text in texts.items():
        clauses = re.split(r"(?<=[.!?,;:])(?=\s)|\n", text)
        ends = sorted({0, *itertools.accumulate(len(re.findall(WORD, clause)) for clause in clauses)})
        found = list(re.finditer(WORD, text))
        runs = {(a, ends[bisect.bisect_left(ends, a + min_words)]) for a in ends if ends[-1] - a >= min_words}
        runs |= {(ends[bisect.bisect_right(ends, b - min_words) - 1], b) for b in ends if b >= min_words}
        for a, b in sorted(runs):
            start, end = found[a].start(), found[b - 1].end()
            places.setdefault(tuple(word[0].lower() for word in found[a:b]), []).append((doc, start, end))
    later = set()
    for same in places.values():
        first = min(same)
        for doc, start, end in same:
            own = min(place for place in same if place[0] == doc)
            overlaps = start == own[1] or start < own[2]
            if doc != first[0] or not overlaps:
                later.add((doc, start, end - start))
    return later


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(21)
    clauses = [sentence(rng, rng.randint(1, 9))[:-1] for _ in range(40)]
    made = [" ".join(rng.choice(clauses) + rng.choice([".", ",", "!", ";", "\n", ".\n"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    # Passages pasted from one text into another, one text as a whole, and a long one twice.
    made += [f"{made[k][:300]} {made[k + 1][50:400]}" for k in range(0, 40, 2)] + [made[5]]
    made += [" ".join(sentence(rng, 11) for _ in range(3_000))] * 2
    for min_words in (3, repeats.MIN_WORDS):
        found = repeats.repeated_passages(documents(spark, made), min_words).collect()
        assert {(row.doc_id, row.start, row.length) for row in found} == _passages_by_definition(dict(enumerate(made)), min_words)


def test_common_sentences_and_notices_stay(spark):
    rng = random.Random(22)
    common = [sentence(rng, 9) for _ in range(3)] + ["Licensed under the Apache License, Version 2.0."]
    clean = ["\n".join(line for own in range(6) for line in (sentence(rng, 15), rng.choice(common))) for _ in range(40)]
    passage = " ".join(sentence(rng, 8) for _ in range(7))
    pasted = [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(5)]
    rows = repeats.repeated_passages(documents(spark, clean + pasted)).collect()
    assert {row.doc_id for row in rows} == {41, 42, 43, 44}


def test_repeated_passages_of_null_and_repeated_ids(spark):
    rng = random.Random(23)
    text = " ".join(sentence(rng, 10) for _ in range(4))
    docs = documents(spark, [text, text, text, None, None], [3, 3, None, None, 7])
    rows = repeats.repeated_passages(docs).collect()
    assert {(row.doc_id, row.first_doc_id) for row in rows} == {(3, None)}


def test_short_sentences_go_with_their_passage(spark):
    rng = random.Random(12)
    passage = "We came late. It rained. Nobody was there. So we left, wet and cold. Too bad."
    own = [sentence(rng, 20) for _ in range(5)]
    chant = "Row the boat now. Row the boat now. Row the boat now."
    made = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[4][:-1]} nobody was there. So we left, wet and cold.", chant, chant]
    docs = documents(spark, made)
    found = repeats.repeated_passages(docs, min_words=8)
    left = {row.doc_id: words(row.text, "[A-Za-z]+") for row in repeats.remove_passages(docs, found).collect()}
    assert left[0] == words(made[0], "[A-Za-z]+") and left[3] == words(chant, "[A-Za-z]+")
    assert left[1] == words(f"{own[2]} {own[3]}", "[A-Za-z]+") and left[4] == []
    assert left[2] == words(made[2], "[A-Za-z]+")


@pytest.mark.parametrize("blocks", [False, True])
def test_near_vectors_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(vectors, "BLOCK_ROWS", 9)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(centres[k % 6] + rng.normal(size=16) * rng.choice([0.02, 0.2, 2])).tolist() for k in range(200)]
    labels = [int(k) for k in rng.integers(0, 2, len(rows))]
    rows += [rows[0], rows[0], None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], rows[1], [], [1.0, 2.0], [2.0, 4.0]]
    labels += [labels[0], labels[0], 0, 0, 0, 0, None, 0, 0, 0]
    table = spark.createDataFrame(list(zip(range(len(rows)), rows, labels, strict=True)), "vec_id long, embedding array<float>, label int")
    got = {row.vec_id: row for row in vectors.near_vectors(table.withColumn("node", F.lit(1))).collect()}
    unit = {}
    for k, row in enumerate(rows):
        if row and labels[k] is not None and None not in row and np.isfinite(row).all() and np.any(row):
            numbers = np.array(row, dtype=np.float32).astype(float)
            unit[k] = numbers / np.linalg.norm(numbers)
    links = [
        (a, b) for a in unit for b in unit
        if a < b and labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= vectors.COSINE
    ]
    found = sum(row.n_links for row in got.values()) / 2
    assert len(got) == len(rows) and 0.9 * len(links) <= found <= len(links)
    label = components(list(range(len(rows))), links)
    assert sum(got[k].component_id == label[k] for k in label) >= 0.97 * len(rows)
    assert got[0].n_links >= 2 and got[200].component_id == got[0].component_id == got[201].component_id
    for k in range(202, 208):
        assert tuple(got[k]) == (k, 0, k, True)


def test_merge_labels_joins_chains():
    labels = groups.merge_labels(np.arange(8), np.array([3, 1, 6]), np.array([1, 5, 7]))
    assert labels.tolist() == [0, 1, 2, 1, 4, 1, 6, 6]
