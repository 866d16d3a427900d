"""Languages, licences, benchmark leaks and the whole pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from chargegrid.llm import decontamination, languages, licenses
from tests.llm.samples import ODD_TEXTS, documents, sentence, words


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    spoken = [rng.choice(["en", "fr"]) for _ in range(300)]
    texts = [sentence(rng, rng.choice([8, 40]), language) for language in spoken]
    texts += [*ODD_TEXTS, f"{sentence(rng, 60)} {sentence(rng, 40, 'fr')}"]
    known = dict(enumerate(spoken))
    language = F.element_at(F.from_json(F.lit(str({str(k): v for k, v in known.items()})), "map<string,string>"), F.col("doc_id").cast("string"))
    return documents(spark, texts).withColumn("lang", language), known


def test_languages_of_held_out_documents(labelled):
    docs, known = labelled
    rows = {row.doc_id: row for row in languages.identify_languages(docs).collect()}
    assert len(rows) == docs.count()
    kept_out = [k for k in known if rows[k].held_out]
    assert 40 < len(kept_out) < 120
    assert sum(rows[k].lang_pred == known[k] for k in kept_out) >= 0.97 * len(kept_out)
    for k in range(300, 304):
        assert (rows[k].lang_pred, rows[k].score) == ("und", 0.0)
    assert rows[304].lang_pred != "und" and rows[305].lang_pred != "und"
    mixed = rows[max(rows)]
    assert (mixed.lang_pred, mixed.languages) == ("en", "en,fr") and 0.5 < mixed.score < 0.7


def test_languages_without_training_rows(spark):
    docs = documents(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in languages.identify_languages(docs).collect()} == {"und"}
    assert [row.doc_id for row in languages.keep_identified(docs).collect()] == [0]
    assert languages.identify_languages(docs.limit(0)).count() == 0


def test_texts_in_several_languages_stay(spark):
    rng = random.Random(14)
    # Made-up languages, each with letters of its own, and made-up noise.
    letters = ["abcde", "fghij", "klmno", "pqrst"]

    def text(own: str, n: int) -> str:
        return " ".join("".join(rng.choices([own[:2], own[1:4], own[3:]], k=3)) for _ in range(n))

    spoken = [k % 4 for k in range(200)]
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=7)) for _ in range(90))
    made = [*(text(letters[k], 100) for k in spoken), " ".join(text(own, 30) for own in letters), text(letters[0], 8), noise]
    docs = documents(spark, made)
    labels = F.when(F.col("doc_id") < 200, F.concat(F.lit("l"), (F.col("doc_id") % 4).cast("string")))
    kept = {row.doc_id for row in languages.keep_identified(docs.withColumn("lang", labels)).collect()}
    assert kept == set(range(202))


def test_license_phrases_and_templates(spark):
    rng = random.Random(10)
    filler = sentence(rng, 30)
    made = [
        "Released under the MIT License.",
        f"{filler} Released under the terms of the MIT license, under the mit-license",
        "released under the MIT",
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2",
        "Licensed under CC BY-NC 4.0. CC by NC",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine piece of software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to all",
        *ODD_TEXTS,
        f"{filler * 300} under the mit license",
    ]
    rows = {row.doc_id: row for row in licenses.scan_licenses(documents(spark, made)).collect()}
    for k, text in enumerate(made):
        own = words(text, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            n = len(phrase.split())
            at = [i for i in range(len(own)) if own[i : i + n] == phrase.split()]
            places += at
            labels |= {label} if at else set()
        expected = (len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert tuple(rows[k])[1:6] == expected
    assert [rows[k].labels for k in range(8)] == [
        "mit,mit-notice", "mit,mit-notice", "", "apache-2,apache-2-notice", "apache-2", "cc-by-nc,cc-by-nc-4-notice", "mit-notice", "",
    ]
    assert [rows[k].score for k in (0, 2, 4)] == [1.0, 0.0, 0.5]


def test_leaks_in_any_order(spark):
    rng = random.Random(11)
    parts = [sentence(rng, 12) for _ in range(4)]
    items = spark.createDataFrame(
        [(1, " ".join(parts)), (2, sentence(rng, 30)), (3, None), (4, ""), (5, "the and")], "item_id long, text string"
    )
    filler = sentence(rng, 100)
    made = [
        f"{filler} {' '.join(parts)} {filler}",
        f"{parts[3]} {filler} {parts[1].upper()} {parts[0]}, {parts[2]}",
        f"{filler} {parts[0]}",
        "the and",
        *ODD_TEXTS,
    ]
    docs = documents(spark, made)
    rows = {row.doc_id: row for row in decontamination.find_leaks(docs, items).collect()}
    assert {(row.doc_id, row.item_id) for row in rows.values()} == {(0, 1), (1, 1)}
    assert rows[0].coverage == 1.0 and [tile.words for tile in rows[0].tiles] == [48]
    assert rows[1].coverage > 0.95 and len(rows[1].tiles) >= 3
    clean = decontamination.remove_leaks(docs, items)
    assert clean.columns == docs.columns and {row.doc_id for row in clean.collect()} == set(range(2, len(made)))
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_tiles_do_not_overlap():
    # A document that repeats a passage of the item: each item word is covered once.
    places = [(k, k) for k in range(4)] + [(k + 20, k) for k in range(8)]
    doc, item = (np.array(side) for side in zip(*places, strict=True))
    assert decontamination.tiles(doc, item) == [(20, 0, 12)]


def test_pipeline_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == before, name
    packed = corpus_pipeline.run(spark, odd)
    ids = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert 0.7 * docs.count() < len(ids) < docs.count()


def test_lines_of_rows_that_share_an_id(spark):
    made = ["a line that is in two texts\nfirst", "second\na line that is in two texts", "third\nits own clean line of text", "third\nits own clean line of text"]
    for ids in ([None] * 4, [7] * 4):
        docs = documents(spark, made, ids)
        after = corpus_pipeline.drop_repeated_lines(spark, docs, "")
        assert after.columns == docs.columns
        rows = after.collect()
        assert len(rows) == 3 and {row.doc_id for row in rows} == set(ids)
        left = [line for row in rows for line in row.text.split("\n")]
        assert sorted(left) == sorted({line for text in made for line in text.split("\n")})


def test_near_copies_among_rows_that_share_an_id(spark):
    rng = random.Random(13)
    text, other = sentence(rng, 100), sentence(rng, 100)
    made = [text, text, f"{text} more", other, f"{other} more"]
    for ids in ([None] * 5, [7] * 5, [7, 7, None, None, 8]):
        docs = documents(spark, made, ids)
        after = corpus_pipeline.drop_near_copies(spark, docs, "")
        assert after.columns == docs.columns
        assert sorted(row.text.removesuffix(" more") for row in after.collect()) == sorted([text, other])
