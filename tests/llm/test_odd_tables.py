"""Null and repeated ids, very long texts and empty tables; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from chargegrid.llm import decontamination, languages, licenses, vectors
from chargegrid.llm.storage import open_folder
from tests.llm.samples import documents, sentence


def test_languages_of_null_ids_and_a_very_long_text(spark):
    rng = random.Random(31)
    spoken = ["en", "fr"] * 60
    made = [*(sentence(rng, 30, language) for language in spoken), sentence(rng, 150_000, "fr"), sentence(rng, 40)]
    lang = F.when(F.col("doc_id") < 120, F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr"))
    docs = documents(spark, made, [*range(120), 120, None]).withColumn("lang", lang)
    rows = {row.doc_id: row for row in languages.identify_languages(docs.unionByName(docs.where("doc_id is null"))).collect()}
    assert len(rows) == 122 and rows[120].lang_pred == "fr" and rows[None].lang_pred == "en"


def test_licenses_of_null_and_repeated_ids(spark):
    made = ["under the MIT license", "under the MIT license", "no words on that", None]
    docs = documents(spark, made, [None, 5, 5, None])
    rows = sorted(((row.doc_id, row.base_labels) for row in licenses.scan_licenses(docs).collect()), key=str)
    assert rows == [(5, ""), (5, "mit"), (None, ""), (None, "mit")]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_leaks_in_null_ids_and_repetitive_texts(spark):
    rng = random.Random(32)
    item = sentence(rng, 30)
    items = spark.createDataFrame([(1, item), (2, "word " * 40)], "item_id long, text string")
    docs = documents(spark, [item, item, "word " * 4_000, sentence(rng, 100_000)], [None, 3, 4, 5])
    found = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(docs, items).collect()}
    assert found == {(None, 1), (3, 1), (4, 2)}
    assert [row.doc_id for row in decontamination.remove_leaks(docs, items).collect()] == [5]


def test_vectors_of_null_ids_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (None, [-1.0, 0.0], 0), (3, None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vectors.near_vectors(table).collect()
    assert len(found) == 5
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found if row.vec_id} == {
        1: (1, 1, True), 2: (0, 2, True), 3: (0, 3, True),
    }
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_pipeline_of_an_empty_table(spark, odd, tmp_path):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_addresses_of_shared_folders():
    # A made-up bucket; naming its region keeps the network out of it.
    assert open_folder("s3a://bucket/tokens?region=eu-west-1")[1] == "bucket/tokens"
    assert open_folder("/data/tokens")[1] == open_folder("file:/data/tokens")[1] == "/data/tokens"
