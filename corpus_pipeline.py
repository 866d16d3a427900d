"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.llm.decontamination import remove_leaks
from chargegrid.llm.languages import keep_identified
from chargegrid.llm.lines import remove_lines, repeated_lines
from chargegrid.llm.near_copies import near_copies
from chargegrid.llm.packing import pack_documents
from chargegrid.llm.row_ids import with_given_ids, with_own_ids
from chargegrid.llm.storage import materialise


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus."""
    return keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, word for word or nearly."""
    rows = with_own_ids(docs)
    return with_given_ids(remove_lines(rows, repeated_lines(rows)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = with_own_ids(docs)
    return with_given_ids(rows.join(near_copies(rows).where("kept").select("doc_id"), "doc_id", "left_semi"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return remove_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents left in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("identify language", identify_language),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
