"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A key's shard follows from the key and the number of shards alone, without a
table of ranges. When shards are appended, a row either stays where it is or
moves to one of the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.numbering import number_within


def jump_shards(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (0 to ``shards - 1``) and ``grown``, the shard with one more.

    A key jumps upwards: from shard ``b`` to ``floor((b + 1) / u)`` with ``u``
    uniform in (0, 1], drawn from the key and ``b``. Its shard is the last
    place below the number of shards. The draws do not depend on that number,
    so appending a shard changes only the keys whose next place is the new one.
    """
    if shards < 1:
        raise ValueError("there must be one shard at least")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1
        above = F.floor((state["next"] + 1) * (float(1 << 53) / draw.cast("double")))
        return F.when(
            state["next"] < shards,
            F.struct(state["next"].alias("shard"), F.least(above, F.lit(1 << 40)).cast("long").alias("next")),
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        start,
        jump,
        lambda end: F.struct(
            end["shard"].cast("int").alias("shard"),
            F.when(end["next"] == shards, F.lit(shards)).otherwise(end["shard"]).cast("int").alias("grown"),
        ),
    )


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents ``(doc_id, text)`` into ``shards`` shards by ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for its
    record), ``text_crc32``, ``law`` (``key``: the id and the number of shards
    decide), ``shard``, ``slot`` (place in the shard, gapless from 0) and
    ``grown_shard`` (the shard if there were one more). A null text is empty.
    Rows with equal ids, null ids too, share a shard and have slots of their
    own. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shards(F.col("doc_id"), shards).alias("place"),
    ).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "place.shard", F.col("place.grown").alias("grown_shard"))
    numbered = number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write ``docs`` with all columns as Parquet, one folder ``shard=N`` a shard."""
    docs.withColumn("shard", jump_shards(F.col("doc_id"), shards)["shard"]).write.partitionBy("shard").parquet(path)
