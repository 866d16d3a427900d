"""Ids that tell all rows of a table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.groups import small_side
from chargegrid.llm.storage import materialise

_GIVEN = "_given_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` for each row that no other row has.

    An id that a single row has stays. Rows without an id, and rows that share
    one, get a negative one made from id and text; of rows equal in both, one
    is left. :func:`with_given_ids` puts the ids back.
    """
    rows = docs.withColumn(_GIVEN, F.col("doc_id")).withColumn("doc_id", F.col("doc_id").cast("long"))
    counts = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    shared = materialise(counts.where("_id is null or _rows > 1").select("_id"), "shared-ids")
    if shared.isEmpty():
        return rows
    shared = small_side(shared)
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    made = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    others = rows.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("doc_id", made)
    return rows.join(shared, same, "left_anti").unionByName(materialise(others, "rows-of-shared-ids"))


def with_given_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with the ids they had before :func:`with_own_ids`."""
    names = [name for name in rows.columns if name != _GIVEN]
    return rows.select(*[rows[_GIVEN].alias(name) if name == "doc_id" else rows[name] for name in names])
