"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is split over as many buckets as there are shuffle partitions, by
    a hash of the ``order`` columns; rows are numbered within their bucket and
    get the counts of the buckets before it. So no task holds a whole group.
    ``df`` is read twice; its rows must not change in between.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_group", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    numbered = rows.withColumn("_place", place)
    match = (F.col(group).eqNullSafe(F.col("_group"))) & (F.col("_bucket") == F.col("_part"))
    return numbered.join(sizes, match).withColumn(name, (F.col("_before") + F.col("_place")).cast("long")).drop(
        "_bucket", "_group", "_part", "_before", "_place"
    )
