"""Validation of the status logs: rejected and suspect rows by kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_arrival_order(log: DataFrame) -> DataFrame:
    """Tag rows with their file and row position, the order they arrived in.

    Uses the Parquet scan's hidden ``_metadata`` columns, so the order is
    exact whatever the number of files and splits; apply it on the scan.
    """
    return log.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_arrival")
    )


def late_flags(rows: DataFrame, key: str, ts: str, block_rows: int = 1 << 20) -> DataFrame:
    """Flag rows whose readable time is older than an earlier row of the same key.

    "Earlier" is arrival order (file, then row position). A key can hold a
    large share of the log, so the running maximum is taken inside (key,
    file, block of rows) windows, and only one summary row per block is
    windowed per key to carry the maximum of earlier blocks.
    """
    rows = rows.withColumn("_block", F.floor(F.col("_arrival") / block_rows))
    in_block = Window.partitionBy(key, "_file", "_block").orderBy("_arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_prior_in_block", F.max(ts).over(in_block))
    blocks = rows.groupBy(key, "_file", "_block").agg(F.max(ts).alias("_block_max"))
    per_key = Window.partitionBy(key).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_block_max").over(per_key)).drop("_block_max")
    rows = rows.join(blocks, [key, "_file", "_block"], "left")
    prior = F.greatest(F.col("_prior_in_block"), F.col("_carry"))
    return rows.withColumn("late", F.coalesce(F.col(ts) < prior, F.lit(False))).drop(
        "_block", "_prior_in_block", "_carry"
    )


def log_issues(
    log: DataFrame,
    known_ids: DataFrame,
    key: str,
    ts: str,
    status: str,
    raw_columns: list[str],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Per-issue row counts of one log, and the rows to quarantine.

    ``log`` carries ``_arrival`` (see :func:`with_arrival_order`) and the
    parsed instant ``ts``; ``known_ids`` has one column ``key`` of the feed's
    ids. Issues: ``bad_time``, ``null_status``, ``unknown_point``, ``repeat``
    (a row seen n times counts n - 1) and ``late``.
    """
    known = known_ids.where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = late_flags(log, key, ts).join(known, key, "left")
    rows = rows.withColumn("bad_time", F.col(ts).isNull()).withColumn(
        "unknown_point", F.col("_known").isNull()
    ).withColumn("null_status", F.col(status).isNull())
    counts = rows.agg(
        F.count_if("bad_time").alias("bad_time"),
        F.count_if("null_status").alias("null_status"),
        F.count_if("unknown_point").alias("unknown_point"),
        F.count_if("late").alias("late"),
    )
    repeats = log.groupBy(*raw_columns).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
        F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("repeat")
    )
    issues = ["bad_time", "null_status", "unknown_point", "late"]
    tall = counts.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("rows")) for i in issues]))
    ).unionByName(repeats.select(F.lit("repeat").alias("issue"), F.col("repeat").alias("rows")))
    report = tall.where(F.col("rows") >= 1).select(F.lit(name).alias("log"), "issue", "rows")
    quarantine = rows.where(F.col("bad_time") | F.col("unknown_point")).select(
        F.lit(name).alias("log"),
        *raw_columns,
        F.when(F.col("bad_time"), "bad_time").otherwise("unknown_point").alias("reason"),
    )
    return report, quarantine
