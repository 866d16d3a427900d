"""Streams over the city status log.

The log lands as Parquet files in a folder; each job reads it with
``readStream``, checkpoints its progress, and publishes its result as a new
version of a stored table per micro-batch, so readers never see a table
being rewritten and a replayed batch changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions import parse_instant, point_id_from_log_id
from chargegrid.schemas import CITY_STATUS
from chargegrid.sources import Store


def city_status_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The city status log files under ``folder`` as a stream (declared schema)."""
    reader = spark.readStream.schema(CITY_STATUS).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_dir(store: Store, name: str, source: str) -> str:
    """Folder of a stream's checkpoint, one per (job, source)."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{store.root}/_streams/{name}-{tag}"


def _newest(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.max(F.struct("snapshot_at", "status")).alias("_m")).select(
        key, F.col("_m.snapshot_at").alias("snapshot_at"), F.col("_m.status").alias("status")
    )


def run_latest_status(
    stream: DataFrame, store: Store, checkpoint: str, table: str = "latest_status", trigger_once: bool = True
):
    """Keep each point's newest status in ``table`` as log rows arrive.

    A streaming aggregate of ``max(struct(time, status))`` per log id keeps
    one row of state per point, so no watermark is needed: a late row
    changes the state only if it is newer. In update mode each batch emits
    the changed points, which replace their rows in a new table version.
    """
    rows = stream.select(
        "id_pdc", parse_instant("last_updated").alias("snapshot_at"), F.col("statut_pdc").alias("status")
    ).where(F.col("snapshot_at").isNotNull())
    agg = _newest(rows, "id_pdc")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "id_pdc", point_id_from_log_id("id_pdc").alias("point_id"), "snapshot_at", "status"
        )
        current = store.read(table)
        if current is not None:
            kept = current.join(changed.select("id_pdc"), "id_pdc", "left_anti")
            changed = kept.unionByName(changed)
        store.write(table, changed)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query


def run_refresh_points(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    table: str = "points_live",
    trigger_once: bool = True,
):
    """Apply each micro-batch's newest usable status per point to the stored points.

    The table must exist (seed it with the inventory and NULL ``status_at``).
    A point takes the batch's newest non-NULL status when it is later than
    the stored ``status_at``; ids are compared with ``*`` removed. Each
    batch writes a new version of the table; replaying a batch changes
    nothing, because only strictly newer statuses win.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            point_id_from_log_id("id_pdc").alias("point_id"),
            parse_instant("last_updated").alias("snapshot_at"),
            F.col("statut_pdc").alias("status"),
        ).where(F.col("snapshot_at").isNotNull() & F.col("status").isNotNull())
        newest = _newest(rows, "point_id").select(
            "point_id", F.col("snapshot_at").alias("_at"), F.col("status").alias("_s")
        )
        current = store.read(table)
        joined = current.join(newest, "point_id", "left")
        wins = F.col("_at").isNotNull() & (F.col("status_at").isNull() | (F.col("_at") > F.col("status_at")))
        updated = joined.select(
            *[F.when(wins, F.col("_s")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in current.columns if c != "status_at"],
            F.when(wins, F.col("_at")).otherwise(F.col("status_at")).alias("status_at"),
        ).select(*current.columns)
        store.write(table, updated)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query
