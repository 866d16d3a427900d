"""Session helpers: a local session for tools and tests, shared folders."""

from __future__ import annotations

import hashlib
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Applications whose workers have this package.
_SHIPPED: set[str] = set()


def local_session(
    cores: int | str = "*", partitions: int = 8, warehouse: str | None = None, memory: str = "8g"
) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    On a cluster the session comes from the launcher; these settings only
    describe what the jobs are tuned for: adaptive execution on, UTC clock.
    ``warehouse`` sets the SQL warehouse folder, the default home of stored
    tables.
    """
    builder = SparkSession.builder
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    return (
        builder.master(f"local[{cores}]")
        .appName("chargegrid")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors share.

    The folder named by ``spark.checkpoint.dir`` wins. Only a local session
    may go without: it gets a folder under the SQL warehouse. On a cluster
    that could be a disk of the driver alone, so a missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package, for functions that run in them.

    The package is zipped once per Spark application and distributed with
    ``addPyFile``, so executors need only the third-party libraries.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(
        str(Path(tempfile.mkdtemp()) / package.name), "zip", root_dir=package.parent, base_dir=package.name
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def giving_back(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function``, after which Arrow returns the memory it no longer uses to the system.

    Python workers outlive their tasks. What they hold while they are idle is
    missing in later steps, which may need all of an executor's memory.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return apply


def map_in_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for a function of this package, whose workers give unused memory back."""
    ship_package(df.sparkSession)
    return df.mapInArrow(giving_back(function), schema)


def default_store(spark: SparkSession, data_dir: str) -> str:
    """Where tables made from ``data_dir`` are stored when the caller names no folder.

    Each data folder has its own place, so two data sets never mix.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return _join(spark.conf.get("spark.sql.warehouse.dir"), f"chargegrid/{source}")
