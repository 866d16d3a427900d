"""Stored tables as versioned Parquet folders on any Hadoop filesystem.

A table ``NAME`` lives under ``ROOT/NAME/v=N``. A write goes to a staging
folder first and is renamed to the next version only when it holds rows, so
readers never see a half-written table, a table is never overwritten while
it is read, and an empty result leaves the previous version current.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargegrid.sources.feeds import CSV_OPTIONS

_VERSION = re.compile(r"^v=(\d+)$")


@dataclass
class WriteResult:
    """Outcome of a write: its rows, read back, and the current version's path."""

    frame: DataFrame
    rows: int
    path: str | None
    written: bool


class Store:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        folder = self._Path(self._table_dir(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if m and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self._table_dir(name)}/v={versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, fmt: str = "parquet") -> DataFrame | None:
        path = self.current_path(name)
        return self._reader(fmt)(path) if path else None

    def _reader(self, fmt: str):
        if fmt == "csv":
            return self.spark.read.options(**CSV_OPTIONS).csv
        return self.spark.read.parquet

    def write(self, name: str, df: DataFrame, skip_empty: bool = True, fmt: str = "parquet") -> WriteResult:
        """Write ``df`` as the next version of ``name`` (Parquet, or CSV with a header).

        With ``skip_empty`` an empty result makes no new version, and the
        previous one stays current; the returned frame is empty all the same.
        """
        staging = f"{self._table_dir(name)}/_staging-{uuid.uuid4().hex}"
        if fmt == "csv":
            df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
        else:
            df.write.mode("errorifexists").parquet(staging)
        rows = self._reader(fmt)(staging).count()
        if rows == 0 and skip_empty:
            # The staging folder was made by this call; drop it.
            self._fs.delete(self._Path(staging), True)
            return WriteResult(self.spark.createDataFrame([], df.schema), 0, self.current_path(name), False)
        for _ in range(20):
            versions = self.versions(name)
            target = f"{self._table_dir(name)}/v={(versions[-1] + 1) if versions else 1}"
            # A concurrent writer may have taken this version; try the next one.
            if not self._fs.exists(self._Path(target)) and self._fs.rename(
                self._Path(staging), self._Path(target)
            ):
                break
        else:
            raise RuntimeError(f"could not publish a new version of {name}")
        return WriteResult(self._reader(fmt)(target), rows, target, True)
