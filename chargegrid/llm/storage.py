"""Intermediate tables and files in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chargegrid.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps start from the files: lost executors cost no recomputation
    of what came before. ``codec`` compresses the files, by default with the session's.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the place in it, for files that tasks read and write by themselves.

    Paths are those that Spark takes: local ones, and ``file``, ``hdfs``, ``gs``,
    ``abfs``, ``abfss`` and ``s3a`` addresses, the last under the name that PyArrow has for it.
    """
    scheme, colon, place = path.partition("://")
    return fs.FileSystem.from_uri(f"s3://{place}" if colon and scheme == "s3a" else path)
