"""Landed feed files: CSV feeds, JSON pages, GeoJSON zones, cache fallback, CSV sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.schemas import ENERGY_RESULT

# Separators of the landed CSV feeds: the city and vehicle feeds use ';',
# the national feeds ','.
CSV_SEPARATORS = {"city": ";", "city_status": ";", "vehicles": ";", "national": ",", "national_status": ",", "population": ","}

# How CSV files are written and read, so that quotes, separators and newlines
# and outer white space in a value come back as they were.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Time columns renamed to ``snapshot_at`` on read.
SNAPSHOT_COLUMNS = ("last_updated", "horodatage")


def scan_csv_feed(spark: SparkSession, path: str, feed: str, schema: T.StructType) -> DataFrame:
    """Read a landed CSV feed with a header, typed by ``schema``.

    Columns are found by their header name, in any order; one that the file
    lacks is NULL. They are read as text and cast with ``try_cast``, so one
    bad value becomes NULL instead of failing the job. Quoted fields may hold
    newlines (``multiLine``), which makes each file one task: convert large
    feeds to Parquet once. A leading UTF-8 byte-order mark is accepted, and
    empty text is NULL.
    """
    sep = CSV_SEPARATORS.get(feed, ",")
    raw = spark.read.options(**CSV_OPTIONS, sep=sep, encoding="UTF-8").csv(path)
    named = {name.strip("﻿ "): raw[f"`{name}`"] for name in raw.columns}
    cols = []
    for f in schema.fields:
        c = F.nullif(named.get(f.name, F.lit(None).cast("string")), F.lit(""))
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        name = "snapshot_at" if f.name in SNAPSHOT_COLUMNS else f.name
        cols.append(c.alias(name))
    return raw.select(*cols)


def scan_json_pages(spark: SparkSession, path: str, year: int, department: str = "75") -> DataFrame:
    """Flatten landed ``{total, results[]}`` energy pages to one row per result.

    Pages of other years or departments are filtered before the explode.
    """
    page = T.StructType(
        [
            T.StructField("annee", T.IntegerType()),
            T.StructField("code_departement", T.StringType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("total", T.LongType()),
            T.StructField("results", T.ArrayType(ENERGY_RESULT)),
        ]
    )
    pages = spark.read.schema(page).json(path)
    chosen = pages.where((F.col("annee") == year) & (F.col("code_departement") == department))
    return chosen.select(F.inline("results"))


def scan_geojson_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection as district-zone rows.

    One row per feature with ``feature_index`` (file order), ``properties``
    and ``geometry`` whose ``coordinates`` stay as JSON text, the form
    :func:`chargegrid.operators.spatial.load_zones` parses.
    """
    feature = T.StructType(
        [
            T.StructField(
                "properties",
                T.StructType(
                    [
                        T.StructField("c_ar", T.IntegerType()),
                        T.StructField("l_ar", T.StringType()),
                        T.StructField("surface_m2", T.DoubleType()),
                    ]
                ),
            ),
            T.StructField(
                "geometry",
                T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
            ),
        ]
    )
    doc = T.StructType([T.StructField("features", T.ArrayType(feature))])
    raw = spark.read.option("multiLine", True).schema(doc).json(path)
    return raw.select(F.posexplode("features").alias("feature_index", "f")).select(
        F.col("feature_index").cast("int").alias("feature_index"), "f.properties", "f.geometry"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_with_fallback(
    spark: SparkSession, paths: Sequence[str], reader, force_live: bool = False
) -> tuple[DataFrame, str]:
    """Read the first existing path of ``paths`` (cached copies first, live last).

    ``force_live`` skips the cached copies and reads the last (live) path.
    ``reader`` is a function ``(spark, path) -> DataFrame``. Returns the
    frame and the path it came from.
    """
    candidates = [paths[-1]] if force_live else list(paths)
    for path in candidates:
        if path_exists(spark, path):
            return reader(spark, path), path
    raise FileNotFoundError(f"none of {list(candidates)} exists")


def sink_csv(df: DataFrame, path: str, feed: str = "") -> None:
    """Publish a table as CSV files with a header row into a new folder, separated as ``feed`` is."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, sep=CSV_SEPARATORS.get(feed, ",")).csv(path)
