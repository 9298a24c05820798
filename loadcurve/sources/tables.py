"""Stored tables as Parquet, and the landing zone of raw publisher files.

Tables are read by name from a folder holding ``<name>.parquet``; column
pruning and filters reach the Parquet scan because everything downstream is a
lazy DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.session import prepare

DEMAND_COLUMNS = [
    "area_id",
    "ts",
    "source",
    "demand_mw",
    "solar_mw",
    "wind_mw",
    "wind_solar_mw",
    "supply_total_mw",
]
MEASURE_COLUMNS = ["demand_mw", "solar_mw", "wind_mw", "wind_solar_mw", "supply_total_mw"]
WEATHER_COLUMNS = [
    "area_id",
    "ts",
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
]
WEATHER_MEASURES = WEATHER_COLUMNS[2:]

# Feeds of the landing zone, named by the first folder under it.
FEEDS = ("monthly", "daily", "weather", "registry")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """The ``landed_files`` table, optionally limited to one feed.

    Each row is one raw file: ``path, feed, modified_at, length, content``.
    """
    files = read_table(spark, folder, "landed_files")
    files = files if feed is None else files.where(F.col("feed") == feed)
    return spread_files(files)


def spread_files(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster by path.

    Parsing a file costs far more than moving it, and a table of files stored
    in few row groups would otherwise be parsed by few tasks. The number of
    partitions is the session's number of shuffle partitions.
    """
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(partitions, "path")


def read_landing_directory(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing directory of raw files into the ``landed_files`` shape.

    ``root`` holds one folder per feed (``monthly/``, ``daily/``, ``weather/``,
    ``registry/``). Paths are reported relative to the parent of ``root`` so
    that ``area=<id>`` and the file names stay readable. Zero-byte files are
    not listed by the binary file source.
    """
    prepare(spark)
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return landed_shape(raw)


def landed_shape(raw: DataFrame) -> DataFrame:
    """Rows of the binary file source, batch or stream, in the ``landed_files`` shape."""
    rel = F.regexp_extract(F.col("path"), r"([^/]+/(monthly|daily|weather|registry)/.*)$", 1)
    return raw.select(
        F.when(rel != "", rel).otherwise(F.col("path")).alias("path"),
        F.regexp_extract(F.col("path"), r"/(monthly|daily|weather|registry)/", 1).alias("feed"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )
