"""Demand and weather tables kept by area and month, which loads change in place.

A load rewrites only the area-months that it touches, in two steps. First their
new rows, merged with what is stored, are written to a staging folder; then the
staged area-months replace the stored ones. A load that stopped is run again
under its name: it goes on from a complete staging folder, and a load that was
finished changes nothing. Only one load may write to a store at a time.

The table has one folder a month, in which many areas share a file, as an area
has few rows a month. Files are only added: each write has a version, and
``scopes`` lists the area-months that it holds. An area-month consists of the
rows of its newest listed version. ``create_store`` on the rows of
``read_store`` makes a table without the replaced rows.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.writers import MONTH_COLUMN, month_key
from loadcurve.session import prepare, stored
from loadcurve.sources.tables import DEMAND_COLUMNS

_TYPES = {"area_id": "bigint", "ts": "timestamp_ntz", "source": "string", "version": "bigint"}


def _read(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All rows under ``path`` with their month."""
    schema = ", ".join(f"{c} {_TYPES.get(c, 'double')}" for c in columns)
    return spark.read.schema(f"{schema}, {MONTH_COLUMN} string").parquet(path)


def _by_month(rows: DataFrame) -> DataFrame:
    """Bring the rows of a month together, in as many tasks as their size asks for."""
    return rows.withColumn(MONTH_COLUMN, month_key("ts")).hint("rebalance", MONTH_COLUMN)


def _write(rows: DataFrame, path: str, mode: str) -> None:
    (
        rows.sortWithinPartitions(MONTH_COLUMN, "area_id", "ts")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def _scopes(spark: SparkSession, path: str) -> DataFrame:
    """The area-months that each version holds."""
    return spark.read.schema(f"area_id bigint, {MONTH_COLUMN} string, version bigint").parquet(f"{path}/scopes")


def _current(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The rows that count, with their month."""
    newest = _scopes(spark, path).groupBy("area_id", MONTH_COLUMN).agg(F.max("version").alias("version"))
    rows = _read(spark, f"{path}/table", [*columns, "version"])
    return rows.join(newest, ["area_id", MONTH_COLUMN, "version"], "left_semi").select(*columns, MONTH_COLUMN)


def _add(rows: DataFrame, path: str) -> None:
    """Add ``rows``, which have their month, as the newest version of all area-months that they hold."""
    spark = rows.sparkSession
    last = _scopes(spark, path).agg(F.max("version")).first()[0] if _reached(spark, f"{path}/scopes") else None
    # The lower half is random, so that rows of a write that stopped before it was listed never count.
    version = F.lit((((last or 0) >> 32) + 1 << 32) + random.getrandbits(32))
    _write(rows.withColumn("version", version), f"{path}/table", "append")
    written = _read(spark, f"{path}/table", ["area_id", "version"]).where(F.col("version") == version)
    written.select("area_id", MONTH_COLUMN, "version").distinct().write.mode("append").parquet(f"{path}/scopes")


def _reached(spark: SparkSession, mark: str) -> bool:
    name = spark._jvm.org.apache.hadoop.fs.Path(mark)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()).exists(name)


def _reach(spark: SparkSession, mark: str) -> None:
    """Note that a step is complete, as an empty folder."""
    name = spark._jvm.org.apache.hadoop.fs.Path(mark)
    name.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(name)


def create_store(rows: DataFrame, path: str) -> None:
    """Start a store at the new folder ``path`` with the distinct ``rows`` of a demand or weather table."""
    prepare(rows.sparkSession)
    _add(_by_month(rows.distinct()), path)


def read_store(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DEMAND_COLUMNS,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """The stored rows from ``start`` until before ``end``; the files of other months are not read."""
    prepare(spark)
    rows = _current(spark, path, columns)
    if start is not None:
        rows = rows.where((F.col(MONTH_COLUMN) >= f"{start:%Y-%m}") & (F.col("ts") >= F.lit(start).cast("timestamp_ntz")))
    if end is not None:
        rows = rows.where((F.col(MONTH_COLUMN) <= f"{end:%Y-%m}") & (F.col("ts") < F.lit(end).cast("timestamp_ntz")))
    return rows.select(*columns)


def _stage(
    spark: SparkSession, path: str, columns: Sequence[str], staged: str, touched: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    scopes = stored(touched.select("area_id", month_key("ts").alias(MONTH_COLUMN)).distinct(), "touched")
    months = [row[0] for row in scopes.select(MONTH_COLUMN).distinct().collect()]
    inside = _current(spark, path, columns).where(F.col(MONTH_COLUMN).isin(months))
    rows = inside.join(scopes, ["area_id", MONTH_COLUMN], "left_semi").select(*columns)
    _write(_by_month(merge(rows)), staged, "overwrite")


def apply_load(
    spark: SparkSession,
    path: str,
    load: str,
    touched: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = DEMAND_COLUMNS,
) -> None:
    """Run the load named ``load`` on the store at ``path``.

    ``touched`` has a row (area_id, ts) in every area-month that may change.
    ``merge`` gets the stored rows of these area-months and returns all rows that
    they hold afterwards, at least one each.
    """
    prepare(spark)
    staged, marks = f"{path}/staged/{load}", f"{path}/loads/{load}"
    if _reached(spark, f"{marks}/published"):
        return
    if not _reached(spark, f"{marks}/staged"):
        _stage(spark, path, columns, staged, touched, merge)
        _reach(spark, f"{marks}/staged")
    _publish(spark, path, columns, staged)
    _reach(spark, f"{marks}/published")


def _publish(spark: SparkSession, path: str, columns: Sequence[str], staged: str) -> None:
    _add(_read(spark, staged, columns), path)
