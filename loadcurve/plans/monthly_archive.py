"""Jobs over the archive of monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import monthly_archive as archive
from loadcurve.plans.file_loads import monthly_frame
from loadcurve.sources.tables import read_table


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean output and share of supply per area, month and source of power, across both layouts."""
    return archive.generation_mix(monthly_frame(spark, folder, archive.SUPPLY_FIELDS))


def monthly_backlog(spark: SparkSession, folder: str, first: str = "202404", last: str = "202607") -> DataFrame:
    """Plan the archive backfill: which months are loaded, ready to load, refused or missing."""
    return archive.monthly_backlog(read_table(spark, folder, "demand_store"), monthly_frame(spark, folder), first, last)
