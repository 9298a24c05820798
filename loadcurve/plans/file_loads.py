"""Jobs loading the landed raw files into the demand and weather tables, and exports.

Each load validates every file first and returns the final table. Monthly and
weather files change a table kept by area and month in place; ``store`` and
``load`` are those of ``stored_loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import batches, file_loads, monthly_files
from loadcurve.plans import file_checks
from loadcurve.plans.stored_loads import load_demand, load_weather
from loadcurve.session import materialize
from loadcurve.sources.tables import read_table

# Curtailment columns read from the monthly files besides the four measures.
CURTAILMENT_COLUMNS = {
    "solar_curtailed": monthly_files.SOLAR_CURTAILED,
    "wind_curtailed": monthly_files.WIND_CURTAILED,
    "thermal_curtailed": monthly_files.THERMAL_CURTAILED,
    "biomass_curtailed": monthly_files.BIOMASS_CURTAILED,
}


def monthly_frame(spark: SparkSession, folder: str, extra: dict[str, str] | None = None) -> DataFrame:
    """The parsed monthly files, materialized once for the branches of a load."""
    return materialize(file_checks.monthly_frame(spark, folder, extra).drop("content", "lines", "cells"))


def daily_frame(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(file_checks.daily_frame(spark, folder).drop("content", "lines", "cells"))


def weather_frame(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(file_checks.weather_frame(spark, folder).drop("content", "document"))


def monthly_archive_load(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """The demand table after loading every landed monthly file, newest valid file per area-month."""
    rows = file_loads.monthly_archive_rows(monthly_frame(spark, folder))
    new_rows, kept = batches.newest_publications(rows, "monthly", "month")
    return load_demand(
        spark,
        folder,
        kept.select("area_id", F.col("_scope").alias("ts")),
        lambda stored: batches.outside_scopes(stored, kept, "monthly", "month").unionByName(new_rows),
        store,
        load,
    )


def monthly_archive_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per monthly file: loadable or the reason it is refused."""
    v = file_loads.monthly_load_verdicts(monthly_frame(spark, folder))
    return v.select(
        "path",
        F.when(F.col("load_reason").isNull(), "ok").otherwise("halt").alias("status"),
        F.col("load_reason").alias("reason"),
        "dropped_lines",
    )


def monthly_archive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows deleted and inserted per replaced area-month."""
    rows = file_loads.monthly_archive_rows(monthly_frame(spark, folder))
    _, kept = batches.newest_publications(rows, "monthly", "month")
    return batches.scope_counts(read_table(spark, folder, "demand_store"), rows, kept, "monthly", "month")


def daily_capture_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The demand table after upserting every accepted daily capture."""
    return file_loads.daily_capture_upsert(read_table(spark, folder, "demand_store"), daily_frame(spark, folder))


def weather_json_load(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """The weather table after applying every valid weather file in landing order."""
    frame = weather_frame(spark, folder)
    return load_weather(
        spark, folder, file_loads.covered_days(frame), lambda stored: file_loads.weather_json_load(stored, frame), store, load
    )


def weather_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each valid weather file deletes and inserts, in landing order."""
    return file_loads.weather_load_counts(read_table(spark, folder, "weather_store"), weather_frame(spark, folder))


def replace_span(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table with each area's newest valid file replacing its inclusive span."""
    return file_loads.replace_span(read_table(spark, folder, "weather_store"), weather_frame(spark, folder))


def curtailment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly wind and solar curtailment shares per area from the applied monthly files."""
    return file_loads.curtailment_share(monthly_frame(spark, folder, CURTAILMENT_COLUMNS))


def curtailment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Within each hour of day, is wind and solar output curtailed more when demand is low, or when output is high?"""
    return file_loads.curtailment_by_hour(monthly_frame(spark, folder, CURTAILMENT_COLUMNS))


def day_json_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One JSON document per area and day of the resolved series, also written as text files."""
    from loadcurve.operators.exports import day_documents, write_day_documents
    from loadcurve.plans.demand_reports import resolved_series
    from loadcurve.session import work_dir

    docs = day_documents(resolved_series(spark, folder))
    write_day_documents(docs, out or work_dir(spark, "day_json_export"))
    return docs
