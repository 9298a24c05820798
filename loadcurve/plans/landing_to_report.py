"""The whole run from landed files to the headline report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import correlation, file_loads
from loadcurve.operators.daily_files import daily_file_verdict
from loadcurve.operators.precedence import resolve_sources
from loadcurve.operators.writers import write_by_month
from loadcurve.plans.file_loads import daily_frame, monthly_frame, weather_frame
from loadcurve.session import work_dir
from loadcurve.sources.tables import read_table


def landing_to_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every landed demand and weather file, then report how demand follows temperature by hour.

    ``out`` receives ``verdicts`` (one per file, with the reason of a refusal),
    the loaded ``demand`` and ``weather`` tables by month, and the ``report``.
    Refused files change nothing, and a second run on the loaded tables gives
    the same report.
    """
    out = out or work_dir(spark, "landing_to_report")
    monthly, daily, weather = (read(spark, folder) for read in (monthly_frame, daily_frame, weather_frame))

    refused = F.col("load_reason").isNotNull()
    verdict = ["path", F.when(refused, "halt").otherwise("ok").alias("status"), F.col("load_reason").alias("reason")]
    verdicts = (
        file_loads.monthly_load_verdicts(monthly).select(*verdict)
        .unionByName(file_loads.weather_load_verdicts(weather).select(*verdict))
        .unionByName(daily_file_verdict(daily).select("path", "status", "reason"))
    )
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")

    demand, _ = file_loads.monthly_archive_load(read_table(spark, folder, "demand_store"), monthly)
    demand = write_by_month(file_loads.daily_capture_upsert(demand, daily), f"{out}/demand", "ts")
    readings = file_loads.weather_json_load(read_table(spark, folder, "weather_store"), weather)
    readings = write_by_month(readings, f"{out}/weather", "ts")

    report = correlation.corr_by_hour_hourly_mean(resolve_sources(demand), readings)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
