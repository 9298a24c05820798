"""Jobs over the landed raw files: scans, per-file verdicts and landing-zone profiles.

The landed files are read from the ``landed_files`` table (one row per file);
``sources.read_landing_directory`` gives the same shape for a directory of
raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import daily_files, landing_profile, monthly_files, weather_files
from loadcurve.sources.landed import area_from_path, period_from_path
from loadcurve.sources.tables import landed_files


def daily_frame(spark: SparkSession, folder: str) -> DataFrame:
    return daily_files.daily_frame(landed_files(spark, folder, "daily"))


def monthly_frame(spark: SparkSession, folder: str, extra: dict[str, str] | None = None) -> DataFrame:
    return monthly_files.monthly_frame(landed_files(spark, folder, "monthly"), extra)


def weather_frame(spark: SparkSession, folder: str) -> DataFrame:
    return weather_files.weather_frame(landed_files(spark, folder, "weather"))


# --- daily capture files ------------------------------------------------------


def header_locate(spark: SparkSession, folder: str) -> DataFrame:
    """Header line among the first ten lines of each daily file, and the stamp above it."""
    return daily_files.header_locate(daily_files.daily_headers(landed_files(spark, folder, "daily")))


def unit_column_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Demand and wind+solar column of each daily file, resolved by prefix and kWh unit."""
    return daily_files.unit_column_resolve(daily_files.daily_headers(landed_files(spark, folder, "daily")))


def row_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after the header labelled padding, expected gap, pending or data."""
    return daily_files.row_classify(daily_frame(spark, folder))


def energy_to_power(spark: SparkSession, folder: str) -> DataFrame:
    """kWh per half hour converted to mean MW on every data line."""
    return daily_files.energy_to_power(daily_frame(spark, folder))


def daily_file_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per daily file: ok, retry or halt with the first reason."""
    return daily_files.daily_file_verdict(daily_frame(spark, folder))


def daily_demand_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour demand and wind+solar rows in MW from the daily files judged ok."""
    return daily_files.daily_demand_rows(daily_frame(spark, folder)).drop("modified_at")


# --- monthly files ------------------------------------------------------------


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required header names each monthly file lacks."""
    return monthly_files.required_columns_check(monthly_files.monthly_headers(landed_files(spark, folder, "monthly")))


def derive_renewable_total(spark: SparkSession, folder: str) -> DataFrame:
    """Wind and solar cells as numbers and their total, blanks and junk as NULL."""
    return monthly_files.derive_renewable_total(monthly_frame(spark, folder))


def monthly_demand_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical half-hour rows of the accepted monthly files.

    ``monthly_file_verdicts`` lists rejected files with their reason and the
    blank-date lines dropped per file.
    """
    return monthly_files.monthly_rows(monthly_frame(spark, folder)).drop("modified_at")


def monthly_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected (with reason) per monthly file, and the blank-date lines dropped."""
    return monthly_files.file_verdicts(monthly_frame(spark, folder))


def layout_census(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly files grouped by header line, exposing schema drift across months."""
    return monthly_files.layout_census(monthly_files.monthly_headers(landed_files(spark, folder, "monthly")))


# --- weather files ------------------------------------------------------------


def parallel_array_check(spark: SparkSession, folder: str) -> DataFrame:
    """Structure verdict of each weather file."""
    return weather_files.parallel_array_check(weather_frame(spark, folder))


def weather_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour of each sound weather file."""
    return weather_files.weather_rows(weather_frame(spark, folder)).drop("modified_at")


# --- whole landing zone -------------------------------------------------------


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, lines, endings, decodable encodings and first lines of every landed file."""
    return landing_profile.file_profile(landed_files(spark, folder))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw timestamp spelling of the three feeds with its wall-clock value."""
    monthly = monthly_files.monthly_headers(landed_files(spark, folder, "monthly"), all_lines=True)
    daily = daily_files.daily_headers(landed_files(spark, folder, "daily"), all_lines=True)
    return landing_profile.raw_timestamps(monthly, daily, weather_frame(spark, folder))


def missing_day_classify(spark: SparkSession, folder: str) -> DataFrame:
    """For every area and expected day: landed, still retryable, or lost.

    The two date bounds are one aggregate row read on the driver; the day
    spine is generated per area on the executors.
    """
    from loadcurve.operators.checks import LOST_AFTER_DAYS

    files = landed_files(spark, folder, "daily").select(
        area_from_path("path").alias("area_id"),
        F.try_to_date(period_from_path("actuals_", 8), "yyyyMMdd").alias("day"),
        "length",
    )
    bounds = files.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "area_id bigint, day date, age_days int, status string")
    lo, hi = bounds["lo"], bounds["hi"]
    landed = files.where((F.col("length") > 0) & F.col("day").isNotNull()).select("area_id", "day").distinct()
    spine = files.select("area_id").distinct().select("area_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    j = spine.join(landed.withColumn("_landed", F.lit(True)), ["area_id", "day"], "left")
    age = F.datediff(F.date_add(F.lit(hi), 1), F.col("day")).cast("int")
    status = F.when(F.col("_landed"), "landed").when(age < LOST_AFTER_DAYS, "retry").otherwise("lost")
    return j.select("area_id", "day", age.alias("age_days"), status.alias("status"))


def newest_captures(files: DataFrame, period: Column) -> DataFrame:
    """The file that landed last for each area and period, chosen before any file is parsed."""
    newest = files.groupBy(area_from_path("path"), period).agg(F.max(F.struct("modified_at", "path"))["path"].alias("path"))
    return files.join(newest.select("path"), "path", "left_semi")


def latest_capture_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Re-parse the newest capture of each feed, area and period, keeping the publisher stamp."""
    newest = newest_captures(landed_files(spark, folder, "monthly"), period_from_path("demand_", 6))
    monthly = monthly_files.monthly_frame(newest).select(
        F.lit("monthly").alias("feed"),
        "area_id",
        F.col("month").alias("period"),
        "path",
        F.when(F.col("accepted"), "ok").otherwise("halt").alias("status"),
        F.when(F.col("accepted"), F.size("lines_out")).otherwise(0).cast("bigint").alias("rows"),
        F.lit(None).cast("string").alias("publisher_stamp"),
    )
    newest = newest_captures(landed_files(spark, folder, "daily"), period_from_path("actuals_", 8))
    d = daily_files.with_verdict(daily_files.daily_frame(newest))
    banner = F.try_element_at("cells", F.lit(2))
    stamp = F.when(
        F.col("decodes")
        & F.try_element_at(banner, F.lit(1)).rlike(r"^[0-9]{8}\z")
        & F.try_element_at(banner, F.lit(2)).rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"),
        F.concat_ws(" ", F.try_element_at(banner, F.lit(1)), F.try_element_at(banner, F.lit(2))),
    )
    data_rows = F.size(F.filter("body", lambda x: x["kind"] == "data"))
    daily = d.select(
        F.lit("daily").alias("feed"),
        "area_id",
        period_from_path("actuals_", 8).alias("period"),
        "path",
        "status",
        F.when(F.col("status") == "ok", data_rows).otherwise(0).cast("bigint").alias("rows"),
        stamp.alias("publisher_stamp"),
    )
    return monthly.unionByName(daily)
