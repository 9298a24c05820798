"""Bridging the half-hour demand grain and the hourly weather grain.

Each source keeps its own grain; they meet at query time on the hour key
(the demand period start with minutes set to zero). Weather is never
interpolated and power is averaged, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import floor_hour
from loadcurve.sources.tables import WEATHER_MEASURES


def hourly_means(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Average half-hour demand into hours: (keys, hour_ts, demand_mw, readings).

    ``demand_mw`` is the mean of the non-null readings (NULL when there are
    none) and ``readings`` counts every row of the hour, so an hour with one
    reading is kept and visible as such.
    """
    return resolved.groupBy(*keys, floor_hour("ts").alias("hour_ts")).agg(
        F.avg("demand_mw").alias("demand_mw"),
        F.count(F.lit(1)).alias("readings"),
    )


def hour_floor_join(
    resolved: DataFrame,
    weather: DataFrame,
    keys: Sequence[str] = ("area_id",),
    weather_columns: Sequence[str] = ("temperature_c",),
) -> DataFrame:
    """Inner join giving both half hours of an hour that hour's weather row.

    This is an equi-join on the floored key, not an as-of join: a missing
    weather hour drops its demand rows, and NULL readings on either side stay.
    """
    d = resolved.withColumn("_hour", floor_hour("ts"))
    w = weather.select(*keys, F.col("ts").alias("_hour"), *weather_columns)
    return d.join(w, [*keys, "_hour"], "inner").drop("_hour")


def unmatched_periods(resolved: DataFrame, weather: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Demand periods whose hour has no weather row; the test is on the key only."""
    d = resolved.select(*keys, "ts", floor_hour("ts").alias("_hour"))
    w = weather.select(*keys, F.col("ts").alias("_hour"))
    return d.join(w, [*keys, "_hour"], "left_anti").select(*keys, "ts")


def grain_match_counts(resolved: DataFrame, weather: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Per series: rows matched under the hour-floored key and under exact equality."""
    wk = weather.select(*keys, "ts").distinct()
    d = resolved.select(*keys, "ts", floor_hour("ts").alias("_hour"))
    floored = d.join(
        wk.select(*keys, F.col("ts").alias("_hour"), F.lit(True).alias("_floor_hit")), [*keys, "_hour"], "left"
    )
    both = floored.join(wk.select(*keys, "ts", F.lit(True).alias("_exact_hit")), [*keys, "ts"], "left")
    return both.groupBy(*keys).agg(
        F.count_if(F.col("_floor_hit").isNotNull()).alias("matched_rows"),
        F.count_if(F.col("_exact_hit").isNotNull()).alias("matched_rows_exact"),
    )


def hourly_demand_weather(
    resolved: DataFrame, weather: DataFrame, keys: Sequence[str] = ("area_id",)
) -> DataFrame:
    """The hourly analysis table: hourly mean demand with that hour's weather readings.

    One row per (keys, hour) holding demand; weather columns are NULL when the
    hour has no weather row.
    """
    means = hourly_means(resolved, keys)
    w = weather.select(*keys, F.col("ts").alias("hour_ts"), *WEATHER_MEASURES)
    return means.join(w, [*keys, "hour_ts"], "left")
