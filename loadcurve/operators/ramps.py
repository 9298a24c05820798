"""Intra-hour ramps: the change from the :00 reading to the :30 reading of an hour.

A pair is found with one hash aggregation instead of a self-join or a window:
the :30 row is keyed by its timestamp minus 30 minutes and the :00 row by its
own timestamp, so both land in the same group. Steps across an hour boundary
are never paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import day_of_week, hour_of_day, minute_of, shift_minutes


def hour_pairs(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """(keys, _start, mw_at_00, mw_at_30, _sum, _n) per hour; a reading that is absent is NULL.

    ``_sum`` and ``_n`` total the group's readings, so that a mean over the
    whole series needs no second pass. Readings at other minutes only count there.
    """
    minute, mw = minute_of("ts"), F.col("demand_mw")
    return resolved.where(mw.isNotNull()).groupBy(
        *keys, F.when(minute == 30, shift_minutes("ts", -30)).otherwise(F.col("ts")).alias("_start")
    ).agg(
        F.max(F.when(minute == 0, mw)).alias("mw_at_00"),
        F.max(F.when(minute == 30, mw)).alias("mw_at_30"),
        F.sum(mw).alias("_sum"),
        F.count(mw).alias("_n"),
    )


def intra_hour_ramps(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """(keys, half_hour, dow, mw_at_00, mw_at_30, ramp_mw) for every complete pair."""
    pairs = hour_pairs(resolved.where(minute_of("ts").isin(0, 30)), keys)
    half = shift_minutes("_start", 30)
    return pairs.where(F.col("mw_at_00").isNotNull() & F.col("mw_at_30").isNotNull()).select(
        *keys,
        half.alias("half_hour"),
        day_of_week(half).alias("dow"),
        "mw_at_00",
        "mw_at_30",
        (F.col("mw_at_30") - F.col("mw_at_00")).alias("ramp_mw"),
    )


def ramp_summary(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Ramp extremes per series, and the largest as a share of the series' mean demand."""
    # NULL, and so left out of the aggregates, where either reading is absent.
    hours = hour_pairs(resolved, keys).withColumn("ramp_mw", F.col("mw_at_30") - F.col("mw_at_00"))
    ramps = hours.groupBy(*keys).agg(
        F.count("ramp_mw").alias("pairs"),
        F.max(F.abs("ramp_mw")).alias("max_abs_ramp_mw"),
        F.max("ramp_mw").alias("largest_up_ramp_mw"),
        F.min("ramp_mw").alias("largest_down_ramp_mw"),
        F.avg(F.abs("ramp_mw")).alias("mean_abs_ramp_mw"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("_mean"),
    )
    return ramps.where(F.col("pairs") > 0).select(
        *keys,
        "pairs",
        "max_abs_ramp_mw",
        "largest_up_ramp_mw",
        "largest_down_ramp_mw",
        "mean_abs_ramp_mw",
        F.try_divide(F.col("max_abs_ramp_mw") * 100.0, F.col("_mean")).alias("pct_of_mean_demand"),
    )


def ramp_by_hour(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Signed and absolute ramps by hour of day; max_up and max_down are plain max and min."""
    return intra_hour_ramps(resolved, keys).groupBy(*keys, hour_of_day("half_hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("ramp_mw").alias("mean_signed_ramp"),
        F.avg(F.abs("ramp_mw")).alias("mean_abs_ramp"),
        F.max("ramp_mw").alias("max_up"),
        F.min("ramp_mw").alias("max_down"),
    )


def top_ramps(resolved: DataFrame, k: int = 10, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """The k largest ramps by absolute size per series, shown signed.

    ``row_number`` with a limit lets Spark insert a group limit before the
    shuffle, so each map task sends at most k rows per series.
    """
    order = Window.partitionBy(*keys).orderBy(F.abs("ramp_mw").desc(), F.col("half_hour").asc())
    ranked = intra_hour_ramps(resolved, keys).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        *keys, F.col("rank").cast("int").alias("rank"), "half_hour", "dow", "mw_at_00", "mw_at_30", "ramp_mw"
    )
