"""Load-curve reports over the resolved half-hour series.

Every report groups by the series keys plus its own grain (hour of day, day,
day type, weekday), so many areas run in parallel and partial aggregation
shrinks each map task's output before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import clock_label, day_of, day_of_week, hour_of_day
from loadcurve.operators.precedence import SOURCE_RANKS, resolve_sources

# The demand level whose exceedance the reports count, in MW (strictly above).
DEFAULT_THRESHOLD_MW = 3500.0
# Half-hour periods in a complete day.
PERIODS_PER_DAY = 48


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def with_holiday_flag(resolved: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day`` and ``is_holiday``; holiday dates join on the calendar date.

    The holiday list is bounded by the number of calendar dates it spans, so
    Spark's size-checked broadcast applies; no hint is forced.
    """
    h = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("is_holiday")).distinct()
    return (
        resolved.withColumn("day", day_of("ts"))
        .join(h, "day", "left")
        .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False)))
    )


def day_type(is_holiday: Column, ts: Column) -> Column:
    """'holiday' (takes priority), 'weekend' on Saturday or Sunday, else 'weekday'."""
    dow = day_of_week(ts)
    return F.when(is_holiday, "holiday").when(dow.isin(0, 6), "weekend").otherwise("weekday")


def hourly_profile(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Load curve by hour of day, with reading and NULL counts."""
    return resolved.groupBy(*keys, hour_of_day("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("demand_mw").isNull()).alias("null_readings"),
        F.avg("demand_mw").alias("avg_demand_mw"),
        F.min("demand_mw").alias("min_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
    )


def day_type_summary(
    resolved: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str] = ("area_id",),
    threshold: float = DEFAULT_THRESHOLD_MW,
) -> DataFrame:
    """Holidays against weekends against weekdays; the share is over all rows."""
    flagged = with_holiday_flag(resolved, holidays).withColumn(
        "day_type", day_type(F.col("is_holiday"), F.col("ts"))
    )
    out = flagged.groupBy(*keys, "day_type").agg(
        F.countDistinct("day").alias("days"),
        F.count(F.lit(1)).alias("periods"),
        F.avg("demand_mw").alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
        F.count_if(F.col("demand_mw") > threshold).alias("periods_over_3500"),
    )
    return out.withColumn("pct_over", _pct(F.col("periods_over_3500"), F.col("periods")))


def weekday_mean_excl_holiday(resolved: DataFrame, holidays: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Mean demand per weekday, with and without holidays, in one pass."""
    flagged = with_holiday_flag(resolved, holidays)
    return flagged.groupBy(*keys, day_of_week("ts").alias("dow")).agg(
        F.avg("demand_mw").alias("avg_all"),
        F.avg(F.when(~F.col("is_holiday"), F.col("demand_mw"))).alias("avg_excl_holiday"),
    )


def single_day_audit(
    demand: DataFrame, day: dt.date, keys: Sequence[str] = ("area_id",), of_day: DataFrame | None = None
) -> DataFrame:
    """Rows and values of one date for every series of ``demand``; an absent day gives zero counts.

    Only the rows of that day are resolved between the tracks; the rest of the
    table just tells which series exist. ``of_day`` may give the rows of that day
    where they can be read without the others.
    """
    start = dt.datetime.combine(day, dt.time())
    on_day = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=1)))
    of_day = demand if of_day is None else of_day
    counts = resolve_sources(of_day.where(on_day), keys, measures=["demand_mw"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_present"),
        F.count("demand_mw").alias("values_present"),
        F.avg("demand_mw").alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
    )
    series = demand.where(F.col("source").isin(list(SOURCE_RANKS))).select(*keys).distinct()
    return series.join(counts, list(keys), "left").select(
        *keys,
        F.lit(day).alias("day"),
        F.coalesce("rows_present", F.lit(0)).alias("rows_present"),
        F.coalesce("values_present", F.lit(0)).alias("values_present"),
        "avg_mw",
        "max_mw",
    )


def weekday_threshold_counts(
    resolved: DataFrame,
    weekday: int = 1,
    keys: Sequence[str] = ("area_id",),
    thresholds: Sequence[float] = (3400.0, 3500.0),
) -> DataFrame:
    """For each day of one weekday (Monday by default), periods above each threshold."""
    days = resolved.where(day_of_week("ts") == weekday)
    return days.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.avg("demand_mw").alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
        *[F.count_if(F.col("demand_mw") > t).alias(f"periods_over_{int(t)}") for t in thresholds],
    )


def daily_exceedance(
    resolved: DataFrame, keys: Sequence[str] = ("area_id",), threshold: float = DEFAULT_THRESHOLD_MW
) -> DataFrame:
    """Daily mean, and the count and share of periods above the threshold."""
    out = resolved.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.avg("demand_mw").alias("avg_mw"),
        F.count_if(F.col("demand_mw") > threshold).alias("periods_over_3500"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.withColumn("pct_over", _pct(F.col("periods_over_3500"), F.col("_rows"))).drop("_rows")


def day_counts(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Rows and non-null values per series and day."""
    return resolved.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows_present"),
        F.count("demand_mw").alias("values_present"),
    )


def incomplete_days(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Series-days whose row count or value count is not 48; empty days are not seen here."""
    counts = day_counts(resolved, keys)
    return counts.where(
        (F.col("rows_present") != PERIODS_PER_DAY) | (F.col("values_present") != PERIODS_PER_DAY)
    )


def daily_peak_times(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Every period that reached its day's maximum demand; all ties are kept."""
    day = Window.partitionBy(*keys, "day")
    peaks = (
        resolved.withColumn("day", day_of("ts"))
        .withColumn("_max", F.max("demand_mw").over(day))
        .where(F.col("demand_mw") == F.col("_max"))
    )
    return peaks.select(
        *keys,
        "day",
        day_of_week("ts").alias("dow"),
        clock_label("ts").alias("peak_time"),
        F.col("demand_mw").alias("peak_mw"),
    )


def daily_area_report(
    resolved: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str] = ("area_id",),
    threshold: float = DEFAULT_THRESHOLD_MW,
) -> DataFrame:
    """One row per series and day: completeness, mean, peak and its time, exceedance.

    The window finding the day's maximum and the aggregate share one
    partitioning by (keys, day), so the report costs a single shuffle.
    """
    day = Window.partitionBy(*keys, "day")
    flagged = with_holiday_flag(resolved, holidays).withColumn("_max", F.max("demand_mw").over(day))
    out = flagged.groupBy(*keys, "day").agg(
        F.max("is_holiday").alias("_holiday"),
        F.min("ts").alias("_first_ts"),
        F.count(F.lit(1)).alias("rows_present"),
        F.count("demand_mw").alias("values_present"),
        F.avg("demand_mw").alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
        F.min(F.when(F.col("demand_mw") == F.col("_max"), F.col("ts"))).alias("_peak_ts"),
        F.count_if(F.col("demand_mw") > threshold).alias("periods_over_3500"),
        F.count_if(F.col("source") == "monthly").alias("monthly_rows"),
    )
    return out.select(
        *keys,
        "day",
        day_type(F.col("_holiday"), F.col("_first_ts")).alias("day_type"),
        "rows_present",
        "values_present",
        ((F.col("rows_present") == PERIODS_PER_DAY) & (F.col("values_present") == PERIODS_PER_DAY)).alias(
            "complete"
        ),
        "avg_mw",
        "max_mw",
        clock_label("_peak_ts").alias("peak_time"),
        "periods_over_3500",
        "monthly_rows",
    )


def period_slice(resolved: DataFrame, start: dt.datetime, end: dt.datetime, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Resolved readings with start <= ts < end, in (keys, ts) order.

    The time range is a plain comparison on ``ts`` so it passes the
    aggregation on (keys, ts) and reaches the Parquet scan.
    """
    return (
        resolved.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
        .select(*keys, "ts", "demand_mw", "source")
        .orderBy(*keys, "ts")
    )


def daily_demand_weather(
    resolved: DataFrame, weather: DataFrame, weekday: int = 1, keys: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Daily demand against daily temperature on one weekday, each side aggregated before the join."""
    demand = (
        resolved.where(day_of_week("ts") == weekday)
        .groupBy(*keys, day_of("ts").alias("day"))
        .agg(F.avg("demand_mw").alias("avg_mw"), F.max("demand_mw").alias("max_mw"))
    )
    temp = (
        weather.where(day_of_week("ts") == weekday)
        .groupBy(*keys, day_of("ts").alias("day"))
        .agg(
            F.avg("temperature_c").alias("avg_temp_c"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
        )
    )
    return demand.join(temp, [*keys, "day"], "inner")
