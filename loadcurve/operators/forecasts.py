"""Hourly demand one day ahead from past demand and the calendar.

Demand at an hour follows its last values on days of the same kind, working days
or weekends: a few of them average out the noise, and recent ones follow the
season. The mean of all hours shows how far the last days lay off such values,
which carries on; for a holiday, the area's earlier holidays show that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import day_of, day_of_week, hour_of_day

RECENT_DAYS = 6
LATELY_DAYS = 3


def demand_forecast(means: DataFrame, holidays: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """``actual_mw, week_ago_mw, forecast_mw`` per hour whose demand is known then and a week earlier.

    ``means`` has the keys, ``hour_ts`` and ``demand_mw``. A forecast uses demand of
    earlier dates only. An hour without an earlier day of its kind is forecast as
    a week earlier.
    """
    dates = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("holiday")).distinct()
    hours = (
        means.where("demand_mw is not null")
        .select(*keys, "hour_ts", "demand_mw", day_of("hour_ts").alias("day"), hour_of_day("hour_ts").alias("hour"))
        .withColumn("weekend", day_of_week("hour_ts").isin(0, 6))
        .join(dates, "day", "left")
        .withColumn("holiday", F.col("holiday").isNotNull())
    )
    # Holidays don't stand for ordinary days.
    ordinary = F.when(~F.col("holiday"), F.col("demand_mw"))
    number = F.datediff("day", F.lit("1970-01-01"))
    recent = Window.partitionBy(*keys, "hour", "weekend").orderBy("day").rowsBetween(-RECENT_DAYS, -1)
    usual = hours.withColumns({"number": number, "usual": F.avg(ordinary).over(recent)})

    # Ordinary days, holidays and holidays at a weekend each go by their own past.
    kind = F.when(~F.col("holiday"), 0).when(F.col("weekend"), 2).otherwise(1).alias("kind")
    days = usual.groupBy(*keys, "number", kind).agg(F.avg(F.col("demand_mw") - F.col("usual")).alias("off"))
    past = Window.partitionBy(*keys, "kind").orderBy("number")
    lately, ever = (F.avg("off").over(past.rowsBetween(start, -1)) for start in (-LATELY_DAYS, Window.unboundedPreceding))
    change = days.select(*keys, "number", F.when(F.col("kind") == 0, lately).otherwise(ever).alias("change"))

    week_ago = hours.select(*keys, (F.col("hour_ts") + F.expr("interval 7 days")).alias("hour_ts"), F.col("demand_mw").alias("week_ago_mw"))
    rows = usual.join(week_ago, [*keys, "hour_ts"]).join(change, [*keys, "number"])
    forecast = F.coalesce(F.col("usual") + F.coalesce("change", F.lit(0.0)), F.col("week_ago_mw"))
    return rows.select(*keys, "hour_ts", F.col("demand_mw").alias("actual_mw"), "week_ago_mw", forecast.alias("forecast_mw"))


def forecast_errors(forecasts: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Mean absolute error of the forecast and of the same hour a week earlier."""
    return forecasts.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        F.avg(F.abs(F.col("forecast_mw") - F.col("actual_mw"))).alias("forecast_mae_mw"),
        F.avg(F.abs(F.col("week_ago_mw") - F.col("actual_mw"))).alias("week_ago_mae_mw"),
    )
