"""How demand answers to temperature, and the days that temperature does not explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import day_of, hour_of_day, month_start
from loadcurve.operators.correlation import hourly_mean_pairs
from loadcurve.operators.profiles import day_type, with_holiday_flag

PERIODS_PER_DAY = 48
# Fewer days than this do not fix a line worth comparing a day with.
FEWEST_PEERS = 3


def slope(x: Column, y: Column) -> Column:
    """Least-squares slope of y on x; 0 for a constant y, NULL for fewer than two different x.

    Constancy is tested on the values, since merged partial moments of a
    constant column are not exactly 0.
    """
    line = F.when(F.min(y) == F.max(y), 0.0).otherwise(F.regr_slope(y, x))
    return F.when(F.min(x) < F.max(x), line)


def heating_cooling_slopes(resolved: DataFrame, weather: DataFrame, turn: float = 22.0) -> DataFrame:
    """Per area and hour of day, MW per degree up to and above the ``turn`` temperature."""
    temperature, demand = F.col("temperature_c"), F.col("demand_mw")
    warm = temperature > turn

    def side(test: Column) -> Column:
        return slope(F.when(test, temperature), F.when(test, demand))

    slopes = hourly_mean_pairs(resolved, weather).groupBy("area_id", hour_of_day("hour_ts").alias("hour_of_day")).agg(
        F.count_if(~warm).alias("cold_n"),
        side(~warm).alias("cold_slope"),
        F.count_if(warm).alias("warm_n"),
        side(warm).alias("warm_slope"),
    )
    known = F.col("cold_slope").isNotNull() & F.col("warm_slope").isNotNull()
    return slopes.withColumn("v_shape", F.when(known, (F.col("cold_slope") < 0) & (F.col("warm_slope") > 0)))


def unexplained_days(resolved: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each complete day's mean demand against what days of its month and type at its temperature have."""
    demand = resolved.groupBy("area_id", day_of("ts").alias("day")).agg(
        F.avg("demand_mw").alias("avg_mw"), F.count("demand_mw").alias("_values")
    )
    warmth = weather.groupBy("area_id", day_of("ts").alias("day")).agg(F.avg("temperature_c").alias("avg_temp_c"))
    days = (
        demand.where(F.col("_values") == PERIODS_PER_DAY)
        .join(warmth.where(F.col("avg_temp_c").isNotNull()), ["area_id", "day"])
        .withColumn("ts", F.col("day").cast("timestamp_ntz"))
    )
    typed = with_holiday_flag(days, holidays).withColumn("day_type", day_type(F.col("is_holiday"), F.col("ts")))
    # A window holds the days of one month at most.
    peers = Window.partitionBy("area_id", month_start("ts"), "day_type")
    x, y = F.col("avg_temp_c"), F.col("avg_mw")
    line = F.avg(y).over(peers) + F.regr_slope(y, x).over(peers) * (x - F.avg(x).over(peers))
    fixed = (F.count(y).over(peers) >= FEWEST_PEERS) & (F.min(x).over(peers) < F.max(x).over(peers))
    return (
        typed.withColumn("expected_mw", F.when(fixed, line))
        .withColumn("ratio", F.try_divide("avg_mw", "expected_mw"))
        .select("area_id", "day", "day_type", "avg_mw", "avg_temp_c", "expected_mw", "ratio")
    )
