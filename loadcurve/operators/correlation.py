"""Temperature-demand Pearson correlation at three grains, pooled or within hour of day.

r is the population covariance over the product of the population standard
deviations, computed from one-pass moments (partial aggregation applies); it
is NULL when either side is constant. Every result carries its pair count n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import hour_of_day, minute_of
from loadcurve.operators.pairing import hour_floor_join, hourly_means

# Grain labels of the pooled results.
GRAIN_HALF_HOUR = "half_hour_rows"
GRAIN_ON_HOUR = "on_hour_rows"
GRAIN_HOURLY_MEAN = "hourly_mean"


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r as an aggregate over complete pairs; NULL when a side is constant or there are no pairs.

    Constancy is tested on the values: merged partial moments of a constant
    column leave a deviation just above zero.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    paired = xc.isNotNull() & yc.isNotNull()
    constant = [F.min(F.when(paired, c)) == F.max(F.when(paired, c)) for c in (xc, yc)]
    spread = F.stddev_pop(F.when(paired, xc)) * F.stddev_pop(F.when(paired, yc))
    return F.when(~(constant[0] | constant[1]), F.try_divide(F.covar_pop(xc, yc), spread))


def native_pairs(resolved: DataFrame, weather: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Half-hour rows with their hour's temperature, both non-null."""
    return hour_floor_join(resolved, weather, keys).where(
        F.col("demand_mw").isNotNull() & F.col("temperature_c").isNotNull()
    )


def hourly_mean_pairs(resolved: DataFrame, weather: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Hourly mean demand with that hour's temperature, both non-null.

    Averaging happens before the join, so the join sees half as many rows;
    averaging after it gives the same pairs.
    """
    means = hourly_means(resolved, keys)
    w = weather.select(*keys, F.col("ts").alias("hour_ts"), "temperature_c")
    return means.join(w, [*keys, "hour_ts"], "inner").where(
        F.col("demand_mw").isNotNull() & F.col("temperature_c").isNotNull()
    )


def correlate(pairs: DataFrame, by: Sequence[str | Column], r_name: str = "r") -> DataFrame:
    """n and r of (temperature_c, demand_mw) per group."""
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        pearson("temperature_c", "demand_mw").alias(r_name),
    )


def pooled(pairs: DataFrame, grain: str, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    out = correlate(pairs, list(keys))
    return out.select(*keys, F.lit(grain).alias("grain"), "n", "r")


def corr_pooled_native(resolved, weather, keys=("area_id",)) -> DataFrame:
    return pooled(native_pairs(resolved, weather, keys), GRAIN_HALF_HOUR, keys)


def corr_pooled_on_hour(resolved, weather, keys=("area_id",)) -> DataFrame:
    pairs = native_pairs(resolved, weather, keys).where(minute_of("ts") == 0)
    return pooled(pairs, GRAIN_ON_HOUR, keys)


def corr_pooled_hourly_mean(resolved, weather, keys=("area_id",)) -> DataFrame:
    return pooled(hourly_mean_pairs(resolved, weather, keys), GRAIN_HOURLY_MEAN, keys)


def corr_by_hour_native(resolved, weather, keys=("area_id",)) -> DataFrame:
    return correlate(native_pairs(resolved, weather, keys), [*keys, hour_of_day("ts").alias("hour_of_day")])


def corr_by_hour_on_hour(resolved, weather, keys=("area_id",)) -> DataFrame:
    pairs = native_pairs(resolved, weather, keys).where(minute_of("ts") == 0)
    return correlate(pairs, [*keys, hour_of_day("ts").alias("hour_of_day")])


def corr_by_hour_hourly_mean(resolved, weather, keys=("area_id",)) -> DataFrame:
    """Within each hour of day: n, mean temperature, mean demand and r of hourly means."""
    pairs = hourly_mean_pairs(resolved, weather, keys)
    return pairs.groupBy(*keys, hour_of_day("hour_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature_c").alias("avg_temp_c"),
        F.avg("demand_mw").alias("avg_demand_mw"),
        pearson("temperature_c", "demand_mw").alias("pearson_r"),
    )


def monthly_moments(resolved, weather, keys=("area_id",)) -> DataFrame:
    """Counts, means and sums of squared deviations of hourly means per month and hour of day, with their r.

    Unlike r itself, these can be merged over months (``merged_correlation``).
    """
    pairs = hourly_mean_pairs(resolved, weather, keys)
    t, d = F.col("temperature_c"), F.col("demand_mw")
    rows = pairs.groupBy(*keys, F.date_format("hour_ts", "yyyyMM").alias("month"), hour_of_day("hour_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        # The mean and the deviations of a constant column are only exact if they aren't computed.
        F.when(F.min(t) == F.max(t), F.min(t)).otherwise(F.avg(t)).alias("avg_temp_c"),
        F.when(F.min(d) == F.max(d), F.min(d)).otherwise(F.avg(d)).alias("avg_demand_mw"),
        F.when(F.min(t) == F.max(t), 0.0).otherwise(F.var_pop(t) * F.count(t)).alias("temp_ss"),
        F.when(F.min(d) == F.max(d), 0.0).otherwise(F.var_pop(d) * F.count(d)).alias("demand_ss"),
        F.when((F.min(t) == F.max(t)) | (F.min(d) == F.max(d)), 0.0).otherwise(F.covar_pop(t, d) * F.count(t)).alias("cross_ss"),
    )
    return rows.withColumn("pearson_r", _r_of_sums())


def _r_of_sums() -> Column:
    spread = F.sqrt(F.col("temp_ss")) * F.sqrt(F.col("demand_ss"))
    return F.when((F.col("temp_ss") > 0) & (F.col("demand_ss") > 0), F.try_divide(F.col("cross_ss"), spread))


def merged_correlation(moments: DataFrame, keys=("area_id",)) -> DataFrame:
    """The result of ``corr_by_hour_hourly_mean`` from monthly moments alone."""
    group = Window.partitionBy(*keys, "hour_of_day")

    def mean(column: str) -> Column:
        same = F.min(column).over(group) == F.max(column).over(group)
        return F.when(same, F.col(column)).otherwise(F.sum(F.col("n") * F.col(column)).over(group) / F.sum("n").over(group))

    rows = moments.withColumns({"_t": mean("avg_temp_c"), "_d": mean("avg_demand_mw")})
    off_t, off_d = F.col("avg_temp_c") - F.col("_t"), F.col("avg_demand_mw") - F.col("_d")
    merged = rows.groupBy(*keys, "hour_of_day").agg(
        F.sum("n").alias("n"),
        F.first("_t").alias("avg_temp_c"),
        F.first("_d").alias("avg_demand_mw"),
        F.sum(F.col("temp_ss") + F.col("n") * off_t * off_t).alias("temp_ss"),
        F.sum(F.col("demand_ss") + F.col("n") * off_d * off_d).alias("demand_ss"),
        F.sum(F.col("cross_ss") + F.col("n") * off_t * off_d).alias("cross_ss"),
    )
    return merged.select(*keys, "hour_of_day", "n", "avg_temp_c", "avg_demand_mw", _r_of_sums().alias("pearson_r"))


def corr_grain_comparison(resolved, weather, keys=("area_id",)) -> DataFrame:
    """Pooled half-hour and on-the-hour correlations stacked with their grain label.

    Both come from one pass over the pairs: the on-hour result is the same
    aggregate restricted to minute 0, and each aggregate row becomes two.
    """
    pairs = native_pairs(resolved, weather, keys).withColumn("_on_hour", minute_of("ts") == 0)
    on = F.col("_on_hour")
    t, d = F.col("temperature_c"), F.col("demand_mw")
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_all"),
        pearson(t, d).alias("r_all"),
        F.count_if(on).alias("n_on"),
        pearson(F.when(on, t), F.when(on, d)).alias("r_on"),
    )
    grains = F.array(
        F.struct(F.lit(GRAIN_HALF_HOUR).alias("grain"), F.col("n_all").alias("n"), F.col("r_all").alias("r")),
        F.struct(F.lit(GRAIN_ON_HOUR).alias("grain"), F.col("n_on").alias("n"), F.col("r_on").alias("r")),
    )
    return agg.select(*keys, F.inline(grains)).where(F.col("n") > 0)


def correlation_sign_check(resolved, weather, keys=("area_id",)) -> DataFrame:
    """Does the pooled hourly-mean r oppose the sign of every within-hour r?"""
    pooled_r = corr_pooled_hourly_mean(resolved, weather, keys).select(*keys, F.col("r").alias("pooled_r"))
    by_hour = corr_by_hour_hourly_mean(resolved, weather, keys)
    r = F.col("pearson_r")
    hours = by_hour.groupBy(*keys).agg(
        F.count(r).alias("hours"),
        F.count_if(r < 0).alias("hours_negative"),
        F.count_if(r > 0).alias("hours_positive"),
        F.count(F.lit(1)).alias("_rows"),
    )
    j = pooled_r.join(hours, list(keys), "left")
    hrs = F.coalesce(F.col("hours"), F.lit(0))
    neg = F.coalesce(F.col("hours_negative"), F.lit(0))
    pos = F.coalesce(F.col("hours_positive"), F.lit(0))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    p = F.col("pooled_r")
    opposes = (
        p.isNotNull()
        & (p != 0)
        & (hrs > 0)
        & (rows == hrs)
        & (F.when(p > 0, neg == hrs).otherwise(pos == hrs))
    )
    return j.select(
        *keys,
        "pooled_r",
        hrs.cast("bigint").alias("hours"),
        neg.cast("bigint").alias("hours_negative"),
        pos.cast("bigint").alias("hours_positive"),
        F.coalesce(opposes, F.lit(False)).alias("opposes"),
    )


def temperature_response(resolved, weather, width: float = 2.0, keys=("area_id",)) -> DataFrame:
    """Mean demand per temperature band of ``width`` degrees."""
    pairs = native_pairs(resolved, weather, keys)
    band = (F.floor(F.col("temperature_c") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return pairs.groupBy(*keys, band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("demand_mw").alias("avg_demand_mw"),
        F.avg("temperature_c").alias("avg_temp_c"),
    )


__all__ = [
    "correlate",
    "corr_by_hour_hourly_mean",
    "corr_by_hour_native",
    "corr_by_hour_on_hour",
    "corr_grain_comparison",
    "corr_pooled_hourly_mean",
    "corr_pooled_native",
    "corr_pooled_on_hour",
    "correlation_sign_check",
    "hourly_mean_pairs",
    "merged_correlation",
    "monthly_moments",
    "native_pairs",
    "pearson",
    "temperature_response",
]
