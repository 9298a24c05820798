"""Temperature-demand correlation jobs, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import correlation as corr
from loadcurve.plans.common_sql import HOURLY_PAIRS_CTE, PAIRS_CTE, RESOLVED_CTE, WEATHER_CTE, pearson_sql
from loadcurve.plans.demand_reports import resolved_series, weather_series
from loadcurve.session import work_dir

_R = pearson_sql("temperature_c", "demand_mw")


def _inputs(spark: SparkSession, folder: str):
    return resolved_series(spark, folder), weather_series(spark, folder)


CORR_POOLED_NATIVE_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, 'half_hour_rows' AS grain, count(*) AS n, {_R} AS r FROM pairs GROUP BY 1
"""


def corr_pooled_native(spark: SparkSession, folder: str) -> DataFrame:
    """r pooled over half-hour rows, each temperature counting twice."""
    return corr.corr_pooled_native(*_inputs(spark, folder))


CORR_POOLED_ON_HOUR_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, 'on_hour_rows' AS grain, count(*) AS n, {_R} AS r FROM pairs WHERE minute(ts) = 0 GROUP BY 1
"""


def corr_pooled_on_hour(spark: SparkSession, folder: str) -> DataFrame:
    """r pooled over on-the-hour rows only."""
    return corr.corr_pooled_on_hour(*_inputs(spark, folder))


CORR_POOLED_HOURLY_MEAN_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {HOURLY_PAIRS_CTE}
SELECT area_id, 'hourly_mean' AS grain, count(*) AS n, {_R} AS r FROM hpairs GROUP BY 1
"""


def corr_pooled_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """r of temperature against hourly mean demand, pooled over all hours."""
    return corr.corr_pooled_hourly_mean(*_inputs(spark, folder))


CORR_BY_HOUR_ON_HOUR_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n, {_R} AS r
FROM pairs WHERE minute(ts) = 0 GROUP BY 1, 2
"""


def corr_by_hour_on_hour(spark: SparkSession, folder: str) -> DataFrame:
    """r within each hour of day, on-the-hour rows."""
    return corr.corr_by_hour_on_hour(*_inputs(spark, folder))


CORR_BY_HOUR_NATIVE_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n, {_R} AS r FROM pairs GROUP BY 1, 2
"""


def corr_by_hour_native(spark: SparkSession, folder: str) -> DataFrame:
    """r within each hour of day, both half-hour rows."""
    return corr.corr_by_hour_native(*_inputs(spark, folder))


CORR_BY_HOUR_HOURLY_MEAN_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {HOURLY_PAIRS_CTE}
SELECT area_id, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, count(*) AS n, avg(temperature_c) AS avg_temp_c,
  avg(demand_mw) AS avg_demand_mw, {_R} AS pearson_r
FROM hpairs GROUP BY 1, 2
"""


def corr_by_hour_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Within each hour of day, does colder mean higher demand? r of hourly means per area and hour."""
    return corr.corr_by_hour_hourly_mean(*_inputs(spark, folder))


CORR_BY_MONTH_AND_HOUR_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {HOURLY_PAIRS_CTE},
g AS (
  SELECT *, strftime(hour_ts, '%Y%m') AS month, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day FROM hpairs
),
m AS (SELECT area_id, month, hour_of_day, avg(temperature_c) AS t, avg(demand_mw) AS d FROM g GROUP BY ALL),
s AS (
  SELECT area_id, month, hour_of_day, count(*) AS n, any_value(t) AS avg_temp_c, any_value(d) AS avg_demand_mw,
    CASE WHEN min(temperature_c) = max(temperature_c) THEN 0 ELSE sum((temperature_c - t) ** 2) END AS temp_ss,
    CASE WHEN min(demand_mw) = max(demand_mw) THEN 0 ELSE sum((demand_mw - d) ** 2) END AS demand_ss,
    CASE WHEN min(temperature_c) = max(temperature_c) OR min(demand_mw) = max(demand_mw) THEN 0
         ELSE sum((temperature_c - t) * (demand_mw - d)) END AS cross_ss
  FROM g JOIN m USING (area_id, month, hour_of_day) GROUP BY area_id, month, hour_of_day
)
SELECT *, CASE WHEN temp_ss > 0 AND demand_ss > 0 THEN cross_ss / sqrt(temp_ss * demand_ss) END AS pearson_r FROM s
"""

MOMENTS_SCHEMA = (
    "area_id bigint, month string, hour_of_day int, n bigint, avg_temp_c double, avg_demand_mw double, "
    "temp_ss double, demand_ss double, cross_ss double, pearson_r double"
)


def corr_by_month_and_hour(
    spark: SparkSession, folder: str, table: str | None = None, month: dt.date | None = None
) -> DataFrame:
    """r per area, month and hour of day, with sums from which ``headline_from_months`` gives the r of all months.

    The rows are written to ``table``, by default a new folder. With ``month`` (any
    day of it) only that month is read and its rows replaced; one without a pair
    keeps its old rows.
    """
    table = table or work_dir(spark, "monthly_moments")
    resolved, weather = _inputs(spark, folder)
    if month is not None:
        start = dt.datetime(month.year, month.month, 1)
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        inside = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
        resolved, weather = resolved.where(inside), weather.where(inside)
    moments = corr.monthly_moments(resolved, weather)
    moments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)
    return read_moments(spark, table)


def read_moments(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``corr_by_month_and_hour`` wrote."""
    return spark.read.schema(MOMENTS_SCHEMA).parquet(table).select(*[c.split()[0] for c in MOMENTS_SCHEMA.split(", ")])


def headline_from_months(spark: SparkSession, table: str) -> DataFrame:
    """The result of ``corr_by_hour_hourly_mean`` from the written months alone."""
    return corr.merged_correlation(read_moments(spark, table))


CORR_GRAIN_COMPARISON_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, 'half_hour_rows' AS grain, count(*) AS n, {_R} AS r FROM pairs GROUP BY 1
UNION ALL
SELECT area_id, 'on_hour_rows' AS grain, count(*) AS n, {_R} AS r FROM pairs WHERE minute(ts) = 0 GROUP BY 1
"""


def corr_grain_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled half-hour and on-the-hour r stacked with a grain label."""
    return corr.corr_grain_comparison(*_inputs(spark, folder))


CORRELATION_SIGN_CHECK_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {HOURLY_PAIRS_CTE},
p AS (SELECT area_id, {_R} AS pooled_r FROM hpairs GROUP BY 1),
h AS (SELECT area_id, CAST(hour(hour_ts) AS INTEGER) AS hod, {_R} AS hr FROM hpairs GROUP BY 1, 2)
SELECT p.area_id, p.pooled_r,
  count(h.hr) AS hours,
  count(*) FILTER (WHERE h.hr < 0) AS hours_negative,
  count(*) FILTER (WHERE h.hr > 0) AS hours_positive,
  coalesce(p.pooled_r IS NOT NULL AND p.pooled_r <> 0 AND count(h.hr) > 0 AND count(h.hod) = count(h.hr)
    AND bool_and(sign(h.hr) = -sign(p.pooled_r)), false) AS opposes
FROM p LEFT JOIN h ON h.area_id = p.area_id GROUP BY p.area_id, p.pooled_r
"""


def correlation_sign_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: does the pooled r oppose the sign of every within-hour r?"""
    return corr.correlation_sign_check(*_inputs(spark, folder))


TEMPERATURE_RESPONSE_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {PAIRS_CTE}
SELECT area_id, CAST(floor(temperature_c / 2.0) * 2.0 AS DOUBLE) AS band_low, count(*) AS n,
  avg(demand_mw) AS avg_demand_mw, avg(temperature_c) AS avg_temp_c
FROM pairs GROUP BY 1, 2
"""


def temperature_response(spark: SparkSession, folder: str, width: float = 2.0) -> DataFrame:
    """Mean demand per temperature band of ``width`` degrees, per area."""
    return corr.temperature_response(*_inputs(spark, folder), width=width)
