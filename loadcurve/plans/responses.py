"""Jobs on the temperature response of demand, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import day_shapes as shapes
from loadcurve.operators import forecasts, pairing, responses
from loadcurve.operators.profiles import day_type
from loadcurve.plans.common_sql import HOURLY_PAIRS_CTE, RESOLVED_CTE, WEATHER_CTE
from loadcurve.plans.demand_reports import resolved_series, weather_series
from loadcurve.session import work_dir
from loadcurve.sources.tables import read_table

HEATING_COOLING_SLOPES_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}, {HOURLY_PAIRS_CTE},
s AS (
  SELECT area_id, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, temperature_c > 22 AS warm, count(*) AS n,
    CASE WHEN count(DISTINCT temperature_c) < 2 THEN NULL WHEN count(DISTINCT demand_mw) = 1 THEN 0.0
         ELSE regr_slope(demand_mw, temperature_c) END AS slope
  FROM hpairs GROUP BY 1, 2, 3
),
p AS (
  SELECT area_id, hour_of_day, coalesce(sum(n) FILTER (WHERE NOT warm), 0)::BIGINT AS cold_n, max(slope) FILTER (WHERE NOT warm) AS cold_slope,
    coalesce(sum(n) FILTER (WHERE warm), 0)::BIGINT AS warm_n, max(slope) FILTER (WHERE warm) AS warm_slope
  FROM s GROUP BY 1, 2
)
SELECT *, CASE WHEN cold_slope IS NOT NULL AND warm_slope IS NOT NULL THEN cold_slope < 0 AND warm_slope > 0 END AS v_shape FROM p
"""


def heating_cooling_slopes(spark: SparkSession, folder: str, turn: float = 22.0) -> DataFrame:
    """Does demand rise both as it gets colder and, above ``turn`` degrees, as it gets warmer?"""
    return responses.heating_cooling_slopes(resolved_series(spark, folder), weather_series(spark, folder), turn)


UNEXPLAINED_DAYS_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE},
a AS (SELECT area_id, CAST(ts AS DATE) AS day, avg(demand_mw) AS avg_mw FROM r GROUP BY 1, 2 HAVING count(demand_mw) = 48),
b AS (SELECT area_id, CAST(ts AS DATE) AS day, avg(temperature_c) AS avg_temp_c FROM w GROUP BY 1, 2 HAVING count(temperature_c) > 0),
d AS (
  SELECT area_id, day, CASE WHEN day IN (SELECT holiday_date FROM holidays) THEN 'holiday'
    WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, avg_mw, avg_temp_c
  FROM a JOIN b USING (area_id, day)
),
f AS (
  SELECT area_id, date_trunc('month', day) AS month, day_type, regr_slope(avg_mw, avg_temp_c) AS k, regr_intercept(avg_mw, avg_temp_c) AS c
  FROM d GROUP BY ALL HAVING count(*) >= 3 AND min(avg_temp_c) < max(avg_temp_c)
)
SELECT d.*, c + k * avg_temp_c AS expected_mw, avg_mw / nullif(c + k * avg_temp_c, 0) AS ratio
FROM d LEFT JOIN f ON f.area_id = d.area_id AND f.month = date_trunc('month', d.day) AND f.day_type = d.day_type
"""


def unexplained_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's demand against its month's days of the same type at the same temperature."""
    return responses.unexplained_days(
        resolved_series(spark, folder), weather_series(spark, folder), read_table(spark, folder, "holidays")
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every area's hourly demand forecast one day ahead, beside the same hour a week earlier."""
    means = pairing.hourly_means(resolved_series(spark, folder))
    return forecasts.demand_forecast(means, read_table(spark, folder, "holidays"))


def demand_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the forecast per area, and that of taking the value a week earlier."""
    return forecasts.forecast_errors(demand_forecast(spark, folder))


def day_shapes(spark: SparkSession, folder: str, k: int = 4, out: str | None = None) -> DataFrame:
    """All days in ``k`` groups by the shape of their load curve; the centres are written to ``out``/centres."""
    days, centres = shapes.group_days(shapes.daily_shapes(resolved_series(spark, folder)), k)
    centres.write.mode("overwrite").parquet(f"{out or work_dir(spark, 'day_shapes')}/centres")
    holidays = read_table(spark, folder, "holidays").select(F.col("holiday_date").alias("day"), F.lit(True).alias("holiday")).distinct()
    kind = day_type(F.col("holiday").isNotNull(), F.col("day"))
    return days.join(holidays, "day", "left").select("area_id", "day", kind.alias("day_type"), "shape_group", "distance")
