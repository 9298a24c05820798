"""Jobs over the resolved demand series, with their reference SQL.

The resolved series comes from ``demand_store``: the corrected monthly track
wherever it has a row, else the preliminary daily track.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import pairing, profiles, ramps
from loadcurve.operators.precedence import distinct_weather, resolve_sources
from loadcurve.operators.stores import read_store
from loadcurve.plans.common_sql import RESOLVED_CTE, WEATHER_CTE
from loadcurve.sources.tables import DEMAND_COLUMNS, read_table

DEFAULT_DAY = dt.date(2026, 7, 30)


def demand_rows(
    spark: SparkSession, folder: str, store: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """The rows of ``demand_store``, or those of a table kept by area and month, of which only the months asked for are read."""
    if store is None:
        return read_table(spark, folder, "demand_store")
    return read_store(spark, store, start=start, end=end)


def resolved_series(
    spark: SparkSession, folder: str, store: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    return resolve_sources(demand_rows(spark, folder, store, start, end))


def weather_series(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_weather(read_table(spark, folder, "weather_store"))


# --- source precedence -------------------------------------------------------

SOURCE_PRECEDENCE_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM r
"""


def source_precedence(
    spark: SparkSession, folder: str, store: str | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """The resolved series with all demand columns; that of a stored table may be limited to a time range."""
    return resolved_series(spark, folder, store, start, end).select(*DEMAND_COLUMNS)


RESAMPLE_HOURLY_MEAN_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, date_trunc('hour', ts) AS hour_ts, avg(demand_mw) AS demand_mw, count(*) AS readings
FROM r GROUP BY 1, 2
"""


def resample_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean demand per area, with the number of readings in each hour."""
    return pairing.hourly_means(resolved_series(spark, folder))


PERIOD_SLICE_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, ts, demand_mw, source FROM r
WHERE ts >= TIMESTAMP '2026-07-30 00:00:00' AND ts < TIMESTAMP '2026-07-31 00:00:00'
ORDER BY area_id, ts
"""


def period_slice(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """The resolved readings of one day for every area, in time order."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return profiles.period_slice(resolved_series(spark, folder, store, start, end), start, end)


# --- joins with weather ------------------------------------------------------

HOUR_FLOOR_JOIN_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}
SELECT r.area_id, r.ts, r.demand_mw, w.temperature_c
FROM r JOIN w ON w.area_id = r.area_id AND w.ts = date_trunc('hour', r.ts)
"""


def hour_floor_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved half hour with its hour's temperature."""
    return pairing.hour_floor_join(resolved_series(spark, folder), weather_series(spark, folder)).select(
        "area_id", "ts", "demand_mw", "temperature_c"
    )


GRAIN_MATCH_COUNTS_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}
SELECT r.area_id,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.area_id = r.area_id AND w.ts = date_trunc('hour', r.ts))) AS matched_rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.area_id = r.area_id AND w.ts = r.ts)) AS matched_rows_exact
FROM r GROUP BY r.area_id
"""


def grain_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows matched to weather on the floored hour and on the exact timestamp, per area."""
    return pairing.grain_match_counts(resolved_series(spark, folder), weather_series(spark, folder))


UNMATCHED_PERIODS_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE}
SELECT r.area_id, r.ts FROM r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.area_id = r.area_id AND w.ts = date_trunc('hour', r.ts))
"""


def unmatched_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved periods with no weather row for their hour."""
    return pairing.unmatched_periods(resolved_series(spark, folder), weather_series(spark, folder))


PAIRING_PREVIEW_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE},
j AS (
  SELECT r.area_id, r.ts, r.demand_mw, w.temperature_c
  FROM r JOIN w ON w.area_id = r.area_id AND w.ts = date_trunc('hour', r.ts)
)
SELECT a.area_id, a.ts, a.demand_mw, a.temperature_c FROM j a
WHERE (SELECT count(*) FROM j b WHERE b.area_id = a.area_id AND b.ts < a.ts) < 10
"""


def pairing_preview(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first k demand-weather pairs per area in time order."""
    from pyspark.sql import Window

    pairs = pairing.hour_floor_join(resolved_series(spark, folder), weather_series(spark, folder))
    order = Window.partitionBy("area_id").orderBy("ts")
    return (
        pairs.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= k)
        .select("area_id", "ts", "demand_mw", "temperature_c")
    )


HOURLY_DEMAND_WEATHER_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE},
hm AS (SELECT area_id, date_trunc('hour', ts) AS hour_ts, avg(demand_mw) AS demand_mw, count(*) AS readings FROM r GROUP BY 1, 2)
SELECT hm.area_id, hm.hour_ts, hm.demand_mw, hm.readings, w.temperature_c, w.relative_humidity_pct,
  w.precipitation_mm, w.snowfall_cm, w.wind_speed_kmh
FROM hm LEFT JOIN w ON w.area_id = hm.area_id AND w.ts = hm.hour_ts
"""


def hourly_demand_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The hourly analysis table, written partitioned by month and read back.

    ``out`` is the table location; by default a fresh folder under the
    session's checkpoint folder. Writing also cuts the lineage for later use.
    """
    from loadcurve.operators.writers import write_by_month
    from loadcurve.session import work_dir

    table = pairing.hourly_demand_weather(resolved_series(spark, folder), weather_series(spark, folder))
    target = out or work_dir(spark, "hourly_demand_weather")
    return write_by_month(table, target, "hour_ts")


# --- daily and hourly reports ------------------------------------------------

HOURLY_PROFILE_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS readings,
  count(*) FILTER (WHERE demand_mw IS NULL) AS null_readings,
  avg(demand_mw) AS avg_demand_mw, min(demand_mw) AS min_demand_mw, max(demand_mw) AS max_demand_mw
FROM r GROUP BY 1, 2
"""


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load curve by hour of day per area."""
    return profiles.hourly_profile(resolved_series(spark, folder))


_DAY_TYPE_SQL = """
CASE WHEN CAST(r.ts AS DATE) IN (SELECT holiday_date FROM holidays) THEN 'holiday'
     WHEN dayofweek(r.ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
"""

DAY_TYPE_SUMMARY_SQL = f"""
WITH {RESOLVED_CTE},
t AS (SELECT r.*, {_DAY_TYPE_SQL} AS day_type FROM r)
SELECT area_id, day_type, count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS periods,
  avg(demand_mw) AS avg_mw, max(demand_mw) AS max_mw,
  count(*) FILTER (WHERE demand_mw > 3500) AS periods_over_3500,
  100.0 * count(*) FILTER (WHERE demand_mw > 3500) / count(*) AS pct_over
FROM t GROUP BY 1, 2
"""


def day_type_summary(spark: SparkSession, folder: str, threshold: float = profiles.DEFAULT_THRESHOLD_MW) -> DataFrame:
    """Holidays, weekends and weekdays compared per area."""
    return profiles.day_type_summary(
        resolved_series(spark, folder), read_table(spark, folder, "holidays"), threshold=threshold
    )


WEEKDAY_MEAN_EXCL_HOLIDAY_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, CAST(dayofweek(ts) AS INTEGER) AS dow, avg(demand_mw) AS avg_all,
  avg(demand_mw) FILTER (WHERE CAST(ts AS DATE) NOT IN (SELECT holiday_date FROM holidays)) AS avg_excl_holiday
FROM r GROUP BY 1, 2
"""


def weekday_mean_excl_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean demand per weekday with and without holidays, per area."""
    return profiles.weekday_mean_excl_holiday(resolved_series(spark, folder), read_table(spark, folder, "holidays"))


SINGLE_DAY_AUDIT_SQL = f"""
WITH {RESOLVED_CTE},
a AS (SELECT DISTINCT area_id FROM r),
s AS (SELECT * FROM r WHERE CAST(ts AS DATE) = DATE '2026-07-30')
SELECT a.area_id, DATE '2026-07-30' AS day, count(s.ts) AS rows_present, count(s.demand_mw) AS values_present,
  avg(s.demand_mw) AS avg_mw, max(s.demand_mw) AS max_mw
FROM a LEFT JOIN s ON s.area_id = a.area_id GROUP BY a.area_id
"""


def single_day_audit(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """One date audited for every area, with zero counts where it is absent."""
    start = dt.datetime.combine(day, dt.time())
    of_day = demand_rows(spark, folder, store, start, start + dt.timedelta(days=1))
    return profiles.single_day_audit(demand_rows(spark, folder, store), day, of_day=of_day)


WEEKDAY_THRESHOLD_COUNTS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, CAST(ts AS DATE) AS day, avg(demand_mw) AS avg_mw, max(demand_mw) AS max_mw,
  count(*) FILTER (WHERE demand_mw > 3400) AS periods_over_3400,
  count(*) FILTER (WHERE demand_mw > 3500) AS periods_over_3500
FROM r WHERE dayofweek(ts) = 1 GROUP BY 1, 2
"""


def weekday_threshold_counts(spark: SparkSession, folder: str, weekday: int = 1) -> DataFrame:
    """Each Monday (or another weekday): periods above 3400 and 3500 MW, per area."""
    return profiles.weekday_threshold_counts(resolved_series(spark, folder), weekday)


DAILY_EXCEEDANCE_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, CAST(ts AS DATE) AS day, avg(demand_mw) AS avg_mw,
  count(*) FILTER (WHERE demand_mw > 3500) AS periods_over_3500,
  100.0 * count(*) FILTER (WHERE demand_mw > 3500) / count(*) AS pct_over
FROM r GROUP BY 1, 2
"""


def daily_exceedance(spark: SparkSession, folder: str, threshold: float = profiles.DEFAULT_THRESHOLD_MW) -> DataFrame:
    """Daily mean and the count and share of periods above the threshold, per area."""
    return profiles.daily_exceedance(resolved_series(spark, folder), threshold=threshold)


INCOMPLETE_DAYS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT area_id, CAST(ts AS DATE) AS day, count(*) AS rows_present, count(demand_mw) AS values_present
FROM r GROUP BY 1, 2 HAVING count(*) <> 48 OR count(demand_mw) <> 48
"""


def incomplete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Area-days whose row or value count is not 48."""
    return profiles.incomplete_days(resolved_series(spark, folder))


DAILY_PEAK_TIMES_SQL = f"""
WITH {RESOLVED_CTE},
m AS (SELECT area_id, CAST(ts AS DATE) AS day, max(demand_mw) AS peak FROM r GROUP BY 1, 2)
SELECT r.area_id, m.day, CAST(dayofweek(r.ts) AS INTEGER) AS dow, strftime(r.ts, '%H:%M') AS peak_time,
  r.demand_mw AS peak_mw
FROM r JOIN m ON m.area_id = r.area_id AND m.day = CAST(r.ts AS DATE) AND r.demand_mw = m.peak
"""


def daily_peak_times(spark: SparkSession, folder: str) -> DataFrame:
    """When each area's daily peak happened, ties kept."""
    return profiles.daily_peak_times(resolved_series(spark, folder))


DAILY_AREA_REPORT_SQL = f"""
WITH {RESOLVED_CTE},
g AS (
  SELECT area_id, CAST(ts AS DATE) AS day, count(*) AS rows_present, count(demand_mw) AS values_present,
    avg(demand_mw) AS avg_mw, max(demand_mw) AS max_mw,
    count(*) FILTER (WHERE demand_mw > 3500) AS periods_over_3500,
    count(*) FILTER (WHERE source = 'monthly') AS monthly_rows
  FROM r GROUP BY 1, 2
)
SELECT g.area_id, g.day,
  CASE WHEN g.day IN (SELECT holiday_date FROM holidays) THEN 'holiday'
       WHEN dayofweek(g.day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  g.rows_present, g.values_present, (g.rows_present = 48 AND g.values_present = 48) AS complete,
  g.avg_mw, g.max_mw,
  (SELECT strftime(min(r.ts), '%H:%M') FROM r WHERE r.area_id = g.area_id AND CAST(r.ts AS DATE) = g.day
     AND r.demand_mw = g.max_mw) AS peak_time,
  g.periods_over_3500, g.monthly_rows
FROM g
"""


def daily_area_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily report per area and day, written partitioned by month and read back."""
    from loadcurve.operators.writers import write_by_month
    from loadcurve.session import work_dir

    report = profiles.daily_area_report(resolved_series(spark, folder), read_table(spark, folder, "holidays"))
    target = out or work_dir(spark, "daily_area_report")
    return write_by_month(report, target, "day")


DAILY_DEMAND_WEATHER_SQL = f"""
WITH {RESOLVED_CTE}, {WEATHER_CTE},
dd AS (SELECT area_id, CAST(ts AS DATE) AS day, avg(demand_mw) AS avg_mw, max(demand_mw) AS max_mw
       FROM r WHERE dayofweek(ts) = 1 GROUP BY 1, 2),
wd AS (SELECT area_id, CAST(ts AS DATE) AS day, avg(temperature_c) AS avg_temp_c,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c FROM w GROUP BY 1, 2)
SELECT dd.area_id, dd.day, dd.avg_mw, dd.max_mw, wd.avg_temp_c, wd.min_temp_c, wd.max_temp_c
FROM dd JOIN wd ON wd.area_id = dd.area_id AND wd.day = dd.day
"""


def daily_demand_weather(spark: SparkSession, folder: str, weekday: int = 1) -> DataFrame:
    """Daily demand against daily temperature for one weekday, per area."""
    return profiles.daily_demand_weather(resolved_series(spark, folder), weather_series(spark, folder), weekday)


# --- ramps --------------------------------------------------------------------

_RAMPS_CTE = """
ramps AS (
  SELECT b.area_id, b.ts AS half_hour, CAST(dayofweek(b.ts) AS INTEGER) AS dow,
    a.demand_mw AS mw_at_00, b.demand_mw AS mw_at_30, b.demand_mw - a.demand_mw AS ramp_mw
  FROM r b JOIN r a ON a.area_id = b.area_id AND a.ts = b.ts - INTERVAL 30 MINUTE
  WHERE minute(b.ts) = 30 AND a.demand_mw IS NOT NULL AND b.demand_mw IS NOT NULL
)
"""

INTRA_HOUR_RAMPS_SQL = f"""
WITH {RESOLVED_CTE}, {_RAMPS_CTE}
SELECT * FROM ramps
"""


def intra_hour_ramps(spark: SparkSession, folder: str) -> DataFrame:
    """Each :30 reading paired with the :00 reading of the same hour."""
    return ramps.intra_hour_ramps(resolved_series(spark, folder))


RAMP_SUMMARY_SQL = f"""
WITH {RESOLVED_CTE}, {_RAMPS_CTE},
m AS (SELECT area_id, avg(demand_mw) AS mean_mw FROM r GROUP BY 1)
SELECT ramps.area_id, count(*) AS pairs, max(abs(ramp_mw)) AS max_abs_ramp_mw, max(ramp_mw) AS largest_up_ramp_mw,
  min(ramp_mw) AS largest_down_ramp_mw, avg(abs(ramp_mw)) AS mean_abs_ramp_mw,
  100.0 * max(abs(ramp_mw)) / nullif(any_value(m.mean_mw), 0) AS pct_of_mean_demand
FROM ramps JOIN m ON m.area_id = ramps.area_id GROUP BY ramps.area_id
"""


def ramp_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ramp extremes per area and the largest as a share of mean demand."""
    return ramps.ramp_summary(resolved_series(spark, folder))


RAMP_BY_HOUR_SQL = f"""
WITH {RESOLVED_CTE}, {_RAMPS_CTE}
SELECT area_id, CAST(hour(half_hour) AS INTEGER) AS hour_of_day, count(*) AS pairs, avg(ramp_mw) AS mean_signed_ramp,
  avg(abs(ramp_mw)) AS mean_abs_ramp, max(ramp_mw) AS max_up, min(ramp_mw) AS max_down
FROM ramps GROUP BY 1, 2
"""


def ramp_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Signed and absolute ramps by hour of day, per area."""
    return ramps.ramp_by_hour(resolved_series(spark, folder))


TOP_RAMPS_SQL = f"""
WITH {RESOLVED_CTE}, {_RAMPS_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY area_id ORDER BY abs(ramp_mw) DESC, half_hour) AS INTEGER) AS rank
           FROM ramps)
SELECT area_id, rank, half_hour, dow, mw_at_00, mw_at_30, ramp_mw FROM ranked WHERE rank <= 10
"""


def top_ramps(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest ramps by absolute size per area, shown signed."""
    return ramps.top_ramps(resolved_series(spark, folder), k)
