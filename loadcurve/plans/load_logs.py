"""Jobs reporting what loads did or would do, with reference SQL where tables alone decide it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import load_logs
from loadcurve.plans.file_loads import daily_frame, weather_frame
from loadcurve.sources.tables import read_table

BACKFILL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_store),
b AS (SELECT * REPLACE (CASE WHEN source = 'monthly' THEN wind_mw + solar_mw END AS wind_solar_mw) FROM d),
k AS (
  SELECT source, coalesce(demand_mw >= 0, false) AND coalesce(solar_mw >= 0, true) AND coalesce(wind_mw >= 0, true)
    AND coalesce(wind_solar_mw >= 0, true) AND source IN ('monthly', 'daily')
    AND (source <> 'monthly' OR wind_solar_mw IS NOT NULL) AS keeps
  FROM b
)
SELECT source, count(*) FILTER (WHERE keeps) AS rows_kept, count(*) FILTER (WHERE NOT keeps) AS rows_quarantined
FROM k GROUP BY source
"""


def backfill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and quarantined per source by the rebuild with a derived wind and solar total."""
    return load_logs.rebuild_counts(read_table(spark, folder, "demand_store"))


def batch_apply_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each incoming batch did to the demand table: rows deleted, inserted and updated."""
    return load_logs.batch_apply_log(read_table(spark, folder, "demand_store"), read_table(spark, folder, "demand_batches"))


def daily_capture_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily capture with its verdict and the rows it inserted or replaced."""
    return load_logs.capture_log(read_table(spark, folder, "demand_store"), daily_frame(spark, folder))


def replace_span_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, the weather file that replaced a time span, and the rows deleted and inserted."""
    return load_logs.span_counts(read_table(spark, folder, "weather_store"), weather_frame(spark, folder))


MONTHLY_REVISIONS_SQL = """
WITH ok AS (
  SELECT batch_id, min(modified_at) AS modified_at, min(path) AS path FROM demand_batches GROUP BY batch_id
  HAVING min(source) = 'monthly' AND max(source) = 'monthly' AND count(DISTINCT date_trunc('month', ts)) = 1
),
v AS (
  SELECT b.*, strftime(b.ts, '%Y%m') AS month FROM demand_batches b WHERE batch_id IN (SELECT batch_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY batch_id, area_id, ts ORDER BY line_no DESC) = 1
),
p AS (
  SELECT area_id, month, batch_id, ok.modified_at,
    lag(batch_id) OVER (PARTITION BY area_id, month ORDER BY ok.modified_at, ok.path, batch_id) AS prev
  FROM (SELECT DISTINCT area_id, month, batch_id FROM v) JOIN ok USING (batch_id)
),
t AS (
  SELECT DISTINCT p.*, v.ts FROM p JOIN v ON v.area_id = p.area_id AND v.month = p.month AND v.batch_id IN (p.batch_id, p.prev)
  WHERE p.prev IS NOT NULL
),
c AS (
  SELECT t.*, n.batch_id AS n_id, o.batch_id AS o_id, abs(n.demand_mw - o.demand_mw) AS change,
    n.demand_mw IS DISTINCT FROM o.demand_mw OR n.solar_mw IS DISTINCT FROM o.solar_mw OR n.wind_mw IS DISTINCT FROM o.wind_mw
      OR n.wind_solar_mw IS DISTINCT FROM o.wind_solar_mw OR n.supply_total_mw IS DISTINCT FROM o.supply_total_mw AS differs
  FROM t LEFT JOIN v n ON n.area_id = t.area_id AND n.ts = t.ts AND n.batch_id = t.batch_id
  LEFT JOIN v o ON o.area_id = t.area_id AND o.ts = t.ts AND o.batch_id = t.prev
)
SELECT area_id, month, batch_id, prev AS previous_batch_id, modified_at,
  count(*) FILTER (WHERE o_id IS NULL) AS periods_added, count(*) FILTER (WHERE n_id IS NULL) AS periods_retracted,
  count(*) FILTER (WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND differs) AS periods_changed,
  count(*) FILTER (WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND NOT differs) AS periods_same,
  max(change) AS max_abs_change_mw
FROM c GROUP BY ALL
"""


def monthly_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each republished month changed since the publication before it."""
    return load_logs.monthly_revisions(read_table(spark, folder, "demand_batches"))
