"""Jobs applying the incoming demand batches to the stored demand table.

The loads change a demand table kept by area and month, rewriting only the
area-months that a batch touches, and return the table. ``store`` is the folder of
such a table and ``load`` the name under which a load that stopped is continued;
without them, each job starts a new table from ``demand_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import batches as B
from loadcurve.plans.stored_loads import load_demand
from loadcurve.session import stored
from loadcurve.sources.tables import read_table


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_store")


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_batches")


def _replace_sql(source: str, unit: str) -> str:
    return f"""
WITH t AS (SELECT DISTINCT * FROM demand_store),
b AS (SELECT *, date_trunc('{unit}', ts) AS scope FROM demand_batches WHERE source = '{source}'),
bad AS (SELECT batch_id FROM b GROUP BY batch_id HAVING count(DISTINCT scope) > 1),
ok AS (SELECT * FROM b WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
cand AS (SELECT DISTINCT area_id, scope, batch_id, modified_at, path FROM ok),
win AS (
  SELECT area_id, scope, batch_id FROM cand
  QUALIFY row_number() OVER (PARTITION BY area_id, scope ORDER BY modified_at DESC, path DESC, batch_id DESC) = 1
),
kept AS (
  SELECT ok.* FROM ok JOIN win ON win.area_id = ok.area_id AND win.scope = ok.scope AND win.batch_id = ok.batch_id
  QUALIFY row_number() OVER (PARTITION BY ok.area_id, ok.ts ORDER BY ok.line_no DESC) = 1
)
SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM t
WHERE NOT (source = '{source}' AND EXISTS (
  SELECT 1 FROM win WHERE win.area_id = t.area_id AND win.scope = date_trunc('{unit}', t.ts)))
UNION ALL
SELECT area_id, ts, '{source}', demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM kept
"""


REPLACE_MONTH_SQL = _replace_sql("monthly", "month")
REPLACE_DAY_SQL = _replace_sql("daily", "day")


def _track(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return _batches(spark, folder).where(F.col("source") == source)


def _replace(spark: SparkSession, folder: str, source: str, grain: str, store: str | None, load: str | None) -> DataFrame:
    new_rows, kept = B.newest_publications(_track(spark, folder, source), source, grain)
    return load_demand(
        spark,
        folder,
        kept.select("area_id", F.col("_scope").alias("ts")),
        lambda stored: B.outside_scopes(stored, kept, source, grain).unionByName(new_rows),
        store,
        load,
    )


def replace_month(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """Replace whole months of the monthly track with the newest batch per area-month."""
    return _replace(spark, folder, "monthly", "month", store, load)


def replace_day(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """Replace whole days of the daily track with the newest batch per area and day."""
    return _replace(spark, folder, "daily", "day", store, load)


def replace_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows deleted and inserted per replaced area-month."""
    target = _target(spark, folder)
    rows = _track(spark, folder, "monthly")
    _, kept = B.newest_publications(rows, "monthly", "month")
    return B.scope_counts(target, rows, kept, "monthly", "month")


UPSERT_BY_KEY_SQL = """
WITH t AS (SELECT DISTINCT * FROM demand_store),
i AS (
  SELECT * FROM demand_batches WHERE source IN ('monthly', 'daily')
  QUALIFY row_number() OVER (PARTITION BY area_id, ts, source
                             ORDER BY modified_at DESC, path DESC, batch_id DESC, line_no DESC) = 1
)
SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM t
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.area_id = t.area_id AND i.ts = t.ts AND i.source = t.source)
UNION ALL
SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM i
"""


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Insert or update demand rows by (area, period, source); the latest batch row wins."""
    incoming = _batches(spark, folder).where(F.col("source").isin("monthly", "daily"))
    return B.upsert_rows(_target(spark, folder), incoming)


def upsert_by_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted and updated key counts of the upsert."""
    incoming = _batches(spark, folder).where(F.col("source").isin("monthly", "daily"))
    return B.upsert_counts(_target(spark, folder).distinct(), incoming)


BATCH_LOG_APPLY_SQL = """
WITH t AS (SELECT DISTINCT * FROM demand_store),
verdict AS (
  SELECT batch_id FROM demand_batches GROUP BY batch_id
  HAVING bool_or(source NOT IN ('monthly', 'daily')) OR count(DISTINCT source) > 1 OR bool_or(demand_mw IS NULL)
    OR bool_or(coalesce(demand_mw < 0 OR solar_mw < 0 OR wind_mw < 0 OR wind_solar_mw < 0 OR supply_total_mw < 0, false))
    OR count(DISTINCT CASE WHEN source = 'monthly' THEN date_trunc('month', ts) END) > 1
    OR bool_or(source = 'monthly' AND (solar_mw IS NULL OR wind_mw IS NULL))
),
ok AS (SELECT * FROM demand_batches WHERE batch_id NOT IN (SELECT batch_id FROM verdict)),
mb AS (SELECT *, date_trunc('month', ts) AS scope FROM ok WHERE source = 'monthly'),
cand AS (SELECT DISTINCT area_id, scope, batch_id, modified_at, path FROM mb),
win AS (
  SELECT area_id, scope, batch_id FROM cand
  QUALIFY row_number() OVER (PARTITION BY area_id, scope ORDER BY modified_at DESC, path DESC, batch_id DESC) = 1
),
mk AS (
  SELECT mb.* FROM mb JOIN win ON win.area_id = mb.area_id AND win.scope = mb.scope AND win.batch_id = mb.batch_id
  QUALIFY row_number() OVER (PARTITION BY mb.area_id, mb.ts ORDER BY mb.line_no DESC) = 1
),
after_monthly AS (
  SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM t
  WHERE NOT (source = 'monthly' AND EXISTS (
    SELECT 1 FROM win WHERE win.area_id = t.area_id AND win.scope = date_trunc('month', t.ts)))
  UNION ALL
  SELECT area_id, ts, 'monthly', demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM mk
),
di AS (
  SELECT * FROM ok WHERE source = 'daily'
  QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY modified_at DESC, path DESC, batch_id DESC, line_no DESC) = 1
)
SELECT * FROM after_monthly a
WHERE NOT (a.source = 'daily' AND EXISTS (SELECT 1 FROM di WHERE di.area_id = a.area_id AND di.ts = a.ts))
UNION ALL
SELECT area_id, ts, 'daily', demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw FROM di
"""


def batch_log_apply(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """Apply every incoming batch in landing order: monthly replaces, daily upserts."""
    batches = _batches(spark, folder)
    verdicts = stored(B.batch_log_refusals(batches), "verdicts")
    return load_demand(
        spark,
        folder,
        batches.join(verdicts.where("reason is null"), "batch_id", "left_semi").select("area_id", "ts"),
        lambda stored: B.apply_batch_log(stored, batches, verdicts),
        store,
        load,
    )


def batch_log_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Refused batches of the batch log with the reason."""
    return B.batch_log_refusals(_batches(spark, folder)).where(F.col("reason").isNotNull())


def merge_corrections(
    spark: SparkSession, folder: str, corrections: DataFrame, store: str | None = None, load: str | None = None
) -> DataFrame:
    """Merge partial corrections into the demand table, updating only the measures that each row carries.

    ``corrections`` has the columns of ``demand_batches`` and ``carried``, the
    names of the measures that the row sets.
    """
    return load_demand(
        spark, folder, corrections.select("area_id", "ts"), lambda stored: B.merge_columns(stored, corrections), store, load
    )


def merge_correction_counts(spark: SparkSession, folder: str, corrections: DataFrame) -> DataFrame:
    """Keys that partial corrections insert and update."""
    return B.upsert_counts(_target(spark, folder), corrections)
