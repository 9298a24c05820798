"""Checks of the stored tables, the batch log and the gap acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import checks
from loadcurve.session import materialize, work_dir
from loadcurve.sources.tables import DEMAND_COLUMNS, read_table


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_store")


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_store")


TABLE_CONSTRAINTS_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'demand_store' AS table_name, area_id, ts, source, 'demand_not_null' AS rule FROM demand_store WHERE demand_mw IS NULL
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'demand_non_negative' FROM demand_store WHERE demand_mw < 0
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'solar_non_negative' FROM demand_store WHERE solar_mw < 0
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'wind_non_negative' FROM demand_store WHERE wind_mw < 0
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'wind_solar_non_negative' FROM demand_store WHERE wind_solar_mw < 0
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'source_known' FROM demand_store WHERE source NOT IN ('monthly', 'daily')
  UNION ALL SELECT 'demand_store', area_id, ts, source, 'monthly_parts' FROM demand_store
    WHERE source = 'monthly' AND NOT coalesce(wind_mw IS NOT NULL AND solar_mw IS NOT NULL AND wind_solar_mw IS NOT NULL
      AND abs(wind_solar_mw - (wind_mw + solar_mw)) < 0.05, true)
  UNION ALL SELECT 'weather_store', area_id, ts, CAST(NULL AS VARCHAR), 'humidity_range' FROM weather_store
    WHERE relative_humidity_pct < 0 OR relative_humidity_pct > 100
)
"""


def table_constraints_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every table rule each stored demand or weather row breaks."""
    return checks.table_constraints_check(_demand(spark, folder), _weather(spark, folder))


KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'demand_store' AS table_name, area_id, ts, source, count(*) AS n_rows,
  count(DISTINCT ROW(demand_mw, solar_mw, wind_mw, wind_solar_mw, supply_total_mw)) AS distinct_rows
FROM demand_store GROUP BY area_id, ts, source HAVING count(*) > 1
UNION ALL
SELECT 'weather_store', area_id, ts, CAST(NULL AS VARCHAR), count(*),
  count(DISTINCT ROW(temperature_c, relative_humidity_pct, precipitation_mm, snowfall_cm, wind_speed_kmh))
FROM weather_store GROUP BY area_id, ts HAVING count(*) > 1
"""


def key_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the demand and weather tables, copies told from conflicts."""
    return checks.key_uniqueness_check(_demand(spark, folder), _weather(spark, folder))


BATCH_SCOPE_CHECK_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT date_trunc('month', ts)) AS months,
  count(DISTINCT source) AS sources,
  CASE WHEN count(DISTINCT source) > 1 THEN 'mixed_source'
       WHEN min(source) NOT IN ('monthly', 'daily') THEN 'unknown_source'
       WHEN min(source) = 'monthly' AND count(DISTINCT date_trunc('month', ts)) > 1 THEN 'multi_month'
       ELSE 'ok' END AS status,
  CAST(date_trunc('month', min(ts)) AS TIMESTAMP) AS window_start,
  CAST(date_trunc('month', max(ts)) + INTERVAL 1 MONTH AS TIMESTAMP) AS window_end
FROM demand_batches GROUP BY batch_id
"""


def batch_scope_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming batch's scope, status and the month window it would replace."""
    return checks.batch_scope_check(read_table(spark, folder, "demand_batches"))


RANGE_CHECK_SQL = """
SELECT batch_id, line_no, 'demand_mw' AS column_name, demand_mw AS value FROM demand_batches
WHERE source = 'daily' AND (demand_mw < 1500 OR demand_mw > 6000)
UNION ALL
SELECT batch_id, line_no, 'wind_solar_mw', wind_solar_mw FROM demand_batches
WHERE source = 'daily' AND (wind_solar_mw < 0 OR wind_solar_mw > 3000)
"""


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-track batch values outside their plausible bounds."""
    return checks.range_check(read_table(spark, folder, "demand_batches"))


GAP_ACK_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT * FROM gap_acks),
b AS (SELECT *, CAST(acked_at AS DATE) < gap_date + 2 AS refused FROM a)
SELECT area_id, gap_date, source, acked_at,
  CASE WHEN refused THEN 'refused'
       WHEN EXISTS (SELECT 1 FROM b x WHERE x.area_id = b.area_id AND x.gap_date = b.gap_date
                    AND x.source = b.source AND NOT x.refused AND x.acked_at < b.acked_at) THEN 'repeat'
       ELSE 'accepted' END AS status
FROM b
"""


def gap_ack_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap acknowledgement as accepted, refused or a repeat."""
    return checks.gap_ack_audit(read_table(spark, folder, "gap_acks"))


ACK_SCHEMA = "area_id bigint, gap_date date, source string, acked_at timestamp_ntz"

ACKNOWLEDGE_GAPS_SQL = """
SELECT area_id, gap_date, source, min(acked_at) AS acked_at FROM gap_acks
WHERE CAST(acked_at AS DATE) >= gap_date + 2 GROUP BY ALL
"""


def acknowledge_gaps(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Record the requests of ``gap_acks`` in the log of acknowledged losses, and return the log.

    ``log`` is the folder of an earlier log, by default a new one. Accepted requests
    are appended; ``refused_gap_requests`` tells why others are not.
    """
    log = log or work_dir(spark, "acknowledged_gaps")
    # An empty append makes a new log readable and adds nothing to an old one.
    spark.createDataFrame([], ACK_SCHEMA).write.mode("append").parquet(log)
    judged = checks.judge_acks(spark.read.schema(ACK_SCHEMA).parquet(log), read_table(spark, folder, "gap_acks"))
    accepted = materialize(judged.where("reason is null").drop("reason"))
    if not accepted.isEmpty():
        accepted.write.mode("append").parquet(log)
    return spark.read.schema(ACK_SCHEMA).parquet(log)


def refused_gap_requests(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """The requests of ``gap_acks`` that the log doesn't take, each with its reason."""
    known = spark.read.schema(ACK_SCHEMA).parquet(log) if log else spark.createDataFrame([], ACK_SCHEMA)
    return checks.judge_acks(known, read_table(spark, folder, "gap_acks")).where("reason is not null")


CAPTURE_GAPS_SQL = """
WITH dl AS (SELECT DISTINCT area_id, CAST(ts AS DATE) AS day FROM demand_store WHERE source = 'daily'),
b AS (SELECT min(day) AS lo, max(day) + 1 AS today FROM dl),
areas AS (SELECT DISTINCT area_id FROM dl),
spine AS (
  SELECT a.area_id, CAST(g.d AS DATE) AS day, b.today
  FROM areas a CROSS JOIN b
  CROSS JOIN unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.today - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d)
)
SELECT s.area_id, s.day AS gap_date, CAST(s.today - s.day AS INTEGER) AS age_days,
  CASE WHEN s.today - s.day = 1 THEN 'recoverable' WHEN s.today - s.day = 2 THEN 'newly_permanent'
       ELSE 'permanent' END AS state
FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM dl WHERE dl.area_id = s.area_id AND dl.day = s.day)
  AND NOT EXISTS (SELECT 1 FROM gap_acks g WHERE g.area_id = s.area_id AND g.gap_date = s.day
                  AND g.source = 'daily' AND CAST(g.acked_at AS DATE) >= s.day + 2)
"""


def capture_gaps(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Daily-track capture gaps per area and day, hiding properly acknowledged ones.

    Acknowledgements come from ``gap_acks``, or from the ``log`` that ``acknowledge_gaps`` keeps.

    ``today`` is the day after the latest daily date. The two date bounds are
    one aggregate row read on the driver; the day spine is then generated per
    area on the executors.
    """
    acks = spark.read.schema(ACK_SCHEMA).parquet(log) if log else read_table(spark, folder, "gap_acks")
    days = checks.daily_days(_demand(spark, folder))
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "area_id bigint, gap_date date, age_days int, state string")
    lo, hi = bounds["lo"], bounds["hi"]
    spine = days.select("area_id").distinct().select(
        "area_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    )
    gaps = spine.join(days, ["area_id", "day"], "left_anti").join(
        checks.valid_acks(acks).withColumnRenamed("gap_date", "day"),
        ["area_id", "day"],
        "left_anti",
    )
    age = (F.datediff(F.date_add(F.lit(hi), 1), F.col("day"))).cast("int")
    return gaps.select(
        "area_id", F.col("day").alias("gap_date"), age.alias("age_days"), checks.gap_state(age).alias("state")
    )


SOURCE_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_store WHERE source IN ('monthly', 'daily')),
m AS (SELECT * FROM d WHERE source = 'monthly'),
dd AS (SELECT * FROM d WHERE source = 'daily'),
c AS (
  SELECT m.area_id, m.demand_mw AS md, dd.demand_mw AS dm, m.wind_solar_mw AS mw, dd.wind_solar_mw AS dw
  FROM m JOIN dd ON dd.area_id = m.area_id AND dd.ts = m.ts
),
a AS (SELECT DISTINCT area_id FROM dd)
SELECT a.area_id, count(c.area_id) AS half_hours_compared,
  count(*) FILTER (WHERE md IS NOT NULL AND dm IS NOT NULL) AS demand_compared,
  count(*) FILTER (WHERE md IS NOT NULL AND dm IS NOT NULL AND abs(md - dm) >= 0.05) AS demand_disagree,
  count(*) FILTER (WHERE mw IS NOT NULL AND dw IS NOT NULL) AS wind_solar_compared,
  count(*) FILTER (WHERE mw IS NOT NULL AND dw IS NOT NULL AND abs(mw - dw) >= 0.05) AS wind_solar_disagree,
  max(abs(md - dm)) AS max_abs_demand_diff_mw
FROM a LEFT JOIN c ON c.area_id = a.area_id GROUP BY a.area_id
"""


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily against monthly track wherever both hold a period, with the count compared."""
    return checks.source_agreement(_demand(spark, folder))


BACKFILL_DERIVED_COLUMN_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_store),
b AS (
  SELECT area_id, ts, source, demand_mw, solar_mw, wind_mw,
    CASE WHEN source = 'monthly' THEN wind_mw + solar_mw END AS wind_solar_mw, supply_total_mw
  FROM d
)
SELECT * FROM b
WHERE demand_mw IS NOT NULL AND coalesce(demand_mw >= 0, true)
  AND coalesce(solar_mw >= 0, true) AND coalesce(wind_mw >= 0, true) AND coalesce(wind_solar_mw >= 0, true)
  AND source IN ('monthly', 'daily')
  AND (source <> 'monthly' OR coalesce(wind_mw IS NOT NULL AND solar_mw IS NOT NULL AND wind_solar_mw IS NOT NULL
       AND abs(wind_solar_mw - (wind_mw + solar_mw)) < 0.05, true))
"""


def backfill_derived_column(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the demand table with wind_solar_mw derived, quarantining rule breakers.

    The rebuilt table is written to a new location (``out``/table, by month)
    and the quarantine with the rules each row broke to ``out``/quarantine;
    the rebuilt table is returned as read back.
    """
    from loadcurve.operators.writers import write_by_month

    rebuilt = checks.rebuild_wind_solar(_demand(spark, folder))
    kept, quarantined = checks.split_by_rules(rebuilt, checks.demand_rules())
    target = out or work_dir(spark, "backfill_derived_column")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return write_by_month(kept.select(*DEMAND_COLUMNS), f"{target}/table", "ts")
