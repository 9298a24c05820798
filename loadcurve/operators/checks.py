"""Validation of stored tables, incoming batches and acknowledgements.

The checks return violation or verdict rows for a whole table or batch log
at once instead of stopping at the first bad row, so one job reports every
problem and the writers can refuse exactly the offending batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import day_of, month_start, next_month_start
from loadcurve.operators.precedence import SOURCE_RANKS
from loadcurve.sources.tables import DEMAND_COLUMNS, WEATHER_COLUMNS

# Inclusive plausibility bounds of the daily track after unit conversion, MW.
DAILY_BOUNDS = {"demand_mw": (1500.0, 6000.0), "wind_solar_mw": (0.0, 3000.0)}
# Largest tolerated gap between the stored wind+solar total and wind + solar, MW.
TOTAL_TOLERANCE_MW = 0.05
# Age in days from which a missing daily capture can no longer be fetched.
LOST_AFTER_DAYS = 2


def demand_rules() -> dict[str, Column]:
    """Rules of the demand table as tests; a test that evaluates to NULL passes."""
    c = F.col
    monthly_parts = (
        c("wind_mw").isNotNull()
        & c("solar_mw").isNotNull()
        & c("wind_solar_mw").isNotNull()
        & (F.abs(c("wind_solar_mw") - (c("wind_mw") + c("solar_mw"))) < TOTAL_TOLERANCE_MW)
    )
    return {
        "demand_not_null": c("demand_mw").isNotNull(),
        "demand_non_negative": c("demand_mw") >= 0,
        "solar_non_negative": c("solar_mw").isNull() | (c("solar_mw") >= 0),
        "wind_non_negative": c("wind_mw").isNull() | (c("wind_mw") >= 0),
        "wind_solar_non_negative": c("wind_solar_mw").isNull() | (c("wind_solar_mw") >= 0),
        "source_known": c("source").isin(list(SOURCE_RANKS)),
        "monthly_parts": F.when(c("source") == "monthly", monthly_parts).otherwise(F.lit(True)),
    }


def weather_rules() -> dict[str, Column]:
    c = F.col("relative_humidity_pct")
    return {"humidity_range": c.isNull() | c.between(0, 100)}


def broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (empty when none)."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(test, F.lit(True)), F.lit(name)) for name, test in rules.items()])
    )


def table_constraints_check(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per distinct (table, area, ts, source, rule) broken."""
    d = demand.select(
        F.lit("demand_store").alias("table_name"),
        "area_id",
        "ts",
        "source",
        F.explode(broken_rules(demand_rules())).alias("rule"),
    )
    w = weather.select(
        F.lit("weather_store").alias("table_name"),
        "area_id",
        "ts",
        F.lit(None).cast("string").alias("source"),
        F.explode(broken_rules(weather_rules())).alias("rule"),
    )
    return d.unionByName(w).distinct()


def repeated_keys(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: n_rows and distinct_rows (1 means exact copies).

    Two aggregation levels: whole rows first, so copies collapse map-side,
    then keys.
    """
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("n_rows") > 1)


def key_uniqueness_check(demand: DataFrame, weather: DataFrame) -> DataFrame:
    d = repeated_keys(demand, ["area_id", "ts", "source"], DEMAND_COLUMNS).select(
        F.lit("demand_store").alias("table_name"), "area_id", "ts", "source", "n_rows", "distinct_rows"
    )
    w = repeated_keys(weather, ["area_id", "ts"], WEATHER_COLUMNS).select(
        F.lit("weather_store").alias("table_name"),
        "area_id",
        "ts",
        F.lit(None).cast("string").alias("source"),
        "n_rows",
        "distinct_rows",
    )
    return d.unionByName(w)


def batch_scope_check(batches: DataFrame) -> DataFrame:
    """Per batch: size, months and sources covered, a status, and the month window."""
    # Counted per source and month first: these buffers have a fixed width, so the readings need no sort.
    parts = batches.groupBy("batch_id", "source", month_start("ts").alias("_month")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi")
    )
    agg = parts.groupBy("batch_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.countDistinct("_month").alias("months"),
        F.countDistinct("source").alias("sources"),
        F.min("source").alias("_source"),
        F.min("_lo").alias("_first"),
        F.max("_hi").alias("_last"),
    )
    status = (
        F.when(F.col("sources") > 1, "mixed_source")
        .when(~F.col("_source").isin(list(SOURCE_RANKS)), "unknown_source")
        .when((F.col("_source") == "monthly") & (F.col("months") > 1), "multi_month")
        .otherwise("ok")
    )
    return agg.select(
        "batch_id",
        "n_rows",
        "months",
        "sources",
        status.alias("status"),
        month_start("_first").alias("window_start"),
        next_month_start("_last").alias("window_end"),
    )


def range_check(batches: DataFrame, bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Daily-track values outside their inclusive bounds: one row per row and column."""
    bounds = bounds or DAILY_BOUNDS
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in bounds]
    )
    exploded = batches.where(F.col("source") == "daily").select("batch_id", "line_no", F.inline(cells))
    outside = None
    for name, (lo, hi) in bounds.items():
        test = (F.col("column_name") == name) & ~F.col("value").between(lo, hi)
        outside = test if outside is None else outside | test
    return exploded.where(F.col("value").isNotNull() & outside)


def gap_ack_audit(acks: DataFrame) -> DataFrame:
    """Every distinct acknowledgement: accepted, refused (too early) or a repeat."""
    key = ["area_id", "gap_date", "source"]
    rows = acks.distinct().withColumn(
        "_refused", F.to_date("acked_at") < F.date_add(F.col("gap_date"), LOST_AFTER_DAYS)
    )
    first_ok = rows.where(~F.col("_refused")).groupBy(*key).agg(F.min("acked_at").alias("_first_ok"))
    j = rows.join(first_ok, key, "left")
    status = (
        F.when(F.col("_refused"), "refused")
        .when(F.col("acked_at") > F.col("_first_ok"), "repeat")
        .otherwise("accepted")
    )
    return j.select(*key, "acked_at", status.alias("status"))


def valid_acks(acks: DataFrame, source: str = "daily") -> DataFrame:
    """Distinct (area_id, gap_date) with an acknowledgement made once the day was lost."""
    return (
        acks.where(
            (F.col("source") == source)
            & (F.to_date("acked_at") >= F.date_add(F.col("gap_date"), LOST_AFTER_DAYS))
        )
        .select("area_id", "gap_date")
        .distinct()
    )


def judge_acks(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct request to acknowledge a gap, with ``reason`` NULL where the log may take it.

    Requests are taken in order of ``acked_at``. One is refused as recoverable
    while the day could still be fetched, else as a repeat if the log, or an
    accepted request before it, holds the same area, date and source.
    """
    key = ["area_id", "gap_date", "source"]
    recoverable = F.to_date("acked_at") < F.date_add(F.col("gap_date"), LOST_AFTER_DAYS)
    rows = requests.select(*key, "acked_at").distinct().withColumn("_early", recoverable)
    first = rows.where(~F.col("_early")).groupBy(*key).agg(F.min("acked_at").alias("_first"))
    known = log.select(*key).distinct().withColumn("_known", F.lit(True))
    repeat = F.col("_known").isNotNull() | (F.col("acked_at") > F.col("_first"))
    reason = F.when(F.col("_early"), "recoverable").when(repeat, "repeat")
    return rows.join(first, key, "left").join(known, key, "left").select(*key, "acked_at", reason.alias("reason"))


def gap_state(age_days: Column) -> Column:
    return (
        F.when(age_days == 1, "recoverable")
        .when(age_days == LOST_AFTER_DAYS, "newly_permanent")
        .when(age_days > LOST_AFTER_DAYS, "permanent")
    )


def source_agreement(demand: DataFrame, tolerance: float = TOTAL_TOLERANCE_MW) -> DataFrame:
    """Monthly against daily demand and wind+solar wherever both tracks hold a period."""
    src = F.col("source")
    per_ts = (
        demand.where(src.isin(list(SOURCE_RANKS)))
        .groupBy("area_id", "ts")
        .agg(
            F.max(src == "monthly").alias("_has_m"),
            F.max(src == "daily").alias("_has_d"),
            F.max(F.when(src == "monthly", F.col("demand_mw"))).alias("_m_demand"),
            F.max(F.when(src == "daily", F.col("demand_mw"))).alias("_d_demand"),
            F.max(F.when(src == "monthly", F.col("wind_solar_mw"))).alias("_m_ws"),
            F.max(F.when(src == "daily", F.col("wind_solar_mw"))).alias("_d_ws"),
        )
    )
    both = F.col("_has_m") & F.col("_has_d")
    dd = F.abs(F.col("_m_demand") - F.col("_d_demand"))
    wd = F.abs(F.col("_m_ws") - F.col("_d_ws"))
    d_cmp = both & F.col("_m_demand").isNotNull() & F.col("_d_demand").isNotNull()
    w_cmp = both & F.col("_m_ws").isNotNull() & F.col("_d_ws").isNotNull()
    out = per_ts.groupBy("area_id").agg(
        F.max("_has_d").alias("_any_daily"),
        F.count_if(both).alias("half_hours_compared"),
        F.count_if(d_cmp).alias("demand_compared"),
        F.count_if(d_cmp & (dd >= tolerance)).alias("demand_disagree"),
        F.count_if(w_cmp).alias("wind_solar_compared"),
        F.count_if(w_cmp & (wd >= tolerance)).alias("wind_solar_disagree"),
        F.max(F.when(d_cmp, dd)).alias("max_abs_demand_diff_mw"),
    )
    return out.where(F.col("_any_daily")).drop("_any_daily")


def rebuild_wind_solar(demand: DataFrame) -> DataFrame:
    """Distinct rows with wind_solar_mw derived on monthly rows and NULL elsewhere."""
    derived = F.when(F.col("source") == "monthly", F.col("wind_mw") + F.col("solar_mw"))
    return demand.distinct().withColumn("wind_solar_mw", derived).select(*DEMAND_COLUMNS)


def split_by_rules(rows: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(rows keeping every rule, quarantined rows with a ``broken_rules`` array)."""
    tagged = rows.withColumn("broken_rules", broken_rules(rules))
    kept = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    quarantined = tagged.where(F.size("broken_rules") > 0)
    return kept, quarantined


def daily_days(demand: DataFrame) -> DataFrame:
    """Distinct (area_id, day) holding any daily-track row."""
    return demand.where(F.col("source") == "daily").select("area_id", day_of("ts").alias("day")).distinct()
