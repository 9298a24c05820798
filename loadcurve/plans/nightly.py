"""Jobs around the nightly capture: the run itself, and an audit of the stored table against the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions import day_of
from loadcurve.operators import checks, file_loads
from loadcurve.operators.daily_files import daily_demand_rows, with_verdict
from loadcurve.plans.file_loads import daily_frame, monthly_frame
from loadcurve.plans.stored_loads import load_demand
from loadcurve.session import materialize
from loadcurve.sources.landed import period_from_path
from loadcurve.sources.tables import read_table

# The measures that a file of each track carries.
AUDITED = {"monthly": ("demand_mw", "solar_mw", "wind_mw", "supply_total_mw"), "daily": ("demand_mw", "wind_solar_mw")}


def nightly_capture_run(spark: SparkSession, folder: str, store: str | None = None, load: str | None = None) -> DataFrame:
    """Load the landed daily captures, then say for every area and day whether it was captured, and if not, why.

    A missing day was never landed, or its latest file was refused or not yet
    complete (``cause`` and ``reason``). ``alert`` is true for gaps that nobody has
    acknowledged. The loaded table is kept at ``store``; ``capture_verdicts`` lists all files.
    """
    frame = daily_frame(spark, folder)
    rows = daily_demand_rows(frame)
    demand = load_demand(
        spark, folder, rows.select("area_id", "ts"), lambda stored: file_loads.upsert_captures(stored, rows), store, load
    )
    key = ["area_id", "day"]
    captured = materialize(
        demand.where("source = 'daily'").groupBy("area_id", day_of("ts").alias("day")).agg(F.countDistinct("ts").alias("periods"))
    )
    bounds = captured.agg(F.min("day").alias("oldest"), F.max("day").alias("newest")).first()
    last = F.lit(bounds.newest).cast("date")
    spine = captured.select("area_id").distinct().select(
        "area_id", F.explode(F.sequence(F.lit(bounds.oldest).cast("date"), last)).alias("day")
    )
    named = with_verdict(frame).withColumn("day", F.try_to_date(period_from_path("actuals_", 8), "yyyyMMdd"))
    latest = named.groupBy(*key).agg(F.max_by(F.struct("status", "reason"), F.struct("modified_at", "path")).alias("file"))
    acknowledged = checks.valid_acks(read_table(spark, folder, "gap_acks")).withColumnRenamed("gap_date", "day")
    days = (
        spine.join(captured, key, "left")
        .join(latest, key, "left")
        .join(acknowledged.withColumn("acknowledged", F.lit(True)), key, "left")
    )
    gap = F.col("periods").isNull()
    age = F.datediff(F.date_add(last, 1), F.col("day"))
    return days.select(
        *key,
        F.coalesce("periods", F.lit(0)).alias("periods"),
        F.when(gap, checks.gap_state(age)).otherwise("captured").alias("state"),
        F.when(gap, F.coalesce("file.status", F.lit("never_landed"))).alias("cause"),
        F.when(gap, F.col("file.reason")).alias("reason"),
        (gap & F.col("acknowledged").isNull()).alias("alert"),
    )


def capture_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per landed daily file, with its reason."""
    return with_verdict(daily_frame(spark, folder)).select("path", "area_id", "modified_at", "status", "reason", "detail")


def store_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Does the stored demand table equal each newest valid file, contain it with rows left over, or differ?"""
    monthly = file_loads.applied_monthly_files(monthly_frame(spark, folder)).select("path", "area_id", F.inline("lines_out"))
    daily = daily_demand_rows(daily_frame(spark, folder))
    newest = F.max(F.struct("modified_at", "path")).over(Window.partitionBy("area_id", day_of("ts")))
    daily = daily.withColumn("newest", newest["path"]).where("path = newest")
    stored = read_table(spark, folder, "demand_store").distinct()
    audits = [_audit(rows, stored, source) for source, rows in (("monthly", monthly), ("daily", daily))]
    return audits[0].unionByName(audits[1])


def _audit(rows: DataFrame, stored: DataFrame, source: str) -> DataFrame:
    """Both sides side by side, one row per period of time; scopes without a file drop out."""
    measures = F.struct(*AUDITED[source])
    scope = F.date_format("ts", "yyyyMM" if source == "monthly" else "yyyyMMdd").alias("period")
    none = F.lit(None).cast("string")
    landed = rows.select("area_id", scope, "ts", "path", measures.alias("filed"), F.when(F.lit(False), measures).alias("stored"))
    kept = stored.where(F.col("source") == source).select(
        "area_id", scope, "ts", none.alias("path"), F.when(F.lit(False), measures).alias("filed"), measures.alias("stored")
    )
    sides = landed.unionByName(kept).groupBy("area_id", "period", "ts").agg(*[F.max(c).alias(c) for c in ("path", "filed", "stored")])
    both = F.col("filed").isNotNull() & F.col("stored").isNotNull()
    same = F.col("filed").eqNullSafe(F.col("stored"))
    counts = sides.groupBy("area_id", "period").agg(
        F.max("path").alias("path"),
        F.count_if(both & same).alias("rows_same"),
        F.count_if(both & ~same).alias("rows_changed"),
        F.count_if(F.col("stored").isNull()).alias("rows_only_in_file"),
        F.count_if(F.col("filed").isNull()).alias("rows_only_in_table"),
    )
    state = (
        F.when((F.col("rows_changed") > 0) | (F.col("rows_only_in_file") > 0), "differs")
        .when(F.col("rows_only_in_table") > 0, "contains")
        .otherwise("equal")
    )
    return counts.where("path is not null").select(
        F.lit(source).alias("source"), "area_id", "period", "path",
        "rows_same", "rows_changed", "rows_only_in_file", "rows_only_in_table", state.alias("state"),
    )
