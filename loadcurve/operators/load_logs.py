"""What each load did to the stored tables: rows deleted, inserted and updated.

Loads apply in landing order, so what one of them finds stored depends on the
table and on the loads before it. Nothing is replayed for that. An upsert
inserts a key if it is the first to carry it and the table does not hold it;
a replaced scope loses the rows of the publication before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import month_start
from loadcurve.operators.batches import BATCH_ORDER, batch_log_refusals, latest_line
from loadcurve.operators.checks import batch_scope_check, broken_rules, demand_rules, rebuild_wind_solar
from loadcurve.operators.daily_files import daily_demand_rows, with_verdict
from loadcurve.operators.file_loads import days_of_spans, newest_weather_files
from loadcurve.sources.tables import MEASURE_COLUMNS


def rebuild_counts(demand: DataFrame) -> DataFrame:
    """Per source, the rows that a rebuild of the derived wind and solar total keeps and quarantines."""
    keeps = F.size(broken_rules(demand_rules())) == 0
    return (
        rebuild_wind_solar(demand)
        .select("source", keeps.alias("_keeps"))
        .groupBy("source")
        .agg(F.count_if(F.col("_keeps")).alias("rows_kept"), F.count_if(~F.col("_keeps")).alias("rows_quarantined"))
    )


def upsert_log(demand: DataFrame, rows: DataFrame, writer: str, order: Sequence[str]) -> DataFrame:
    """Per ``writer`` (a batch or file), the daily keys it inserted and those it found stored.

    ``order`` names the columns that put the writers in landing order.
    """
    key = ["area_id", "ts"]
    stored = demand.where(F.col("source") == "daily").select(*key)
    first = rows.groupBy(*key).agg(F.min_by(writer, F.struct(*order)).alias(writer))
    inserted = first.join(stored, key, "left_anti").groupBy(writer).agg(F.count(F.lit(1)).alias("_new"))
    written = rows.select(writer, *key).distinct().groupBy(writer).agg(F.count(F.lit(1)).alias("_all"))
    new = F.coalesce("_new", F.lit(0))
    return written.join(inserted, writer, "left").select(
        writer, new.alias("rows_inserted"), (F.col("_all") - new).alias("rows_updated")
    )


def batch_apply_log(demand: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch: applied or refused, and the rows it deleted, inserted and updated."""
    verdicts = batch_log_refusals(batches)
    accepted = batches.join(verdicts.where(F.col("reason").isNull()), "batch_id", "left_semi")
    scope = ["area_id", "_scope"]

    monthly = accepted.where(F.col("source") == "monthly").withColumn("_scope", month_start("ts"))
    written = (
        monthly.select("batch_id", "modified_at", "path", *scope, "ts")
        .distinct()
        .groupBy("batch_id", "modified_at", "path", *scope)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    stored = (
        demand.where(F.col("source") == "monthly")
        .select("area_id", "ts")
        .distinct()
        .groupBy("area_id", month_start("ts").alias("_scope"))
        .agg(F.count(F.lit(1)).alias("_stored"))
    )
    # One row per publication, not per period, reaches the window.
    before = F.lag("_rows").over(Window.partitionBy(*scope).orderBy(*BATCH_ORDER))
    replaced = (
        written.withColumn("_before", before)
        .join(stored, scope, "left")
        .groupBy("batch_id")
        .agg(
            F.sum(F.coalesce("_before", "_stored", F.lit(0))).alias("rows_deleted"),
            F.sum("_rows").alias("rows_inserted"),
            F.lit(0).cast("bigint").alias("rows_updated"),
        )
    )
    daily = upsert_log(demand, accepted.where(F.col("source") == "daily"), "batch_id", BATCH_ORDER)
    counts = replaced.unionByName(daily.withColumn("rows_deleted", F.lit(0).cast("bigint")))
    names = ["rows_deleted", "rows_inserted", "rows_updated"]
    status = F.when(F.col("reason").isNull(), "applied").otherwise("refused")
    return verdicts.join(counts, "batch_id", "left").select(
        "batch_id", status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in names]
    )


def capture_counts(demand: DataFrame, verdicts: DataFrame, rows: DataFrame) -> DataFrame:
    """Verdicts of daily captures with the rows that each file inserted and replaced.

    ``rows`` holds the rows of the accepted files only.
    """
    counts = upsert_log(demand, rows, "path", ("modified_at", "path"))
    return verdicts.join(counts, "path", "left").select(
        "path", "area_id", "modified_at", "status", "reason", "detail",
        F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
        F.coalesce("rows_updated", F.lit(0)).alias("rows_replaced"),
    )


def capture_log(demand: DataFrame, frame: DataFrame) -> DataFrame:
    """One row per daily capture: its verdict, and the rows it inserted and replaced."""
    return capture_counts(demand, with_verdict(frame), daily_demand_rows(frame))


def span_counts(weather: DataFrame, frame: DataFrame) -> DataFrame:
    """Per area, the weather file that replaces a span, the span, and the rows deleted and inserted."""
    spans = newest_weather_files(frame).groupBy("area_id", "path").agg(
        F.min("ts").alias("span_start"), F.max("ts").alias("span_end"), F.count(F.lit(1)).alias("rows_inserted")
    )
    inside = F.col("ts").between(F.col("span_start"), F.col("span_end"))
    deleted = (
        weather.select("area_id", "ts")
        .distinct()
        .withColumn("_day", F.to_date("ts"))
        .join(days_of_spans(spans, "span_start", "span_end"), ["area_id", "_day"])
        .where(inside)
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("rows_deleted"))
    )
    return spans.join(deleted, "area_id", "left").select(
        "area_id", "path", "span_start", "span_end",
        F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"), "rows_inserted",
    )


def monthly_revisions(batches: DataFrame) -> DataFrame:
    """What each republished month added, retracted and corrected since the publication before it.

    Every row goes to its own publication as the new version and to the next
    one as the old version, so one aggregate on the period compares the two.
    """
    scope = ["area_id", "_scope"]
    sound = batch_scope_check(batches).where(F.col("status") == "ok").select("batch_id")
    rows = (
        batches.where(F.col("source") == "monthly")
        .join(sound, "batch_id", "left_semi")
        .withColumn("_scope", month_start("ts"))
    )
    in_order = Window.partitionBy(*scope).orderBy("modified_at", "path", "batch_id")
    # Placed by the first time and path of the whole batch.
    landed = rows.groupBy("batch_id").agg(F.min("modified_at").alias("modified_at"), F.min("path").alias("path"))
    links = (
        rows.select("batch_id", *scope)
        .distinct()
        .join(landed, "batch_id")
        .withColumn("_previous", F.lag("batch_id").over(in_order))
        .withColumn("_next", F.lead(F.struct("batch_id", "modified_at")).over(in_order))
    )
    versions = latest_line(rows, ["batch_id", *scope, "ts"]).join(links, ["batch_id", *scope])
    row = F.struct(*MEASURE_COLUMNS)
    none = F.when(F.lit(False), row)
    as_new = F.struct(
        F.col("batch_id").alias("batch_id"), F.col("_previous").alias("previous_batch_id"),
        F.col("modified_at").alias("modified_at"), row.alias("new"), none.alias("old"),
    )
    as_old = F.struct(
        F.col("_next.batch_id").alias("batch_id"), F.col("batch_id").alias("previous_batch_id"),
        F.col("_next.modified_at").alias("modified_at"), none.alias("new"), row.alias("old"),
    )
    publication = [*scope, "batch_id", "previous_batch_id", "modified_at"]
    compared = (
        versions.select(*scope, "ts", F.inline(F.array(as_new, as_old)))
        .where(F.col("batch_id").isNotNull() & F.col("previous_batch_id").isNotNull())
        .groupBy(*publication, "ts")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    same = F.col("new").eqNullSafe(F.col("old"))
    return (
        compared.groupBy(*publication)
        .agg(
            F.count_if(F.col("old").isNull()).alias("periods_added"),
            F.count_if(F.col("new").isNull()).alias("periods_retracted"),
            F.count_if(both & ~same).alias("periods_changed"),
            F.count_if(both & same).alias("periods_same"),
            F.max(F.abs(F.col("new.demand_mw") - F.col("old.demand_mw"))).alias("max_abs_change_mw"),
        )
        .withColumn("month", F.date_format("_scope", "yyyyMM"))
        .select(
            "area_id", "month", "batch_id", "previous_batch_id", "modified_at", "periods_added",
            "periods_retracted", "periods_changed", "periods_same", "max_abs_change_mw",
        )
    )
