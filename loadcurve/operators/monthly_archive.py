"""What the archive of monthly files covers and what it says about the supply mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import month_start
from loadcurve.operators.file_loads import applied_monthly_files, monthly_load_verdicts

# Supply columns of the monthly files, by header name, in the order of the publisher's layout.
SUPPLY_COLUMNS = (
    "原子力", "火力(LNG)", "火力(石炭)", "火力(石油)", "火力(その他)", "水力", "地熱", "バイオマス",
    "太陽光発電実績", "風力発電実績", "揚水", "蓄電池", "連系線", "その他",
)
# Output column of each supply column in the parsed lines.
SUPPLY_FIELDS = {f"supply_{i}": name for i, name in enumerate(SUPPLY_COLUMNS)}


def generation_mix(frame: DataFrame) -> DataFrame:
    """Mean output and share of total supply per area, month and source of power.

    ``frame`` is the monthly file frame parsed with ``SUPPLY_FIELDS``.
    """
    lines = applied_monthly_files(frame).select("area_id", "_scope", "header", F.inline("lines_out"))
    sums = lines.groupBy("area_id", "_scope", "header").agg(
        F.sum("supply_total_mw").alias("_total"),
        *[F.struct(F.count(f).alias("n"), F.avg(f).alias("mean"), F.sum(f).alias("sum")).alias(f) for f in SUPPLY_FIELDS],
    )
    parts = F.array(*[F.struct(F.lit(name).alias("component"), F.col(f).alias("v")) for f, name in SUPPLY_FIELDS.items()])
    return (
        sums.select("area_id", "_scope", "header", "_total", F.inline(parts))
        .where(F.array_contains("header", F.col("component")))
        .select(
            "area_id",
            F.date_format("_scope", "yyyyMM").alias("month"),
            "component",
            F.col("v.n").alias("periods"),
            F.col("v.mean").alias("mean_mw"),
            F.try_divide(F.col("v.sum"), F.col("_total")).alias("share"),
        )
    )


def monthly_backlog(demand: DataFrame, frame: DataFrame, first: str = "202404", last: str = "202607") -> DataFrame:
    """For every area and month from ``first`` to ``last``: loaded, ready to load, refused or missing."""
    start, end = (dt.datetime.strptime(m, "%Y%m") for m in (first, last))
    months = F.sequence(F.lit(start.date()), F.lit(end.date()), F.expr("interval 1 month"))
    areas = demand.select("area_id").union(frame.select("area_id")).where(F.col("area_id").isNotNull()).distinct()
    spine = areas.select("area_id", F.explode(months).alias("_first")).withColumn("month", F.date_format("_first", "yyyyMM"))
    in_range = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.add_months(F.lit(end.date()), 1).cast("timestamp_ntz"))
    stored = (
        demand.where((F.col("source") == "monthly") & in_range)
        .select("area_id", "ts")
        .distinct()
        .groupBy("area_id", F.date_format("ts", "yyyyMM").alias("month"))
        .agg(F.count(F.lit(1)).alias("periods_stored"))
    )
    rows_month = F.date_format(month_start(F.try_element_at("lines_out", F.lit(1))["ts"]), "yyyyMM")
    valid = F.col("load_reason").isNull() & (rows_month == F.col("month"))
    files = monthly_load_verdicts(frame).groupBy("area_id", "month").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(valid).alias("valid_files")
    )
    state = (
        F.when(F.col("periods_stored") > 0, "loaded")
        .when(F.col("valid_files") > 0, "ready")
        .when(F.col("files") > 0, "refused")
        .otherwise("missing")
    )
    return (
        spine.join(stored, ["area_id", "month"], "left")
        .join(files, ["area_id", "month"], "left")
        .na.fill(0, ["periods_stored", "files", "valid_files"])
        .select(
            "area_id", "month", (F.day(F.last_day("_first")) * 48).cast("bigint").alias("periods_expected"),
            "periods_stored", "files", "valid_files", state.alias("state"),
        )
    )
