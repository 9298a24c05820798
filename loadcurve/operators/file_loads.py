"""Loading validated raw files into the stored tables.

Every file is judged before anything is written; invalid files change
nothing. Monthly files replace whole (area, month) scopes of the monthly
track, daily captures upsert the daily track, and weather files replace the
inclusive time span they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import hour_of_day, month_start
from loadcurve.operators import batches as B
from loadcurve.operators.checks import TOTAL_TOLERANCE_MW
from loadcurve.operators.correlation import pearson
from loadcurve.operators.daily_files import daily_demand_rows
from loadcurve.operators.weather_files import valid_for_load, weather_rows
from loadcurve.sources.tables import MEASURE_COLUMNS, WEATHER_COLUMNS


def _monthly_row_ok(x: Column) -> Column:
    parts = [x["solar_mw"], x["wind_mw"], x["wind_solar_mw"]]
    present = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    non_neg = (parts[0] >= 0) & (parts[1] >= 0) & (parts[2] >= 0)
    total = F.abs(x["wind_solar_mw"] - (x["wind_mw"] + x["solar_mw"])) < TOTAL_TOLERANCE_MW
    return x["demand_mw"].isNotNull() & (x["demand_mw"] >= 0) & present & non_neg & total


def monthly_load_verdicts(frame: DataFrame) -> DataFrame:
    """Add ``load_reason`` (NULL when the file may be loaded) to the monthly file frame."""
    lines = F.col("lines_out")
    months = F.size(F.array_distinct(F.transform(lines, lambda x: month_start(x["ts"]))))
    unique = F.size(F.array_distinct(F.transform(lines, lambda x: x["ts"]))) == F.size(lines)
    rules = F.forall(lines, lambda x: F.coalesce(_monthly_row_ok(x), F.lit(False)))
    reason = (
        F.when(~F.col("accepted"), F.col("reason"))
        .when(F.size(lines) == 0, "no_rows")
        .when(months > 1, "multi_month")
        .when(~unique, "repeated_period")
        .when(~rules, "table_rules")
    )
    return frame.withColumn("load_reason", reason)


def applied_monthly_files(frame: DataFrame) -> DataFrame:
    """Per (area, month): the loadable file with the latest (modified_at, path)."""
    ok = monthly_load_verdicts(frame).where(F.col("load_reason").isNull())
    # Refused files without lines may still meet this expression, as filters change places.
    scoped = ok.withColumn("_scope", month_start(F.try_element_at("lines_out", F.lit(1))["ts"]))
    latest = scoped.groupBy("area_id", "_scope").agg(F.max(F.struct("modified_at", "path")).alias("_w"))
    return scoped.join(
        latest.select("area_id", "_scope", F.col("_w.path").alias("path")), ["area_id", "_scope", "path"], "left_semi"
    )


def monthly_archive_rows(frame: DataFrame) -> DataFrame:
    """Rows of every loadable monthly file, each file being one batch."""
    ok = monthly_load_verdicts(frame).where(F.col("load_reason").isNull())
    rows = ok.select("path", "area_id", "modified_at", F.inline("lines_out")).withColumn("batch_id", F.col("path"))
    return rows.select("batch_id", "path", "modified_at", "line_no", "area_id", "ts", *MEASURE_COLUMNS)


def monthly_archive_load(target: DataFrame, frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final demand table after loading the monthly archive, and the kept scopes."""
    return B.replace_scopes(target, monthly_archive_rows(frame), "monthly", "month")


def daily_capture_upsert(target: DataFrame, frame: DataFrame) -> DataFrame:
    """Final demand table after upserting the rows of every accepted daily capture."""
    return upsert_captures(target, daily_demand_rows(frame))


def upsert_captures(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert rows of accepted daily captures; the latest-landed row of each period wins."""
    incoming = rows.select(
        "area_id",
        "ts",
        F.lit("daily").alias("source"),
        "demand_mw",
        F.lit(None).cast("double").alias("solar_mw"),
        F.lit(None).cast("double").alias("wind_mw"),
        "wind_solar_mw",
        F.lit(None).cast("double").alias("supply_total_mw"),
        "modified_at",
        "path",
        F.col("path").alias("batch_id"),
        "line_no",
    )
    return B.upsert_rows(target, incoming)


def weather_load_verdicts(frame: DataFrame) -> DataFrame:
    """Add ``load_reason`` (NULL when the file may be loaded) to the weather file frame."""
    reason = (
        F.when(F.col("status") != "ok", F.col("reason"))
        .when(~F.col("times_ok"), "time")
        .when(~F.col("times_unique"), "repeated_time")
        .when(~F.col("humidity_ok"), "humidity")
    )
    return frame.withColumn("load_reason", reason)


def loadable_weather_rows(frame: DataFrame) -> DataFrame:
    return weather_rows(frame.where(valid_for_load(frame)))


def weather_json_load(target: DataFrame, frame: DataFrame) -> DataFrame:
    """Final weather table after applying every valid file in landing order.

    Each file deletes its area's rows in [min ts, max ts] and inserts its own,
    so a stored or earlier-loaded hour survives only when no later file's span
    covers it. That span test is an interval join, done as an equi-join on
    (area, day) against each span exploded into the days it touches, then a
    range filter; the latest covering file per hour wins.
    """
    rows = loadable_weather_rows(frame)
    spans = rows.groupBy("area_id", "path", "modified_at").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    span_days = spans.select(
        "area_id", "path", "modified_at", "_lo", "_hi",
        F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day"),
    )
    tgt = target.distinct()
    keys = tgt.select("area_id", "ts").unionByName(rows.select("area_id", "ts")).distinct()
    cover = (
        keys.withColumn("_day", F.to_date("ts"))
        .join(span_days, ["area_id", "_day"], "inner")
        .where((F.col("ts") >= F.col("_lo")) & (F.col("ts") <= F.col("_hi")))
        .groupBy("area_id", "ts")
        .agg(F.max(F.struct("modified_at", "path")).alias("_win"))
    )
    kept_target = tgt.join(cover.select("area_id", "ts"), ["area_id", "ts"], "left_anti")
    kept_rows = (
        rows.join(cover, ["area_id", "ts"], "inner")
        .where((F.col("_win.modified_at") == F.col("modified_at")) & (F.col("_win.path") == F.col("path")))
        .select(*WEATHER_COLUMNS)
    )
    return kept_target.select(*WEATHER_COLUMNS).unionByName(kept_rows)


def days_of_spans(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Each span once for every ``_day`` it touches, so that rows meet it on (area, day)."""
    return spans.withColumn("_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))


def covered_days(frame: DataFrame) -> DataFrame:
    """``area_id, ts``: every day that the span of a valid weather file touches, with or without rows."""
    rows = loadable_weather_rows(frame)
    spans = rows.groupBy("area_id", "path").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    return days_of_spans(spans, "_lo", "_hi").select("area_id", F.col("_day").cast("timestamp_ntz").alias("ts")).distinct()


def newest_weather_files(frame: DataFrame) -> DataFrame:
    """The rows of each area's newest valid file."""
    rows = loadable_weather_rows(frame)
    newest = rows.groupBy("area_id").agg(F.max(F.struct("modified_at", "path")).alias("_w"))
    return rows.join(newest.select("area_id", F.col("_w.path").alias("path")), ["area_id", "path"], "left_semi")


def replace_span(target: DataFrame, frame: DataFrame) -> DataFrame:
    """Replace each area's weather over the inclusive span of its newest valid file."""
    batch = newest_weather_files(frame)
    span = batch.groupBy("area_id").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    t, d = target.distinct().alias("t"), days_of_spans(span, "_lo", "_hi").alias("d")
    inside = (F.col("t.area_id") == F.col("d.area_id")) & (F.to_date("t.ts") == F.col("d._day"))
    kept = t.join(d, inside & F.col("t.ts").between(F.col("d._lo"), F.col("d._hi")), "left_anti")
    return kept.select(*WEATHER_COLUMNS).unionByName(batch.select(*WEATHER_COLUMNS))


def weather_load_counts(target: DataFrame, frame: DataFrame) -> DataFrame:
    """Per valid weather file, the rows it deletes when files apply in landing order, and those it inserts.

    What a file finds at an hour is up to the file before it that covers the
    hour, which has either written or cleared it, and else up to the table.
    """
    rows = loadable_weather_rows(frame).select("area_id", "path", "modified_at", "ts")
    spans = rows.groupBy("area_id", "path", "modified_at").agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("rows_inserted")
    )
    hours = (
        target.select("area_id", "ts", F.lit(True).alias("_stored"))
        .unionByName(rows.select("area_id", "ts", F.lit(False).alias("_stored")))
        .groupBy("area_id", "ts")
        .agg(F.max("_stored").alias("_stored"))
    )
    before = F.lag("_written").over(Window.partitionBy("area_id", "ts").orderBy("modified_at", "path"))
    deleted = (
        hours.withColumn("_day", F.to_date("ts"))
        .join(days_of_spans(spans, "_lo", "_hi"), ["area_id", "_day"])
        .where(F.col("ts").between(F.col("_lo"), F.col("_hi")))
        .join(rows.select("area_id", "path", "ts", F.lit(True).alias("_row")), ["area_id", "path", "ts"], "left")
        .withColumn("_written", F.col("_row").isNotNull())
        .withColumn("_found", F.coalesce(before, F.col("_stored")))
        .groupBy("path")
        .agg(F.count_if("_found").alias("rows_deleted"))
    )
    return spans.join(deleted, "path", "left").select(
        "path", "area_id", F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"), "rows_inserted"
    )


def curtailment_share(frame: DataFrame) -> DataFrame:
    """Monthly wind and solar curtailment shares of the applied file per area and month.

    Sums run over each file's own line array, so no shuffle is needed; the
    thermal and biomass means are NULL when the file's layout lacks them.
    """
    applied = applied_monthly_files(frame)

    def total(name: str) -> Column:
        vals = F.filter(F.transform("lines_out", lambda x: x[name]), lambda v: v.isNotNull())
        return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, v: a + v))

    def mean(name: str, header_name: str) -> Column:
        vals = F.filter(F.transform("lines_out", lambda x: x[name]), lambda v: v.isNotNull())
        has = F.array_contains("header", header_name)
        return F.when(has & (F.size(vals) > 0), F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.size(vals))

    from loadcurve.operators.monthly_files import BIOMASS_CURTAILED, THERMAL_CURTAILED

    solar, solar_cut = total("solar_mw"), total("solar_curtailed")
    wind, wind_cut = total("wind_mw"), total("wind_curtailed")
    return applied.select(
        "area_id",
        F.date_format("_scope", "yyyyMM").alias("month"),
        F.try_divide(solar_cut, solar + solar_cut).alias("solar_share"),
        F.try_divide(wind_cut, wind + wind_cut).alias("wind_share"),
        mean("thermal_curtailed", THERMAL_CURTAILED).alias("thermal_curtailed_mw"),
        mean("biomass_curtailed", BIOMASS_CURTAILED).alias("biomass_curtailed_mw"),
    )


def curtailment_by_hour(frame: DataFrame) -> DataFrame:
    """Per area and hour of day, how wind and solar curtailment moves with demand and with their own output.

    ``frame`` is parsed with the curtailment columns; the files are those that ``curtailment_share`` applies.
    """
    lines = applied_monthly_files(frame).select("area_id", F.inline("lines_out"))
    kinds = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_mw").alias("output"), F.col(f"{kind}_curtailed").alias("curtailed"))
            for kind in ("wind", "solar")
        ]
    )
    readings = lines.select("area_id", hour_of_day("ts").alias("hour_of_day"), "demand_mw", F.inline(kinds))
    complete = F.col("demand_mw").isNotNull() & F.col("output").isNotNull() & F.col("curtailed").isNotNull()
    return readings.where(complete).groupBy("area_id", "kind", "hour_of_day").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("curtailed") > 0).alias("curtailed_periods"),
        # Mean power over half an hour.
        (F.sum("curtailed") / 2).alias("curtailed_mwh"),
        pearson("curtailed", "demand_mw").alias("r_demand"),
        pearson("curtailed", "output").alias("r_output"),
    )


__all__ = [
    "applied_monthly_files",
    "curtailment_by_hour",
    "curtailment_share",
    "daily_capture_upsert",
    "monthly_archive_load",
    "monthly_archive_rows",
    "monthly_load_verdicts",
    "replace_span",
    "weather_json_load",
    "weather_load_counts",
]
