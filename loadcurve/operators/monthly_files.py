"""Monthly demand files: CP932 CSV, a banner line, the header, one line per half hour in MW.

Columns are found by header name in every file, because the archive mixes a
20-column and a 22-column layout. A file is rejected whole for an invalid
byte, a missing required column or any malformed date or time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import plain_decimal
from loadcurve.sources.landed import cell, period_from_path, settle, with_cp932_cells, with_first_cells

# Header names of the monthly file that the parser needs.
REQUIRED_COLUMNS = ("DATE", "TIME", "エリア需要", "太陽光発電実績", "風力発電実績", "合計")
# Output column for each measure header.
MEASURES = {
    "demand_mw": "エリア需要",
    "solar_mw": "太陽光発電実績",
    "wind_mw": "風力発電実績",
    "supply_total_mw": "合計",
}
# Curtailment headers; the thermal and biomass ones exist only in the 22-column layout.
SOLAR_CURTAILED = "太陽光出力制御量"
WIND_CURTAILED = "風力出力制御量"
THERMAL_CURTAILED = "火力出力制御量"
BIOMASS_CURTAILED = "バイオマス出力制御量"
HEADER_LINE = 2


def _parse_date_time(date_cell: Column, time_cell: Column) -> Column:
    """Timestamp of ``y/M/d`` and ``H:mm`` cells; NULL when either is malformed or impossible."""
    d = F.regexp_extract(date_cell, r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", 0)
    t = F.regexp_extract(time_cell, r"^([0-9]{1,2}):([0-9]{2})$", 0)
    dp = F.split(d, "/")
    tp = F.split(t, ":")
    ts = F.try_make_timestamp_ntz(
        dp.getItem(0).try_cast("int"),
        dp.getItem(1).try_cast("int"),
        dp.getItem(2).try_cast("int"),
        tp.getItem(0).try_cast("int"),
        tp.getItem(1).try_cast("int"),
        F.lit(0),
    )
    return F.when((d != "") & (t != ""), ts)


def with_header(f: DataFrame) -> DataFrame:
    """Add the header, the required columns it lacks and the month of the file name."""
    f = settle(f.withColumn("header", F.try_element_at("cells", F.lit(HEADER_LINE))))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda name: ~F.coalesce(F.array_contains(F.col("header"), name), F.lit(False)))
    return f.withColumn("missing", missing).withColumn("month", period_from_path("demand_", 6))


def monthly_headers(files: DataFrame, all_lines: bool = False) -> DataFrame:
    """One row per monthly file with its header; data lines are not parsed."""
    return with_header(with_first_cells(files, HEADER_LINE, all_lines))


def monthly_frame(files: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """One row per monthly file with header, missing columns and parsed data lines.

    ``lines_out`` is an array of structs, one per line from line 3 on whose
    DATE cell is not blank: line_no, ts, the four measures, wind_solar_mw and
    any ``extra`` columns (output name to header name) read as plain decimals.
    """
    extra = extra or {}
    f = with_header(with_cp932_cells(files))
    positions = {"_i_DATE": "DATE", "_i_TIME": "TIME", **{f"_i_{out}": h for out, h in {**MEASURES, **extra}.items()}}
    for name, header_name in positions.items():
        f = f.withColumn(name, F.coalesce(F.array_position("header", header_name).cast("int"), F.lit(0)))
    f = settle(f)
    idx = {name: F.col(f"_i_{name}") for name in ("DATE", "TIME")}
    m_idx = {out: F.col(f"_i_{out}") for out in {**MEASURES, **extra}}

    def parse(fields: Column, i: Column) -> Column:
        date_cell = cell(fields, idx["DATE"])
        time_cell = cell(fields, idx["TIME"])
        values = {out: plain_decimal(cell(fields, j)) for out, j in m_idx.items()}
        return F.struct(
            (i + HEADER_LINE + 1).cast("bigint").alias("line_no"),
            date_cell.alias("date_cell"),
            time_cell.alias("time_cell"),
            _parse_date_time(date_cell, time_cell).alias("ts"),
            *[values[out].alias(out) for out in MEASURES],
            (values["solar_mw"] + values["wind_mw"]).alias("wind_solar_mw"),
            *[values[out].alias(out) for out in extra],
        )

    after = F.slice("cells", HEADER_LINE + 1, F.greatest(F.size("cells") - HEADER_LINE, F.lit(0)))
    parsed = F.transform(after, parse)
    f = settle(f.withColumn("_parsed", parsed))
    f = f.withColumn("lines_out", F.filter("_parsed", lambda x: F.coalesce(x["date_cell"], F.lit("")) != ""))
    f = settle(f.withColumn("dropped_lines", (F.size("_parsed") - F.size("lines_out")).cast("bigint")))
    bad = F.filter("lines_out", lambda x: x["ts"].isNull())
    has_header = F.col("header").isNotNull()
    reason = (
        F.when((F.col("content_bytes") == 0) | ~F.col("decodes"), "encoding")
        .when(~has_header | (F.size("missing") > 0), "missing_column")
        .when(F.size(bad) > 0, "date_time")
    )
    detail = (
        F.when(reason == "missing_column", F.array_join(F.coalesce(F.col("missing"), F.array()), ","))
        .when(reason == "date_time", F.try_element_at(bad, F.lit(1))["line_no"].cast("string"))
    )
    f = f.withColumn("reason", reason).withColumn("detail", detail)
    f = f.withColumn("accepted", F.col("reason").isNull())
    return settle(f.drop("text", "_parsed", *positions))


def required_columns_check(frame: DataFrame) -> DataFrame:
    """Required header names each decodable monthly file lacks, in required order."""
    return frame.where(F.col("decodes")).select(
        "path", F.coalesce(F.col("missing"), F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])).alias("missing")
    )


def monthly_rows(frame: DataFrame) -> DataFrame:
    """Canonical half-hour rows of every accepted file."""
    return frame.where(F.col("accepted")).select(
        "path",
        "area_id",
        "modified_at",
        F.inline("lines_out"),
    ).select(
        "path",
        "line_no",
        "area_id",
        "ts",
        "demand_mw",
        "solar_mw",
        "wind_mw",
        "wind_solar_mw",
        "supply_total_mw",
        "modified_at",
    )


def file_verdicts(frame: DataFrame) -> DataFrame:
    """Per file: accepted or the reason it was rejected, and the blank-date lines dropped."""
    return frame.select(
        "path",
        F.when(F.col("accepted"), "ok").otherwise("halt").alias("status"),
        "reason",
        "detail",
        "dropped_lines",
    )


def derive_renewable_total(frame: DataFrame) -> DataFrame:
    """Solar, wind and their total on every data line of files with all required columns."""
    ok = frame.where(F.col("decodes") & F.col("header").isNotNull() & (F.size("missing") == 0))
    return ok.select("path", F.inline("lines_out")).select("path", "line_no", "solar_mw", "wind_mw", "wind_solar_mw")


def layout_census(frame: DataFrame) -> DataFrame:
    """Files grouped by header line: columns, files, months and the month range."""
    files = frame.where(F.col("decodes")).select(
        F.array_join(F.coalesce(F.col("header"), F.array()), ",").alias("header"),
        F.size(F.coalesce(F.col("header"), F.array())).cast("int").alias("n_columns"),
        "month",
    )
    return files.groupBy("header", "n_columns").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("month").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


__all__ = [
    "BIOMASS_CURTAILED",
    "MEASURES",
    "REQUIRED_COLUMNS",
    "SOLAR_CURTAILED",
    "THERMAL_CURTAILED",
    "WIND_CURTAILED",
    "derive_renewable_total",
    "file_verdicts",
    "layout_census",
    "monthly_frame",
    "monthly_headers",
    "monthly_rows",
    "required_columns_check",
]
