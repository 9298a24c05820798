"""Daily capture files: CP932 CSV with banner lines, one line per half hour in kWh.

One row per file carries its lines and cells as arrays. The header is found
among the first ten lines, the measure columns are resolved by prefix and
unit, each line after the header is classified, and the whole file gets one
verdict (first failing check wins). Rows are produced only for 'ok' files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import plain_decimal
from loadcurve.functions.numbers import PLAIN_DECIMAL
from loadcurve.operators.checks import DAILY_BOUNDS
from loadcurve.sources.landed import cell, settle, with_cp932_cells, with_first_cells

# Header names and column prefixes of the daily capture file.
DATE_COLUMN = "日付"
START_COLUMN = "時間帯_自"
DEMAND_PREFIX = "エリア総需要量"
WIND_SOLAR_PREFIX = "エリア風力・太陽光発電量"
# The unit both measure columns must carry.
ENERGY_UNIT = "kWh"
# Lines searched for the header, and the data lines of a complete day.
HEADER_SEARCH_LINES = 10
PERIODS_PER_FILE = 47
# The last period of the day, published only by the monthly file.
LAST_PERIOD = "23:30"
# kWh per half hour to mean MW: divide by 1000 kW/MW and by 0.5 h.
KWH_PER_HALF_HOUR_TO_MW = 500.0

_UNIT = r"[(（]([^()（）]*)[)）]$"


def _is_header(fields: Column) -> Column:
    return (
        F.array_contains(fields, DATE_COLUMN)
        & F.array_contains(fields, START_COLUMN)
        & F.exists(fields, lambda x: x.startswith(DEMAND_PREFIX))
    )


def _resolve(header: Column, prefix: str) -> tuple[Column, Column]:
    """(status, column) of the one header name starting with ``prefix``."""
    matches = F.filter(header, lambda x: x.startswith(prefix))
    n = F.size(matches)
    only = F.try_element_at(matches, F.lit(1))
    unit_ok = F.regexp_extract(only, _UNIT, 1) == ENERGY_UNIT
    unit_ok = unit_ok & only.rlike(_UNIT)
    status = F.when(n == 0, "none").when(n > 1, "many").when(unit_ok, "ok").otherwise("unit")
    return status, F.when(n == 1, only)


def _parse_period(date_cell: Column, start_cell: Column) -> Column:
    """Wall-clock timestamp of ``yyyyMMdd`` and ``H:mm`` cells; NULL when either is malformed."""
    d = F.regexp_extract(date_cell, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", 0)
    t_ok = start_cell.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    ts = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).try_cast("int"),
        F.substring(d, 5, 2).try_cast("int"),
        F.substring(d, 7, 2).try_cast("int"),
        F.split(start_cell, ":").getItem(0).try_cast("int"),
        F.split(start_cell, ":").getItem(1).try_cast("int"),
        F.lit(0),
    )
    return F.when((d != "") & t_ok, ts)


def with_header(f: DataFrame) -> DataFrame:
    """Add the header, its line number, the stamp above it and the resolved measure columns."""
    top = F.slice("cells", 1, HEADER_SEARCH_LINES)
    pos = F.array_position(F.transform(top, _is_header), True).cast("int")
    f = f.withColumn("header_line", F.when(pos > 0, pos))
    f = f.withColumn(
        "stamp",
        F.when(F.col("header_line") > 1, F.try_element_at("lines", F.col("header_line") - 1)).otherwise(F.lit("?")),
    )
    header = F.try_element_at("cells", F.col("header_line"))
    f = settle(f.withColumn("header", F.when(F.col("header_line").isNotNull(), header)))
    d_status, d_col = _resolve(F.col("header"), DEMAND_PREFIX)
    w_status, w_col = _resolve(F.col("header"), WIND_SOLAR_PREFIX)
    return f.select(
        "*",
        d_status.alias("demand_status"),
        d_col.alias("demand_column"),
        w_status.alias("wind_solar_status"),
        w_col.alias("wind_solar_column"),
    )


def daily_headers(files: DataFrame, all_lines: bool = False) -> DataFrame:
    """One row per daily file with its header and resolved columns; data lines are not parsed."""
    return with_header(with_first_cells(files, HEADER_SEARCH_LINES, all_lines))


def daily_frame(files: DataFrame) -> DataFrame:
    """One row per daily file with its header, resolved columns and classified lines.

    ``body`` is an array of structs, one per line after the header:
    line_no, kind, period_start, ts, demand_mw, wind_solar_mw, converted, row_ok.
    """
    f = with_header(with_cp932_cells(files))
    ws_ok = F.col("wind_solar_status") == "ok"
    f = settle(
        f.withColumn("_i_date", F.coalesce(F.array_position("header", DATE_COLUMN).cast("int"), F.lit(0)))
        .withColumn("_i_start", F.coalesce(F.array_position("header", START_COLUMN).cast("int"), F.lit(0)))
        .withColumn("_i_demand", F.coalesce(F.array_position("header", F.col("demand_column")).cast("int"), F.lit(0)))
        .withColumn(
            "_i_ws",
            F.when(ws_ok, F.array_position("header", F.col("wind_solar_column")).cast("int")).otherwise(0),
        )
    )
    i_date, i_start, i_demand, i_ws = F.col("_i_date"), F.col("_i_start"), F.col("_i_demand"), F.col("_i_ws")
    lo_d, hi_d = DAILY_BOUNDS["demand_mw"]
    lo_w, hi_w = DAILY_BOUNDS["wind_solar_mw"]

    def classify(fields: Column, i: Column) -> Column:
        blank = F.forall(fields, lambda x: x == "")
        demand_cell = cell(fields, i_demand)
        ws_cell = cell(fields, i_ws)
        start = cell(fields, i_start)
        no_demand = F.coalesce(demand_cell, F.lit("")) == ""
        kind = (
            F.when(blank, "padding")
            .when(no_demand & (F.coalesce(start, F.lit("")) == LAST_PERIOD), "expected_gap")
            .when(no_demand, "pending")
            .otherwise("data")
        )
        ws_blank = F.coalesce(ws_cell, F.lit("")) == ""
        numeric = demand_cell.rlike(PLAIN_DECIMAL) & (ws_blank | ws_cell.rlike(PLAIN_DECIMAL))
        demand_mw = plain_decimal(demand_cell) / KWH_PER_HALF_HOUR_TO_MW
        ws_mw = F.when(~ws_blank, plain_decimal(ws_cell) / KWH_PER_HALF_HOUR_TO_MW)
        converted = F.coalesce(numeric, F.lit(False))
        ts = _parse_period(cell(fields, i_date), start)
        in_range = demand_mw.between(lo_d, hi_d) & F.coalesce(ws_mw.between(lo_w, hi_w), F.lit(True))
        row_ok = ts.isNotNull() & converted & F.coalesce(in_range, F.lit(False))
        return F.struct(
            (F.col("header_line") + i + 1).cast("bigint").alias("line_no"),
            kind.alias("kind"),
            F.when(~blank, start).alias("period_start"),
            ts.alias("ts"),
            F.when(converted, demand_mw).alias("demand_mw"),
            F.when(converted, ws_mw).alias("wind_solar_mw"),
            converted.alias("converted"),
            row_ok.alias("row_ok"),
        )

    after = F.slice("cells", F.col("header_line") + 1, F.greatest(F.size("cells") - F.col("header_line"), F.lit(0)))
    body = F.when(F.col("demand_status") == "ok", F.transform(after, classify))
    return settle(f.withColumn("body", body).drop("text", "_i_date", "_i_start", "_i_demand", "_i_ws"))


def header_locate(frame: DataFrame) -> DataFrame:
    """Header line (1..10, NULL when absent) and the publisher stamp line above it."""
    return frame.where(F.col("decodes")).select("path", "header_line", "stamp")


def unit_column_resolve(frame: DataFrame) -> DataFrame:
    """Two rows per file with a header: the demand and wind+solar column resolution."""
    roles = F.array(
        F.struct(F.lit("demand").alias("role"), F.col("demand_status").alias("status"), F.col("demand_column").alias("column")),
        F.struct(
            F.lit("wind_solar").alias("role"),
            F.col("wind_solar_status").alias("status"),
            F.col("wind_solar_column").alias("column"),
        ),
    )
    return frame.where(F.col("decodes") & F.col("header_line").isNotNull()).select("path", F.inline(roles))


def body_lines(frame: DataFrame) -> DataFrame:
    """Every classified line after the header of files whose demand column resolved."""
    return frame.where(F.col("decodes") & F.col("body").isNotNull()).select(
        "path", "area_id", "modified_at", "wind_solar_status", F.inline("body")
    )


def row_classify(frame: DataFrame) -> DataFrame:
    return body_lines(frame).select("path", "line_no", "kind", "period_start")


def energy_to_power(frame: DataFrame) -> DataFrame:
    """kWh per half hour converted to mean MW on every data line."""
    return (
        body_lines(frame)
        .where(F.col("kind") == "data")
        .select("path", "line_no", "demand_mw", "wind_solar_mw", "converted")
    )


def with_verdict(frame: DataFrame) -> DataFrame:
    """Add the file verdict (status, reason, detail); the first failing check decides."""
    body = F.col("body")
    data = F.filter(body, lambda x: x["kind"] == "data")
    bad = F.filter(data, lambda x: ~x["row_ok"])
    pending = F.filter(body, lambda x: x["kind"] == "pending")
    n_data = F.size(data)
    n_ts = F.size(F.array_distinct(F.transform(data, lambda x: x["ts"])))
    n_dates = F.size(F.array_distinct(F.transform(data, lambda x: F.to_date(x["ts"]))))
    empty_or_bad = (F.col("content_bytes") == 0) | ~F.col("decodes")
    status = (
        F.when(empty_or_bad, "halt")
        .when(F.col("header_line").isNull(), "halt")
        .when(F.col("demand_status") != "ok", "halt")
        .when(F.col("wind_solar_status") != "ok", "halt")
        .when(F.size(bad) > 0, "halt")
        .when(F.size(pending) > 0, "retry")
        .when((n_data != PERIODS_PER_FILE) | (n_ts != PERIODS_PER_FILE) | (n_dates != 1), "halt")
        .otherwise("ok")
    )
    reason = (
        F.when(empty_or_bad, "encoding")
        .when(F.col("header_line").isNull(), "header")
        .when(F.col("demand_status") != "ok", "demand_column")
        .when(F.col("wind_solar_status") != "ok", "wind_solar_column")
        .when(F.size(bad) > 0, "row")
        .when(F.size(pending) > 0, "pending")
        .when((n_data != PERIODS_PER_FILE) | (n_ts != PERIODS_PER_FILE) | (n_dates != 1), "row_count")
    )
    detail = F.when(reason == "row", F.try_element_at(bad, F.lit(1))["line_no"].cast("string")).when(
        reason == "pending", F.array_join(F.transform(pending, lambda x: F.coalesce(x["period_start"], F.lit(""))), ",")
    )
    return frame.select("*", status.alias("status"), reason.alias("reason"), detail.alias("detail"))


def daily_file_verdict(frame: DataFrame) -> DataFrame:
    """One verdict row per file, empty files included."""
    return with_verdict(frame).select("path", "status", "reason", "detail")


def daily_demand_rows(frame: DataFrame) -> DataFrame:
    """Half-hour rows of the files whose verdict is 'ok' (47 per file).

    The verdict is a column of the same file row, so no join is needed.
    """
    ok = with_verdict(frame).where(F.col("status") == "ok")
    return body_lines(ok).where(F.col("kind") == "data").select(
        "path", "line_no", "area_id", "ts", "demand_mw", "wind_solar_mw", "modified_at"
    )


__all__ = [
    "body_lines",
    "daily_demand_rows",
    "daily_file_verdict",
    "daily_frame",
    "daily_headers",
    "energy_to_power",
    "header_locate",
    "row_classify",
    "unit_column_resolve",
    "with_verdict",
]
