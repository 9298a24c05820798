"""Small hand-built inputs, each changing one thing, so every detector is seen firing.

All files and rows here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcurve.functions import quoted_fields
from loadcurve.operators import daily_files, file_loads, monthly_files, registry, weather_files
from loadcurve.operators.correlation import pearson
from loadcurve.operators.precedence import resolve_sources
from loadcurve.operators.profiles import daily_peak_times
from loadcurve.session import prepare
from loadcurve.sources.tables import landed_files
from tests.conftest import data_folder

LANDED = "path string, feed string, modified_at timestamp_ntz, length bigint, content binary"
T0 = dt.datetime(2026, 8, 3, 1, 0)

DAILY_HEADER = "日付,時間コマ,時間帯_自,時間帯_至,エリア総需要量(kWh),エリア総発電量(kWh),エリア風力・太陽光発電量(kWh)"


def daily_text(header=DAILY_HEADER, banner_lines=2, periods=48, blank_demand=(), fill_last=False, demand=1500000,
               ws="90000", out_of_range_at=None):
    lines = ["ファイル更新日,ファイル更新時間,対象年月日", "20251108,06:10:00,20251107"][:banner_lines]
    lines += ["x"] * max(0, banner_lines - 2)
    lines.append(header)
    for k in range(1, periods + 1):
        h, m = divmod((k - 1) * 30, 60)
        start = f"{h}:{m:02d}"
        end_h, end_m = divmod(k * 30, 60)
        end = f"{end_h}:{end_m:02d}"
        if k == 48 and not fill_last:
            lines.append(f"20251107,{k},{start},{end},,,")
        elif start in blank_demand:
            lines.append(f"20251107,{k},{start},{end},,800000,{ws}")
        else:
            d = 9_999_000 if out_of_range_at == k else demand
            lines.append(f"20251107,{k},{start},{end},{d},800000,{ws}")
    return "\n".join(lines) + "\n"


def landed_rows(spark, files, feed):
    rows = [(f"landing/{feed}/area=1/{name}", feed, T0, len(body), bytearray(body)) for name, body in files]
    return spark.createDataFrame(rows, LANDED)


def daily_verdicts(spark, **cases):
    files = [(f"actuals_20251107_{name}.csv", text.encode("cp932") if isinstance(text, str) else text)
             for name, text in cases.items()]
    frame = daily_files.with_verdict(daily_files.daily_frame(landed_rows(spark, files, "daily")))
    return {r["path"].rsplit("_", 1)[-1][:-4]: (r["status"], r["reason"], r["detail"]) for r in frame.collect()}


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare(spark)


def test_daily_golden_file_gives_47_rows_in_mw(prepared):
    spark = prepared
    files = [("actuals_20251107_c1.csv", daily_text().encode("cp932"))]
    frame = daily_files.daily_frame(landed_rows(spark, files, "daily"))
    rows = daily_files.daily_demand_rows(frame).orderBy("ts").collect()
    assert len(rows) == 47
    assert rows[0]["ts"] == dt.datetime(2025, 11, 7, 0, 0)
    assert rows[0]["demand_mw"] == 3000.0 and rows[0]["wind_solar_mw"] == 180.0
    assert rows[-1]["ts"] == dt.datetime(2025, 11, 7, 23, 0)


def test_daily_one_change_verdicts(prepared):
    got = daily_verdicts(
        prepared,
        golden=daily_text(),
        fullwidth=daily_text(header=DAILY_HEADER.replace("(kWh)", "（kWh）")),
        perhour=daily_text(header=DAILY_HEADER.replace("エリア総需要量(kWh)", "エリア総需要量(kWh/h)")),
        wsperhour=daily_text(header=DAILY_HEADER.replace("太陽光発電量(kWh)", "太陽光発電量(kWh/h)")),
        nounit=daily_text(header=DAILY_HEADER.replace("エリア総需要量(kWh)", "エリア総需要量")),
        twodemand=daily_text(header=DAILY_HEADER + ",エリア総需要量(kWh)"),
        nows=daily_text(header=DAILY_HEADER.replace("エリア風力・太陽光発電量(kWh)", "その他")),
        blankws=daily_text(ws=""),
        line10=daily_text(banner_lines=9),
        line11=daily_text(banner_lines=10),
        pending=daily_text(blank_demand=("10:00", "10:30")),
        short=daily_text(periods=46),
        filled=daily_text(fill_last=True),
        range=daily_text(out_of_range_at=5),
        badbyte=daily_text().encode("cp932")[:200] + b"\x81\x7f" + daily_text().encode("cp932")[200:],
        empty=b"",
    )
    assert got["golden"] == ("ok", None, None)
    assert got["fullwidth"] == ("ok", None, None)
    assert got["perhour"] == ("halt", "demand_column", None)
    assert got["wsperhour"] == ("halt", "wind_solar_column", None)
    assert got["nounit"] == ("halt", "demand_column", None)
    assert got["twodemand"] == ("halt", "demand_column", None)
    assert got["nows"] == ("halt", "wind_solar_column", None)
    assert got["blankws"] == ("ok", None, None)
    assert got["line10"] == ("ok", None, None)
    assert got["line11"] == ("halt", "header", None)
    assert got["pending"] == ("retry", "pending", "10:00,10:30")
    assert got["short"] == ("halt", "row_count", None)
    assert got["filled"] == ("halt", "row_count", None)
    assert got["range"] == ("halt", "row", "8")
    assert got["badbyte"][:2] == ("halt", "encoding")
    assert got["empty"] == ("halt", "encoding", None)


@pytest.fixture(scope="module")
def published(prepared):
    """The lines of a monthly file that loads without complaint, as lists of cells."""
    files = landed_files(prepared, data_folder("sf0.001"), "monthly")
    loadable = file_loads.monthly_load_verdicts(monthly_files.monthly_frame(files)).where("load_reason is null")
    return [line.split(",") for line in bytes(loadable.orderBy("path").first()["content"]).decode("cp932").split("\r\n")]


def reloaded(spark, published, edits):
    """Load results of copies of a monthly file with single cells replaced: {name: {(line, column): new cell}}."""
    files = []
    for name, cells in edits.items():
        lines = [list(line) for line in published]
        for (line, column), new in cells.items():
            lines[line - 1][published[1].index(column)] = new
        files.append((f"demand_{name}.csv", "\r\n".join(map(",".join, lines)).encode("cp932")))
    frame = file_loads.monthly_load_verdicts(monthly_files.monthly_frame(landed_rows(spark, files, "monthly")))
    return {r["path"].rsplit("demand_", 1)[-1][:-4]: r for r in frame.collect()}


def test_one_changed_cell_refuses_a_monthly_file(prepared, published):
    date = published[9][published[1].index("DATE")]
    year, month, day = date.split("/")
    faults = {
        "dashes": ({(10, "DATE"): date.replace("/", "-")}, "date_time", "10"),
        "no such hour": ({(10, "TIME"): "24:00"}, "date_time", "10"),
        "no wind": ({(10, "風力発電実績"): ""}, "table_rules", None),
        "other month": ({(10, "DATE"): f"{year}/{int(month) % 12 + 1}/{day}"}, "multi_month", None),
        "other period": ({(10, "DATE"): published[10][0], (10, "TIME"): published[10][1]}, "repeated_period", None),
    }
    for name in monthly_files.REQUIRED_COLUMNS:
        faults[f"renamed {name}"] = ({(2, name): "?"}, "missing_column", name)
    got = reloaded(prepared, published, {name: edit for name, (edit, _, _) in faults.items()})
    assert {n: (r["load_reason"], r["detail"]) for n, r in got.items()} == {n: f[1:] for n, f in faults.items()}


def test_quoted_cells_leave_other_columns_in_place(prepared, published):
    """A figure with a thousands comma is quoted by spreadsheet programs."""
    other = next(c for c in published[1] if c not in monthly_files.REQUIRED_COLUMNS)
    edits = {
        "plain": {},
        "unused": {(10, other): '"1,900"', (11, other): '"a ""b"", c"'},
        "header": {(2, other): '"x, y"', (2, "合計"): '"合計"'},
        "demand": {(10, "エリア需要"): '"1,900"'},
        "quoted": {(line, "エリア需要"): f'"{published[line - 1][published[1].index("エリア需要")]}"' for line in (10, 11)},
    }
    got = reloaded(prepared, published, edits)
    plain = got["plain"]["lines_out"]
    assert plain and all(got[name]["lines_out"] == plain for name in ("unused", "header", "quoted"))
    changed = [(a, b) for a, b in zip(plain, got["demand"]["lines_out"]) if a != b]
    assert len(changed) == 1 and changed[0][1].asDict() == {**changed[0][0].asDict(), "demand_mw": None}


def test_quoted_cells_reach_the_demand_table(prepared):
    quoted = daily_text(demand='"1500000"').replace(",800000,", ',"800,000",')
    files = [(f"actuals_20251107_{n}.csv", t.encode("cp932")) for n, t in (("a", daily_text()), ("b", quoted))]
    stored = prepared.createDataFrame([], DEMAND)
    tables = [
        file_loads.daily_capture_upsert(stored, daily_files.daily_frame(landed_rows(prepared, [f], "daily"))).orderBy("ts").collect()
        for f in files
    ]
    assert len(tables[0]) == 47 and tables[0] == tables[1]


@given(st.lists(st.text('ab ",', max_size=12), min_size=1, max_size=30))
@settings(max_examples=15, deadline=None)
def test_fields_are_split_as_csv_readers_do(prepared, lines):
    frame = prepared.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = frame.select("i", quoted_fields("line").alias("fields")).orderBy("i").collect()
    assert [r.fields for r in got] == [next(csv.reader([line]), None) or [""] for line in lines]


def weather_json(hourly, **top):
    return json.dumps({"latitude": 43.0, **top, **({"hourly": hourly} if hourly is not None else {})})


def test_weather_structure_checks(prepared):
    times = ["2026-05-01T00:00", "2026-05-01T01:00"]
    full = {"time": times, "temperature_2m": [1.5, None], "relative_humidity_2m": [80, 81], "wind_speed_10m": [3, 4],
            "precipitation": [0, 0.5], "snowfall": [0, 0]}
    cases = {
        "ok": weather_json(full),
        "nohourly": weather_json(None),
        "missing": weather_json({k: v for k, v in full.items() if k not in ("snowfall", "precipitation")}),
        "short": weather_json({**full, "snowfall": [0]}),
        "empty": weather_json({k: [] for k in full}),
        "offset": weather_json({**full, "time": ["2026-05-01T00:00+09:00", "2026-05-01T01:00+09:00"]}),
        "notjson": "{not json",
        "trailing": weather_json(full) + " x",
        "quotes": weather_json(full).replace('"', "'"),
        "asstring": weather_json(json.dumps(full)),
        "textseries": weather_json({**full, "snowfall": "[1,2]"}),
        "textcell": weather_json({**full, "temperature_2m": [1.5, "n/a"]}),
        "newline": weather_json({**full, "time": [t + "\n" for t in times]}),
    }
    files = [(f"hourly_202605_{k}.json", v.encode("utf-8")) for k, v in cases.items()]
    frame = weather_files.weather_frame(landed_rows(prepared, files, "weather"))
    got = {r["path"].rsplit("_", 1)[-1][:-5]: (r["status"], r["reason"], r["detail"], r["n_hours"])
           for r in weather_files.parallel_array_check(frame).collect()}
    assert got["ok"] == ("ok", None, None, 2)
    assert got["nohourly"] == ("halt", "no_hourly", None, None)
    assert got["missing"] == ("halt", "missing_series", "precipitation,snowfall", None)
    assert got["short"] == ("halt", "length", "1,2", None)
    assert got["empty"] == ("halt", "empty", None, None)
    assert got["offset"][0] == "ok"
    assert got["notjson"] == got["trailing"] == got["quotes"] == ("halt", "json", None, None)
    assert got["asstring"] == ("halt", "no_hourly", None, None)
    assert got["textseries"] == ("halt", "missing_series", "snowfall", None)
    rows = weather_files.weather_rows(frame).collect()
    assert {r["path"].rsplit("_", 1)[-1] for r in rows} == {"ok.json", "textcell.json"}
    assert [r["temperature_c"] for r in sorted(rows, key=lambda r: r["idx"])] == [1.5, 1.5, None, None]


DEMAND = "area_id bigint, ts timestamp_ntz, source string, demand_mw double, solar_mw double, wind_mw double, wind_solar_mw double, supply_total_mw double"


def test_precedence_keeps_whole_monthly_row_and_is_per_area(prepared):
    t = dt.datetime(2026, 7, 1, 10, 0)
    rows = [
        (1, t, "monthly", None, 1.0, 2.0, 3.0, 9.0),
        (1, t, "daily", 2500.0, None, None, 7.0, None),
        (1, t, "daily", 2500.0, None, None, 7.0, None),
        (2, t, "daily", 2600.0, None, None, 8.0, None),
        (2, t, "manual", 1.0, None, None, None, None),
        (3, t, "Daily", 1.0, None, None, None, None),
    ]
    out = {r["area_id"]: r for r in resolve_sources(prepared.createDataFrame(rows, DEMAND)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["source"] == "monthly" and out[1]["demand_mw"] is None and out[1]["wind_solar_mw"] == 3.0
    assert out[2]["source"] == "daily" and out[2]["demand_mw"] == 2600.0
    shuffled = prepared.createDataFrame(list(reversed(rows)), DEMAND)
    assert sorted(map(tuple, resolve_sources(shuffled).collect())) == sorted(map(tuple, out.values()))


def test_daily_peak_keeps_ties(prepared):
    d = dt.datetime(2026, 4, 1)
    rows = [(1, d + dt.timedelta(minutes=30 * k), "monthly", float(3000 + (k % 3)), 0.0, 0.0, 0.0, 0.0) for k in range(48)]
    rows.append((1, d + dt.timedelta(days=1), "monthly", None, 0.0, 0.0, 0.0, 0.0))
    peaks = daily_peak_times(resolve_sources(prepared.createDataFrame(rows, DEMAND))).orderBy("peak_time").collect()
    assert len(peaks) == 16 and {p["peak_mw"] for p in peaks} == {3002.0}
    assert peaks[0]["peak_time"] == "01:00" and peaks[0]["dow"] == 3


def test_correlation_of_a_constant_side_is_null(prepared):
    """Partial moments of a constant column merge to a deviation just above 0; r must still be NULL."""
    rows = [(k % 24, 21.3, 900.0 + 7 * k, 700.1) for k in range(20)]
    pairs = prepared.createDataFrame(rows, "hour int, temperature_c double, demand_mw double, flat double").repartition(4)
    got = pairs.agg(pearson("temperature_c", "demand_mw"), pearson("demand_mw", "flat"), pearson("demand_mw", "demand_mw")).first()
    assert got[0] is None and got[1] is None and abs(got[2] - 1) < 1e-9


def test_registry_files_without_data_lines_are_counted(prepared, tmp_path):
    header = "name,type,capacity\n"
    files = [("a.csv", header.encode()), ("b.csv", (header + ' Alpha ,"solar",600\n,wind,700\nshort\n').encode())]
    landed = landed_rows(prepared, files, "registry")
    counts = {r["path"][-5:]: (r["valid_lines"], r["skipped_lines"]) for r in registry.line_counts(landed).collect()}
    assert counts == {"a.csv": (0, 0), "b.csv": (2, 1)}
    registry.write_headerless_csv(registry.rows_above(registry.registry_lines(landed)), str(tmp_path / "out"))
    lines = [r.value for r in prepared.read.text(str(tmp_path / "out")).collect()]
    assert lines == [' Alpha ,"solar",600', ",wind,700"]
