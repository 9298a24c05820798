"""Plain-Python restatements of the raw-file jobs, used as test oracles.

They read the landed files with pyarrow and parse one file at a time with
Python's own codecs and string methods, sharing no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

import pyarrow.parquet as pq

REQUIRED = ["DATE", "TIME", "エリア需要", "太陽光発電実績", "風力発電実績", "合計"]
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def landed(folder, feed=None):
    rows = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    return [r for r in rows if feed is None or r["feed"] == feed]


def area_of(path):
    m = re.search(r"area=([0-9]+)", path)
    return int(m.group(1)) if m else None


def lines_of(text):
    if text == "":
        return []
    if text.endswith("\n"):
        text = text[:-1]
    return [x[:-1] if x.endswith("\r") else x for x in text.split("\n")]


def cells_of(line):
    return next(csv.reader([line]), None) or [""]


def cp932(content):
    try:
        return content.decode("cp932")
    except UnicodeDecodeError:
        return None


def num(cell):
    if cell is None or not DECIMAL.fullmatch(cell):
        return None
    return float(cell)


def mk_ts(y, mo, d, h, mi):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None


def cell_at(cells, header, name):
    if header is None or name not in header:
        return None
    i = header.index(name)
    return cells[i] if i < len(cells) else None


# --- daily ---------------------------------------------------------------------


def daily_parse(row):
    """Everything the daily jobs need about one file."""
    text = cp932(row["content"])
    out = {"path": row["path"], "area_id": area_of(row["path"]), "modified_at": row["modified_at"], "text": text}
    if text is None:
        out.update(decodes=False)
        return out
    out["decodes"] = True
    lines = lines_of(text)
    cells = [[c.strip() for c in cells_of(line)] for line in lines]
    out["lines"], out["cells"] = lines, cells
    hl = None
    for i, f in enumerate(cells[:10]):
        if "日付" in f and "時間帯_自" in f and any(x.startswith("エリア総需要量") for x in f):
            hl = i + 1
            break
    out["header_line"] = hl
    out["stamp"] = lines[hl - 2] if hl and hl > 1 else "?"
    if hl is None:
        return out
    header = cells[hl - 1]
    out["header"] = header
    res = {}
    for role, prefix in (("demand", "エリア総需要量"), ("wind_solar", "エリア風力・太陽光発電量")):
        m = [x for x in header if x.startswith(prefix)]
        if not m:
            res[role] = ("none", None)
        elif len(m) > 1:
            res[role] = ("many", None)
        else:
            u = re.search(r"[(（]([^()（）]*)[)）]$", m[0])
            res[role] = ("ok" if u and u.group(1) == "kWh" else "unit", m[0])
    out["resolve"] = res
    if res["demand"][0] != "ok":
        return out
    body = []
    dcol = res["demand"][1]
    wcol = res["wind_solar"][1] if res["wind_solar"][0] == "ok" else None
    for j, f in enumerate(cells[hl:]):
        line_no = hl + j + 1
        if all(x == "" for x in f):
            body.append(dict(line_no=line_no, kind="padding", period_start=None))
            continue
        start = cell_at(f, header, "時間帯_自")
        dem = cell_at(f, header, dcol)
        if dem is None or dem == "":
            kind = "expected_gap" if start == "23:30" else "pending"
            body.append(dict(line_no=line_no, kind=kind, period_start=start))
            continue
        ws = cell_at(f, header, wcol) if wcol else None
        numeric = DECIMAL.fullmatch(dem) is not None and (ws in (None, "") or DECIMAL.fullmatch(ws) is not None)
        d_mw = float(dem) / 500 if numeric else None
        w_mw = float(ws) / 500 if numeric and ws not in (None, "") else None
        date = cell_at(f, header, "日付") or ""
        ts = None
        if re.fullmatch(r"[0-9]{8}", date) and start is not None and re.fullmatch(r"[0-9]{1,2}:[0-9]{2}", start):
            h, mi = start.split(":")
            ts = mk_ts(date[:4], date[4:6], date[6:], h, mi)
        in_range = d_mw is not None and 1500 <= d_mw <= 6000 and (w_mw is None or 0 <= w_mw <= 3000)
        body.append(
            dict(line_no=line_no, kind="data", period_start=start, ts=ts, demand_mw=d_mw, wind_solar_mw=w_mw,
                 converted=numeric, row_ok=ts is not None and numeric and in_range)
        )
    out["body"] = body
    return out


def daily_verdict(p, length):
    if length == 0 or not p.get("decodes"):
        return ("halt", "encoding", None)
    if p["header_line"] is None:
        return ("halt", "header", None)
    if p["resolve"]["demand"][0] != "ok":
        return ("halt", "demand_column", None)
    if p["resolve"]["wind_solar"][0] != "ok":
        return ("halt", "wind_solar_column", None)
    data = [b for b in p["body"] if b["kind"] == "data"]
    bad = [b for b in data if not b["row_ok"]]
    if bad:
        return ("halt", "row", str(bad[0]["line_no"]))
    pending = [b for b in p["body"] if b["kind"] == "pending"]
    if pending:
        return ("retry", "pending", ",".join(b["period_start"] or "" for b in pending))
    if len(data) != 47 or len({b["ts"] for b in data}) != 47 or len({b["ts"].date() for b in data}) != 1:
        return ("halt", "row_count", None)
    return ("ok", None, None)


def daily_files(folder):
    return [(r, daily_parse(r)) for r in landed(folder, "daily")]


# --- monthly -------------------------------------------------------------------


def monthly_parse(row, extra=()):
    text = cp932(row["content"])
    out = {"path": row["path"], "area_id": area_of(row["path"]), "modified_at": row["modified_at"]}
    if text is None:
        out.update(decodes=False, accepted=False)
        return out
    out["decodes"] = True
    lines = lines_of(text)
    cells = [[c.strip() for c in cells_of(line)] for line in lines]
    header = cells[1] if len(cells) >= 2 else None
    out["header"] = header
    out["missing"] = [c for c in REQUIRED if header is None or c not in header]
    rows, dropped = [], 0
    for j, f in enumerate(cells[2:]):
        date = cell_at(f, header, "DATE") if header else None
        if date is None or date == "":
            dropped += 1
            continue
        time = cell_at(f, header, "TIME") or ""
        ts = None
        dm = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", date)
        tm = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", time)
        if dm and tm:
            ts = mk_ts(*dm.groups(), *tm.groups())
        v = {k: num(cell_at(f, header, h)) for k, h in
             [("demand_mw", "エリア需要"), ("solar_mw", "太陽光発電実績"), ("wind_mw", "風力発電実績"), ("supply_total_mw", "合計"), *extra]}
        ws = v["solar_mw"] + v["wind_mw"] if v["solar_mw"] is not None and v["wind_mw"] is not None else None
        rows.append(dict(line_no=j + 3, ts=ts, wind_solar_mw=ws, **v))
    out["rows"], out["dropped"] = rows, dropped
    out["accepted"] = len(row["content"]) > 0 and header is not None and not out["missing"] and all(r["ts"] for r in rows)
    return out


def monthly_files(folder, extra=()):
    return [(r, monthly_parse(r, extra)) for r in landed(folder, "monthly")]


# --- weather -------------------------------------------------------------------

SERIES = ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "snowfall"]


def weather_parse(row):
    out = {"path": row["path"], "area_id": area_of(row["path"]), "modified_at": row["modified_at"]}
    try:
        obj = json.loads(row["content"].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        out.update(status="halt", reason="json", detail=None, n_hours=None)
        return out
    out["obj"] = obj
    h = obj.get("hourly")
    if not isinstance(h, dict):
        out.update(status="halt", reason="no_hourly", detail=None, n_hours=None)
        return out
    missing = sorted(k for k in SERIES if not isinstance(h.get(k), list))
    if missing:
        out.update(status="halt", reason="missing_series", detail=",".join(missing), n_hours=None)
        return out
    sizes = sorted({len(h[k]) for k in SERIES})
    if len(sizes) > 1:
        out.update(status="halt", reason="length", detail=",".join(map(str, sizes)), n_hours=None)
        return out
    if sizes[0] == 0:
        out.update(status="halt", reason="empty", detail=None, n_hours=None)
        return out
    out.update(status="ok", reason=None, detail=None, n_hours=sizes[0])
    times = []
    for t in h["time"]:
        ts = None
        if isinstance(t, str):
            m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})", t)
            if m:
                ts = mk_ts(*m.groups())
        times.append(ts)
    out["times"] = times
    out["times_ok"] = all(t is not None for t in times)
    out["rows"] = [
        dict(idx=i, ts=times[i], temperature_c=h["temperature_2m"][i], relative_humidity_pct=h["relative_humidity_2m"][i],
             wind_speed_kmh=h["wind_speed_10m"][i], precipitation_mm=h["precipitation"][i], snowfall_cm=h["snowfall"][i])
        for i in range(sizes[0])
    ]
    out["valid"] = out["times_ok"] and len(set(times)) == len(times) and all(
        x is None or 0 <= x <= 100 for x in h["relative_humidity_2m"])
    return out


def weather_files(folder):
    return [(r, weather_parse(r)) for r in landed(folder, "weather")]
