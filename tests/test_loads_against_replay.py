"""File loads and exports against a plain-Python replay that applies files one at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from loadcurve.plans import file_checks as FC
from loadcurve.plans import file_loads as FL
from tests import brute_force as BF
from tests.conftest import assert_same_rows, data_folder, rows_of_spark

DEMAND = ["area_id", "ts", "source", "demand_mw", "solar_mw", "wind_mw", "wind_solar_mw", "supply_total_mw"]
WEATHER = ["area_id", "ts", "temperature_c", "relative_humidity_pct", "precipitation_mm", "snowfall_cm", "wind_speed_kmh"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    f = data_folder(request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} is absent")
    return f


def table(folder, name, cols):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return {tuple(r[c] for c in cols) for r in rows}


def month_of(ts):
    return (ts.year, ts.month)


def monthly_valid(p):
    if not p["accepted"] or not p["rows"]:
        return False
    rows = p["rows"]
    if len({month_of(r["ts"]) for r in rows}) != 1 or len({r["ts"] for r in rows}) != len(rows):
        return False
    for r in rows:
        s, w, t, d = r["solar_mw"], r["wind_mw"], r["wind_solar_mw"], r["demand_mw"]
        if d is None or d < 0 or s is None or w is None or t is None or s < 0 or w < 0 or t < 0:
            return False
        if not abs(t - (w + s)) < 0.05:
            return False
    return True


def applied_monthly(folder, extra=()):
    best = {}
    for r, p in BF.monthly_files(folder, extra):
        if monthly_valid(p):
            scope = (p["area_id"], month_of(p["rows"][0]["ts"]))
            if scope not in best or (r["modified_at"], r["path"]) > best[scope][0]:
                best[scope] = ((r["modified_at"], r["path"]), p)
    return best


def test_monthly_archive_load(spark, folder):
    rows = table(folder, "demand_store", DEMAND)
    best = applied_monthly(folder)
    rows = {r for r in rows if not (r[2] == "monthly" and (r[0], month_of(r[1])) in best)}
    for _, p in best.values():
        for x in p["rows"]:
            rows.add((p["area_id"], x["ts"], "monthly", x["demand_mw"], x["solar_mw"], x["wind_mw"],
                      x["wind_solar_mw"], x["supply_total_mw"]))
    assert_same_rows(rows_of_spark(FL.monthly_archive_load(spark, folder)), list(rows))


def test_daily_capture_upsert(spark, folder):
    state = {(r[0], r[1], r[2]): r for r in table(folder, "demand_store", DEMAND)}
    files = sorted(BF.daily_files(folder), key=lambda rp: (rp[0]["modified_at"], rp[0]["path"]))
    for r, p in files:
        if BF.daily_verdict(p, r["length"])[0] != "ok":
            continue
        for b in p["body"]:
            if b["kind"] == "data":
                key = (p["area_id"], b["ts"], "daily")
                state[key] = (*key, b["demand_mw"], None, None, b["wind_solar_mw"], None)
    assert_same_rows(rows_of_spark(FL.daily_capture_upsert(spark, folder)), list(state.values()))


def weather_loadable(folder):
    return [(r, p) for r, p in BF.weather_files(folder) if p["status"] == "ok" and p.get("valid")]


def weather_row(p, x):
    return (p["area_id"], x["ts"], x["temperature_c"], x["relative_humidity_pct"], x["precipitation_mm"],
            x["snowfall_cm"], x["wind_speed_kmh"])


def test_weather_json_load(spark, folder):
    state = {(r[0], r[1]): r for r in table(folder, "weather_store", WEATHER)}
    for r, p in sorted(weather_loadable(folder), key=lambda rp: (rp[0]["modified_at"], rp[0]["path"])):
        lo, hi = min(p["times"]), max(p["times"])
        state = {k: v for k, v in state.items() if not (k[0] == p["area_id"] and lo <= k[1] <= hi)}
        for x in p["rows"]:
            state[(p["area_id"], x["ts"])] = weather_row(p, x)
    assert_same_rows(rows_of_spark(FL.weather_json_load(spark, folder)), list(state.values()))


def test_replace_span(spark, folder):
    rows = table(folder, "weather_store", WEATHER)
    newest = {}
    for r, p in weather_loadable(folder):
        if p["area_id"] not in newest or (r["modified_at"], r["path"]) > newest[p["area_id"]][0]:
            newest[p["area_id"]] = ((r["modified_at"], r["path"]), p)
    for area, (_, p) in newest.items():
        lo, hi = min(p["times"]), max(p["times"])
        rows = {x for x in rows if not (x[0] == area and lo <= x[1] <= hi)}
        rows |= {weather_row(p, x) for x in p["rows"]}
    assert_same_rows(rows_of_spark(FL.replace_span(spark, folder)), list(rows))


def test_curtailment_share(spark, folder):
    extra = (("solar_curtailed", "太陽光出力制御量"), ("wind_curtailed", "風力出力制御量"),
             ("thermal_curtailed", "火力出力制御量"), ("biomass_curtailed", "バイオマス出力制御量"))
    exp = []

    def total(rows, k):
        vals = [x[k] for x in rows if x[k] is not None]
        return sum(vals) if vals else None

    def share(cut, made):
        if cut is None or made is None or made + cut == 0:
            return None
        return cut / (made + cut)

    for (area, (y, m)), (_, p) in applied_monthly(folder, extra).items():
        rows = p["rows"]
        means = []
        for k, h in (("thermal_curtailed", "火力出力制御量"), ("biomass_curtailed", "バイオマス出力制御量")):
            vals = [x[k] for x in rows if x[k] is not None]
            means.append(sum(vals) / len(vals) if h in p["header"] and vals else None)
        exp.append((area, f"{y:04d}{m:02d}", share(total(rows, "solar_curtailed"), total(rows, "solar_mw")),
                    share(total(rows, "wind_curtailed"), total(rows, "wind_mw")), *means))
    assert_same_rows(rows_of_spark(FL.curtailment_share(spark, folder)), exp)


def test_missing_day_classify(spark, folder):
    files = []
    for r in BF.landed(folder, "daily"):
        m = re.search(r"actuals_([0-9]{8})", r["path"].rsplit("/", 1)[-1])
        day = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        files.append((BF.area_of(r["path"]), day, r["length"]))
    days = [d for _, d, _ in files if d]
    lo, hi = min(days), max(days)
    today = hi + dt.timedelta(days=1)
    landed = {(a, d) for a, d, n in files if d and n > 0}
    exp = []
    for a in {a for a, _, _ in files}:
        d = lo
        while d <= hi:
            age = (today - d).days
            exp.append((a, d, age, "landed" if (a, d) in landed else ("retry" if age < 2 else "lost")))
            d += dt.timedelta(days=1)
    assert_same_rows(rows_of_spark(FC.missing_day_classify(spark, folder)), exp)


def test_latest_capture_replay(spark, folder):
    caps = {}
    for r, p in BF.monthly_files(folder):
        m = re.search(r"demand_([0-9]{6})", r["path"].rsplit("/", 1)[-1])
        status = "ok" if p["accepted"] else "halt"
        rows = len(p["rows"]) if p["accepted"] else 0
        caps.setdefault(("monthly", p["area_id"], m.group(1) if m else None), []).append(
            ((r["modified_at"], r["path"]), (r["path"], status, rows, None)))
    for r, p in BF.daily_files(folder):
        m = re.search(r"actuals_([0-9]{8})", r["path"].rsplit("/", 1)[-1])
        status = BF.daily_verdict(p, r["length"])[0]
        rows = sum(1 for b in p["body"] if b["kind"] == "data") if status == "ok" else 0
        stamp = None
        if p["decodes"] and len(p["cells"]) >= 2 and len(p["cells"][1]) >= 2:
            stamp = p["cells"][1][0] + " " + p["cells"][1][1]
        caps.setdefault(("daily", p["area_id"], m.group(1) if m else None), []).append(
            ((r["modified_at"], r["path"]), (r["path"], status, rows, stamp)))
    exp = [(*k, *max(v)[1]) for k, v in caps.items()]
    assert_same_rows(rows_of_spark(FC.latest_capture_replay(spark, folder)), exp)


def test_normalize_timestamps(spark, folder):
    raws = set()
    for _, p in BF.monthly_files(folder):
        if p["decodes"]:
            header = p["header"] or []
            for f in [[c.strip() for c in line.split(",")] for line in BF.lines_of(
                    next(r for r in BF.landed(folder, "monthly") if r["path"] == p["path"])["content"].decode("cp932"))][2:]:
                raws.add((BF.cell_at(f, header, "DATE") or "") + " " + (BF.cell_at(f, header, "TIME") or ""))
    for _, p in BF.daily_files(folder):
        if p.get("decodes") and p.get("header_line"):
            for f in p["cells"][p["header_line"]:]:
                raws.add((BF.cell_at(f, p["header"], "日付") or "") + " " + (BF.cell_at(f, p["header"], "時間帯_自") or ""))
    for _, p in BF.weather_files(folder):
        h = p.get("obj", {}).get("hourly") if "obj" in p else None
        if isinstance(h, dict) and isinstance(h.get("time"), list):
            raws |= {t for t in h["time"] if isinstance(t, str)}
    raws = {r for r in raws if r.strip() != ""}

    def norm(raw):
        for pat in (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})",
                    r"([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{1,2}):([0-9]{2})",
                    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})"):
            m = re.fullmatch(pat, raw)
            if m:
                return BF.mk_ts(*m.groups())
        return None

    assert_same_rows(rows_of_spark(FC.normalize_timestamps(spark, folder)), [(r, norm(r)) for r in raws])


def test_day_json_export(spark, folder):
    rows = table(folder, "demand_store", DEMAND)
    best = {}
    for r in rows:
        if r[2] not in ("monthly", "daily"):
            continue
        k = (r[0], r[1])
        if k not in best or (r[2] == "monthly" and best[k][2] == "daily"):
            best[k] = r
    days = {}
    for (a, ts), r in best.items():
        days.setdefault((a, ts.date()), []).append((ts, r[3]))
    exp = {}
    for (a, d), v in days.items():
        v.sort()
        exp[(a, d)] = {"date": d.isoformat(), "count": len(v),
                       "rows": [{"timestamp": t.strftime("%Y-%m-%d %H:%M"), "demand": x} for t, x in v]}
    got = {(r[0], r[1]): json.loads(r[2]) for r in rows_of_spark(FL.day_json_export(spark, folder))}
    assert got == exp
