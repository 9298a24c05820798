"""Raw-file jobs against plain-Python parsers of the same files."""

from __future__ import annotations

import os

import pytest

from loadcurve.plans import file_checks as FC
from tests import brute_force as BF
from tests.conftest import assert_same_rows, data_folder, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    f = data_folder(request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} is absent")
    return f


def test_header_locate(spark, folder):
    exp = [(p["path"], p["header_line"], p["stamp"]) for _, p in BF.daily_files(folder) if p["decodes"]]
    assert_same_rows(rows_of_spark(FC.header_locate(spark, folder)), exp)


def test_unit_column_resolve(spark, folder):
    exp = []
    for _, p in BF.daily_files(folder):
        if p["decodes"] and p["header_line"]:
            for role in ("demand", "wind_solar"):
                exp.append((p["path"], role, *p["resolve"][role]))
    assert_same_rows(rows_of_spark(FC.unit_column_resolve(spark, folder)), exp)


def test_row_classify_and_energy(spark, folder):
    kinds, energy = [], []
    for _, p in BF.daily_files(folder):
        for b in p.get("body") or []:
            kinds.append((p["path"], b["line_no"], b["kind"], b["period_start"]))
            if b["kind"] == "data":
                energy.append((p["path"], b["line_no"], b["demand_mw"], b["wind_solar_mw"], b["converted"]))
    assert_same_rows(rows_of_spark(FC.row_classify(spark, folder)), kinds)
    assert_same_rows(rows_of_spark(FC.energy_to_power(spark, folder)), energy)


def test_daily_file_verdict_and_scan(spark, folder):
    verdicts, rows = [], []
    for r, p in BF.daily_files(folder):
        v = BF.daily_verdict(p, r["length"])
        verdicts.append((p["path"], *v))
        if v[0] == "ok":
            for b in p["body"]:
                if b["kind"] == "data":
                    rows.append((p["path"], b["line_no"], p["area_id"], b["ts"], b["demand_mw"], b["wind_solar_mw"]))
    assert_same_rows(rows_of_spark(FC.daily_file_verdict(spark, folder)), verdicts)
    assert_same_rows(rows_of_spark(FC.daily_demand_scan(spark, folder)), rows)


def test_monthly_scan_and_checks(spark, folder):
    files = BF.monthly_files(folder)
    missing = [(p["path"], p["missing"]) for _, p in files if p["decodes"]]
    assert_same_rows(rows_of_spark(FC.required_columns_check(spark, folder)), missing)
    totals = [
        (p["path"], x["line_no"], x["solar_mw"], x["wind_mw"], x["wind_solar_mw"])
        for _, p in files
        if p["decodes"] and not p["missing"]
        for x in p["rows"]
    ]
    assert_same_rows(rows_of_spark(FC.derive_renewable_total(spark, folder)), totals)
    scan = [
        (p["path"], x["line_no"], p["area_id"], x["ts"], x["demand_mw"], x["solar_mw"], x["wind_mw"],
         x["wind_solar_mw"], x["supply_total_mw"])
        for _, p in files
        if p["accepted"]
        for x in p["rows"]
    ]
    assert_same_rows(rows_of_spark(FC.monthly_demand_scan(spark, folder)), scan)
    verdicts = rows_of_spark(FC.monthly_file_verdicts(spark, folder))
    assert {(v[0], v[1]) for v in verdicts} == {(p["path"], "ok" if p["accepted"] else "halt") for _, p in files}
    dropped = {p["path"]: p["dropped"] for _, p in files if p["decodes"]}
    assert {v[0]: v[4] for v in verdicts if v[0] in dropped} == dropped


def test_layout_census(spark, folder):
    groups = {}
    for r, p in BF.monthly_files(folder):
        if not p["decodes"]:
            continue
        h = ",".join(p["header"] or [])
        import re

        m = re.search(r"demand_([0-9]{6})", r["path"].rsplit("/", 1)[-1])
        groups.setdefault(h, []).append(m.group(1) if m else None)
    exp = [
        (h, len(h.split(",")) if h else 0, len(ms), len({m for m in ms if m}), min(m for m in ms if m), max(m for m in ms if m))
        for h, ms in groups.items()
    ]
    assert_same_rows(rows_of_spark(FC.layout_census(spark, folder)), exp)


def test_weather_checks_and_scan(spark, folder):
    files = BF.weather_files(folder)
    checks = [(p["path"], p["status"], p["reason"], p["detail"], p["n_hours"]) for _, p in files]
    assert_same_rows(rows_of_spark(FC.parallel_array_check(spark, folder)), checks)
    rows = [
        (p["path"], x["idx"], p["area_id"], x["ts"], x["temperature_c"], x["relative_humidity_pct"],
         x["wind_speed_kmh"], x["precipitation_mm"], x["snowfall_cm"])
        for _, p in files
        if p["status"] == "ok" and p["times_ok"]
        for x in p["rows"]
    ]
    assert_same_rows(rows_of_spark(FC.weather_json_scan(spark, folder)), rows)


def test_file_profile(spark, folder):
    exp = []
    for r in BF.landed(folder):
        c = r["content"]
        oks = {}
        for codec in ("utf-8", "cp932", "shift_jis"):
            try:
                oks[codec] = c.decode(codec)
            except UnicodeDecodeError:
                oks[codec] = None
        first = next((k for k in ("utf-8", "cp932", "shift_jis") if oks[k] is not None), None)
        lines = BF.lines_of(oks[first]) if first else None
        eol = "CRLF" if b"\r\n" in c else ("LF" if b"\n" in c else "none")
        exp.append((
            r["path"], len(c), c.count(b"\n") + (1 if c and not c.endswith(b"\n") else 0), eol,
            oks["utf-8"] is not None, oks["cp932"] is not None, oks["shift_jis"] is not None, first,
            lines[:3] if lines is not None else None,
            len(lines[0].split(",")) if lines else None,
            len(lines[1].split(",")) if lines and len(lines) > 1 else None,
        ))
    assert_same_rows(rows_of_spark(FC.file_profile(spark, folder)), exp)
