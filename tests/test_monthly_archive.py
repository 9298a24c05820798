"""Supply mix, backlog and the whole run against plain Python over the parsed files."""

from __future__ import annotations

import calendar
import re

import pytest

from loadcurve.operators.monthly_archive import SUPPLY_FIELDS
from loadcurve.plans import correlations, file_loads, landing_to_report
from loadcurve.plans import monthly_archive as A
from loadcurve.plans import responses as R
from tests import brute_force as BF
from tests.conftest import assert_same_rows, compare_with_sql, rows_of_spark
from tests.test_loads_against_replay import DEMAND, applied_monthly, month_of, monthly_valid, table


@pytest.mark.parametrize(
    "job,sql",
    [(R.heating_cooling_slopes, R.HEATING_COOLING_SLOPES_SQL), (R.unexplained_days, R.UNEXPLAINED_DAYS_SQL)],
    ids=["heating_cooling_slopes", "unexplained_days"],
)
def test_response_matches_reference_sql(spark, dataset, job, sql):
    folder, duck = dataset
    compare_with_sql(job(spark, folder), duck, sql)


def test_generation_mix(spark, dataset):
    folder, _ = dataset
    expected = []
    for (area, (y, m)), (_, p) in applied_monthly(folder, tuple(SUPPLY_FIELDS.items())).items():
        total = sum(x["supply_total_mw"] or 0 for x in p["rows"])
        for field, name in SUPPLY_FIELDS.items():
            if name in p["header"]:
                values = [x[field] for x in p["rows"] if x[field] is not None]
                mean = sum(values) / len(values) if values else None
                share = sum(values) / total if values and total else None
                expected.append((area, f"{y:04d}{m:02d}", name, len(values), mean, share))
    assert_same_rows(rows_of_spark(A.generation_mix(spark, folder)), expected)


def test_monthly_backlog(spark, dataset):
    folder, _ = dataset
    stored = {}
    areas = set()
    for r in table(folder, "demand_store", DEMAND):
        areas.add(r[0])
        if r[2] == "monthly":
            stored.setdefault((r[0], month_of(r[1])), set()).add(r[1])
    files, valid = {}, {}
    for r, p in BF.monthly_files(folder):
        areas.add(p["area_id"])
        named = re.search(r"demand_([0-9]{4})([0-9]{2})[^/]*$", r["path"])
        if named:
            scope = (p["area_id"], (int(named[1]), int(named[2])))
            files[scope] = files.get(scope, 0) + 1
            if monthly_valid(p) and month_of(p["rows"][0]["ts"]) == scope[1]:
                valid[scope] = valid.get(scope, 0) + 1
    expected = []
    for area in areas - {None}:
        for i in range(2024 * 12 + 3, 2026 * 12 + 7):
            y, m = i // 12, i % 12 + 1
            s = (area, (y, m))
            n = len(stored.get(s, ()))
            state = "loaded" if n else "ready" if s in valid else "refused" if s in files else "missing"
            days = calendar.monthrange(y, m)[1]
            expected.append((area, f"{y}{m:02d}", 48 * days, n, files.get(s, 0), valid.get(s, 0), state))
    assert_same_rows(rows_of_spark(A.monthly_backlog(spark, folder)), expected)


def test_whole_run_equals_its_steps(spark, dataset, tmp_path):
    folder, _ = dataset
    report = landing_to_report.landing_to_report(spark, folder, str(tmp_path / "first"))
    weather = file_loads.weather_json_load(spark, folder)
    assert_same_rows(rows_of_spark(spark.read.parquet(str(tmp_path / "first/weather")).select(*weather.columns)), rows_of_spark(weather))
    # The loaded tables and the same files once more: nothing changes.
    again = tmp_path / "tables"
    again.mkdir()
    for name, source in (("demand_store", "first/demand"), ("weather_store", "first/weather")):
        spark.read.parquet(str(tmp_path / source)).drop("month").write.parquet(str(again / f"{name}.parquet"))
    spark.read.parquet(f"{folder}/landed_files.parquet").write.parquet(str(again / "landed_files.parquet"))
    assert_same_rows(rows_of_spark(correlations.corr_by_hour_hourly_mean(spark, str(again))), rows_of_spark(report))
    assert_same_rows(rows_of_spark(landing_to_report.landing_to_report(spark, str(again))), rows_of_spark(report))
    verdicts = spark.read.parquet(str(tmp_path / "first/verdicts"))
    assert verdicts.count() == spark.read.parquet(f"{folder}/landed_files.parquet").where("feed != 'registry'").count()
    assert verdicts.where("(status = 'ok') != (reason IS NULL)").count() == 0
