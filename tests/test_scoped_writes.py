"""Loads into stored tables rewrite only the area-months they touch, and go on after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import stores
from loadcurve.plans import batch_loads, demand_reports, file_loads
from loadcurve.sources.tables import DEMAND_COLUMNS, WEATHER_COLUMNS, read_table
from tests.conftest import assert_same_rows, data_folder, rows_of_spark


def files(root):
    found = {}
    for p in root.rglob("*.parquet"):
        found.setdefault(str(p.parent.relative_to(root)), set()).add((p.name, p.stat().st_mtime_ns))
    return found


@pytest.mark.parametrize(
    "name, columns, load",
    [
        ("demand_store", DEMAND_COLUMNS, batch_loads.replace_month),
        ("demand_store", DEMAND_COLUMNS, batch_loads.replace_day),
        ("demand_store", DEMAND_COLUMNS, batch_loads.batch_log_apply),
        ("demand_store", DEMAND_COLUMNS, file_loads.monthly_archive_load),
        ("weather_store", WEATHER_COLUMNS, file_loads.weather_json_load),
    ],
)
def test_a_stopped_load_goes_on_and_rewrites_only_what_it_touches(spark, tmp_path, monkeypatch, name, columns, load):
    folder = data_folder("odd")
    start = read_table(spark, folder, name).select(*columns)
    # An area-month that no load covers, made up for the test.
    other = start.limit(1).withColumn("ts", F.lit("1999-01-01 00:00:00").cast("timestamp_ntz"))
    stores.create_store(start.unionByName(other), str(tmp_path))
    before = files(tmp_path / "table")
    expected = rows_of_spark(load(spark, folder).unionByName(other))

    publish = stores._publish

    def stopped(*args):
        raise RuntimeError

    monkeypatch.setattr(stores, "_publish", stopped)
    with pytest.raises(RuntimeError):
        load(spark, folder, str(tmp_path), "first")
    assert files(tmp_path / "table") == before

    # The second run must not compute anything again.
    monkeypatch.setattr(stores, "_publish", publish)
    monkeypatch.setattr(stores, "_stage", stopped)
    assert_same_rows(rows_of_spark(load(spark, folder, str(tmp_path), "first")), expected)
    after = files(tmp_path / "table")
    staged = set(files(tmp_path / "staged" / "first"))
    assert staged and set(before) - staged
    assert all(before[scope] == after[scope] for scope in set(before) - staged)
    assert all(before.get(scope) != after[scope] for scope in staged)

    load(spark, folder, str(tmp_path), "first")
    assert files(tmp_path / "table") == after


def test_reports_of_one_day_read_its_month_alone(spark, tmp_path):
    folder = data_folder("odd")
    stores.create_store(read_table(spark, folder, "demand_store"), str(tmp_path))
    day = dt.date(2026, 7, 1)
    start = dt.datetime.combine(day, dt.time())
    whole = demand_reports.source_precedence(spark, folder).where("to_date(ts) = '2026-07-01'")
    pairs = [
        (demand_reports.period_slice(spark, folder, day, str(tmp_path)), demand_reports.period_slice(spark, folder, day)),
        (demand_reports.single_day_audit(spark, folder, day, str(tmp_path)), demand_reports.single_day_audit(spark, folder, day)),
        (demand_reports.source_precedence(spark, folder, str(tmp_path), start, start + dt.timedelta(days=1)), whole),
    ]
    for stored, plain in pairs:
        plan = stored._jdf.queryExecution().executedPlan().toString()
        filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
        assert any("month#" in f and ">= 2026-07" in f for f in filters), plan
        assert_same_rows(rows_of_spark(stored), rows_of_spark(plain))


def merge_demand(spark, folder, store, load):
    corrections = read_table(spark, folder, "demand_batches").withColumn("carried", F.array(F.lit("demand_mw")))
    return batch_loads.merge_corrections(spark, folder, corrections, store, load)


@pytest.mark.parametrize("load", [batch_loads.replace_month, batch_loads.batch_log_apply, merge_demand])
def test_areas_share_files_and_a_load_writes_only_its_own(spark, tmp_path, load):
    # Made up for the test: one reading each of 60 areas, and new ones of 40 areas.
    reading = ["id AS area_id", "timestamp_ntz'2026-07-01' AS ts", "'monthly' AS source"]
    reading += ["1D AS solar_mw", "1D AS wind_mw", "2D AS wind_solar_mw", "9D AS supply_total_mw"]
    batch = ["id AS batch_id", "concat('made-up-', id) AS path", "timestamp_ntz'2026-08-01' AS modified_at", "3L AS line_no"]
    old, new = spark.range(60).selectExpr(*reading, "5D AS demand_mw"), spark.range(40).selectExpr(*reading, *batch, "7D AS demand_mw")
    old.write.parquet(f"{tmp_path}/demand_store.parquet")
    new.write.parquet(f"{tmp_path}/demand_batches.parquet")
    store, table = f"{tmp_path}/store", tmp_path / "store" / "table"
    stores.create_store(old, store)
    first = set(table.rglob("*.parquet"))
    demand = {row.area_id: row.demand_mw for row in load(spark, str(tmp_path), store, "first").collect()}
    assert demand == {area: 7 if area < 40 else 5 for area in range(60)}
    added = set(table.rglob("*.parquet")) - first
    assert first <= set(table.rglob("*.parquet")) and 0 < len(first) <= 8 and 0 < len(added) <= 8
    assert {row.area_id for row in spark.read.parquet(*map(str, added)).collect()} == set(range(40))


def test_a_write_that_stopped_before_it_was_listed_never_counts(spark, tmp_path, monkeypatch):
    rows = read_table(spark, data_folder("odd"), "demand_store").select(*DEMAND_COLUMNS)
    stores.create_store(rows, str(tmp_path))
    expected = rows_of_spark(stores.read_store(spark, str(tmp_path)))
    write = stores._write

    def stopped(rows, path, mode):
        write(rows, path, mode)
        if path.endswith("/table"):
            raise RuntimeError

    def load():
        stores.apply_load(spark, str(tmp_path), "first", rows, lambda stored: stored.withColumn("demand_mw", F.lit(1.0)))

    monkeypatch.setattr(stores, "_write", stopped)
    with pytest.raises(RuntimeError):
        load()
    assert_same_rows(rows_of_spark(stores.read_store(spark, str(tmp_path))), expected)
    monkeypatch.undo()
    load()
    loaded = stores.read_store(spark, str(tmp_path))
    assert loaded.count() == loaded.where("demand_mw = 1").count() == len(expected)
