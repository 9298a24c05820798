"""Tables that jobs keep between runs: acknowledgements, monthly moments, file contents and merged corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import batches, feeds
from loadcurve.plans import content_ledger as ledgers
from loadcurve.plans import correlations, table_checks
from loadcurve.sources.tables import landed_files, read_table
from tests.conftest import assert_same_rows, compare_with_sql, rows_of_spark


def part_of(spark, folder, out, name, condition):
    """A folder with the rows of one table that meet a condition, and the whole of the others it is read with."""
    read_table(spark, folder, name).where(condition).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def files_of(root):
    return {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_acknowledgements_are_appended_once(spark, dataset, tmp_path):
    folder, duck = dataset
    log = tmp_path / "log"
    early = part_of(spark, folder, tmp_path / "early", "gap_acks", "acked_at < '2026-06-01'")
    table_checks.acknowledge_gaps(spark, early, str(log))
    first = files_of(log)
    compare_with_sql(table_checks.acknowledge_gaps(spark, folder, str(log)), duck, table_checks.ACKNOWLEDGE_GAPS_SQL)
    assert first.items() <= files_of(log).items()
    size = spark.read.parquet(str(log)).count()
    assert table_checks.acknowledge_gaps(spark, folder, str(log)).count() == size
    gaps = table_checks.capture_gaps(spark, folder)
    assert_same_rows(rows_of_spark(table_checks.capture_gaps(spark, folder, str(log))), rows_of_spark(gaps))
    refused = table_checks.refused_gap_requests(spark, folder)
    audit = table_checks.gap_ack_audit(spark, folder).where("status != 'accepted'")
    named = audit.withColumn("status", F.when(F.col("status") == "refused", "recoverable").otherwise(F.col("status")))
    assert_same_rows(rows_of_spark(refused), rows_of_spark(named))


def test_monthly_moments_add_up_and_refresh_alone(spark, dataset, tmp_path):
    folder, duck = dataset
    table = tmp_path / "moments"
    compare_with_sql(correlations.corr_by_month_and_hour(spark, folder, str(table)), duck, correlations.CORR_BY_MONTH_AND_HOUR_SQL)
    headline = rows_of_spark(correlations.corr_by_hour_hourly_mean(spark, folder))
    assert_same_rows(rows_of_spark(correlations.headline_from_months(spark, str(table))), headline)
    before = files_of(table)
    expected = rows_of_spark(correlations.read_moments(spark, str(table)))
    month = max(row[1] for row in expected)
    got = correlations.corr_by_month_and_hour(spark, folder, str(table), dt.date(int(month[:4]), int(month[4:]), 5))
    assert_same_rows(rows_of_spark(got), expected)
    assert {path.parent.name for path, _ in before.items() ^ files_of(table).items()} == {f"month={month}"}


def test_constant_months_of_different_level_still_correlate(spark):
    """Made up: each month is constant, so only the merged months show how both sides move together."""
    at = [dt.datetime(2026, m, d, 5) for m in (1, 2, 3) for d in (1, 2, 3)]
    demand = spark.createDataFrame([(1, t, 1000.1 * t.month) for t in at], "area_id long, ts timestamp_ntz, demand_mw double")
    weather = spark.createDataFrame([(1, t, -0.1 * t.month) for t in at], "area_id long, ts timestamp_ntz, temperature_c double")
    months = correlations.corr.monthly_moments(demand, weather)
    assert [(r.n, r.temp_ss, r.cross_ss, r.pearson_r) for r in months.collect()] == [(3, 0, 0, None)] * 3
    assert correlations.corr.merged_correlation(months).first().pearson_r == pytest.approx(-1)
    one = correlations.corr.merged_correlation(months.where("month = '202601'")).first()
    assert (one.avg_temp_c, one.pearson_r) == (-0.1, None)


def test_contents_are_parsed_once(spark, dataset, tmp_path, monkeypatch):
    folder, duck = dataset
    ledger = str(tmp_path / "ledger")
    some = part_of(spark, folder, tmp_path / "some", "landed_files", "length % 2 = 0 or path like '%area=1/%'")
    ledgers.content_ledger(spark, some, ledger)
    known = {(r.feed, r.sha256) for r in ledgers.read_ledger(spark, ledger).collect()}
    parsed = []
    enter = ledgers._enter

    def counted(files, chosen, path):
        parsed.extend((r.feed, r.sha256) for r in chosen.collect())
        enter(files, chosen, path)

    monkeypatch.setattr(ledgers, "_enter", counted)
    got = ledgers.content_ledger(spark, folder, ledger)
    compare_with_sql(got.drop("status", "rows"), duck, ledgers.CONTENT_LEDGER_SQL)
    assert parsed and not known & set(parsed)
    parsed.clear()
    assert_same_rows(rows_of_spark(ledgers.content_ledger(spark, folder, ledger)), rows_of_spark(got))
    assert parsed == []

    judged = feeds.judge_files(landed_files(spark, folder))
    verdicts = got.join(judged.select("feed", F.col("path").alias("first_path"), "status", "rows"), ["feed", "first_path", "status", "rows"])
    assert verdicts.count() == got.count()
    for feed in ("daily", "monthly", "weather", "registry"):
        expected = got.where(F.col("feed") == feed).agg(F.sum("rows")).first()[0]
        assert ledgers.ledger_rows(spark, ledger, feed).count() == expected


def test_carried_nulls_overwrite_and_absent_columns_stay(spark):
    """Made-up corrections: the second sets wind to NULL, the last one starts a new key."""
    ts, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 30)
    stored = spark.createDataFrame(
        [(1, ts, "monthly", 900.0, 1.0, 2.0, 3.0, 950.0)] * 2, "area_id long, ts timestamp_ntz, source string, demand_mw double, "
        "solar_mw double, wind_mw double, wind_solar_mw double, supply_total_mw double"
    )
    rows = [
        (1, ts, 910.0, 99.0, 7.0, ["demand_mw", "wind_mw"], 1),
        (1, ts, 99.0, 99.0, None, ["wind_mw"], 2),
        (1, later, 800.0, 99.0, 99.0, ["demand_mw"], 3),
    ]
    made = spark.createDataFrame(rows, "area_id long, ts timestamp_ntz, demand_mw double, solar_mw double, wind_mw double, carried array<string>, line_no long")
    fixed = {"source": F.lit("monthly"), "modified_at": F.lit(ts), "path": F.lit("a"), "batch_id": F.lit(1)}
    absent = {c: F.lit(None).cast("double") for c in ("wind_solar_mw", "supply_total_mw")}
    got = batches.merge_columns(stored, made.withColumns({**fixed, **absent})).orderBy("ts").collect()
    assert [tuple(r)[3:] for r in got] == [(910.0, 1.0, None, 3.0, 950.0), (800.0, None, None, None, None)]
