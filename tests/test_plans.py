"""Plans of the heavier jobs: how often they scan and shuffle, and what reaches the scan."""

from __future__ import annotations

import pytest

from loadcurve.operators import batches
from loadcurve.plans import correlations, demand_reports, file_checks, file_loads, table_checks
from loadcurve.sources.tables import read_table
from tests.conftest import data_folder


def plan_of(df) -> str:
    """The physical plan before runtime re-planning, one operator a line."""
    return df._jdf.queryExecution().executedPlan().toString()


def count(plan: str, operator: str) -> int:
    return sum(line.lstrip(" :+-*()0123456789").startswith(operator) for line in plan.splitlines())


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        # The area list and the readings of the day.
        (demand_reports.single_day_audit, 2, 4),
        # Resolved series, hours and areas.
        (demand_reports.ramp_summary, 1, 3),
        (demand_reports.hourly_profile, 1, 2),
    ],
)
def test_scans_and_shuffles(spark, job, scans, shuffles):
    plan = plan_of(job(spark, data_folder("odd")))
    assert count(plan, "FileScan parquet") == scans, plan
    assert count(plan, "Exchange") <= shuffles, plan


def test_grain_comparison_joins_once(spark):
    plan = plan_of(correlations.corr_grain_comparison(spark, data_folder("odd")))
    assert count(plan, "FileScan parquet") == 2, plan


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(demand_reports.single_day_audit(spark, data_folder("odd")))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan, plan


@pytest.mark.parametrize(
    "job", [file_checks.header_locate, file_checks.unit_column_resolve, file_checks.required_columns_check, file_checks.layout_census]
)
def test_header_jobs_parse_no_data_line(spark, job):
    assert "make_timestamp" in plan_of(file_checks.daily_file_verdict(spark, data_folder("odd")))
    assert "make_timestamp" not in plan_of(job(spark, data_folder("odd")))


def test_batch_scopes_are_counted_without_sorting_readings(spark):
    plan = plan_of(table_checks.batch_scope_check(spark, data_folder("odd")))
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in before_shuffle and "Sort" not in before_shuffle and "Expand" not in before_shuffle, plan


def test_upsert_gathers_no_stored_rows_before_the_shuffle(spark):
    plan = plan_of(file_loads.daily_capture_upsert(spark, data_folder("odd")))
    stored = next(part for part in plan.split("Exchange") if "demand_store.parquet" in part)
    assert "Aggregate" not in stored, plan


def test_readings_meet_the_newest_batches_without_a_shuffle(spark):
    monthly = read_table(spark, data_folder("odd"), "demand_batches").where("source = 'monthly'")
    # Room for the list of batches, but not for the readings that it was made from.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = plan_of(batches.newest_publications(monthly, "monthly", "month")[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert count(plan, "BroadcastHashJoin") == 1 and count(plan, "SortMergeJoin") == 0, plan
