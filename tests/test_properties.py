"""Properties: loads are idempotent, joins account for every row, series are independent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadcurve.operators import batches, file_loads, pairing, profiles
from loadcurve.operators.daily_files import daily_frame
from loadcurve.operators.monthly_files import monthly_frame
from loadcurve.operators.precedence import distinct_weather, resolve_sources
from loadcurve.operators.weather_files import weather_frame
from loadcurve.session import prepare
from loadcurve.sources.tables import landed_files, read_table
from tests.conftest import assert_same_rows, rows_of_spark

DEMAND = "area_id bigint, ts timestamp_ntz, source string, demand_mw double, solar_mw double, wind_mw double, wind_solar_mw double, supply_total_mw double"


def same(a, b):
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))


def test_loading_twice_equals_loading_once(spark, sf001):
    target = read_table(spark, sf001, "demand_store")
    mframe = monthly_frame(landed_files(spark, sf001, "monthly")).cache()
    once, _ = file_loads.monthly_archive_load(target, mframe)
    twice, _ = file_loads.monthly_archive_load(once, mframe)
    same(once.distinct(), twice)

    dframe = daily_frame(landed_files(spark, sf001, "daily")).cache()
    once = file_loads.daily_capture_upsert(target, dframe)
    same(once.distinct(), file_loads.daily_capture_upsert(once, dframe))

    weather = read_table(spark, sf001, "weather_store")
    wframe = weather_frame(landed_files(spark, sf001, "weather")).cache()
    once = file_loads.weather_json_load(weather, wframe)
    same(once.distinct(), file_loads.weather_json_load(once, wframe))

    log = read_table(spark, sf001, "demand_batches")
    verdicts = batches.batch_log_refusals(log)
    once = batches.apply_batch_log(target, log, verdicts)
    twice = batches.apply_batch_log(once, log, verdicts)
    same(once.distinct(), twice)


def test_replace_leaves_other_scopes_alone(spark, sf001):
    target = read_table(spark, sf001, "demand_store").distinct()
    rows = read_table(spark, sf001, "demand_batches").where(F.col("source") == "monthly")
    final, kept = batches.replace_scopes(target, rows, "monthly", "month")
    scope = batches.scope_start("month")
    hit = kept.select("area_id", "_scope")
    untouched_before = target.withColumn("_scope", scope).join(hit, ["area_id", "_scope"], "left_anti").drop("_scope")
    untouched_after = final.withColumn("_scope", scope).join(hit, ["area_id", "_scope"], "left_anti").drop("_scope")
    same(untouched_before, untouched_after)
    daily_before = target.where(F.col("source") == "daily")
    same(daily_before, final.where(F.col("source") == "daily"))


def test_hour_floor_join_and_unmatched_cover_every_row(spark, sf001):
    r = resolve_sources(read_table(spark, sf001, "demand_store"))
    w = distinct_weather(read_table(spark, sf001, "weather_store"))
    paired = pairing.hour_floor_join(r, w).select("area_id", "ts")
    orphans = pairing.unmatched_periods(r, w)
    same(paired.unionByName(orphans), r.select("area_id", "ts"))


def test_removing_one_area_does_not_change_the_others(spark, sf001):
    demand = read_table(spark, sf001, "demand_store")
    holidays = read_table(spark, sf001, "holidays")
    some = demand.select("area_id").distinct().orderBy("area_id").first()["area_id"]
    full = profiles.daily_area_report(resolve_sources(demand), holidays).where(F.col("area_id") != some)
    without = profiles.daily_area_report(resolve_sources(demand.where(F.col("area_id") != some)), holidays)
    same(full, without)


TIMES = [dt.datetime(2026, 7, 1, 0, 0) + dt.timedelta(minutes=30 * k) for k in range(3)]
ROW = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(TIMES),
    st.sampled_from(["monthly", "daily", "Daily", "manual"]),
    st.one_of(st.none(), st.sampled_from([2400.0, 2500.0])),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=12))
def test_precedence_matches_the_rule(spark, raw):
    # Rows equal in (area, ts, source) are copies of one reading, as in the stored table.
    first = {}
    for area, ts, source, mw in raw:
        first.setdefault((area, ts, source), mw)
    rows = [(a, t, s, mw, None, None, None, None) for (a, t, s), mw in first.items()] + [
        (a, t, s, first[(a, t, s)], None, None, None, None) for a, t, s, _ in raw
    ]
    prepare(spark)
    got = resolve_sources(spark.createDataFrame(rows, DEMAND)).select("area_id", "ts", "source", "demand_mw")
    best = {}
    for (a, t, s), mw in first.items():
        if s not in ("monthly", "daily"):
            continue
        if (a, t) not in best or s == "monthly":
            best[(a, t)] = (a, t, s, mw)
    assert_same_rows(rows_of_spark(got), list(best.values()))
