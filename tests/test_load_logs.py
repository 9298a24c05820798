"""Load logs against SQL, and against loads replayed one at a time."""

from __future__ import annotations

import pytest

from loadcurve.plans import batch_loads, file_loads
from loadcurve.plans import load_logs as L
from tests import brute_force as BF
from tests.conftest import assert_same_rows, compare_with_sql, rows_of_spark
from tests.test_loads_against_replay import DEMAND, WEATHER, table, weather_loadable


@pytest.mark.parametrize(
    "job,sql",
    [(L.backfill_counts, L.BACKFILL_COUNTS_SQL), (L.monthly_revisions, L.MONTHLY_REVISIONS_SQL)],
    ids=["backfill_counts", "monthly_revisions"],
)
def test_log_matches_reference_sql(spark, dataset, job, sql):
    folder, duck = dataset
    compare_with_sql(job(spark, folder), duck, sql)


def test_batch_apply_log(spark, dataset):
    folder, duck = dataset
    refused = {r[0] for r in rows_of_spark(batch_loads.batch_log_refusals(spark, folder))}
    batches = {}
    for batch, modified, path, source, area, ts in duck.execute(
        "SELECT batch_id, modified_at, path, source, area_id, ts FROM demand_batches"
    ).fetchall():
        batches.setdefault((modified, path, batch), (source, set()))[1].add((area, ts))
    stored = {(r[2], r[0], r[1]) for r in table(folder, "demand_store", DEMAND)}
    months = {}
    for source, area, ts in stored:
        months.setdefault((source, area, ts.year, ts.month), set()).add((source, area, ts))
    expected = []
    for (_, _, batch), (source, keys) in sorted(batches.items()):
        if batch in refused:
            expected.append((batch, "refused", 0, 0, 0))
            continue
        deleted = 0
        if source == "monthly":
            for scope in {(source, a, ts.year, ts.month) for a, ts in keys}:
                gone = months.pop(scope, set())
                deleted += len(gone)
                stored -= gone
        new = {(source, a, ts) for a, ts in keys}
        found = len(new & stored)
        stored |= new
        for key in new:
            months.setdefault((source, key[1], key[2].year, key[2].month), set()).add(key)
        expected.append((batch, "applied", deleted, len(new) - found, found))
    assert_same_rows(rows_of_spark(L.batch_apply_log(spark, folder)), expected)
    assert len(stored) == batch_loads.batch_log_apply(spark, folder).count()


def test_daily_capture_log(spark, dataset):
    folder, _ = dataset
    stored = {(r[0], r[1]) for r in table(folder, "demand_store", DEMAND) if r[2] == "daily"}
    expected = []
    for r, p in sorted(BF.daily_files(folder), key=lambda rp: (rp[0]["modified_at"], rp[0]["path"])):
        verdict = BF.daily_verdict(p, r["length"])
        keys = {(p["area_id"], b["ts"]) for b in p["body"] if b["kind"] == "data"} if verdict[0] == "ok" else set()
        expected.append((r["path"], p["area_id"], r["modified_at"], *verdict, len(keys - stored), len(keys & stored)))
        stored |= keys
    assert_same_rows(rows_of_spark(L.daily_capture_log(spark, folder)), expected)


def test_replace_span_counts(spark, dataset):
    folder, _ = dataset
    weather = table(folder, "weather_store", WEATHER)
    newest = {}
    for r, p in sorted(weather_loadable(folder), key=lambda rp: (rp[0]["modified_at"], rp[0]["path"])):
        newest[p["area_id"]] = (r["path"], p)
    expected = []
    for area, (path, p) in newest.items():
        lo, hi = min(p["times"]), max(p["times"])
        expected.append((area, path, lo, hi, sum(w[0] == area and lo <= w[1] <= hi for w in weather), len(p["rows"])))
    got = rows_of_spark(L.replace_span_counts(spark, folder))
    assert_same_rows(got, expected)
    change = sum(r[5] - r[4] for r in got)
    assert len(weather) + change == file_loads.replace_span(spark, folder).count()


def test_weather_load_counts(spark, dataset):
    folder, _ = dataset
    stored = {(w[0], w[1]) for w in table(folder, "weather_store", WEATHER)}
    expected = []
    for r, p in sorted(weather_loadable(folder), key=lambda rp: (rp[0]["modified_at"], rp[0]["path"])):
        lo, hi = min(p["times"]), max(p["times"])
        gone = {k for k in stored if k[0] == p["area_id"] and lo <= k[1] <= hi}
        stored = (stored - gone) | {(p["area_id"], x["ts"]) for x in p["rows"]}
        expected.append((r["path"], p["area_id"], len(gone), len(p["rows"])))
    assert_same_rows(rows_of_spark(file_loads.weather_load_counts(spark, folder)), expected)
