"""The nightly run, the audit of the stored table and curtailment by hour against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from loadcurve import __main__ as command
from loadcurve.operators.monthly_files import SOLAR_CURTAILED, WIND_CURTAILED
from loadcurve.plans import file_loads, nightly
from tests import brute_force as BF
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_loads_against_replay import DEMAND, applied_monthly, folder, table

DAY = dt.timedelta(days=1)


def judged_daily(folder):
    return [(r, p, BF.daily_verdict(p, r["length"])) for r, p in BF.daily_files(folder)]


def newest_daily(folder):
    """Per area and date, the newest daily file that is ok."""
    best = {}
    for r, p, verdict in judged_daily(folder):
        if verdict[0] == "ok":
            rows = [b for b in p["body"] if b["kind"] == "data"]
            scope = (p["area_id"], rows[0]["ts"].date())
            best[scope] = max(best.get(scope, ((),)), ((r["modified_at"], r["path"]), rows), key=lambda b: b[0])
    return best


def test_nightly_run_explains_every_day(spark, folder):
    periods = defaultdict(set)
    for area, ts, source in table(folder, "demand_store", ["area_id", "ts", "source"]):
        if source == "daily":
            periods[area, ts.date()].add(ts)
    latest = {}
    for r, p, verdict in judged_daily(folder):
        if verdict[0] == "ok":
            for b in p["body"]:
                if b["kind"] == "data":
                    periods[p["area_id"], b["ts"].date()].add(b["ts"])
        named = re.search("actuals_([0-9]{8})[^/]*$", r["path"])
        if named:
            scope = (p["area_id"], dt.datetime.strptime(named[1], "%Y%m%d").date())
            latest[scope] = max(latest.get(scope, ((),)), ((r["modified_at"], r["path"]), verdict), key=lambda b: b[0])
    acks = {(a, d) for a, d, s, at in table(folder, "gap_acks", ["area_id", "gap_date", "source", "acked_at"])
            if s == "daily" and at.date() >= d + 2 * DAY}
    first, last = min(d for _, d in periods), max(d for _, d in periods)
    expected = []
    for area in {a for a, _ in periods}:
        for day in (first + i * DAY for i in range((last - first).days + 1)):
            if (area, day) in periods:
                expected.append((area, day, len(periods[area, day]), "captured", None, None, False))
                continue
            state = {1: "recoverable", 2: "newly_permanent"}.get((last - day).days + 1, "permanent")
            _, verdict = latest.get((area, day), (None, ("never_landed", None)))
            expected.append((area, day, 0, state, verdict[0], verdict[1], (area, day) not in acks))
    assert_same_rows(rows_of_spark(nightly.nightly_capture_run(spark, folder)), expected)


@pytest.mark.parametrize("job", ["capture-gaps", "nightly-capture-run"])
def test_exit_status_alerts_on_open_gaps(spark, monkeypatch, job):
    """The job's result is made up here; only the exit status counts."""
    monkeypatch.setattr("loadcurve.session.build_session", lambda master: spark)
    for alert in (True, False):
        rows = spark.createDataFrame([(1, alert)], "area_id long, alert boolean")
        result = rows if job == "nightly-capture-run" else rows.where("alert")
        monkeypatch.setattr(command, "find_job", lambda name: lambda session, folder: result)
        assert command.main([job, "anywhere"]) == int(alert)


def test_audit_of_the_stored_table(spark, folder):
    kept = {"monthly": ["demand_mw", "solar_mw", "wind_mw", "supply_total_mw"], "daily": ["demand_mw", "wind_solar_mw"]}
    stored = defaultdict(dict)
    for row in table(folder, "demand_store", DEMAND):
        row = dict(zip(DEMAND, row))
        if row["source"] in kept:
            form = "%Y%m" if row["source"] == "monthly" else "%Y%m%d"
            scope = (row["source"], row["area_id"], row["ts"].strftime(form))
            stored[scope][row["ts"]] = [row[m] for m in kept[row["source"]]]
    files = [("monthly", a, f"{y}{m:02}", key[1], p["rows"]) for (a, (y, m)), (key, p) in applied_monthly(folder).items()]
    files += [("daily", a, f"{d:%Y%m%d}", key[1], rows) for (a, d), (key, rows) in newest_daily(folder).items()]
    expected = []
    for source, area, period, path, rows in files:
        filed = {r["ts"]: [r[m] for m in kept[source]] for r in rows}
        found = stored[source, area, period]
        same = sum(found.get(ts) == values for ts, values in filed.items())
        counts = (same, len(filed.keys() & found.keys()) - same, len(filed.keys() - found.keys()), len(found.keys() - filed.keys()))
        state = "differs" if counts[1] + counts[2] else "contains" if counts[3] else "equal"
        expected.append((source, area, period, path, *counts, state))
    assert_same_rows(rows_of_spark(nightly.store_file_audit(spark, folder)), expected)


def test_curtailment_by_hour(spark, folder):
    extra = (("wind_cut", WIND_CURTAILED), ("solar_cut", SOLAR_CURTAILED))
    groups = defaultdict(list)
    for (area, _), (_, p) in applied_monthly(folder, extra).items():
        for r in p["rows"]:
            for kind in ("wind", "solar"):
                values = (r[f"{kind}_cut"], r["demand_mw"], r[f"{kind}_mw"])
                if None not in values:
                    groups[area, kind, r["ts"].hour].append(values)

    def r_of(x, y):
        return None if len(set(x)) == 1 or len(set(y)) == 1 else float(np.corrcoef(x, y)[0, 1])

    expected = []
    for key, values in groups.items():
        cut, demand, output = zip(*values)
        expected.append((*key, len(cut), sum(c > 0 for c in cut), sum(cut) / 2, r_of(cut, demand), r_of(cut, output)))
    assert expected
    assert_same_rows(rows_of_spark(file_loads.curtailment_by_hour(spark, folder)), expected)
