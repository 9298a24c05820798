"""Reading a directory of raw files gives the landed-file shape the parsers expect.

The file written here is made up for the test.
"""

from __future__ import annotations

from loadcurve.operators import daily_files
from loadcurve.sources.tables import read_landing_directory
from tests.test_planted_faults import daily_text


def test_landing_directory_feeds_the_daily_parser(spark, tmp_path):
    folder = tmp_path / "landing" / "daily" / "area=5"
    folder.mkdir(parents=True)
    (folder / "actuals_20260802_captured_20260803T010000.csv").write_bytes(daily_text().encode("cp932"))
    files = read_landing_directory(spark, str(tmp_path / "landing"))
    rows = files.collect()
    assert len(rows) == 1
    assert rows[0]["feed"] == "daily"
    assert rows[0]["path"] == "landing/daily/area=5/actuals_20260802_captured_20260803T010000.csv"
    verdict = daily_files.daily_file_verdict(daily_files.daily_frame(files)).collect()
    assert [(v["status"], v["reason"]) for v in verdict] == [("ok", None)]
    scanned = daily_files.daily_demand_rows(daily_files.daily_frame(files))
    assert scanned.count() == 47
    assert {r["area_id"] for r in scanned.select("area_id").collect()} == {5}
