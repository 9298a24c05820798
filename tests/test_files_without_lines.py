"""A monthly file may end after its header; it is refused, and reports on the others must not fail over it."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcurve.operators import monthly_files
from loadcurve.plans import file_loads, monthly_archive, nightly
from loadcurve.sources.tables import DEMAND_COLUMNS
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_planted_faults import landed_rows

HEADER = [*monthly_files.REQUIRED_COLUMNS, monthly_files.SOLAR_CURTAILED, monthly_files.WIND_CURTAILED]
LINES = [["2025/4/1", f"0:{m:02d}", "3000", "100", "200", "3100", f"{m}", "5"] for m in (0, 30)]


def tables(spark, root, files):
    """A folder with made-up landed files and a stored table of one reading."""
    landed_rows(spark, files, "monthly").repartition(1).write.parquet(f"{root}/landed_files.parquet")
    landed_rows(spark, [], "daily").write.mode("append").parquet(f"{root}/landed_files.parquet")
    row = (1, dt.datetime(2025, 4, 1), "monthly", 3000.0, 100.0, 200.0, 300.0, 3100.0)
    types = ["bigint", "timestamp_ntz", "string", *["double"] * 5]
    schema = ", ".join(f"{c} {t}" for c, t in zip(DEMAND_COLUMNS, types))
    spark.createDataFrame([row], schema).write.parquet(f"{root}/demand_store.parquet")
    return str(root)


@pytest.mark.parametrize("job", [file_loads.curtailment_by_hour, file_loads.curtailment_share, monthly_archive.generation_mix, nightly.store_file_audit])
def test_file_that_ends_after_its_header(spark, tmp_path, job):
    text = [",".join(line) for line in (["banner"], HEADER, *LINES)]
    whole, ended = (f"{'\r\n'.join(lines)}\r\n".encode("cp932") for lines in (text, text[:2]))
    files = [("demand_202504_captured_1.csv", whole), ("demand_202505_captured_1.csv", ended)]
    expected = rows_of_spark(job(spark, tables(spark, tmp_path / "whole", files[:1])))
    assert expected
    assert_same_rows(rows_of_spark(job(spark, tables(spark, tmp_path / "both", files))), expected)
