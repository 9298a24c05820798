"""Counts, refusals and side outputs of the loads against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from loadcurve.operators.exports import write_day_documents
from loadcurve.plans import batch_loads, file_loads, table_checks
from tests import brute_force as BF
from tests.conftest import assert_same_rows, compare_with_sql, rows_of_spark
from tests.test_loads_against_replay import DEMAND, applied_monthly, folder, monthly_valid, month_of, table

REPLACED_MONTHS_SQL = """
WITH b AS (SELECT *, date_trunc('month', ts) AS scope FROM demand_batches WHERE source = 'monthly'),
ok AS (SELECT * FROM b WHERE batch_id IN (SELECT batch_id FROM b GROUP BY batch_id HAVING count(DISTINCT scope) = 1)),
win AS (SELECT area_id, scope, arg_max(batch_id, row(modified_at, path, batch_id)) AS batch_id FROM ok GROUP BY ALL),
old AS (SELECT area_id, date_trunc('month', ts) AS scope, count(DISTINCT ts) AS n FROM demand_store WHERE source = 'monthly' GROUP BY ALL)
SELECT w.area_id, CAST(w.scope AS TIMESTAMP) AS scope_start, w.batch_id, coalesce(any_value(old.n), 0) AS rows_deleted,
  count(DISTINCT ok.ts) AS rows_inserted
FROM win w JOIN ok ON ok.area_id = w.area_id AND ok.scope = w.scope AND ok.batch_id = w.batch_id
LEFT JOIN old ON old.area_id = w.area_id AND old.scope = w.scope GROUP BY ALL
"""

REFUSED_BATCHES_SQL = """
SELECT * FROM (
  SELECT batch_id, CASE
    WHEN count(*) FILTER (source NOT IN ('monthly', 'daily')) > 0 THEN 'unknown_source'
    WHEN count(DISTINCT source) > 1 THEN 'mixed_source'
    WHEN count(*) > count(demand_mw) THEN 'demand_null'
    WHEN least(min(demand_mw), min(solar_mw), min(wind_mw), min(wind_solar_mw), min(supply_total_mw)) < 0 THEN 'negative_measure'
    WHEN min(source) = 'monthly' AND count(DISTINCT date_trunc('month', ts)) > 1 THEN 'multi_month'
    WHEN min(source) = 'monthly' AND count(*) > least(count(solar_mw), count(wind_mw)) THEN 'missing_parts' END AS reason
  FROM demand_batches GROUP BY batch_id
) WHERE reason IS NOT NULL
"""

UPSERTED_KEYS_SQL = """
WITH i AS (SELECT DISTINCT area_id, ts, source FROM demand_batches WHERE source IN ('monthly', 'daily')),
t AS (SELECT DISTINCT area_id, ts, source, true AS stored FROM demand_store)
SELECT count(*) FILTER (stored IS NULL) AS inserted, count(*) FILTER (stored) AS updated FROM i LEFT JOIN t USING (area_id, ts, source)
"""


def test_batch_load_counts(spark, dataset):
    source, duck = dataset
    compare_with_sql(batch_loads.replace_month_counts(spark, source), duck, REPLACED_MONTHS_SQL)
    compare_with_sql(batch_loads.batch_log_refusals(spark, source), duck, REFUSED_BATCHES_SQL)
    compare_with_sql(batch_loads.upsert_by_key_counts(spark, source), duck, UPSERTED_KEYS_SQL)


def test_monthly_archive_verdicts_and_counts(spark, folder):
    verdicts = {r.path: r for r in file_loads.monthly_archive_verdicts(spark, folder).collect()}
    files = BF.monthly_files(folder)
    assert len(verdicts) == len(files)
    for r, p in files:
        assert (verdicts[r["path"]].status == "ok") == monthly_valid(p) == (verdicts[r["path"]].reason is None)
        assert p.get("dropped", verdicts[r["path"]].dropped_lines) == verdicts[r["path"]].dropped_lines
    stored = Counter((a, month_of(ts)) for a, ts, s in table(folder, "demand_store", ["area_id", "ts", "source"]) if s == "monthly")
    expected = [(a, m, key[1], stored[a, m], len(p["rows"])) for (a, m), (key, p) in applied_monthly(folder).items()]
    got = [(r[0], month_of(r[1]), *r[2:]) for r in rows_of_spark(file_loads.monthly_archive_counts(spark, folder))]
    assert_same_rows(got, expected)


def test_quarantine_holds_what_the_rebuild_leaves_out(spark, folder, tmp_path):
    kept = rows_of_spark(table_checks.backfill_derived_column(spark, folder, str(tmp_path)))
    held = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert held and all(r.broken_rules for r in held)
    assert len(kept) + len(held) == len(table(folder, "demand_store", DEMAND))
    for r in held:
        assert ("demand_not_null" in r.broken_rules) == (r.demand_mw is None)
        assert ("source_known" in r.broken_rules) == (r.source not in ("monthly", "daily"))
        assert ("solar_non_negative" in r.broken_rules) == (r.solar_mw is not None and r.solar_mw < 0)


def test_written_day_documents_are_those_returned(spark, folder, tmp_path):
    docs = file_loads.day_json_export(spark, folder, str(tmp_path / "out"))
    written = [r.value for r in spark.read.option("recursiveFileLookup", "true").text(str(tmp_path / "out")).collect()]
    assert sorted(written) == sorted(r[-1] for r in docs.collect()) and all(json.loads(line) for line in written)


def test_day_documents_are_single_files_that_a_new_export_replaces(spark, tmp_path):
    rows = [(area, dt.date(2025, 4, day), f"{area} {day}") for area, day in (("a/b", 1), ("a/b", 2), (None, 1))]
    docs = spark.createDataFrame(rows, "area string, day date, doc string")
    out = tmp_path / "out"
    write_day_documents(docs, str(out), ["area"])
    files = sorted(str(p.relative_to(out)) for p in out.rglob("*") if p.is_file())
    # Neither checksums nor drafts stay beside the documents.
    assert files == [
        "area=__HIVE_DEFAULT_PARTITION__/day=2025-04-01/part-00000.txt",
        "area=a%2Fb/day=2025-04-01/part-00000.txt",
        "area=a%2Fb/day=2025-04-02/part-00000.txt",
    ]

    def written():
        return sorted((r.doc, r.area, r.day) for r in spark.read.text(str(out)).withColumnRenamed("value", "doc").collect())

    assert written() == sorted((doc, area, day) for area, day, doc in rows)
    changed = docs.where("area is not null and day = '2025-04-02'").withColumn("doc", F.lit("new"))
    write_day_documents(changed, str(out), ["area"])
    assert [d for d, *_ in written()] == ["None 1", "a/b 1", "new"]
