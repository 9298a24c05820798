"""Streams over landed files: a stop in mid-run, restarts and raw files from a directory."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from loadcurve.operators.precedence import resolve_sources
from loadcurve.plans import file_loads, load_logs
from loadcurve.sources.tables import landed_files, read_table
from loadcurve.streaming import daily_ingest, file_watch, live_series
from tests import brute_force as BF
from tests.conftest import assert_same_rows, data_folder, rows_of_spark
from tests.test_loads_against_replay import monthly_valid


def test_capture_survives_a_stop_between_write_and_commit(spark, tmp_path, monkeypatch):
    folder = data_folder("odd")
    table, landing, checkpoint = (str(tmp_path / name) for name in ("table", "landing", "checkpoint"))
    stored = read_table(spark, folder, "demand_store")
    daily_ingest.initialize_table(stored, table)
    assert_same_rows(rows_of_spark(daily_ingest.read_table(spark, table)), rows_of_spark(stored.distinct()))
    landed_files(spark, folder, "daily").repartition(2, "path").write.parquet(landing)
    write = daily_ingest.apply_micro_batch

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped before the commit")

    def run():
        stream = daily_ingest.landed_file_stream(spark, landing, max_files_per_trigger=1)
        daily_ingest.start_daily_ingest(stream, table, checkpoint).awaitTermination()

    monkeypatch.setattr(daily_ingest, "apply_micro_batch", write_and_stop)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(daily_ingest, "apply_micro_batch", write)
    run()
    assert_same_rows(rows_of_spark(daily_ingest.read_table(spark, table)), rows_of_spark(file_loads.daily_capture_upsert(spark, folder)))
    assert_same_rows(rows_of_spark(daily_ingest.read_log(spark, table)), rows_of_spark(load_logs.daily_capture_log(spark, folder)))


def test_raw_files_are_streamed_from_a_directory(spark, tmp_path):
    folder = data_folder("odd")
    files = [r for r in BF.landed(folder) if r["content"]]
    for i, r in enumerate(files):
        path = tmp_path / "landing" / r["feed"] / f"area={BF.area_of(r['path'])}" / f"{i}-{r['path'].rsplit('/', 1)[-1]}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(r["content"])
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for _ in range(2):
        stream = daily_ingest.landed_file_stream(spark, str(tmp_path / "landing"), "binaryFile")
        file_watch.start_file_watch(stream, out, checkpoint).awaitTermination()
    judged = rows_of_spark(spark.read.schema(file_watch.JUDGED_SCHEMA).parquet(out).select("feed", "area_id"))
    assert_same_rows(judged, [(r["feed"], BF.area_of(r["path"])) for r in files])


def test_file_watch(spark, tmp_path):
    folder = data_folder("odd")
    expected = []
    for r, p in BF.daily_files(folder):
        status = BF.daily_verdict(p, r["length"])[0]
        expected.append((r["path"], "daily", p["area_id"], status, 47 if status == "ok" else 0))
    for feed, files, valid in (
        ("monthly", BF.monthly_files(folder), monthly_valid),
        ("weather", BF.weather_files(folder), lambda p: p["status"] == "ok" and p.get("valid")),
    ):
        for r, p in files:
            ok = valid(p)
            expected.append((r["path"], feed, p["area_id"], "ok" if ok else "halt", len(p["rows"]) if ok else 0))
    for _ in range(2):
        judged = file_watch.landed_file_watch(spark, folder, str(tmp_path))
        assert_same_rows(rows_of_spark(judged.where("feed != 'registry'")), expected)
    registries = rows_of_spark(judged.where("feed = 'registry'").select("path", "status", "rows"))
    from loadcurve.plans.dimension_reports import registry_line_counts

    assert_same_rows(registries, [(r[0], "ok", r[1]) for r in rows_of_spark(registry_line_counts(spark, folder))])


def test_live_series_with_few_slots_and_stops(spark, tmp_path, monkeypatch):
    folder = data_folder("odd")
    table, landing = str(tmp_path / "table"), str(tmp_path / "landing")
    live_series.start_table(read_table(spark, folder, "demand_store"), table)
    landed_files(spark, folder).repartition(5, "path").write.parquet(landing)

    def run():
        stream = daily_ingest.landed_file_stream(spark, landing, max_files_per_trigger=1)
        live_series.start_live_series(stream, table, slots=2).awaitTermination()

    def stop_after(name, calls):
        """Stop the stream right after the given call of a function, once."""
        plain, left = getattr(live_series, name), [calls]

        def stopping(*args):
            plain(*args)
            left[0] -= 1
            if not left[0]:
                raise RuntimeError("stopped")

        monkeypatch.setattr(live_series, name, stopping)

    for name, calls in (("apply_micro_batch", 2), ("merge_finished", 1)):
        stop_after(name, calls)
        with pytest.raises(StreamingQueryException):
            run()
        monkeypatch.undo()
    run()

    demand = file_loads.monthly_archive_load(spark, folder)
    expected = resolve_sources(file_loads.file_loads.daily_capture_upsert(demand, file_loads.daily_frame(spark, folder)))
    columns = live_series.DEMAND_COLUMNS
    assert_same_rows(rows_of_spark(live_series.read_series(spark, table)), rows_of_spark(expected.select(*columns)))
    assert {p.name for p in (tmp_path / "table" / "slots").iterdir()} == {"start", "0", "1"}
    verdicts = live_series.read_verdicts(spark, table)
    judged = file_loads.monthly_archive_verdicts(spark, folder).select("path", "status", "reason")
    daily = load_logs.daily_capture_log(spark, folder).select("path", "status", "reason")
    assert_same_rows(rows_of_spark(verdicts.select("path", "status", "reason")), rows_of_spark(judged.unionByName(daily)))
