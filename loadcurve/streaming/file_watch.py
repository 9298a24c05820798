"""Streaming watch over the landing zone: every new file of any feed is judged once.

Each verdict depends on its own file alone, so the stream has no state and
its file sink writes every verdict exactly once, also across a stop and a
restart from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcurve.operators.feeds import judge_files
from loadcurve.session import work_dir
from loadcurve.sources.tables import spread_files
from loadcurve.streaming.daily_ingest import landed_file_stream

JUDGED_SCHEMA = "path string, feed string, area_id bigint, status string, rows bigint"


def start_file_watch(stream: DataFrame, out: str, checkpoint_path: str) -> StreamingQuery:
    """Judge every file that has landed since the last run, write the verdicts to ``out``, then stop."""
    writer = judge_files(spread_files(stream)).writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start(out)


def landed_file_watch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Watch the ``landed_files`` of a folder; call again with the same ``out`` to judge only new files."""
    out = out or work_dir(spark, "landed_file_watch")
    # The pattern lets the table be a single file too, which a stream does not take by name.
    stream = landed_file_stream(spark, f"{folder.rstrip('/')}/landed_files.parquet*")
    start_file_watch(stream, f"{out}/verdicts", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(JUDGED_SCHEMA).parquet(f"{out}/verdicts")
