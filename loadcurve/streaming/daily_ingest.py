"""Forward capture of daily files with Structured Streaming.

Newly landed daily files arrive as a file stream; every micro-batch judges
its files and writes two new folders: one verdict per file, and the rows of
the accepted files. Stored rows are never rewritten. Readers take the
latest-landed row of each period, so the table does not depend on how files
are split into micro-batches. A micro-batch that is replayed after a stop
writes its own folders again and changes nothing else.

The file source's checkpoint records which files were processed, and
``trigger(availableNow=True)`` processes everything available and then stops.
Many small folders slow readers down in time: ``initialize_table`` with what
``read_table`` gives starts a new, compact table at another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcurve.operators.daily_files import daily_demand_rows, daily_frame, with_verdict
from loadcurve.operators.file_loads import upsert_captures
from loadcurve.operators.load_logs import capture_counts
from loadcurve.operators.writers import write_by_month
from loadcurve.session import materialize, prepare, work_dir
from loadcurve.sources import tables
from loadcurve.sources.tables import DEMAND_COLUMNS, landed_shape

LANDED_SCHEMA = "path string, feed string, modified_at timestamp_ntz, length bigint, content binary"
# Columns of the binary file source, which a stream must be told.
RAW_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ROWS_SCHEMA = "path string, line_no bigint, area_id bigint, ts timestamp_ntz, demand_mw double, wind_solar_mw double, modified_at timestamp_ntz"
VERDICT_SCHEMA = "path string, area_id bigint, modified_at timestamp_ntz, status string, reason string, detail string"


def landed_file_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed files in the ``landed_files`` shape.

    ``fmt="binaryFile"`` reads raw files from a landing directory with one
    folder per feed; ``fmt="parquet"`` reads Parquet files already in the
    ``landed_files`` shape. A republished file must land under a new name.
    """
    prepare(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "binaryFile":
        raw = reader.format("binaryFile").schema(RAW_FILE_SCHEMA).option("recursiveFileLookup", "true").load(source)
        return landed_shape(raw)
    return reader.schema(LANDED_SCHEMA).parquet(source)


def initialize_table(demand: DataFrame, table_path: str) -> None:
    """Write the starting demand table (distinct rows), by month."""
    write_by_month(demand.distinct().select(*DEMAND_COLUMNS), f"{table_path}/start", "ts")
    # Readers find these folders before the first capture too.
    for name, schema in (("rows", ROWS_SCHEMA), ("verdicts", VERDICT_SCHEMA)):
        demand.sparkSession.createDataFrame([], schema).write.parquet(f"{table_path}/{name}/start")


def apply_micro_batch(batch: DataFrame, epoch_id: int, table_path: str) -> None:
    """Judge the batch's daily files; write their verdicts and the rows of accepted files."""
    prepare(batch.sparkSession)
    frame = materialize(daily_frame(batch.where(F.col("feed") == "daily")).drop("content", "lines", "cells"))
    daily_demand_rows(frame).write.mode("overwrite").parquet(f"{table_path}/rows/epoch={epoch_id}")
    verdicts = with_verdict(frame).select("path", "area_id", "modified_at", "status", "reason", "detail")
    verdicts.write.mode("overwrite").parquet(f"{table_path}/verdicts/epoch={epoch_id}")


def start_daily_ingest(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the forward capture; with ``available_now`` it stops once every landed file is done."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, epoch: apply_micro_batch(df, epoch, table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything that micro-batches wrote under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The demand table: the starting rows, replaced by the latest-landed daily row of each period."""
    start = spark.read.parquet(f"{table_path}/start").select(*DEMAND_COLUMNS)
    return upsert_captures(start, _epochs(spark, f"{table_path}/rows", ROWS_SCHEMA))


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    """Every judged file with its verdict and the rows it inserted or replaced."""
    start = spark.read.parquet(f"{table_path}/start")
    verdicts = _epochs(spark, f"{table_path}/verdicts", VERDICT_SCHEMA)
    return capture_counts(start, verdicts, _epochs(spark, f"{table_path}/rows", ROWS_SCHEMA))


def incremental_daily_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Capture the daily files among the ``landed_files`` of a folder; call again with the same ``table`` for new ones only.

    Without ``table``, a new one starts from ``demand_store``.
    """
    if table is None:
        table = work_dir(spark, "incremental_daily_ingest")
        initialize_table(tables.read_table(spark, folder, "demand_store"), table)
    # The pattern lets the table be a single file too, which a stream does not take by name.
    stream = landed_file_stream(spark, f"{folder.rstrip('/')}/landed_files.parquet*")
    start_daily_ingest(stream, table, f"{table}/checkpoint").awaitTermination()
    return read_table(spark, table)
