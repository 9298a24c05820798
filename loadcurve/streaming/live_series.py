"""One resolved demand series kept current while monthly corrections and daily captures land.

A micro-batch writes the rows and verdicts of its own files to one of a few
slots. Every row keeps the file it came from and when that landed, so readers
and later runs can tell which rows count, whatever the order of arrival. When
all slots are in use, the next micro-batch first merges the finished ones into
the base table; the base has two places, and the one in use stays as it is until
the other is complete. So the number of folders is bounded, a stop at any point
loses no row, and a repeated micro-batch writes the same slot again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcurve.functions import month_start
from loadcurve.operators.daily_files import daily_demand_rows
from loadcurve.operators.feeds import parsed_feeds
from loadcurve.operators.file_loads import monthly_archive_rows
from loadcurve.operators.precedence import SOURCE_RANKS, resolve_sources
from loadcurve.session import materialize, prepare, work_dir
from loadcurve.sources.tables import DEMAND_COLUMNS, MEASURE_COLUMNS, read_table, spread_files
from loadcurve.streaming.daily_ingest import landed_file_stream

ROWS_SCHEMA = (
    "area_id bigint, ts timestamp_ntz, source string, "
    + ", ".join(f"{m} double" for m in MEASURE_COLUMNS)
    + ", modified_at timestamp_ntz, path string, epoch bigint"
)
VERDICTS_SCHEMA = "path string, feed string, area_id bigint, modified_at timestamp_ntz, status string, reason string, epoch bigint"
STATE_SCHEMA = "place int, merged_until bigint"
TABLES = {"rows": ROWS_SCHEMA, "verdicts": VERDICTS_SCHEMA}
SLOTS = 8


def winning_rows(rows: DataFrame) -> DataFrame:
    """The rows that count: each area-month's newest monthly file, and the newest daily row of each period.

    Rows without a file were there at the start and give way to any file.
    """
    landed = F.when(F.col("path").isNotNull(), F.struct("modified_at", "path"))
    monthly = rows.where("source = 'monthly'").withColumn("_landed", landed)
    scope = Window.partitionBy("area_id", month_start("ts"))
    newest = monthly.withColumn("_newest", F.max("_landed").over(scope))
    kept = newest.where(F.col("_landed").eqNullSafe(F.col("_newest"))).drop("_landed", "_newest")
    values = F.struct(*[c for c in rows.columns if c not in ("area_id", "ts", "source")])
    order = F.struct(F.col("path").isNotNull(), "modified_at", "path")
    daily = rows.where("source = 'daily'").groupBy("area_id", "ts", "source").agg(F.max_by(values, order).alias("_row"))
    return kept.unionByName(daily.select("area_id", "ts", "source", "_row.*"))


def start_table(demand: DataFrame, table: str) -> None:
    """Start a series at the new folder ``table`` from a stored demand table."""
    spark = demand.sparkSession
    known = demand.where(F.col("source").isin(*SOURCE_RANKS)).select(*DEMAND_COLUMNS).distinct()
    origin = {"modified_at": "timestamp_ntz", "path": "string", "epoch": "bigint"}
    known.withColumns({c: F.lit(None).cast(t) for c, t in origin.items()}).write.parquet(f"{table}/base/0/rows")
    spark.createDataFrame([], VERDICTS_SCHEMA).write.parquet(f"{table}/base/0/verdicts")
    spark.createDataFrame([(0, -1)], STATE_SCHEMA).write.parquet(f"{table}/state/0")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{table}/slots/start/{name}")


def _state(spark: SparkSession, table: str) -> tuple[int, int]:
    """Place of the base in use, and the last micro-batch merged into it."""
    states = spark.read.schema(STATE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{table}/state").collect()
    newest = max(states, key=lambda s: s.merged_until)
    return newest.place, newest.merged_until


def _everything(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The base in use together with all micro-batches that are not merged into it."""
    place, merged_until = _state(spark, table)
    base = spark.read.schema(TABLES[name]).parquet(f"{table}/base/{place}/{name}")
    return base.unionByName(spark.read.schema(TABLES[name]).parquet(f"{table}/slots/*/{name}").where(F.col("epoch") > merged_until))


def merge_finished(spark: SparkSession, table: str, before: int) -> None:
    """Merge all micro-batches before ``before`` into the other place of the base, then use that one."""
    place = 1 - _state(spark, table)[0]
    for name in TABLES:
        finished = _everything(spark, table, name).where(F.col("epoch").isNull() | (F.col("epoch") < before))
        finished = winning_rows(finished) if name == "rows" else finished
        finished.write.mode("overwrite").parquet(f"{table}/base/{place}/{name}")
    spark.createDataFrame([(place, before - 1)], STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{table}/state/{place}")


def apply_micro_batch(batch: DataFrame, epoch: int, table: str, slots: int = SLOTS) -> None:
    """Write the verdicts of the batch's files and the rows of the accepted ones to their slot."""
    spark = prepare(batch.sparkSession)
    if epoch - _state(spark, table)[1] > slots:
        merge_finished(spark, table, epoch)
    parsed = parsed_feeds(spread_files(batch))
    monthly, daily = (materialize(parsed[f].drop("content", "lines", "cells")) for f in ("monthly", "daily"))
    loadable = F.when(F.col("load_reason").isNull(), "ok").otherwise("halt")
    names = ["path", "feed", "area_id", "modified_at"]
    verdicts = monthly.select(*names, loadable.alias("status"), F.col("load_reason").alias("reason")).unionByName(
        daily.select(*names, "status", "reason")
    )
    rows = (
        monthly_archive_rows(monthly.drop("load_reason"))
        .withColumn("source", F.lit("monthly"))
        .unionByName(
            daily_demand_rows(daily.drop("status", "reason", "detail")).withColumn("source", F.lit("daily")), allowMissingColumns=True
        )
    )
    for name, found in (("rows", rows), ("verdicts", verdicts)):
        columns = [c.split()[0] for c in TABLES[name].split(", ")]
        found = found.withColumn("epoch", F.lit(epoch).cast("bigint")).select(*columns)
        found.write.mode("overwrite").parquet(f"{table}/slots/{epoch % slots}/{name}")


def start_live_series(stream: DataFrame, table: str, slots: int = SLOTS) -> StreamingQuery:
    """Take in every file that has landed since the last run, then stop; progress is kept with the table."""
    writer = stream.writeStream.option("checkpointLocation", f"{table}/checkpoint").foreachBatch(
        lambda df, epoch: apply_micro_batch(df, epoch, table, slots)
    )
    return writer.trigger(availableNow=True).start()


def read_series(spark: SparkSession, table: str) -> DataFrame:
    """One row per area and period: the monthly row if there is one, else the daily row."""
    return resolve_sources(winning_rows(_everything(spark, table, "rows"))).select(*DEMAND_COLUMNS)


def read_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """One verdict per monthly or daily file, with the reason of a refusal."""
    return _everything(spark, table, "verdicts").drop("epoch")


def live_demand_series(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Bring the series at ``table`` up to date with the ``landed_files`` of a folder; a new one starts from ``demand_store``."""
    if table is None:
        table = work_dir(spark, "live_demand_series")
        start_table(read_table(spark, folder, "demand_store"), table)
    # The pattern lets the table be a single file too, which a stream does not take by name.
    stream = landed_file_stream(spark, f"{folder.rstrip('/')}/landed_files.parquet*")
    start_live_series(stream, table).awaitTermination()
    return read_series(spark, table)
