"""A ledger of all file contents that ever landed, so that each is parsed once.

Under the ledger's folder, ``sightings`` lists every landed file with the digest
of its content, ``contents`` has one verdict for each content, and ``rows/<feed>``
holds the parsed rows of valid contents. All are only appended to. A run writes
rows before verdicts and names both after itself, so what a stopped run left
behind belongs to no verdict and is not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.feeds import judge_parsed, parsed_feeds, usable_rows
from loadcurve.session import materialize, work_dir
from loadcurve.sources.tables import landed_files

CONTENT_SCHEMA = "feed string, sha256 string, status string, rows bigint, run string"
SIGHTING_SCHEMA = "feed string, sha256 string, path string, modified_at timestamp_ntz"

CONTENT_LEDGER_SQL = """
SELECT feed, sha256(content) AS sha256, count(*) AS files, arg_min(path, row(modified_at, path)) AS first_path,
  min(modified_at) AS first_landed_at
FROM landed_files GROUP BY ALL
"""


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows appended to ``path`` so far; an empty append makes a new folder readable."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def content_ledger(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Enter the landed files into the ledger, parsing only contents that it doesn't know, and return it."""
    ledger = ledger or work_dir(spark, "content_ledger")
    files = landed_files(spark, folder).withColumn("sha256", F.sha2("content", 256))
    seen = _table(spark, f"{ledger}/sightings", SIGHTING_SCHEMA)
    known = _table(spark, f"{ledger}/contents", CONTENT_SCHEMA)

    landed = materialize(files.select("feed", "sha256", "path", "modified_at"))
    unknown = landed.join(known, ["feed", "sha256"], "left_anti")
    chosen = materialize(unknown.groupBy("feed", "sha256").agg(F.min("path").alias("path")))
    if not chosen.isEmpty():
        _enter(files.drop("sha256").join(chosen.select("path"), "path", "left_semi"), chosen, ledger)
    new = materialize(landed.join(seen, ["feed", "sha256", "path", "modified_at"], "left_anti"))
    new.write.mode("append").parquet(f"{ledger}/sightings")
    return read_ledger(spark, ledger)


def _enter(files: DataFrame, chosen: DataFrame, ledger: str) -> None:
    """Parse one file of each new content; store its rows, then its verdict."""
    run = uuid.uuid4().hex
    files = materialize(files)
    frames = {
        feed: frame if feed == "registry" else materialize(frame.drop("content", "lines", "cells"))
        for feed, frame in parsed_feeds(files).items()
    }
    digests = chosen.select("path", "sha256")
    for feed, rows in usable_rows(frames).items():
        rows.join(digests, "path").drop("path").write.parquet(f"{ledger}/rows/{feed}/run={run}")
    verdicts = judge_parsed(frames, files).join(digests, "path")
    verdicts.select("feed", "sha256", "status", "rows", F.lit(run).alias("run")).write.mode("append").parquet(f"{ledger}/contents")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per feed and content: how often and where it first landed, its status and its number of usable rows."""
    seen = spark.read.schema(SIGHTING_SCHEMA).parquet(f"{ledger}/sightings")
    landed = seen.groupBy("feed", "sha256").agg(
        F.count("*").alias("files"),
        F.min_by("path", F.struct("modified_at", "path")).alias("first_path"),
        F.min("modified_at").alias("first_landed_at"),
    )
    contents = spark.read.schema(CONTENT_SCHEMA).parquet(f"{ledger}/contents")
    return landed.join(contents.drop("run"), ["feed", "sha256"])


def ledger_rows(spark: SparkSession, ledger: str, feed: str) -> DataFrame:
    """The parsed rows of all valid contents of a feed, with the digest of their content."""
    entered = spark.read.schema(CONTENT_SCHEMA).parquet(f"{ledger}/contents").where(F.col("feed") == feed)
    rows = spark.read.option("basePath", f"{ledger}/rows/{feed}").parquet(f"{ledger}/rows/{feed}")
    return rows.join(entered.select("sha256", "run"), ["sha256", "run"], "left_semi").drop("run")
