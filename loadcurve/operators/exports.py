"""Per-day JSON documents of the resolved series."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadcurve.functions import day_of

UNSAFE = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def day_documents(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """(keys, day, doc): ``{"date", "count", "rows": [{"timestamp", "demand"}]}`` in time order.

    A day holds at most one reading per period of the resolved series, so the
    collected list per (series, day) is bounded by the periods of a day.
    """
    grouped = resolved.groupBy(*keys, day_of("ts").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("ts"), F.col("demand_mw")))).alias("_rows")
    )
    doc = F.struct(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.size("_rows").alias("count"),
        F.transform(
            "_rows",
            lambda r: F.struct(F.date_format(r["ts"], "yyyy-MM-dd HH:mm").alias("timestamp"), r["demand_mw"].alias("demand")),
        ).alias("rows"),
    )
    return grouped.select(*keys, "day", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def write_day_documents(docs: DataFrame, path: str, keys: Sequence[str] = ("area_id",)) -> None:
    """Write each document as one text file under ``path/<key>=<v>/day=<d>/``.

    The documents come out of an aggregation on (keys, day), so each one is
    produced by exactly one task and lands in its own folder without another
    shuffle. Days that an existing export holds already are replaced.
    """
    spark = docs.sparkSession
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = name.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = files.makeQualified(name).toUri()
    if uri.getScheme() == "file" and not files.exists(name):
        _write_local_documents(docs, uri.getPath(), keys)
        return
    (
        docs.select(*keys, "day", "doc")
        .write.mode("overwrite")
        .partitionBy(*keys, "day")
        .text(path)
    )


def _write_local_documents(docs: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write the documents of a new export on a local or mounted disk, in the layout of Spark's writer.

    Hadoop starts a process for each folder, file and checksum that it makes on
    such a disk, which takes far longer than writing a document.
    """
    folders = (*keys, "day")

    def write(rows: Iterable[Row]) -> None:
        for *values, doc in rows:
            parts = [
                # The characters that Spark escapes in folder names, too.
                f"{k}={re.sub(UNSAFE, lambda m: f'%{ord(m[0]):02X}', v) if v else '__HIVE_DEFAULT_PARTITION__'}"
                for k, v in zip(folders, values)
            ]
            folder = os.path.join(root, *parts)
            os.makedirs(folder, exist_ok=True)
            # Renamed when complete, so that a repeated task leaves one whole document.
            draft = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(draft, "w", encoding="utf-8", newline="") as out:
                out.write(f"{doc}\n")
            os.replace(draft, os.path.join(folder, "part-00000.txt"))

    docs.select(*[F.col(k).cast("string") for k in folders], "doc").foreachPartition(write)
