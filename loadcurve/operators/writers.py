"""Month-partitioned Parquet output.

Written tables are partitioned by ``month`` (``yyyy-MM``) so later reads of a
time range prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_COLUMN = "month"


def month_key(ts_col: str) -> F.Column:
    """Partition value ``yyyy-MM`` of a timestamp or date column."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def write_by_month(df: DataFrame, path: str, ts_col: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by the month of ``ts_col`` and return the table read back.

    Each task sorts its own rows by month and writes one file per month it
    holds; no shuffle is added, so a month of every area never lands on one
    task. The read-back drops the partition column so the schema is the
    input's.
    """
    columns = df.columns
    (
        df.withColumn(MONTH_COLUMN, month_key(ts_col))
        .sortWithinPartitions(MONTH_COLUMN)
        .write.mode(mode)
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )
    spark = df.sparkSession
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*columns)
