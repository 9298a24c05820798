"""Plant registry CSV files (``name,type,capacity``), read permissively.

Each landed file is one row; its lines are exploded with their numbers, and a
line is valid when it has exactly three comma-separated fields and an integer
capacity. Malformed lines are kept and labelled rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import file_lines, integer_text, split_fields, strip_unicode

REGISTRY_FIELDS = 3


def valid_line_count(content: Column) -> Column:
    """Number of valid lines of a file, without a row for each line."""
    lines = file_lines(F.decode(content, "UTF-8"))

    def valid(line: Column) -> Column:
        fields = split_fields(line)
        capacity = integer_text(strip_unicode(F.try_element_at(fields, F.lit(3))))
        return (F.size(fields) == REGISTRY_FIELDS) & capacity.isNotNull()

    return F.size(F.filter(lines, lambda line, i: (i >= 1) & (F.length(line) > 0) & valid(line)))


def registry_lines(files: DataFrame) -> DataFrame:
    """Every non-empty line after the header: (path, line_no, valid, reason, name, type, capacity)."""
    lines = files.select(
        "path",
        F.posexplode(file_lines(F.decode(F.col("content"), "UTF-8"))).alias("_pos", "_line"),
    ).where((F.col("_pos") >= 1) & (F.length("_line") > 0))
    fields = split_fields("_line")
    cap_text = strip_unicode(F.try_element_at(fields, F.lit(3)))
    cap = integer_text(cap_text)
    three = F.size(fields) == REGISTRY_FIELDS
    valid = three & cap.isNotNull()
    return lines.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        valid.alias("valid"),
        F.when(~three, "fields").when(cap.isNull(), "capacity").alias("reason"),
        F.when(valid, F.try_element_at(fields, F.lit(1))).alias("name"),
        F.when(valid, F.try_element_at(fields, F.lit(2))).alias("type"),
        F.when(valid, cap).alias("capacity"),
    )


def line_counts(files: DataFrame) -> DataFrame:
    """Valid and skipped line counts of every file; both are 0 for one without data lines."""
    counts = registry_lines(files).groupBy("path").agg(
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("skipped_lines"),
    )
    return files.select("path").join(counts, "path", "left").na.fill(0, ["valid_lines", "skipped_lines"])


def capacity_by_type(scan: DataFrame) -> DataFrame:
    """Total capacity and plant count per type over every valid row."""
    return (
        scan.where(F.col("valid"))
        .groupBy("type")
        .agg(F.sum("capacity").cast("bigint").alias("total_capacity"), F.count(F.lit(1)).alias("plants"))
    )


def rows_above(scan: DataFrame, threshold: int = 500) -> DataFrame:
    """Valid rows with capacity strictly above the threshold."""
    return scan.where(F.col("valid") & (F.col("capacity") > threshold)).select(
        "path", "line_no", "name", "type", "capacity"
    )


def write_headerless_csv(rows: DataFrame, path: str) -> None:
    """Write ``name,type,capacity`` lines without a header, in (path, line_no) order.

    Names and types are written exactly as read; they cannot hold a comma.
    """
    line = F.concat_ws(",", "name", "type", F.col("capacity").cast("string"))
    rows.orderBy("path", "line_no").select(line.alias("value")).write.mode("overwrite").text(path)
