"""Common preparation of landed raw files: area from the path, decoded lines and cells.

A landed file is one row. Its lines and comma-separated cells are kept as
arrays in that row, so every per-file check runs inside one task without a
shuffle; lines are exploded into rows only for the files that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import decode_cp932, decoded_cleanly, file_lines, first_lines, strip_fields


def area_from_path(path: str | Column = "path") -> Column:
    """The integer after ``area=`` in a path, NULL when there is none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"area=([0-9]+)", 1).try_cast("bigint")


def period_from_path(prefix: str, digits: int, path: str | Column = "path") -> Column:
    """The ``digits`` digits after ``prefix`` in the file name (``demand_`` or ``actuals_``)."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    got = F.regexp_extract(name, prefix + r"([0-9]{" + str(digits) + r"})", 1)
    return F.when(got != "", got)


def settle(df: DataFrame) -> DataFrame:
    """Evaluate every column once before later expressions use it.

    The optimizer would otherwise inline a derived column (a decoded text, an
    array of lines) into each expression that reads it, including the
    per-element lambdas of higher-order functions, evaluating it once per
    element. A one-element ``inline`` is a generator, which projections are
    not collapsed through, so it pins the columns at almost no cost.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_cp932_cells(files: DataFrame) -> DataFrame:
    """Add ``area_id``, ``text``, ``decodes`` (clean CP932), ``lines`` and stripped ``cells``."""
    f = settle(
        files.withColumn("area_id", area_from_path("path"))
        .withColumn("content_bytes", F.length("content"))
        .withColumn("text", decode_cp932("content"))
    )
    f = settle(f.withColumn("decodes", decoded_cleanly("text")).withColumn("lines", file_lines("text")))
    return settle(f.withColumn("cells", F.transform("lines", strip_fields)))


def with_first_cells(files: DataFrame, count: int, all_lines: bool = False) -> DataFrame:
    """``path, area_id, decodes, lines, cells`` for jobs that only look at the first ``count`` lines.

    The content is dropped and only those lines are split into ``cells``.
    ``lines`` holds the same lines, or with ``all_lines`` every line, unsplit.
    """
    f = settle(files.select("path", area_from_path("path").alias("area_id"), decode_cp932("content").alias("text")))
    lines = file_lines("text") if all_lines else first_lines("text", count)
    f = settle(f.select("path", "area_id", decoded_cleanly("text").alias("decodes"), lines.alias("lines")))
    return settle(f.withColumn("cells", F.transform(F.slice("lines", 1, count), strip_fields)))


def cell(fields: Column, index: Column) -> Column:
    """The field at a 1-based index (from ``array_position``), NULL when absent or index 0."""
    return F.when(index > 0, F.try_element_at(fields, index))
