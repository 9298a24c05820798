"""Removal of boilerplate lines that many sites repeat.

A line's spread is the number of distinct sites it occurs on. HyperLogLog
sketches estimate it for every line in one aggregation that merges partial
sketches, so a line of a third of all documents costs each task one sketch;
only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize

KEY = ["k1", "k2"]


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def boilerplate_lines(documents: DataFrame, min_sites: int = 10, precision: int = 12) -> DataFrame:
    """``doc_id, places``: the 0-based places of the lines to remove from each document."""
    line = F.trim("line")
    lines = materialize(
        documents.select("doc_id", "source", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .where(line != "")
        # Two hashes make 128 bits, so that different lines don't meet in a large corpus.
        .select(
            F.xxhash64(line).alias("k1"),
            F.xxhash64(F.lit(1), line).alias("k2"),
            "doc_id",
            "place",
            F.coalesce("source", F.lit("")).alias("site"),
        )
    )
    spread = lines.groupBy(*KEY).agg(
        F.count("*").alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
        # A row without an id loses nothing, so its copy can't stand for the others.
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first"),
    )
    spread = materialize(spread.where(F.col("n") >= min_sites))
    # Three standard errors of a sketch with 2 ** precision registers, and one site for rounding.
    margin = 1 + 3 * 1.04 / 2 ** (precision / 2) * min_sites
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin)
    exact = (
        lines.join(near.select(*KEY), KEY, "left_semi")
        .select(*KEY, "site")
        .distinct()
        .groupBy(*KEY)
        .count()
        .where(F.col("count") >= min_sites)
    )
    wide = spread.where(F.col("sites") - min_sites > margin).select(*KEY, "first")
    wide = wide.unionAll(near.join(exact, KEY, "left_semi").select(*KEY, "first"))
    repeats = lines.join(wide, KEY).where(F.col("doc_id").isNotNull() & ~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    return repeats.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def remove_boilerplate(documents: DataFrame, min_sites: int = 10, precision: int = 12) -> DataFrame:
    """``documents`` without the lines that occur on at least ``min_sites`` distinct sites.

    Needs ``doc_id``, ``text`` and ``source`` (the site; NULL counts as one more
    site). Lines are compared without outer spaces, and blank ones are kept. The
    first copy of a line in a row with a ``doc_id``, in order of that and place, stays.
    Adds ``n_lines`` and ``n_removed`` in place of columns of these names; others pass through, and a text
    without such lines is left exactly as it was, NULL included. Rows without a
    ``doc_id`` lose nothing. Repeated rows of a ``doc_id`` lose the same places.
    """
    found = boilerplate_lines(documents, min_sites, precision).withColumnRenamed("places", "__places")
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n")
    joined = documents.join(found, "doc_id", "left").withColumn("__lines", lines)
    return joined.select(
        *[
            F.when(F.col("__places").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c)
            for c in documents.columns
            if c.lower() not in ("n_lines", "n_removed")
        ],
        F.size("__lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("n_removed"),
    )
