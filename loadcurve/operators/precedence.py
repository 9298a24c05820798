"""Resolution of the two demand tracks into one series.

The corrected monthly track outranks the preliminary daily track. For each
(area, period) the whole row of the best-ranked source wins; columns are never
merged across sources, so a monthly row with a NULL demand still hides the
daily row. Rows of any other source are dropped.

The resolution is one hash aggregation on (area, period). Its partial,
map-side step collapses exact copies before the shuffle, so a heavily
repeated key never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.sources.tables import MEASURE_COLUMNS

# Source tracks in order of precedence: the corrected monthly track first.
SOURCE_RANKS: tuple[str, ...] = ("monthly", "daily")


def source_rank(ranks: Sequence[str] = SOURCE_RANKS) -> Column:
    """Rank of the ``source`` column in ``ranks`` (0 is best); NULL when unknown."""
    expr = None
    for i, name in enumerate(ranks):
        expr = F.when(F.col("source") == name, F.lit(i)) if expr is None else expr.when(
            F.col("source") == name, F.lit(i)
        )
    return expr


def resolve_sources(
    demand: DataFrame,
    keys: Sequence[str] = ("area_id",),
    ranks: Sequence[str] = SOURCE_RANKS,
    measures: Sequence[str] = tuple(MEASURE_COLUMNS),
) -> DataFrame:
    """The resolved series: one row per (keys, ts) from the best-ranked source.

    Input rows equal in (keys, ts, source) are copies of one reading, so every
    measure of the winning row can be taken with ``min_by`` on the rank; the
    buffers stay fixed-width and the plan stays a hash aggregate.
    """
    ranked = demand.where(F.col("source").isin(list(ranks))).withColumn("_rank", source_rank(ranks))
    names = F.array(*[F.lit(r) for r in ranks])
    best = ranked.groupBy(*keys, "ts").agg(
        F.min("_rank").alias("_best"),
        *[F.min_by(F.col(m), F.col("_rank")).alias(m) for m in measures],
    )
    return best.select(
        *keys,
        "ts",
        F.element_at(names, F.col("_best") + 1).alias("source"),
        *measures,
    )


def distinct_weather(weather: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """One weather row per (keys, ts); rows sharing that key are copies."""
    return weather.dropDuplicates([*keys, "ts"])
