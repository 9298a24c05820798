"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links(a, b)``; NULL ends are ignored.

    ``component`` is the smallest node reachable. Each round first links every
    node's larger neighbours to its smallest one, then its smaller neighbours;
    stars replace chains, so the number of rounds grows with the logarithm of
    the longest chain. Every round is written to the checkpoint folder, so a
    lost executor repeats one round only. Neighbourhoods are reduced by
    aggregates and never gathered in one place.
    """
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    edges = materialize(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        around = edges.select(F.inline(both))
        lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = around.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large)
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(parent, "a").select(F.inline(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))))
        edges = materialize(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == state:
            break
        state = size
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
