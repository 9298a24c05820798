"""Groups of days whose load curves have the same shape, whatever their size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import day_of
from loadcurve.session import materialize

PERIODS = 48
# Rounds of moving days to the nearest centre after the clustering, and the share of days that may still be off.
MOST_ROUNDS = 30
OFF_SHARE = 0.002


def daily_shapes(resolved: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """``day, shape`` of every complete day: its values in time order, divided by their mean."""
    days = resolved.where("demand_mw is not null").groupBy(*keys, day_of("ts").alias("day")).agg(
        F.count("*").alias("n"), F.avg("demand_mw").alias("mean"), F.sort_array(F.collect_list(F.struct("ts", "demand_mw"))).alias("values")
    )
    # Beyond 12 digits, days that are multiples of each other differ by rounding.
    shape = F.transform("values", lambda v: F.round(v["demand_mw"] / F.col("mean"), 12))
    return days.where((F.col("n") == PERIODS) & (F.col("mean") > 0)).select(*keys, "day", shape.alias("shape"))


def _distances(centres: list[list[float]]) -> Column:
    """Squared distances of a shape to all centres."""
    square = lambda centre: F.aggregate(
        F.zip_with("shape", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x
    )
    return F.array(*map(square, centres))


def _nearest(centres: list[list[float]]) -> Column:
    distances = _distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _centres(grouped: DataFrame) -> list[list[float]]:
    """The mean shape of every group, in order; a row for each group reaches the caller."""
    means = grouped.groupBy("shape_group").agg(*[F.avg(F.col("shape")[i]).alias(f"p{i}") for i in range(PERIODS)])
    return [list(row)[1:] for row in means.orderBy("shape_group").collect()]


def group_days(days: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """The days with ``shape_group`` (1 to k) and ``distance`` to its centre, and the centres.

    With at most ``k`` different shapes, each is a group of its own.
    """
    days = materialize(days)
    spark = days.sparkSession
    shapes = [row.shape for row in days.select("shape").distinct().limit(k + 1).collect()]
    if len(shapes) > k:
        vectors = days.select(array_to_vector("shape").alias("features"))
        # The order of rows decides where the clustering starts, so they are sorted.
        model = KMeans(k=k, seed=1, maxIter=50, tol=1e-6).fit(vectors)
        shapes = [centre.tolist() for centre in model.clusterCenters()]
    if not shapes:
        empty = days.select("*", F.lit(1).alias("shape_group"), F.lit(0.0).alias("distance"))
        return empty, spark.createDataFrame([], "shape_group int, centre array<double>")
    total = days.count()
    for _ in range(MOST_ROUNDS):
        grouped = days.withColumn("shape_group", _nearest(sorted(shapes)))
        centres = _centres(grouped)
        off = grouped.where(F.col("shape_group") != _nearest(centres)).count()
        if off <= OFF_SHARE * total:
            break
        shapes = centres
    distance = F.sqrt(_distances(centres)[F.col("shape_group") - 1])
    return grouped.withColumn("distance", distance), spark.createDataFrame(list(enumerate(centres, 1)), "shape_group int, centre array<double>")
