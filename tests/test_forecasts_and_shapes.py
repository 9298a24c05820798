"""Forecasts look at the past alone and beat last week; day shapes form groups around their centres."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from loadcurve.operators import day_shapes, forecasts
from loadcurve.operators.precedence import resolve_sources
from loadcurve.plans import responses
from loadcurve.plans.demand_reports import resample_hourly_mean
from loadcurve.sources.tables import read_table
from tests.conftest import assert_same_rows, data_folder, rows_of_spark


def test_forecasts_beat_last_week(spark, dataset):
    folder, _ = dataset
    rows = responses.demand_forecast(spark, folder).toPandas()
    assert rows.notna().all().all() and not rows.duplicated(["area_id", "hour_ts"]).any()
    error, naive = ((rows[c] - rows.actual_mw).abs() for c in ("forecast_mw", "week_ago_mw"))
    assert error.mean() <= 0.82 * naive.mean()
    means = resample_hourly_mean(spark, folder).where("demand_mw is not null")
    ago = means.select("area_id", (F.col("hour_ts") + F.expr("interval 7 days")).alias("hour_ts"))
    assert len(rows) == means.join(ago, ["area_id", "hour_ts"]).count()
    assert np.isclose(responses.demand_forecast_errors(spark, folder).agg(F.expr("sum(hours * forecast_mae_mw) / sum(hours)")).first()[0], error.mean())


def test_a_forecast_never_sees_its_own_day(spark):
    folder = data_folder("odd")
    means, holidays = resample_hourly_mean(spark, folder), read_table(spark, folder, "holidays")
    day = F.lit(dt.date(2026, 7, 21))
    later = F.to_date("hour_ts") >= day
    changed = means.withColumn("demand_mw", F.when(later, F.col("demand_mw") * 3 + 50).otherwise(F.col("demand_mw")))
    known = [
        rows_of_spark(forecasts.demand_forecast(m, holidays).where(F.to_date("hour_ts") <= day).select("area_id", "hour_ts", "forecast_mw"))
        for m in (means, changed)
    ]
    assert known[0]
    assert_same_rows(*known)


def test_days_are_grouped_around_their_centres(spark, dataset, tmp_path):
    folder, _ = dataset
    result = responses.day_shapes(spark, folder, out=str(tmp_path)).toPandas()
    shapes = day_shapes.daily_shapes(resolve_sources(read_table(spark, folder, "demand_store"))).toPandas()
    assert len(result) == len(shapes)
    rows = shapes.merge(result, on=["area_id", "day"])
    points, group = np.array(rows["shape"].tolist()), rows.shape_group.to_numpy()
    assert sorted(set(group)) == [1, 2, 3, 4] and set(rows.day_type) <= {"holiday", "weekend", "weekday"}
    centres = np.array([points[group == g].mean(axis=0) for g in (1, 2, 3, 4)])
    written = spark.read.parquet(f"{tmp_path}/centres").orderBy("shape_group").collect()
    assert np.allclose([r.centre for r in written], centres)
    far = np.linalg.norm(points[:, None] - centres, axis=2)
    own = far[np.arange(len(far)), group - 1]
    assert np.allclose(own, rows.distance) and (own <= far.min(axis=1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum()


def test_few_different_shapes_are_groups_of_their_own(spark):
    """Made-up days: flat ones of different size, and rising ones."""
    start = dt.datetime(2026, 1, 5)
    rows = [
        (1, start + dt.timedelta(days=d, minutes=30 * i), size * (1.0 + rise * i))
        for d, (size, rise) in enumerate([(900.0, 0), (1234.5, 0), (800.0, 0.01), (1600.0, 0.01), (0.0, 0)])
        for i in range(48)
    ]
    resolved = spark.createDataFrame(rows, "area_id long, ts timestamp_ntz, demand_mw double")
    days, centres = day_shapes.group_days(day_shapes.daily_shapes(resolved))
    groups = [r.shape_group for r in days.orderBy("day").collect()]
    assert len(groups) == 4 and groups[0] == groups[1] != groups[2] == groups[3] and centres.count() == 2
    none, centres = day_shapes.group_days(day_shapes.daily_shapes(resolved.limit(0)))
    assert none.count() == centres.count() == 0
