"""Loads into stored tables: start the table where there is none, load, and return it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators.stores import apply_load, create_store, read_store
from loadcurve.session import work_dir
from loadcurve.sources.tables import DEMAND_COLUMNS, WEATHER_COLUMNS, read_table

Merge = Callable[[DataFrame], DataFrame]


def _load(
    spark: SparkSession, start: DataFrame, columns: Sequence[str], touched: DataFrame, merge: Merge, store: str | None, load: str | None
) -> DataFrame:
    if store is None:
        store = work_dir(spark, "store")
        create_store(start.select(*columns), store)
    apply_load(spark, store, load or uuid.uuid4().hex, touched, merge, columns)
    return read_store(spark, store, columns)


def load_demand(
    spark: SparkSession, folder: str, touched: DataFrame, merge: Merge, store: str | None = None, load: str | None = None
) -> DataFrame:
    """The demand table at ``store`` after a load; a new one starts from ``demand_store`` of ``folder``."""
    return _load(spark, read_table(spark, folder, "demand_store"), DEMAND_COLUMNS, touched, merge, store, load)


def load_weather(
    spark: SparkSession, folder: str, touched: DataFrame, merge: Merge, store: str | None = None, load: str | None = None
) -> DataFrame:
    """The weather table at ``store`` after a load; a new one starts from ``weather_store`` of ``folder``."""
    return _load(spark, read_table(spark, folder, "weather_store"), WEATHER_COLUMNS, touched, merge, store, load)
