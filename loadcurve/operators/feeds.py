"""Landed files of all feeds together, each judged and parsed by the rules of its own feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.operators.daily_files import PERIODS_PER_FILE, daily_demand_rows, daily_frame, with_verdict
from loadcurve.operators.file_loads import loadable_weather_rows, monthly_archive_rows, monthly_load_verdicts, weather_load_verdicts
from loadcurve.operators.monthly_files import monthly_frame
from loadcurve.operators.registry import registry_lines, valid_line_count
from loadcurve.operators.weather_files import weather_frame
from loadcurve.sources.landed import area_from_path
from loadcurve.sources.tables import FEEDS


def parsed_feeds(files: DataFrame) -> dict[str, DataFrame]:
    """Per feed, one row for each file with its parsed lines and its verdict."""

    def feed(name: str) -> DataFrame:
        return files.where(F.col("feed") == name)

    return {
        "daily": with_verdict(daily_frame(feed("daily"))),
        "monthly": monthly_load_verdicts(monthly_frame(feed("monthly"))),
        "weather": weather_load_verdicts(weather_frame(feed("weather"))),
        "registry": feed("registry"),
    }


def judge_parsed(frames: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Status and usable rows of files from their parsed feeds; ``files`` gives those of unknown feeds."""

    def judged(frame: DataFrame, status: Column | str, rows: Column) -> DataFrame:
        status = F.col(status) if isinstance(status, str) else status
        counted = F.when(status == "ok", rows.cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        return frame.select("path", "feed", area_from_path().alias("area_id"), status.alias("status"), counted.alias("rows"))

    loadable = F.when(F.col("load_reason").isNull(), "ok").otherwise("halt")
    return (
        judged(frames["daily"], "status", F.lit(PERIODS_PER_FILE))
        .unionByName(judged(frames["monthly"], loadable, F.size("lines_out")))
        .unionByName(judged(frames["weather"], loadable, F.col("n_hours")))
        .unionByName(judged(frames["registry"], F.lit("ok"), valid_line_count(F.col("content"))))
        .unionByName(judged(files.where(~F.col("feed").isin(*FEEDS)), F.lit("halt"), F.lit(0)))
    )


def judge_files(files: DataFrame) -> DataFrame:
    """Status and usable rows of every landed file, by the rules of its own feed.

    Daily files are ok, retry or halt; monthly and weather files are ok when
    they may be loaded, else halt; registries are always ok; files of an
    unknown feed halt. Files that are not ok count 0 rows.
    """
    return judge_parsed(parsed_feeds(files), files)


def usable_rows(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per feed, the rows of the files that are ok."""
    return {
        "daily": daily_demand_rows(frames["daily"].drop("status", "reason", "detail")),
        "monthly": monthly_archive_rows(frames["monthly"].drop("load_reason")).drop("batch_id"),
        "weather": loadable_weather_rows(frames["weather"]),
        "registry": registry_lines(frames["registry"]).where("valid").select("path", "line_no", "name", "type", "capacity"),
    }
