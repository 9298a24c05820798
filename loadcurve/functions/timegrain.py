"""Wall-clock time helpers for timestamp_ntz columns.

Interval arithmetic and ``make_timestamp_ntz`` are used instead of
``date_trunc``, which turns a timestamp_ntz into a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_hour(ts: str | Column) -> Column:
    """The timestamp with minutes and seconds set to zero."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def shift_minutes(ts: str | Column, minutes: int) -> Column:
    """The timestamp moved by a whole number of minutes (negative moves back)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_of_week(ts: str | Column) -> Column:
    """Day of week counting from Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("int")


def minute_of(ts: str | Column) -> Column:
    return F.minute(_col(ts)).cast("int")


def clock_label(ts: str | Column) -> Column:
    """``HH:mm`` label of a timestamp."""
    return F.date_format(_col(ts), "HH:mm")


def month_start(ts: str | Column) -> Column:
    """00:00 on the first day of the timestamp's month, as timestamp_ntz."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(ts: str | Column) -> Column:
    """00:00 on the first day of the following month (December rolls over)."""
    return F.add_months(F.trunc(_col(ts), "MM"), 1).cast("timestamp_ntz")
