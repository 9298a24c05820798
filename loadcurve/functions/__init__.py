"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from loadcurve.functions.numbers import integer_text, plain_decimal
from loadcurve.functions.text import (
    decode_cp932,
    decoded_cleanly,
    file_lines,
    first_lines,
    quoted_fields,
    split_fields,
    strip_fields,
    strip_unicode,
)
from loadcurve.functions.timegrain import (
    clock_label,
    day_of,
    day_of_week,
    floor_hour,
    hour_of_day,
    minute_of,
    month_start,
    next_month_start,
    shift_minutes,
)

__all__ = [
    "clock_label",
    "day_of",
    "day_of_week",
    "decode_cp932",
    "decoded_cleanly",
    "file_lines",
    "first_lines",
    "floor_hour",
    "hour_of_day",
    "integer_text",
    "minute_of",
    "month_start",
    "next_month_start",
    "plain_decimal",
    "shift_minutes",
    "quoted_fields",
    "split_fields",
    "strip_fields",
    "strip_unicode",
]
