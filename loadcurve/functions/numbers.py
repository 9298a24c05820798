"""Strict text-to-number parsing.

``try_cast`` alone accepts spellings such as ``1d``, ``nan`` and ``inf``; the
feeds only ever carry plain decimals, so anything else is treated as junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, ASCII digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer: optional sign followed by ASCII digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: str | Column) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL)


def plain_decimal(text: str | Column) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def integer_text(text: str | Column) -> Column:
    """The text as a bigint when it is an optionally signed integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))
