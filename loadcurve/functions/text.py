"""Decoding and splitting of raw publisher files held as binary columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a cell, ideographic space included.
# Java's \s only becomes Unicode-aware under (?U); the C0 separators
# U+001C..U+001F are also stripped, as Python's str.strip does.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"
# A field after its comma, and the inside and the rest of a quoted one.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
REPLACEMENT_CHAR = "�"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_cp932(content: str | Column) -> Column:
    """Decode CP932 bytes; undecodable bytes become U+FFFD (see ``session.prepare``)."""
    return F.decode(_col(content), "windows-31j")


def decoded_cleanly(text: str | Column) -> Column:
    """True when a decoded text carries no replacement character."""
    return ~F.contains(_col(text), F.lit(REPLACEMENT_CHAR))


def file_lines(text: str | Column) -> Column:
    """Lines of a text split on LF, each without a trailing CR.

    A final empty string after the last LF is not a line, so ``"a\\nb\\n"``
    gives two lines and an empty text gives none.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, r"\n\z", "")
    lines = F.split(trimmed, "\n", -1)
    return F.when(F.length(t) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(lines, lambda line: F.regexp_replace(line, "\r$", ""))
    )


def first_lines(text: str | Column, count: int) -> Column:
    """The first ``count`` lines of a text, without splitting the rest."""
    # One line more, so that a blank last line is not taken for the end of the text.
    return F.slice(file_lines(F.substring_index(_col(text), "\n", count + 1)), 1, count)


def strip_unicode(text: str | Column) -> Column:
    """Remove Unicode white space at both ends of a string."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def split_fields(line: str | Column) -> Column:
    """What stands between the commas of a line, as written, quotes included."""
    return F.split(_col(line), ",", -1)


def quoted_fields(line: str | Column) -> Column:
    """Comma-separated fields of a line in which quotes may hold a field together.

    A field that begins with a quote ends at the next single one, and commas in
    between belong to it; a doubled quote stands for one. Quotes elsewhere are
    text, and a field whose quote is never closed ends with its line.
    """
    text = _col(line)
    # The comma in front gives every match a character, so that empty fields are found too.
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)

    return F.when(F.contains(text, F.lit('"')), F.transform(found, unquoted)).otherwise(split_fields(text))


def strip_fields(line: str | Column) -> Column:
    """Fields of a line, quoted ones included, each stripped of Unicode white space."""
    return F.transform(quoted_fields(line), strip_unicode)
