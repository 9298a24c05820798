"""Landing-zone wide file profiles and the timestamp spellings of the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import decode_cp932, decoded_cleanly, first_lines, quoted_fields, split_fields, strip_unicode
from loadcurve.operators.daily_files import DATE_COLUMN, START_COLUMN
from loadcurve.operators.monthly_files import HEADER_LINE
from loadcurve.operators.weather_files import parse_local_time
from loadcurve.sources.landed import cell, settle

# Codecs tried in order when profiling a file.
CODECS = ("utf-8", "cp932", "shift_jis")


def file_profile(files: DataFrame) -> DataFrame:
    """Size, lines, line endings, which encodings decode it and the shape of the first lines."""
    # Each decoded text is made once and gives way to what is needed of it.
    f = settle(
        files.select(
            "path",
            F.length("content").cast("bigint").alias("bytes"),
            F.is_valid_utf8("content").alias("utf8_ok"),
            F.decode("content", "ISO-8859-1").alias("raw"),
            F.decode("content", "UTF-8").alias("utf8"),
            decode_cp932("content").alias("cp932"),
            F.decode("content", "Shift_JIS").alias("sjis"),
        )
    )
    raw = F.col("raw")
    line_feeds = F.length(raw) - F.length(F.replace(raw, F.lit("\n"), F.lit("")))
    f = settle(
        f.select(
            "path",
            "bytes",
            (line_feeds + F.when((F.length(raw) > 0) & ~raw.endswith("\n"), 1).otherwise(0)).cast("bigint").alias("lines"),
            F.when(raw.contains("\r\n"), "CRLF").when(raw.contains("\n"), "LF").otherwise("none").alias("eol"),
            "utf8_ok",
            decoded_cleanly("cp932").alias("cp932_ok"),
            decoded_cleanly("sjis").alias("shift_jis_ok"),
            *[first_lines(c, 3).alias(c) for c in ("utf8", "cp932", "sjis")],
        )
    )
    tried = list(zip(CODECS, ("utf8_ok", "cp932_ok", "shift_jis_ok"), ("utf8", "cp932", "sjis")))
    first = F.coalesce(*[F.when(F.col(ok), F.lit(codec)) for codec, ok, _ in tried])
    head = F.coalesce(*[F.when(F.col(ok), F.col(lines)) for _, ok, lines in tried])

    def fields_of(n: int) -> Column:
        line = F.try_element_at("head", F.lit(n))
        return F.when(line.isNotNull(), F.size(split_fields(line))).cast("int")

    return f.withColumn("first_codec", first).withColumn("head", head).select(
        "path",
        "bytes",
        "lines",
        "eol",
        "utf8_ok",
        "cp932_ok",
        "shift_jis_ok",
        "first_codec",
        "head",
        fields_of(1).alias("fields_1"),
        fields_of(2).alias("fields_2"),
    )


def normalize_timestamp(raw: Column) -> Column:
    """One wall-clock timestamp for the three spellings; NULL for anything else.

    Accepted: ``y/M/d H:mm`` (zero padding optional), ``yyyyMMdd H:mm`` and
    ``yyyy-MM-ddTHH:mm``.
    """
    slash = F.regexp_extract(raw, r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})\z", 0)
    compact = F.regexp_extract(raw, r"^([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z", 0)

    def build(m: Column, pattern: str) -> Column:
        parts = [F.regexp_extract(m, pattern, i).try_cast("int") for i in range(1, 6)]
        return F.try_make_timestamp_ntz(*parts, F.lit(0))

    return (
        F.when(slash != "", build(slash, r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})\z"))
        .when(compact != "", build(compact, r"^([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"))
        .otherwise(parse_local_time(raw))
    )


def line_times(frame: DataFrame, header_line: Column, date_column: str, time_column: str) -> DataFrame:
    """``raw``: date and time cell of every line below the header; no other cell is cleaned."""

    def place(name: str) -> Column:
        return F.coalesce(F.array_position("header", name).cast("int"), F.lit(0))

    below = F.slice("lines", header_line + 1, F.greatest(F.size("lines") - header_line, F.lit(0)))
    rows = frame.select(place(date_column).alias("date"), place(time_column).alias("time"), F.explode(below).alias("line"))
    cells = [F.coalesce(strip_unicode(cell(quoted_fields("line"), F.col(c))), F.lit("")) for c in ("date", "time")]
    return rows.select(F.concat_ws(" ", *cells).alias("raw"))


def raw_timestamps(monthly: DataFrame, daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct raw timestamp values of the three feeds with their normalized value.

    ``monthly`` and ``daily`` hold the headers of their files and all lines
    (``monthly_headers``, ``daily_headers``); ``weather`` is the weather
    frame with the parsed JSON in ``document``.
    """
    m = line_times(monthly.where("decodes"), F.lit(HEADER_LINE), "DATE", "TIME")
    d = line_times(
        daily.where(F.col("decodes") & F.col("header_line").isNotNull()), F.col("header_line"), DATE_COLUMN, START_COLUMN
    )
    times = F.try_variant_get("document", "$.hourly.time", "array<variant>")
    w = weather.select(F.explode(times).alias("time"))
    w = w.where(F.schema_of_variant("time") == "STRING").select(F.variant_get("time", "$", "string").alias("raw"))
    values = m.unionByName(d).unionByName(w).where(F.col("raw").isNotNull() & (strip_unicode("raw") != ""))
    return values.distinct().select("raw", normalize_timestamp(F.col("raw")).alias("ts"))
