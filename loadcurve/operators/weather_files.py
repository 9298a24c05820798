"""Weather JSON files: six parallel arrays under ``hourly``, one element per hour.

The structure is checked before the arrays are zipped, because zipping pads
short arrays with NULLs. Times must be plain local ``yyyy-MM-ddTHH:mm``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.sources.landed import area_from_path, settle

# Array names under ``hourly`` and the output column each one fills.
SERIES = {
    "time": "ts",
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
    "snowfall": "snowfall_cm",
}
_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _strict_json(text: Column) -> Column:
    """A variant of the text if it is one JSON value and nothing else, else NULL.

    The parser stops after the first value, so text that follows it is found by
    parsing the text as the only element of an array and as the only field of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1
    field = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when(single & field.isNotNull(), F.try_parse_json(text))


def parse_local_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` as a wall-clock timestamp; NULL for any other form or an impossible value."""
    ok = text.rlike(_LOCAL_TIME)
    ts = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"),
        F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"),
        F.substring(text, 12, 2).try_cast("int"),
        F.substring(text, 15, 2).try_cast("int"),
        F.lit(0),
    )
    return F.when(ok, ts)


def weather_frame(files: DataFrame) -> DataFrame:
    """One row per weather file with its structure check and parsed arrays."""
    text = F.when(F.is_valid_utf8("content"), F.decode(F.col("content"), "UTF-8"))
    f = settle(files.withColumn("area_id", area_from_path("path")).withColumn("text", text))
    f = settle(f.withColumn("document", _strict_json(F.col("text"))))
    part = lambda where, kind: F.try_variant_get("document", where, kind)
    f = f.withColumn("is_object", part("$", "map<string,variant>").isNotNull())
    f = f.withColumn("has_hourly", part("$.hourly", "map<string,variant>").isNotNull())
    lengths = {name: F.expr(f"size(try_variant_get(document, '$.hourly.{name}', 'array<variant>'))") for name in SERIES}
    lengths = {name: F.when(n >= 0, n) for name, n in lengths.items()}
    missing = F.array_compact(
        F.array(*[F.when(lengths[name].isNull(), F.lit(name)) for name in sorted(SERIES)])
    )
    sizes = F.array_sort(F.array_distinct(F.array(*[lengths[name] for name in SERIES])))
    f = settle(f.withColumn("_missing", missing).withColumn("_sizes", sizes))
    reason = (
        F.when(~F.coalesce(F.col("is_object"), F.lit(False)), "json")
        .when(~F.col("has_hourly"), "no_hourly")
        .when(F.size("_missing") > 0, "missing_series")
        .when(F.size("_sizes") > 1, "length")
        .when(F.try_element_at("_sizes", F.lit(1)) == 0, "empty")
    )
    detail = F.when(reason == "missing_series", F.array_join("_missing", ",")).when(
        reason == "length", F.array_join(F.transform("_sizes", lambda x: x.cast("string")), ",")
    )
    f = (
        f.withColumn("reason", reason)
        .withColumn("detail", detail)
        .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("halt"))
        .withColumn("n_hours", F.when(F.col("reason").isNull(), F.try_element_at("_sizes", F.lit(1))).cast("bigint"))
    )
    # A cell of another type becomes NULL; the rest of its file stays.
    arrays = F.struct(*[part(f"$.hourly.{name}", f"array<{'string' if name == 'time' else 'double'}>").alias(name) for name in SERIES])
    f = settle(settle(f).withColumn("arrays", F.when(F.col("status") == "ok", arrays)))
    f = settle(f.withColumn("_times", F.transform(F.col("arrays")["time"], parse_local_time)))
    f = f.withColumn("times_ok", F.forall("_times", lambda t: t.isNotNull()))
    f = f.withColumn(
        "times_unique", F.size(F.array_distinct("_times")) == F.size("_times")
    ).withColumn(
        "humidity_ok",
        F.forall(F.col("arrays")["relative_humidity_2m"], lambda h: h.isNull() | h.between(0, 100)),
    )
    return settle(f.drop("text", "_missing", "_sizes", "_times"))


def parallel_array_check(frame: DataFrame) -> DataFrame:
    return frame.select("path", "status", "reason", "detail", "n_hours")


def weather_rows(frame: DataFrame) -> DataFrame:
    """One row per hour of every structurally sound file whose times all parse."""
    a = F.col("arrays")
    zipped = F.arrays_zip(*[a[name].alias(name) for name in SERIES])
    ok = frame.where((F.col("status") == "ok") & F.col("times_ok"))
    rows = ok.select("path", "area_id", "modified_at", F.posexplode(zipped).alias("idx", "v"))
    return rows.select(
        "path",
        F.col("idx").cast("bigint").alias("idx"),
        "area_id",
        parse_local_time(F.col("v.time")).alias("ts"),
        F.col("v.temperature_2m").alias("temperature_c"),
        F.col("v.relative_humidity_2m").alias("relative_humidity_pct"),
        F.col("v.wind_speed_10m").alias("wind_speed_kmh"),
        F.col("v.precipitation").alias("precipitation_mm"),
        F.col("v.snowfall").alias("snowfall_cm"),
        "modified_at",
    )


def valid_for_load(frame: DataFrame) -> Column:
    """A file loads when its structure is sound, its times parse and are unique, humidity in 0..100."""
    return (F.col("status") == "ok") & F.col("times_ok") & F.col("times_unique") & F.col("humidity_ok")
