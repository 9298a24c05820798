"""Jobs over the plant and prefecture dimensions and the plant registry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.operators import registry
from loadcurve.sources.tables import landed_files, read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _plants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "power_plants")


def _prefectures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prefectures")


PROJECT_COLUMNS_SQL = "SELECT prefecture_id, name, population_millions FROM prefectures"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every prefecture's name and population."""
    return _prefectures(spark, folder).select("prefecture_id", "name", "population_millions")


FILTER_THRESHOLD_SQL = """
SELECT plant_id, name, capacity_mw FROM power_plants WHERE capacity_mw > 500
ORDER BY capacity_mw DESC, plant_id
"""


def filter_threshold(spark: SparkSession, folder: str, threshold: float = 500.0) -> DataFrame:
    """Plants with capacity strictly above the threshold, largest first."""
    return (
        _plants(spark, folder)
        .where(F.col("capacity_mw") > threshold)
        .select("plant_id", "name", "capacity_mw")
        .orderBy(F.col("capacity_mw").desc(), F.col("plant_id").asc())
    )


FILTER_NAME_PREFIX_SQL = """
SELECT plant_id, name FROM power_plants
WHERE translate(substr(name, 1, 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 's'
"""


def filter_name_prefix(spark: SparkSession, folder: str, prefix: str = "S") -> DataFrame:
    """Plants whose name starts with ``prefix``, ASCII letters compared without case.

    Only A-Z are folded, so a leading space or a full-width letter never
    matches, and the prefix is compared literally (no wildcards).
    """
    folded = prefix.translate(str.maketrans(_UPPER, _LOWER))
    head = F.translate(F.substring(F.col("name"), 1, len(prefix)), _UPPER, _LOWER)
    return _plants(spark, folder).where(head == F.lit(folded)).select("plant_id", "name")


FILTER_IS_NULL_SQL = "SELECT plant_id, name FROM power_plants WHERE prefecture_id IS NULL"


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Plants not assigned to any prefecture."""
    return _plants(spark, folder).where(F.col("prefecture_id").isNull()).select("plant_id", "name")


DIMENSION_INNER_JOIN_SQL = """
SELECT p.plant_id, p.name AS plant, f.name AS prefecture
FROM power_plants p JOIN prefectures f ON f.prefecture_id = p.prefecture_id
"""


def dimension_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each assigned plant with its prefecture's name; NULL or unmatched keys drop out.

    The dimension side is left to Spark's size-checked broadcast choice.
    """
    p = _plants(spark, folder).select("plant_id", F.col("name").alias("plant"), "prefecture_id")
    f = _prefectures(spark, folder).select("prefecture_id", F.col("name").alias("prefecture"))
    return p.join(f, "prefecture_id", "inner").select("plant_id", "plant", "prefecture")


DIMENSION_LEFT_JOIN_SQL = """
SELECT f.prefecture_id, f.name AS prefecture, p.plant_id, p.name AS plant
FROM prefectures f LEFT JOIN power_plants p ON p.prefecture_id = f.prefecture_id
"""


def dimension_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every prefecture with each of its plants, keeping prefectures with none."""
    f = _prefectures(spark, folder).select("prefecture_id", F.col("name").alias("prefecture"))
    p = _plants(spark, folder).select("prefecture_id", "plant_id", F.col("name").alias("plant"))
    return f.join(p, "prefecture_id", "left").select("prefecture_id", "prefecture", "plant_id", "plant")


DISTINCT_TYPES_SQL = "SELECT DISTINCT type FROM power_plants"


def distinct_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plant type values, compared exactly."""
    return _plants(spark, folder).select("type").distinct()


TOP_K_BY_CAPACITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY capacity_mw DESC, plant_id) AS INTEGER) AS rank, plant_id, name, capacity_mw
FROM power_plants WHERE capacity_mw IS NOT NULL
ORDER BY capacity_mw DESC, plant_id LIMIT 2
"""


def top_k_by_capacity(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The k largest plants by capacity, ranked 1..k (plant_id breaks ties).

    The limit runs as a distributed top-k; only k rows reach the ranking step.
    """
    top = (
        _plants(spark, folder)
        .where(F.col("capacity_mw").isNotNull())
        .orderBy(F.col("capacity_mw").desc(), F.col("plant_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("capacity_mw").desc(), F.col("plant_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "plant_id", "name", "capacity_mw"
    )


# --- plant registry files -----------------------------------------------------

_REGISTRY_LINES_SQL = """
f AS (SELECT path, string_split(decode(content), chr(10)) AS lines FROM landed_files WHERE feed = 'registry'),
l0 AS (SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM f),
l AS (SELECT path, line_no, rtrim(line, chr(13)) AS line FROM l0),
c AS (
  SELECT path, CAST(line_no AS BIGINT) AS line_no, string_split(line, ',') AS fields FROM l
  WHERE line_no > 1 AND length(line) > 0
),
v AS (
  SELECT path, line_no, fields,
    len(fields) = 3 AS three,
    regexp_full_match(regexp_replace(fields[3], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') AS cap_ok
  FROM c
),
scan AS (
  SELECT path, line_no, three AND coalesce(cap_ok, false) AS valid,
    CASE WHEN NOT three THEN 'fields' WHEN NOT coalesce(cap_ok, false) THEN 'capacity' END AS reason,
    CASE WHEN three AND cap_ok THEN fields[1] END AS name,
    CASE WHEN three AND cap_ok THEN fields[2] END AS type,
    CASE WHEN three AND cap_ok THEN CAST(regexp_replace(fields[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS capacity
  FROM v
)
"""

CSV_PERMISSIVE_SCAN_SQL = f"WITH {_REGISTRY_LINES_SQL} SELECT * FROM scan"


def csv_permissive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the plant registry files, valid or labelled with why not."""
    return registry.registry_lines(landed_files(spark, folder, "registry"))


CAPACITY_BY_TYPE_SQL = f"""
WITH {_REGISTRY_LINES_SQL}
SELECT type, CAST(sum(capacity) AS BIGINT) AS total_capacity, count(*) AS plants FROM scan WHERE valid GROUP BY type
"""


def capacity_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total capacity per type over all valid registry rows."""
    return registry.capacity_by_type(csv_permissive_scan(spark, folder))


FILTERED_CSV_EXPORT_SQL = f"""
WITH {_REGISTRY_LINES_SQL}
SELECT path, line_no, name, type, capacity FROM scan WHERE valid AND capacity > 500
"""


def filtered_csv_export(
    spark: SparkSession, folder: str, threshold: int = 500, out: str | None = None
) -> DataFrame:
    """Export valid registry rows above the threshold as headerless CSV; return the exported rows.

    The CSV goes to ``out`` (default: a fresh folder under the session's
    checkpoint folder); the skipped-line report is ``registry.line_counts``.
    """
    from loadcurve.session import work_dir

    rows = registry.rows_above(csv_permissive_scan(spark, folder), threshold)
    registry.write_headerless_csv(rows, out or work_dir(spark, "filtered_csv_export"))
    return rows


def registry_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and skipped lines per plant registry file."""
    return registry.line_counts(landed_files(spark, folder, "registry"))
