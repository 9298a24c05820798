"""Applying incoming demand batches to the stored demand table.

Applying batches means a sequence of writes in landing order. Its end state
is computed here in one declarative pass per track, because the two tracks
never touch each other's rows:

* a monthly batch replaces its whole (area, month) scope, so the scope ends
  up holding exactly the rows of the latest accepted batch that covered it;
* a daily upsert replaces single (area, ts) rows, so each key ends up holding
  the row of the latest accepted batch that carried it.

"Latest" is the landing order (modified_at, path, batch_id), and inside a
batch a repeated period keeps its later line. Winners are found with
aggregations whose partial step runs map-side, so a heavily republished
area never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import day_of, month_start
from loadcurve.operators.precedence import SOURCE_RANKS
from loadcurve.session import materialize, stored
from loadcurve.sources.tables import DEMAND_COLUMNS, MEASURE_COLUMNS

BATCH_ORDER = ("modified_at", "path", "batch_id")


def landing_order() -> Column:
    return F.struct(*[F.col(c) for c in BATCH_ORDER])


def latest_line(rows: DataFrame, key: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Per key, the measures of the row with the largest line_no."""
    return rows.groupBy(*key).agg(*[F.max_by(F.col(m), F.col("line_no")).alias(m) for m in measures])


def scope_start(grain: str) -> Column:
    """Start of the replace scope holding ``ts``: its month or its day."""
    return month_start("ts") if grain == "month" else day_of("ts").cast("timestamp_ntz")


def publications(rows: DataFrame, grain: str) -> DataFrame:
    """Which batch published which (area, scope): one row each, so that later steps compare batches, not readings."""
    return rows.select("area_id", scope_start(grain).alias("_scope"), *BATCH_ORDER).distinct()


def multi_scope_batches(published: DataFrame) -> DataFrame:
    """Batch ids whose rows fall in more than one scope (month or day)."""
    spans = published.groupBy("batch_id").agg(F.min("_scope").alias("_first"), F.max("_scope").alias("_last"))
    return spans.where(F.col("_first") != F.col("_last")).select("batch_id")


def newest_publications(
    rows: DataFrame, source: str, grain: str, refused: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of the latest accepted batch of each (area, grain) scope, and which batch that is.

    ``refused`` holds the ``batch_id`` of batches to leave out; by default
    those that spread over several scopes. The choice of batches is made once,
    for all that is derived from it.
    """
    published = materialize(publications(rows, grain))
    accepted = published.join(multi_scope_batches(published) if refused is None else refused, "batch_id", "left_anti")
    newest = accepted.groupBy("area_id", "_scope").agg(F.max(landing_order()).alias("_win"))
    # Stored with a known size, so that a short list of scopes goes to the readings and not the readings to it.
    kept = stored(newest.select("area_id", "_scope", F.col("_win.batch_id").alias("batch_id")), "scopes")
    scoped = rows.withColumn("_scope", scope_start(grain))
    new_rows = latest_line(scoped.join(kept, ["area_id", "_scope", "batch_id"], "left_semi"), ["area_id", "ts"])
    return new_rows.select("area_id", "ts", F.lit(source).alias("source"), *MEASURE_COLUMNS), kept


def outside_scopes(target: DataFrame, kept: DataFrame, source: str, grain: str) -> DataFrame:
    """Stored rows that the replacement of the ``kept`` scopes of one track leaves alone."""
    replaced = kept.select("area_id", "_scope", F.lit(source).alias("source"))
    rows = target.withColumn("_scope", scope_start(grain))
    return rows.join(replaced, ["area_id", "_scope", "source"], "left_anti").select(*DEMAND_COLUMNS)


def without_copies(rows: DataFrame) -> DataFrame:
    """Distinct stored rows, which a period brings together first.

    Copies are rare. A plain ``distinct`` would gather nearly all rows of a file
    in the memory of the task that reads it, before they are exchanged.
    """
    return rows.repartition("area_id", "ts").distinct()


def replace_scopes(target: DataFrame, rows: DataFrame, source: str, grain: str) -> tuple[DataFrame, DataFrame]:
    """Replace whole (area, grain) scopes of one track with the latest batch that keeps to one scope.

    ``grain`` is ``"month"`` or ``"day"``; ``rows`` holds the batch rows of
    that track only. Returns (final table, kept scopes with the batch applied
    to each).
    """
    new_rows, kept = newest_publications(rows, source, grain)
    return without_copies(outside_scopes(target, kept, source, grain)).unionByName(new_rows), kept


def scope_counts(target: DataFrame, batches: DataFrame, kept: DataFrame, source: str, grain: str) -> DataFrame:
    """Rows deleted and inserted per kept scope."""
    scope_of = scope_start(grain)
    deleted = (
        target.distinct()
        .where(F.col("source") == source)
        .groupBy("area_id", scope_of.alias("_scope"))
        .agg(F.count(F.lit(1)).alias("rows_deleted"))
    )
    inserted = (
        batches.withColumn("_scope", scope_of)
        .join(kept, ["area_id", "_scope", "batch_id"], "left_semi")
        .groupBy("area_id", "_scope")
        .agg(F.countDistinct("ts").alias("rows_inserted"))
    )
    return (
        kept.join(deleted, ["area_id", "_scope"], "left")
        .join(inserted, ["area_id", "_scope"], "left")
        .select(
            "area_id",
            F.col("_scope").alias("scope_start"),
            "batch_id",
            F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"),
            F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
        )
    )


def latest_rows(incoming: DataFrame, key: Sequence[str] = ("area_id", "ts", "source")) -> DataFrame:
    """Per key the whole row that landed last, by (landing order, line_no)."""
    order = F.struct(*[F.col(c) for c in (*BATCH_ORDER, "line_no")])
    winners = incoming.groupBy(*key).agg(F.max_by(F.struct(*MEASURE_COLUMNS), order).alias("_row"))
    return winners.select(*key, *[F.col(f"_row.{m}").alias(m) for m in MEASURE_COLUMNS]).select(*DEMAND_COLUMNS)


def upsert_rows(target: DataFrame, incoming: DataFrame, key: Sequence[str] = ("area_id", "ts", "source")) -> DataFrame:
    """Insert or update by key, never deleting; the latest incoming row wins whole."""
    untouched = target.select(*DEMAND_COLUMNS).join(incoming.select(*key), list(key), "left_anti").select(*DEMAND_COLUMNS)
    return without_copies(untouched).unionByName(latest_rows(incoming, key))


def upsert_counts(target: DataFrame, incoming: DataFrame, key: Sequence[str] = ("area_id", "ts", "source")) -> DataFrame:
    """Keys inserted (new) and updated (already stored) by an upsert."""
    keys = incoming.select(*key).distinct()
    stored = target.select(*key).distinct().withColumn("_stored", F.lit(True))
    j = keys.join(stored, list(key), "left")
    return j.agg(
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("updated"),
    )


def merge_columns(target: DataFrame, corrections: DataFrame, key: Sequence[str] = ("area_id", "ts", "source")) -> DataFrame:
    """Apply rows that carry only some measures, in landing order, never deleting.

    ``carried`` (array<string>) names the measures that a row of ``corrections``
    sets, also to NULL; what the others hold is ignored. A stored row is taken as
    the first correction of its key, one that carries everything, so each
    measure is the last one carried. Measures of a new key that no row carries
    are NULL.
    """
    order = F.struct(*[F.col(c) for c in (*BATCH_ORDER, "line_no")])
    stored = target.select(*DEMAND_COLUMNS, F.array(*map(F.lit, MEASURE_COLUMNS)).alias("carried"))
    rows = corrections.select(*DEMAND_COLUMNS, "carried", F.struct(F.lit(1).alias("later"), order.alias("landed")).alias("order"))
    first = F.struct(F.lit(0).alias("later"), F.lit(None).cast(rows.schema["order"].dataType["landed"].dataType).alias("landed"))
    last = [
        # The measure is wrapped, as a carried NULL must win too.
        F.max_by(F.struct(m), F.when(F.array_contains("carried", m), F.col("order")))[m].alias(m)
        for m in MEASURE_COLUMNS
    ]
    return stored.withColumn("order", first).unionByName(rows).groupBy(*key).agg(*last).select(*DEMAND_COLUMNS)


def batch_log_rules() -> dict[str, Column]:
    """Row tests refusing a batch of the batch log (true means the row is bad)."""
    c = F.col
    negative = None
    for m in MEASURE_COLUMNS:
        t = c(m) < 0
        negative = t if negative is None else negative | t
    return {
        "unknown_source": ~c("source").isin(list(SOURCE_RANKS)),
        "demand_null": c("demand_mw").isNull(),
        "negative_measure": negative,
        "missing_parts": (c("source") == "monthly") & (c("solar_mw").isNull() | c("wind_mw").isNull()),
    }


def batch_log_refusals(batches: DataFrame) -> DataFrame:
    """Per batch of the log: NULL reason when accepted, else the first rule it breaks."""
    rules = batch_log_rules()
    aggs = [F.max(F.coalesce(test, F.lit(False))).alias(name) for name, test in rules.items()]
    monthly_month = F.when(F.col("source") == "monthly", month_start("ts"))
    agg = batches.groupBy("batch_id").agg(
        *[F.bool_or(F.col("source") == s).alias(f"_{s}") for s in SOURCE_RANKS],
        F.min(monthly_month).alias("_m_lo"),
        F.max(monthly_month).alias("_m_hi"),
        *aggs,
    )
    reason = (
        F.when(F.col("unknown_source"), "unknown_source")
        .when(F.col("_monthly") & F.col("_daily"), "mixed_source")
        .when(F.col("demand_null"), "demand_null")
        .when(F.col("negative_measure"), "negative_measure")
        .when(F.col("_m_lo") != F.col("_m_hi"), "multi_month")
        .when(F.col("missing_parts"), "missing_parts")
    )
    return agg.select("batch_id", reason.alias("reason"))


def apply_batch_log(target: DataFrame, batches: DataFrame, verdicts: DataFrame) -> DataFrame:
    """End state of applying every batch in landing order; ``verdicts`` are those of ``batch_log_refusals``."""
    refused = verdicts.where(F.col("reason").isNotNull()).select("batch_id")
    monthly = batches.where(F.col("source") == "monthly")
    daily = batches.where(F.col("source") == "daily").join(refused, "batch_id", "left_anti")
    # The tracks don't touch each other's rows, so what both leave alone is made distinct once.
    new_months, kept = newest_publications(monthly, "monthly", "month", refused)
    return upsert_rows(outside_scopes(target, kept, "monthly", "month"), daily).unionByName(new_months)
