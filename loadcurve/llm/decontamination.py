"""Benchmark decontamination by winnowing, in DataFrame expressions only.

A fingerprint is the smallest k-gram hash inside a short window of
neighbouring k-grams. Benchmark items keep the fingerprint of every window;
training texts slide their window ``step`` words at a time, which is as far as
it can go while every shared run of ``run`` words still holds a whole window.
Joining the fingerprints therefore misses no shared run. A joined fingerprint
only makes its text a suspect: the hits are then extended to whole runs and
compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize, stored

WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def _settled(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns and keep the optimizer from computing them again where they are used."""
    wide = df.withColumns(columns)
    return wide.select(F.inline(F.array(F.struct(*[F.col(c) for c in wide.columns]))))


def _starts(length: int, step: int = 1) -> Column:
    """Places (from 0) where ``length`` words stand, every ``step`` words."""
    last = F.size("hashes") - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _gram(start: Column, length: int) -> Column:
    # Single reads cost the same in any text; slice() would copy the whole array each time.
    return F.xxhash64(*[F.get("hashes", start + j) for j in range(length)])


def _gram_at(length: int):
    return lambda i: _gram(i, length)


def _fingerprints(texts: DataFrame, key: str, gram: int, grams: int, step: int, short: list[int]) -> DataFrame:
    """``key, n_words, fingerprint``, one row per distinct fingerprint; one with NULL if there is none.

    ``short`` lists run lengths too short for a window; all runs of these lengths are hashed whole.
    """
    df = _settled(texts.select(key, "text"), words=split_words(F.col("text")))
    df = _settled(df.select(key, "words"), hashes=F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    found = F.transform(
        _starts(gram + grams - 1, step), lambda i: F.least(*[_gram(i + j, gram) for j in range(grams)])
    )
    for n in short:
        found = F.concat(found, F.transform(_starts(n), _gram_at(n)))
    return df.select(key, F.size("words").alias("n_words"), F.explode_outer(F.array_distinct(found)).alias("fingerprint"))


def _runs(texts: DataFrame, key: str, run: int, short: list[int]) -> DataFrame:
    """``key, n_words, start, length, span``: the text of every run of ``run`` or a short number of words."""
    lowered = F.translate("text", UPPER, LOWER)
    df = _settled(texts.select(key, "text"), words=split_words(lowered)).where(F.size("words") > 0)
    columns = [f"w{j}" for j in range(run)]
    # Neighbouring words become columns of one row, so that no expression walks the array per word.
    later = [F.slice("words", j + 1, F.size("words")) for j in range(run)]
    rows = df.select(
        key,
        F.size("words").alias("n_words"),
        F.inline(F.arrays_zip(F.sequence(F.lit(1), F.size("words")), *later)).alias("start", *columns),
    )
    spans = [
        F.struct(F.lit(n).alias("length"), F.when(F.col(columns[n - 1]).isNotNull(), F.concat_ws(" ", *columns[:n])).alias("span"))
        for n in [run, *short]
    ]
    return rows.select(key, "n_words", "start", F.inline(F.array(*spans))).where(F.col("span").isNotNull())


def contamination(
    documents: DataFrame, benchmark: DataFrame, run: int = 10, gram: int = 5, grams: int = 3
) -> DataFrame:
    """Per document, how many of its words lie in a run shared with a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A shared run is ``run`` consecutive
    words of an item, compared with A-Z lower-cased; an item of fewer words is
    shared whole. ``gram`` is the k-gram length and ``grams`` the k-grams in a
    window. Returns ``doc_id, n_words, n_hit, item_ids``: a word counts once
    however many runs cover it, and ``item_ids`` are the distinct items that
    share a run, as sorted strings. A NULL or wordless text has no words and no
    hits. Items without an id or a word are ignored. Rows that repeat a
    ``doc_id`` give one row: the most words, and the hits of all.
    """
    step = run - (gram + grams - 1) + 1
    if step < 1:
        raise ValueError("a window of grams must fit into a run")
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull())
    sizes = items.select(F.size(split_words(F.col("text"))).alias("n"))
    # At most run - 1 distinct values reach the caller.
    short = sorted(r.n for r in sizes.where((F.col("n") > 0) & (F.col("n") < run)).distinct().collect())
    spans = (
        _runs(items, "item_id", run, short)
        .where(F.col("length") == F.least(F.col("n_words"), F.lit(run)))
        .select("item_id", "length", "span")
        .distinct()
    )
    known = (
        _fingerprints(items, "item_id", gram, grams, 1, short)
        .where(F.col("fingerprint").isNotNull())
        .select("fingerprint", F.lit(1).alias("known"))
        .distinct()
    )
    scanned = materialize(
        _fingerprints(documents, "doc_id", gram, grams, step, short)
        .join(known, "fingerprint", "left")
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.max("known").alias("known"))
    )
    suspects = documents.join(stored(scanned.where("known = 1").select("doc_id"), "suspects"), "doc_id", "left_semi")
    found = (
        _runs(suspects, "doc_id", run, short)
        .join(spans, ["length", "span"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length") - 1).alias("end")))).alias("hits"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("last")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["last"], h["start"] - 1))).alias("n"),
            F.greatest(a["last"], h["end"]).alias("last"),
        ),
    )["n"]
    return scanned.join(found.select("doc_id", covered.alias("n_hit"), "item_ids"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
