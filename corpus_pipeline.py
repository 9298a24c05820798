"""From raw documents to token ids for language-model training.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept: texts without a language go and the others get theirs, boilerplate lines are taken out,
one document of each group of near duplicates stays, documents that repeat
benchmark passages go, and the rest is tokenized.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import bpe_chunks, decontamination, language_id, line_dedup, simhash
from loadcurve.llm.jobs import fold
from loadcurve.session import prepare, stored, work_dir
from loadcurve.sources import read_table


ROW = "__row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key in the column ROW, written so that a row has the same key whenever it is read."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


# The columns that stages work with. Others may have any name, also one that an operator gives its results.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all other columns renamed, and what to select at the end to have the old names again."""
    names = {c: c if c in COLUMNS else f"__other_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter, and give the others the language that their words show.

    NULL and empty texts have no letter. Repeated rows and rows without an id are treated alike.
    """
    model = language_id.fit(docs.where(fold("doc_id", 4) != 2))
    rows, columns = apart(docs)
    found = language_id.identify(rows, model, tuple(rows.columns)).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources repeat, and documents that consisted of nothing else.

    Documents that were empty before stay, and rows without an id lose nothing.
    """
    rows, columns = apart(docs)
    cleaned = line_dedup.remove_boilerplate(rows)
    changed = F.col("n_removed") > 0
    kept = cleaned.where(~changed | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows that repeat an id are documents of their own; those without one come last.
    """
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), words=3, radius=2)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = members.groupBy("component_id").agg(F.min(order)[ROW].alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "component_id").where(F.col(ROW) != F.col("first")).select(ROW)
    return rows.join(stored(others, "copies"), ROW, "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item, each row by its own text."""
    rows = with_row_keys(docs)
    found = decontamination.contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    hit = stored(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), "contaminated")
    return rows.join(hit, ROW, "left_anti").select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers, with a digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe_chunks.encode_texts(docs, path)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", with_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
