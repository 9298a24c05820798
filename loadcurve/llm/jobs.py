"""Ready-made jobs over the tables of a folder, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import (
    bpe_chunks,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    phrases,
    ranked_search,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from loadcurve.session import work_dir
from loadcurve.sources import read_table


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key as text, for splits that don't depend on the row order."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labelled ones is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit(documents, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document, and where the named ones stand."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    named = F.array_distinct("places.label")
    labels = lambda names: F.concat_ws(",", F.array_sort(names))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.first").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.array_union(named, F.col("spans.label"))).alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.when(F.size("places") > 0, 1.0), F.lit(0.0)).alias("score"),
        "spans",
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests make the results comparable.

    ``tokenizer`` defaults to the word-level BPE file in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe_chunks.encode_texts(read_table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every page to web archives with repeated payloads stored once, and read them back.

    ``out`` is a new folder; by default one in the shared checkpoint folder.
    """
    path = out or work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two to four words that belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"), support=30, longest=4, top=2000)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)
