"""Stages of the corpus pipeline on documents with odd ids; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "one two three four five six seven eight nine ten eleven"


def texts(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (3, "A b c d"), (None, "a b c d"), (3, "other words here now")]
    rows += [(None, "no id at all"), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = texts(corpus_pipeline.without_near_duplicates(spark, docs, ""))
    assert got == [(3, "A b c d"), (3, "other words here now"), (None, "no id at all")]


def test_benchmark_passages_go_by_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"x {ITEM}"), (1, "clean"), (None, ITEM), (None, "clean too"), (2, "clean"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = texts(corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)))
    assert got == [(1, "clean"), (2, "clean"), (2, "clean"), (None, "clean too")]


GERMAN = "der kleine hund und die große straße nicht über das alte haus mit dem grünen garten am see"
ENGLISH = "this small house over the quiet street and the old garden with some green trees by the lake"
RESULT_NAMES = ["score", "Lang_Pred", "n_lines", "n_removed", "places", "__text", "fingerprint", "n_hit", "rank"]


def table(spark, rows):
    """Documents with extra columns that are named like results of the operators."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in RESULT_NAMES])


def documents(spark):
    rng = random.Random(1)
    say = lambda words, n: " ".join(rng.choice(words.split()) for _ in range(n))
    rows = []
    for i in range(120):
        lang, words = ("de", GERMAN) if i % 2 else ("en", ENGLISH)
        text = f"{say(words, 30)}\nShared by all pages\n{say(words, 30)}"
        rows.append((i, text, {10: "en", 11: "en", 12: None}.get(i, lang), f"site{i % 12}", len(text)))
    odd = [(200, None, "en", None, None), (201, "", "en", "site1", 0), (202, "123 !", "de", "site1", 5), (None, GERMAN, "de", None, 90)]
    odd += [(203, f"{ENGLISH} {ITEM}", "en", "site2", 150), (204, "Shared by all pages", "en", "site3", 19), rows[5]]
    return table(spark, rows + odd)


def unchanged(got, docs):
    """All columns are there, and those that no stage works with hold what they held."""
    assert got.columns == docs.columns
    assert all(r.doc_id is None or r[n] == f"{n} {r.doc_id}" for r in got.collect() for n in RESULT_NAMES)


def test_language_of_the_words_takes_effect(spark):
    docs = documents(spark)
    got = corpus_pipeline.with_language(spark, docs, "")
    unchanged(got, docs)
    langs = {r.doc_id: r.lang for r in got.collect()}
    assert got.count() == docs.count() - 3 and not {200, 201, 202} & langs.keys()
    assert langs.pop(None) == "de" and langs[203] == "en"
    assert all(langs[i] == ("de" if i % 2 else "en") for i in range(120))


def test_boilerplate_lines_go_and_other_texts_stay(spark):
    docs = documents(spark)
    got = corpus_pipeline.without_boilerplate(spark, docs, "")
    unchanged(got, docs)
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == docs.count() - 1 and 204 not in found
    assert "Shared" in found[0].text and "Shared" not in found[1].text and found[1].n_chars == len(found[1].text)
    assert found[200].text is None and found[201].text == ""


def test_the_whole_run_gives_the_tokens_of_the_texts(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(120)) | {None}
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = tokenizer.encode(docs.where("doc_id = 0").first().text, add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    assert np.frombuffer(got[0].ids, "<u4").tolist() == ids and got[0].n_tokens == len(ids)
    assert got[0].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark).limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and got.count() == 0, name
