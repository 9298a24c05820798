"""The ready-made jobs, column by column, against plain Python over the smallest test tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
import xxhash

from loadcurve.llm import jobs
from loadcurve.llm.license_texts import PHRASES
from tests.conftest import data_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


def table(spark, folder, name):
    """Rows of a table by their first column."""
    return {r[0]: r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}


def results(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def test_scores_and_languages_with_their_folds(spark, folder):
    docs = table(spark, folder, "documents")
    scores = results(jobs.toxicity_scores(spark, folder))
    langs = results(jobs.document_languages(spark, folder))
    assert scores.keys() == langs.keys() == docs.keys()
    for i in docs:
        crc = zlib.crc32(str(i).encode())
        assert scores[i].held_out == (crc % 5 == 0) and langs[i].held_out == (crc % 4 == 2)
        assert 0 <= scores[i].score <= 1 and scores[i].predicted == (scores[i].score >= 0.5)
    held_out = [i for i in docs if langs[i].held_out]
    assert sum(langs[i].lang_pred == docs[i].lang for i in held_out) >= 0.95 * len(held_out)


def test_licence_phrases_by_place(spark, folder):
    docs = table(spark, folder, "documents")
    for i, row in results(jobs.license_notices(spark, folder)).items():
        words = WORD.findall(lowered(docs[i].text))
        places = [(j, label) for p, label in PHRASES.items() for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        starts, names = [j for j, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(names))
        assert row.labels.split(",") == sorted(set(row.labels.split(","))) and names <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_token_digests(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    docs = table(spark, folder, "documents")
    for i, row in results(jobs.token_round_trip(spark, folder)).items():
        ids = tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == sha256(tokenizer.decode(ids, skip_special_tokens=False))


def test_fingerprints_and_their_groups(spark, folder):
    prints = {}
    for i, doc in table(spark, folder, "documents").items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(doc.text)) if w]
        shingles = [" ".join(words[j : j + 3]) for j in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            lowest = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= lowest < group[i]
            group[i] = min(group[i], lowest)
    got = results(jobs.near_duplicate_groups(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_archived_pages_and_their_texts(spark, folder):
    pages = table(spark, folder, "pages")
    home = {}
    for i in sorted(pages):
        home.setdefault(pages[i].html or "", i)
    got = results(jobs.archived_pages(spark, folder), "page_id")
    assert got.keys() == pages.keys()
    for i, row in got.items():
        payload = (pages[i].html or "").encode()
        first = home[pages[i].html or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
    texts = results(jobs.page_texts(spark, folder), "page_id")
    assert all(r.n_chars == len(r.text) and r.url == pages[i].url for i, r in texts.items()) and texts.keys() == pages.keys()


def test_repeated_lines_by_exact_counts(spark, folder):
    docs = table(spark, folder, "documents")
    sites, first = defaultdict(set), {}
    for i in sorted(docs):
        for place, line in enumerate((docs[i].text or "").split("\n")):
            sites[line.strip(" ")].add(docs[i].source)
            first.setdefault(line.strip(" "), (i, place))
    for i, row in results(jobs.documents_without_boilerplate(spark, folder)).items():
        lines = list(enumerate((docs[i].text or "").split("\n")))
        kept = [s for p, s in lines if not (t := s.strip(" ")) or len(sites[t]) < 10 or first[t] == (i, p)]
        assert (row.text, row.n_lines, row.n_removed) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_nearest_vectors_by_all_products(spark, folder):
    vectors = table(spark, folder, "embeddings")
    ids = np.array(sorted(vectors))
    points = np.floor(64 * np.array([vectors[i].embedding for i in ids], float)).astype(np.int64)
    expected = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[query]
        order = [j for j in np.lexsort((ids, -scores)) if j != query][:20]
        expected += [(int(ids[query]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()) == sorted(expected)


def test_benchmark_passages_word_by_word(spark, folder):
    windows = defaultdict(set)
    for i, item in table(spark, folder, "benchmark").items():
        words = WORD.findall(lowered(item.text))
        for j in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[j : j + 10])].add(str(i))
    docs = table(spark, folder, "documents")
    for i, row in results(jobs.benchmark_contamination(spark, folder)).items():
        words, hit, items = WORD.findall(lowered(docs[i].text)), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if found := windows.get(tuple(words[j : j + n])):
                    hit.update(range(j, j + n))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert row.items_sha256 == sha256(",".join(sorted(items)))


def test_exact_copies_by_their_texts(spark, folder):
    groups = defaultdict(list)
    for i, doc in table(spark, folder, "documents").items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", doc.text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g), sha256(text)) for text, g in groups.items() for i in g}
    assert {i: tuple(r)[1:] for i, r in results(jobs.exact_copies(spark, folder)).items()} == expected
