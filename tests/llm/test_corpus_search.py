"""Exact copies, phrase collocations and ranked search against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadcurve.llm import exact_dedup, phrases, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentences(rng, words, count, sizes, gaps=(" ",)):
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice(sizes))) for _ in range(count)]


def frame(spark, rows):
    """Documents (id, text, lang) with extra columns whose names clash with those of results."""
    return spark.createDataFrame(
        [(*row, 7, "x", 1) for row in rows], "doc_id long, text string, lang string, key int, entry string, rank int"
    )


@pytest.mark.parametrize("key", [exact_dedup.text_key, lambda text: len(text) % 3 << 61])
def test_equal_texts_form_groups_also_when_keys_collide(spark, monkeypatch, key):
    rng = random.Random(1)
    texts = sentences(rng, ["a", "b", "é"], 300, [0, 1, 2, 3], (" ", "\t \n", " ")) + [None, "", " ", "x" * 100_000]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en"), (None, texts[3], "en"), (None, "only without an id", "en"), (None, "only without an id", "en")]
    rng.shuffle(rows)
    monkeypatch.setattr(exact_dedup, "MERGE_BYTES", 2000)
    got = exact_dedup.exact_duplicates(frame(spark, rows).repartition(5), bucket_bytes=300, key=key).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        ids.remove(keep)
        expected += [(keep, keep, len(ids) + 1, True, digest)] + [(i, keep, len(ids) + 1, False, digest) for i in ids]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_directory_doubles_until_buckets_fit(spark):
    entries = spark.range(4000).select(F.xxhash64("id").alias("key"), F.lit(10).cast("long").alias("n_bytes"))
    # Keys that share their first bits, made up so that one bucket must split on its own.
    crowded = spark.range(400).select(F.shiftrightunsigned(F.xxhash64("id"), 5).alias("key"), F.lit(10).cast("long").alias("n_bytes"))
    entries = entries.unionAll(crowded)
    directory, depth = exact_dedup.grow_directory(entries, 3000)
    held = entries.withColumn("slot", exact_dedup._slot(depth)).join(directory, "slot").groupBy("bucket").agg(F.sum("n_bytes")).collect()
    assert sum(n for _, n in held) == 44_000 and max(n for _, n in held) <= 3000
    assert directory.count() > len(held)


def collocations_by_hand(rows, support, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def test_collocations_equal_a_full_count(spark, monkeypatch):
    rng = random.Random(2)
    words = ["The", "of", "New", "york", "straße", "É", "x1", "a-b", *map(str, range(40))]
    texts = sentences(rng, words, 300, [0, 1, 5, 40], (" ", " ", " ", "\t", ", ", ".\n", "\x0b", "\x1c "))
    texts += ["the new york times of " * 30, "to be or not, " * 9, None, "", " . "]
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    documents = frame(spark, rows)
    for block, top in ((phrases.BLOCK_BYTES, 2000), (900, 15)):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
        got = phrases.collocations(documents.repartition(7), support=8, top=top).collect()
        assert got and sorted(map(tuple, got)) == collocations_by_hand(rows, 8, 4, top)
    assert phrases.collocations(documents.limit(0)).count() == 0


def search_by_hand(rows, items, k):
    texts = [(i, Counter(TERM.findall(lowered(t)))) for i, t, _ in rows]
    texts = [(i, c) for i, c in texts if c]
    total, length = len(texts), sum(sum(c.values()) for _, c in texts)
    holding = Counter(w for _, c in texts for w in c)
    result = []
    for item in {i for i, _ in items if i is not None}:
        wanted = {w for i, t in items if i == item for w in TERM.findall(lowered(t))}
        found = []
        for i, counts in texts:
            norm = 50 + (50 * sum(counts.values()) * total) // length
            weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * ((10**9 * counts[w]) // (1000 * counts[w] + 20 * norm)) for w in wanted if counts[w])
            if score > 0 and i is not None:
                found.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(result)


def test_ranked_search_equals_full_scoring(spark, monkeypatch):
    rng = random.Random(3)
    words = ["The", "the", "of", "É", "straße", "x1", "don't", *[w for n in range(60) for w in [f"w{n}"] * (60 // (n + 1))]]
    texts = sentences(rng, words, 700, [0, 1, 3, 20, 200], (" ", ", ", " "))
    texts += [texts[5]] * 90 + [None, "", "!?", "w59 " * 50_000]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "w1 w2 w3", "en")]
    items = list(enumerate(sentences(rng, words, 12, [0, 1, 4, 60]))) + [(50, None), (51, "absent"), (None, "w1"), (1, "w7 W8"), (52, texts[5])]
    asked = spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, score int")
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    for postings, terms in ((2_000_000, 500_000), (3000, 40)):
        monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
        monkeypatch.setattr(ranked_search, "PASS_TERMS", terms)
        got = ranked_search.ranked_search(frame(spark, rows).repartition(3), asked, k=10).collect()
        assert sorted(map(tuple, got)) == search_by_hand(rows, items, 10)
    assert ranked_search.ranked_search(frame(spark, rows).limit(0), asked).count() == 0
    assert ranked_search.ranked_search(frame(spark, rows), asked.limit(0)).count() == 0
