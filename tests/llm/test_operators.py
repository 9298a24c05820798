"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests, odd ones included:
NULL, empty, very long, repeated and tied rows, empty tables and extra columns.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.llm import (
    bpe_chunks,
    decontamination,
    html_text,
    language_id,
    license_scan,
    license_texts,
    line_dedup,
    simhash,
    subwords,
    toxicity,
    vector_search,
    warc,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrases(rng, words, count, sizes):
    return [" ".join(rng.choice(words) for _ in range(rng.choice(sizes))) for _ in range(count)]


def documents(spark, texts, extra=True):
    """Documents with clashing extra columns; the last two rows have a NULL and an empty text."""
    rows = [(i, t, "x", 1.0, 7) for i, t in enumerate([*texts, None, ""])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label string, score double, n long")
    return frame if extra else frame.select("doc_id", "text")


def test_decontamination_finds_every_shared_run(spark):
    rng = random.Random(1)
    texts = phrases(rng, ["a", "B", "c", "É", "9x", "the"], 80, [0, 1, 3, 9, 10, 11, 40, 200])
    for sizes in ([0, 1, 4, 9, 10, 12, 30], [10, 14]):
        items = [(i, t) for i, t in enumerate(phrases(rng, ["a", "b", "C", "é", "9X", "the"], 10, sizes))]
        items += [(99, None), (None, "a")]
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
        assert len(got) == len(texts) + 2
        for i, text in enumerate([*texts, None, ""]):
            words, hit, found = ascii_words(text), set(), set()
            for item, item_text in items:
                whole = ascii_words(item_text)
                run = min(10, len(whole))
                if item is None or not whole:
                    continue
                windows = {tuple(whole[k : k + run]) for k in range(len(whole) - run + 1)}
                for k in range(len(words) - run + 1):
                    if tuple(words[k : k + run]) in windows:
                        hit.update(range(k, k + run))
                        found.add(str(item))
            assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(found))


def test_covering_masks_leave_any_two_bits_out():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i))


def test_close_fingerprints_link_in_small_and_crowded_buckets(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(8)}
    prints |= {centres[0] ^ (1 << i) ^ (1 << rng.randrange(64)) for i in range(64) for _ in range(4)}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(rows, "node long, fingerprint long"), 2)
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and least[i] > least[j]:
                    least[i], changed = least[j], True
    assert [got.get(i, i) for i in range(len(prints))] == least


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(map(str, range(30000)))
    got = simhash.near_duplicates(documents(spark, ["a b", "A  B", long, long, "   "])).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [0, 0, 2, 2, 4, 4, 4]
    assert got[4].fingerprint == 0
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_toxicity_of_unseen_misspellings_and_long_texts():
    rng = random.Random(3)
    plain = ["river", "stone", "garden", "window", "lemon", "paper", "silver", "morning", "thunder", "kettle"]
    texts = phrases(rng, plain, 600, [20, 40, 90])
    toxic = np.array([i % 3 == 0 for i in range(600)], float)
    texts = [f"{t} {rng.choice(['dreadful', 'blockhead'])} {t}" if y else t for t, y in zip(texts, toxic)]
    model = toxicity.train(texts, toxic)
    clean = " ".join(phrases(rng, plain, 1, [5000]))
    scores = toxicity.scores(model, ["a dreadfull blokhead here", clean, clean + " dreadful blockhead", None, "", "!"])
    assert scores[0] > 0.5 and scores[2] > 0.5 and scores[1] < 0.5 and (scores[3:] < 0.5).all()


def test_language_of_words_and_texts(spark):
    rng = random.Random(4)
    one, two = ["haus", "über", "kleiner", "straße", "und", "nicht"], ["house", "over", "small", "street", "and", "this"]
    texts = phrases(rng, one, 60, [30]) + phrases(rng, two, 60, [30])
    model = language_id.train(texts, ["de"] * 60 + ["en"] * 60, steps=60)
    _, likely = language_id.word_languages(model, ["haus über und nicht this small street and over"])
    assert likely.argmax(axis=1).tolist() == [0] * 4 + [1] * 5
    mixed = documents(spark, ["Haus und Straße", "small street " * 5000, "123 !?"])
    got = {r.doc_id: r for r in language_id.identify(mixed, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["de", "en", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_licence_phrases_and_changed_notices():
    rng = random.Random(5)
    scanner = license_scan.LicenseScanner()
    pool = "gnu general public license Apache cc by mit version 2 under licensed the é CC-BY x".split()
    for text in phrases(rng, pool, 300, [0, 1, 60]):
        words = ascii_words(text)
        expected = sorted(
            (label, i)
            for phrase, label in license_scan.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        count, places, _ = scanner.scan(text.encode())
        assert count == len(words) and sorted(places) == expected
    changed = b"x Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    assert [s[:3] for s in scanner.scan(changed)[2]] == [("BSD", 1, 22)]
    assert scanner.scan(None) == (0, [], [])


def test_licence_notices_of_close_relatives():
    scanner = license_scan.LicenseScanner()
    labels = lambda text: [s[0] for s in scanner.scan(text.encode())[2]]
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    for kind, version, label in [
        ("General", "2", "GPL-2.0"),
        ("General", "3", "GPL-3.0"),
        ("Lesser General", "2.1", "LGPL-2.1"),
        ("Lesser General", "3", "LGPL-3.0"),
        ("Library General", "2", "LGPL-2.0"),
        ("Affero General", "3", "AGPL-3.0"),
    ]:
        assert labels(notice.format("program", kind, version)) == labels(notice.format("fine library", kind, version)) == [label]
    assert labels(notice.format("program", "General", "1")) == []
    work = "This work is licensed under a Creative Commons {} 4.0 International License"
    assert labels(work.format("Attribution-NonCommercial")) == ["CC-BY-NC-4.0"]
    assert labels("Licensed under the Apache License, Version 2.0, or released under the MIT License") == ["Apache-2.0", "MIT"]
    assert labels("This Source Code Form is subject to the terms of the Mozilla Public License, v2.0") == ["MPL-2.0"]


def test_full_licence_texts_and_their_clauses():
    scanner = license_scan.full_scanner()
    found = lambda text: scanner.scan(text.encode())[2]
    rng = random.Random(8)
    texts, owners = {}, {}
    for label, passage in license_texts.passages():
        texts.setdefault(label, []).append(passage)
        owners.setdefault(tuple(ascii_words(passage)), set()).add(label)
    for words, labels in owners.items():
        before, after = ([rng.choice(["lorem", "ipsum", "dolor"]) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        got = [s[:3] for s in found(" ".join([*before, *words, *after]))]
        # A passage that licences share tells nothing alone.
        assert got == [(label, len(before), len(before) + len(words) - 1) for label in labels if len(labels) == 1]
    for label, parts in texts.items():
        assert {s[0] for s in found(" ".join(parts))} == {label}
    clauses = {label: text for label, text, *_ in license_texts.NOTICES if label.startswith("BSD")}
    for label, text in clauses.items():
        assert [s[0] for s in found(f"Copyright (c) 2020 Somebody. {text}. THIS SOFTWARE IS PROVIDED AS IS")] == [label]


def test_licence_rows_of_odd_texts(spark):
    text = "x licensed under the Apache License, Version 2.0 " * 3
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, [text, "word " * 100_000])).collect()}
    assert [(p.label, p.first) for p in got[0].places] == [("apache", 4), ("apache", 13), ("apache", 22)]
    assert [(s.label, s.first, s["last"]) for s in got[0].spans] == [("Apache-2.0", i, i + 7) for i in (1, 10, 19)]
    assert [(got[i].n_words, got[i].places, got[i].spans) for i in (1, 2, 3)] == [(100_000, [], []), (0, [], []), (0, [], [])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_the_library(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    pool = ["é", "É", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "a", "'s", "'", "<|endoftext|>", "Hello ", "23", "ΟΔΟΣ", "é", "İ", "中文", "!!!", "🙂"]
    texts = ["".join(rng.choice(pool) for _ in range(n)) for n in [0, 1, 5, 60, 900] * 30]
    encoder = bpe_chunks.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), max_words=500, max_chunks=20, mean_words=8)
    for text in texts:
        encoder.learn([text.encode()])
        ids = encoder.encode(text.encode())
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_archives_read_back_with_repeats_resolved(spark, tmp_path):
    bodies = ["<p>é</p>", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>é</p>", None, "", "long " * 50000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", b, 1) for i, b in enumerate(bodies)], "page_id long, url string, html string, digest int")
    warc.write_archives(pages, str(tmp_path / "out"), records_per_file=2)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    first = {}
    for i, body in enumerate(b or "" for b in bodies):
        home = first.setdefault(body, i)
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body.encode()), digest)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if home == i else ("revisit", home))
        assert got[i].url == f"http://a/{i}" and (home != i or got[i].payload.decode() == body)


def test_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"own {i}\n shared line\nfew" if i < 3 else f"own {i}\nshared line", f"s{i % 6}") for i in range(12)]
    rows += [(90, None, None), (91, "", "s1"), (92, "shared line", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.lit(1))
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame, min_sites=5).collect()}
    assert got[0].text == "own 0\n shared line\nfew" and got[1].text == "own 1\nfew" and got[5].text == "own 5"
    assert got[90].text is None and got[91].text == "" and got[92].text == "" and got[92].n_removed == 1
    assert all(r.n_removed == 0 for r in line_dedup.remove_boilerplate(frame, min_sites=8).collect())


def test_a_row_without_an_id_does_not_keep_a_repeated_line_in_others(spark):
    rows = [(i, f"header\nown {i}", f"s{i}") for i in range(6)] + [(None, "header\nlast", "s9"), (None, "header\nlast", "s8")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text) for r in line_dedup.remove_boilerplate(frame, min_sites=5).collect()]
    expected = [(0, "header\nown 0")] + [(i, f"own {i}") for i in range(1, 6)] + [(None, "header\nlast")] * 2
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_main_text_without_page_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, as others do.</div><article><h1>Fish &amp;  chips</h1><p><b>One,
    two<br>three.<p>Four &lt; five.<script>var t="</p>";</script><ul><li>a<li>b</ul></article>
    <div id=comments><p>First! This is a long comment, longer than the text, and it has much to say.</p></div><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Fish & chips\nOne, two three.\nFour < five.\na\nb"
    plain = "<body><div><a>x</a></div><div>" + "<p>A sentence, with a comma, and an end.</p>" * 3 + "<p>Yes.</p></div>"
    assert html_text.main_text(plain).endswith("end.\nYes.") and "x" not in html_text.main_text(plain).split("\n")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


def test_main_text_of_pages_without_an_article_element():
    long = "<p>A sentence, with a comma, and an end.</p>" * 12
    menu = "<div><a href='/'>Home</a> | <a href=/n>News</a></div>"
    body = "\n".join(["A sentence, with a comma, and an end."] * 12)
    post = f"<body>{menu}<div id=post><h1><a href=/t>Title</a></h1><p>Lead.</p><div class=body>{long}</div><ul><li><a href=/s>Source</a></ul></div>"
    assert html_text.main_text(post) == f"Title\nLead.\n{body}\nSource"
    nested = f"<body>{menu}<div><div><h2>Title</h2></div><div>By <a href=/a>Ann</a></div><div><div>{long}</div></div></div>"
    assert html_text.main_text(nested) == f"Title\nBy Ann\n{body}"
    sections = f"<body>{menu}<div><section><h2>One</h2>{long}</section><section><h2>Two</h2><p>Short.</p></section></div><table><tr><td>Last<td>row</table>"
    assert html_text.main_text(sections) == f"One\n{body}\nTwo\nShort.\nLast row"
    unclosed = f"<body>{menu}<div><a href=/t>Open<p>Lead.</p><div>{long}</div></div>"
    assert html_text.main_text(unclosed).endswith(f"Lead.\n{body}")
    assert html_text.main_text("<p><a href='/'>Home</a>") == "Home"


def test_names_never_remove_headings_or_words_of_an_article():
    page = (
        '<article><h1 class="entry-header">Head</h1><h2 id=section-menu>Sub</h2><p>It has a <span class="market-share">40 %</span> '
        'share, they say.</p><div class="share">Tweet</div><p>And so on, and on.</p></article>'
    )
    assert html_text.main_text(page) == "Head\nSub\nIt has a 40 % share, they say.\nAnd so on, and on."


def test_pages_put_together_from_known_parts():
    """The article is whatever is no furniture, with or without an element that says so."""
    rng = random.Random(8)
    words = ["river", "stone,", "Garden", "&amp;", "lemon.", "paper", "<b>silver</b>", "10 %", "<a href=/x>link</a>"]
    say = lambda low, high: " ".join(rng.choice(words) for _ in range(rng.randint(low, high)))
    plain = lambda text: " ".join(re.sub("<[^>]+>", "", text).replace("&amp;", "&").split())
    furniture = ["<nav><a href=/>Home</a></nav>", "<div class=ad>{}</div>", "<div id=cookie-notice><p>{}</p></div>", "<aside>{}</aside>", "<footer>{}</footer>"]
    for n in range(60):
        blocks = [("h1", say(2, 6))] + [(rng.choice(["p", "p", "p", "h2", "li"]), say(3, 80)) for _ in range(rng.randint(4, 30))]
        home = rng.choice(["article", "main", "div", "section"])
        around = [part.format(say(1, 8)) for part in rng.sample(furniture, 3)]
        comments = "<div class=comments><p>" + say(60, 120) + "</p></div>"
        page = f"<body>{around[0]}{around[1]}<{home}>" + "".join(f"<{t}>{x}</{t}>" for t, x in blocks) + f"</{home}>{comments}{around[2]}"
        article = "\n".join(plain(x) for _, x in blocks)
        assert html_text.main_text(page) == article, n
        if home in ("div", "section"):
            # Without a threshold the comments count as content, and with a high one nothing does.
            assert article in html_text.main_text(page, 0) and html_text.main_text(page, 0) != article
            assert html_text.main_text(page, 50) == ""


def test_deep_and_unclosed_elements_take_little_time_and_memory():
    tracemalloc.start()
    for page in ("<div>x " * 50_000, "<b>x " * 50_000 + "</i>" * 50_000):
        assert html_text.main_text(page).split() == ["x"] * 50_000
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.2, (600, 8)).round(1)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, []), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    frame = frame.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    for block_rows in (50, 4096):
        found = vector_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=5, pivots=4, block_rows=block_rows)
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
        whole = np.floor(vectors * 64).astype(int)
        expected = {}
        for q in range(0, 600, 20):
            scores = whole @ whole[q]
            best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
            expected |= {(q, n + 1): (int(i), int(scores[i])) for n, i in enumerate(best)}
        assert got == expected
    assert vector_search.top_inner_products(frame.limit(0), F.lit(True)).count() == 0


def test_words_found_by_block_equal_those_of_one_call_in_less_memory():
    texts = [None, "", "...", *[f"word{i % 977} other {i} Straße" * 40 for i in range(3000)]]
    peaks, found = [], []
    for find in (subwords.words, subwords.words_by_block):
        subwords._powers.cache_clear()
        tracemalloc.start()
        found.append(vars(find(texts, 17)))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert all(np.array_equal(found[0][name], found[1][name]) for name in found[0])
    assert peaks[1] < peaks[0] / 2
    for few in ([], [None, "?"]):
        assert all(np.array_equal(x, y) for x, y in zip(vars(subwords.words(few, 17)).values(), vars(subwords.words_by_block(few, 17)).values()))
