"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

Every term of a query has a list of documents, highest impact first. The lists
are only read from the top: what has been read of a document is a lower bound
of its score, and the impacts where the unread lists stand give an upper bound.
Reading goes on until no other document can enter the result and every score in
it is final. The lists are those of a block of documents, so that tasks work
apart; the best scores of earlier blocks shorten the reading of later ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadcurve.session import work_dir

# Terms are runs of ASCII letters, ASCII digits and non-ASCII characters; A-Z are lower-cased.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
# Terms of queries that one pass over the documents looks for.
PASS_TERMS = 500_000
# Postings that a task holds as lists at a time.
BLOCK_POSTINGS = 2_000_000
# Entries of a list that the first read takes; each later one takes twice as many.
FIRST_READ = 64


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text, repeats included; none for NULL."""
    return (text or b"").translate(_TERM_BYTES).split()


def top_scores(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents and exact scores of at least the ``k`` highest sums that reach ``floor``, ties at the end included.

    Each list holds document numbers (below ``documents``) and their impacts, highest first.
    """
    lists = [entries for entries in lists if len(entries[0])]
    lower = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    read, step = 0, FIRST_READ
    while True:
        for number, (docs, impacts) in enumerate(lists):
            part = slice(read, read + step)
            lower[docs[part]] += impacts[part]
            seen[number, docs[part]] = True
        read, step = read + step, 2 * step
        # No unread entry of a list is above the last one read.
        ahead = np.array([impacts[read - 1] if read < len(impacts) else 0 for _, impacts in lists], np.int64)
        reached = floor
        if documents > k:
            reached = max(floor, int(np.partition(lower, documents - k)[documents - k]))
        if ahead.sum() >= reached:
            continue
        # Any document that can still reach the result has been read in some list.
        near = np.flatnonzero(lower >= reached - ahead.sum())
        missing = ahead @ ~seen[:, near]
        near, missing = near[lower[near] + missing >= reached], missing[lower[near] + missing >= reached]
        if not missing.any():
            return near, lower[near]


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: its length and the terms of the vocabulary it holds."""
    kind = documents.schema["doc_id"].dataType

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append(Counter(filter(vocabulary.__contains__, words)))
            columns = [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array([[vocabulary[w] for w in f] for f in found], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(counted, f"doc_id {kind.simpleString()}, n long, terms array<int>, counts array<int>").where("n > 0")


def _search(postings: DataFrame, queries: list[tuple[object, list[int]]], n_terms: int, k: int, item_type: DataType) -> DataFrame:
    """``item_id, doc_id, score``: for each query, the best documents of every task."""
    size = postings.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(n_terms, np.int64)
    # One row for each term of the queries.
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
    kind = postings.schema["doc_id"].dataType
    item_arrow, doc_arrow = to_arrow_type(item_type), to_arrow_type(kind)
    total_documents, total_terms = size.documents, size.terms

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        held: list[pa.RecordBatch] = []

        def search_block() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["doc_id"].to_pylist()
            lengths = table["n"].to_numpy()
            lists = table["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy()
            count = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 50 + (50 * lengths * total_documents) // total_terms
            impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[doc]))
            useful = np.flatnonzero(impact > 0)
            order = useful[np.lexsort((-impact[useful], term[useful]))]
            doc, term, impact = doc[order], term[order], impact[order]
            first = np.searchsorted(term, np.arange(n_terms + 1))
            for number, (_, wanted) in enumerate(queries):
                known = best[number]
                floor = known[-1][0] if len(known) == k else 1
                found = top_scores([(doc[first[t] : first[t + 1]], impact[first[t] : first[t + 1]]) for t in wanted], len(ids), k, floor)
                known += [(int(score), ids[d]) for d, score in zip(*found)]
                known.sort(key=lambda pair: (-pair[0], pair[1]))
                del known[k:]

        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten()) + batch.num_rows
            if size >= BLOCK_POSTINGS:
                search_block()
                held.clear()
                size = 0
        if held:
            search_block()
        rows = [(item, doc, score) for (item, _), found in zip(queries, best) for score, doc in found]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (item_arrow, doc_arrow, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return postings.where("doc_id is not null").mapInArrow(searched, f"item_id {item_type.simpleString()}, doc_id {kind.simpleString()}, score long")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A document scores, for every distinct term
    it shares with the item, the term's weight times a share of its count that
    grows ever more slowly and falls with the document's length relative to the
    mean. Equal scores go to the smaller ``doc_id``; scores of 0 are left out.
    Rows that repeat an ``item_id`` are one item; items without an id are
    ignored. Texts without a term count nowhere. Documents without an id count in
    the statistics but are not found, and rows that repeat an id are documents of
    their own.
    """
    item_type = items.schema["item_id"].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(set(terms(t.as_py()))) for t in batch["text"]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["item_id"], found], ["item_id", "terms"])

    wanted = items.where("item_id is not null").select("item_id", F.col("text").cast("binary"))
    wanted = wanted.mapInArrow(split, f"item_id {item_type.simpleString()}, terms array<binary>")
    wanted = wanted.select("item_id", F.explode("terms").alias("term")).distinct()
    # The queries are looked for in groups of bounded size, so that any number of them can be asked.
    passes = 1 + wanted.count() // PASS_TERMS
    found = None
    for number in range(passes):
        group = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        asked = group.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        vocabulary: dict[bytes, int] = {}
        queries = [(row.item_id, [vocabulary.setdefault(bytes(t), len(vocabulary)) for t in row.terms]) for row in asked]
        path = work_dir(documents.sparkSession, "postings")
        _postings(documents, vocabulary).write.parquet(path)
        best = _search(documents.sparkSession.read.parquet(path), queries, len(vocabulary), k, item_type)
        found = best if found is None else found.unionAll(best)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
