"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints that differ in at most ``radius`` bits are linked. Each of the
``2 ** (radius + 1) - 1`` tables keeps a fixed subset of the bits; the subsets
are built so that any ``radius`` bits are all left out of some table, so each
close pair agrees on every kept bit of that table and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.graph import connected_components
from loadcurve.session import materialize

BITS = 64
# Fingerprints of larger buckets are linked through their neighbours instead of in pairs.
PAIRED_BUCKET = 32


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of a UTF-8 text; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and a shingle's hash is
    XXH64 with seed 42. Shingles that repeat count each time; a text with fewer
    words than a shingle is one shingle.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, for every row of ``documents``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all outside at least one of them.

    Bit i gets the nonzero label ``i mod (2**(radius+1) - 1) + 1``; mask v keeps
    the bits whose label has an odd number of ones in common with v. Any
    ``radius`` labels leave some v that has an even number with each.
    """
    tables = 2 ** (radius + 1) - 1
    labels = [i % tables + 1 for i in range(BITS)]
    return [sum(1 << i for i, n in enumerate(labels) if (n & v).bit_count() % 2) for v in range(1, tables + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` (ids) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    ``prints`` has one ``node`` id per distinct fingerprint. Pairs in small
    buckets are compared. A bucket of more than ``PAIRED_BUCKET`` fingerprints
    would need a quadratic number of pairs; there every fingerprint is listed
    under all values within half the radius, and those listed under one value,
    which are within the radius of each other, are linked to the smallest id.
    """
    masks = [F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(covering_masks(radius))]
    keyed = prints.select("node", "fingerprint", F.inline(F.array(*masks)))
    sizes = keyed.groupBy("t", "key").count().where("count > 1")
    shared = materialize(keyed.join(sizes, ["t", "key"]))
    small = shared.where(F.col("count") <= PAIRED_BUCKET)
    left, right = small.alias("l"), small.alias("r")
    pairs = left.join(
        right,
        (F.col("l.t") == F.col("r.t"))
        & (F.col("l.key") == F.col("r.key"))
        & (F.col("l.node") < F.col("r.node"))
        & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= radius),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    crowded = shared.where(F.col("count") > PAIRED_BUCKET).select("node", "fingerprint").distinct()
    return pairs.unionAll(_links_by_neighbours(crowded, radius)).distinct()


def _links_by_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Links within an even radius through shared values at half the distance."""
    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    near = F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: f.bitwiseXOR(F.col("fingerprint")))
    listed = prints.select("node", F.explode(near).alias("value"))
    centre = listed.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return listed.join(centre, "value").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when their fingerprints differ in at most ``radius``
    bits (an even number); ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included. Texts that are NULL or have no word
    have fingerprint zero and are linked like others. Repeated rows stay; rows
    without a ``doc_id`` keep a NULL component unless others share their
    fingerprint.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    prints = materialize(fingerprints(documents, words))
    distinct = materialize(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(close_links(distinct, radius))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
