"""Exact duplicates by an extendible-hash index on shared files.

Every text has a 64-bit key. The index's directory maps the leading bits of a
key to a bucket; it doubles while a bucket holds more text than it may, so each
bucket covers one range of keys. One task owns a bucket: it reads the entries in
key order, chains different texts that share a key, and compares whole texts
byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadcurve.session import work_dir

# Copies met by one task share an entry until it holds this much.
MERGE_BYTES = 32 << 20
# The directory may double this often beyond its starting size.
MOST_DOUBLINGS = 8


def one_space(text: bytes | None) -> bytes:
    """The text with every run of ASCII white space as one space; empty for NULL."""
    text = text or b""
    parts = text.split()
    if not parts:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(parts) + b" " * text[-1:].isspace()


def text_key(text: bytes) -> int:
    """Signed 64-bit hash of a text."""
    return int.from_bytes(xxhash.xxh64_digest(text), "big", signed=True)


def _ordered(ids: list) -> list:
    return sorted(ids, key=lambda i: (i is None, i))


def _entries(documents: DataFrame, key: Callable[[bytes], int]) -> DataFrame:
    """``key, n_bytes, text, ids``: texts with white space evened out, copies that one task meets in one row."""
    kind = documents.schema["doc_id"].dataType
    names = ["key", "n_bytes", "text", "ids"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(to_arrow_type(kind))]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            columns = [[key(t) for t in held], [len(t) for t in held], list(held), [_ordered(i) for i in held.values()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = one_space(text.as_py())
                size += 64 if text in held else 64 + len(text)
                held.setdefault(text, []).append(doc_id)
                if size > MERGE_BYTES:
                    yield rows()
                    held, size = {}, 0
        if held:
            yield rows()

    schema = f"key long, n_bytes long, text binary, ids array<{kind.simpleString()}>"
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(merged, schema)


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def grow_directory(entries: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """The index's directory as ``slot, bucket``, and its depth: a slot is that many leading bits of a key.

    It starts where buckets are full on average and doubles while one that
    holds several keys is overfull. Buckets that need no split are shared by
    all slots under them. A text counts once, as its copies can't be split.
    """
    keys = entries.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    start = depth = (total // bucket_bytes).bit_length()
    while depth < start + MOST_DOUBLINGS:
        buckets = keys.groupBy(_slot(depth)).agg(F.sum("n_bytes").alias("held"), F.count("*").alias("n"))
        if buckets.where((F.col("held") > bucket_bytes) & (F.col("n") > 1)).isEmpty():
            break
        depth += 1
    slots = keys.groupBy(_slot(depth).alias("slot")).agg(F.sum("n_bytes").alias("held"))
    bucket = F.lit(None).cast("long")
    for bits in range(depth, start - 1, -1):
        prefix = F.shiftrightunsigned("slot", depth - bits)
        fits = F.sum("held").over(Window.partitionBy(prefix)) <= bucket_bytes
        # A leading one tells prefixes of different lengths apart.
        name = prefix + F.lit(1 << bits)
        bucket = name if bits == depth else F.when(fits, name).otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def _chained(batches: Iterator[pa.RecordBatch], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts from entries in key order.

    A group of one entry is one whole row. Otherwise every entry is a row that
    names its group by key and link, and one more row (without ids) describes it.
    """
    names = ["key", "link", "entry", "ids", "keep_entry", "keep_id", "group_size", "text_sha256"]
    done: list[tuple] = []

    def entries() -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield tuple(batch[c][i].as_py() for c in ("key", "text", "ids"))
            # Between batches nothing but the chain of the current key is held.

    def rows() -> pa.RecordBatch:
        columns = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for key, same_key in groupby(entries(), key=lambda e: e[0]):
        chain: list[dict] = []
        for n, (_, text, ids) in enumerate(same_key):
            link = next((k for k in chain if k["text"] == text), None)
            best = (ids[0] is None, ids[0], n)
            if link is None:
                chain.append({"text": text, "first": (n, ids), "best": best, "size": len(ids)})
                continue
            number = chain.index(link)
            if link["first"]:
                done.append((key, number, *link["first"], None, None, None, None))
                link["first"] = None
            done.append((key, number, n, ids, None, None, None, None))
            link["size"] += len(ids)
            if best[0] < link["best"][0] or (best[0] == link["best"][0] and not best[0] and best[1] < link["best"][1]):
                link["best"] = best
            if len(done) >= 1000:
                yield rows()
                done.clear()
        for number, link in enumerate(chain):
            _, keep_id, keep_entry = link["best"]
            entry, ids = link["first"] or (None, None)
            done.append((key, number, entry, ids, keep_entry, keep_id, link["size"], hashlib.sha256(link["text"]).hexdigest()))
        if len(done) >= 1000:
            yield rows()
            done.clear()
    if done:
        yield rows()


def exact_duplicates(
    documents: DataFrame, bucket_bytes: int = 64 << 20, key: Callable[[bytes], int] = text_key
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when they are the same bytes once every run of ASCII white space
    is one space; NULL counts as empty. Of each group one row stays: that with the
    smallest ``doc_id``, rows without an id last, and one of those that repeat
    it. ``text_sha256`` is the digest of the evened-out text. A bucket of the
    index holds at most ``bucket_bytes`` of different texts, unless one text is
    larger than that.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "exact-index")
    _entries(documents, key).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    directory, depth = grow_directory(entries.select("key", "n_bytes"), bucket_bytes)
    directory.write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")

    kind = documents.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(id_type), pa.int64(), id_type, pa.int64(), pa.string()]
    owned = (
        entries.withColumn("slot", _slot(depth))
        .join(directory, "slot")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .select("key", "text", "ids")
        .mapInArrow(
            lambda batches: _chained(batches, types),
            f"key long, link int, entry long, ids array<{kind.simpleString()}>, keep_entry long, keep_id {kind.simpleString()}, "
            "group_size long, text_sha256 string",
        )
    )
    owned.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    found = ["keep_entry", "keep_id", "group_size", "text_sha256"]
    whole = groups.where("ids is not null and group_size is not null").select("entry", "ids", *found)
    heads = groups.where("ids is null").select("key", "link", *found)
    parts = groups.where("group_size is null").select("key", "link", "entry", "ids").join(heads, ["key", "link"])
    rows = whole.unionByName(parts.select("entry", "ids", *found))
    return rows.select("entry", *found, F.posexplode("ids").alias("place", "doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("entry") == F.col("keep_entry")) & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
    )
