"""Phrase collocations by partitioned mining of frequent phrases.

The documents are dealt to a few shards. A phrase that occurs ``support`` times
in all occurs at least ``support / shards`` times in one of them, so mining every
shard at that lowered support finds a superset of the frequent phrases. The
union of the shards' finds is kept as a bit table of fixed size, which may hold
some phrases more but never one less. A second pass counts the phrases in that
table by their words, over all documents, and exact counts decide.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import materialize

# A-Z are lower-cased, tabs are spaces, and everything that ends a piece is a line feed.
_BREAKS = b".,;:!?\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS)
)
UNKNOWN = "und"
# Text that one task takes in at a time.
BLOCK_BYTES = 6 << 20
# The bit table of candidates: 2 ** 28 bits are 32 MB.
TABLE_BITS = 28
# Bytes of partial counts that a mining task gets to see, and how many a byte of text leads to.
MINED_BYTES = 32 << 20
COUNTS_PER_BYTE = 2


def _joined(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases one word longer."""
    mixed = (state ^ (word >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


class Phrases:
    """The phrases of some texts of one language, level by level from single words.

    Words have codes, and so have the phrases of the level before; a pair of
    codes names a phrase exactly.
    """

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        data = np.frombuffer(b"\n".join(texts).translate(_PLAIN), np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
        coded = pa.Array.from_buffers(pa.binary(), len(start), buffers).dictionary_encode()
        self.piece = np.searchsorted(np.flatnonzero(data == 10), start)
        self.code = coded.indices.to_numpy().astype(np.int64)
        self.word = coded.dictionary
        seed = xxhash.xxh32_intdigest(lang.encode())
        self.word_hash = np.fromiter((xxhash.xxh64_intdigest(w.as_py(), seed) for w in self.word), np.uint64, len(self.word))

    def levels(self, longest: int, wanted=None) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array | None]]:
        """For 1 to ``longest`` words: hashes, counts and, with ``wanted``, texts of the distinct phrases.

        ``wanted`` tells by hash which phrases to keep; longer ones are then only built from kept ones.
        """
        size = len(self.word)
        counts = np.bincount(self.code, minlength=size)
        hashes, texts = self.word_hash, self.word
        # at: where phrases of this level start; kind: which phrase stands there.
        at, kind = np.arange(len(self.code)), self.code
        for words in range(1, longest + 1):
            if words > 1:
                # The phrase must go on with one that was kept, in the same piece.
                whole = (at[:-1] + 1 == at[1:]) & (self.piece[at[:-1]] == self.piece[at[:-1] + words - 1])
                at, before = at[:-1][whole], kind[:-1][whole]
                pairs, kind, counts = np.unique(before * size + self.code[at + words - 1], return_inverse=True, return_counts=True)
                first, second = np.divmod(pairs, size) if size else (pairs, pairs)
                hashes = _joined(hashes[first], self.word_hash[second])
                if wanted is not None:
                    texts = pc.binary_join_element_wise(texts.take(pa.array(first)), self.word.take(pa.array(second)), b" ")
            if wanted is not None:
                keep = wanted(hashes)
                number = np.cumsum(keep) - 1
                stays = keep[kind]
                at, kind = at[stays], number[kind[stays]]
                hashes, counts, texts = hashes[keep], counts[keep], texts.filter(pa.array(keep))
            yield hashes, counts, texts if wanted is not None else None


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, so many at a time as fit into a block."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            held[lang].append(text)
            size += len(text) + 1
            if size >= block_bytes:
                yield held
                held, size = defaultdict(list), 0
    if held:
        yield held


def _mine(texts: DataFrame, support: int, longest: int, shards: int) -> np.ndarray:
    """The bit table of all phrases that are frequent in some shard."""
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Hashes are dealt to parts by their leading bits, so a part also owns one stretch of the bit table.
    part_bits = min(TABLE_BITS - 3, max(5, math.ceil(math.log2(max(1, total * COUNTS_PER_BYTE / MINED_BYTES)))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for block in _blocks(batches, BLOCK_BYTES):
            levels = [
                (hashes, np.minimum(counts, support).astype(np.uint16))
                for lang, held in block.items()
                for hashes, counts, _ in Phrases(lang, held).levels(longest)
            ]
            hashes, counts = (np.concatenate(c) for c in zip(*levels))
            del levels
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            part = hashes >> np.uint64(64 - part_bits)
            rest = (hashes >> np.uint64(32 - part_bits)).astype(np.uint32)
            cuts = np.searchsorted(part, np.arange((1 << part_bits) + 1))
            rows = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p for p, _, _ in rows], pa.int32()),
                    pa.array([shard] * len(rows), pa.int32()),
                    pa.array([rest[a:b].tobytes() for _, a, b in rows], pa.binary()),
                    pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary()),
                ],
                ["part", "shard", "hashes", "counts"],
            )

    def frequent(key: tuple, table: pa.Table) -> pa.Table:
        marks = np.zeros(1 << (TABLE_BITS - part_bits), bool)
        shard = table["shard"].to_numpy()
        for number in np.unique(shard):
            mine = table.filter(pa.array(shard == number))
            hashes = np.frombuffer(b"".join(mine["hashes"].to_pylist()), np.uint32)
            counts = np.frombuffer(b"".join(mine["counts"].to_pylist()), np.uint16)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] ^ np.uint32(1)))
            often = np.add.reduceat(counts[order].astype(np.int64), first) * shards >= support
            marks[hashes[first[often]] >> np.uint32(32 - (TABLE_BITS - part_bits))] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = texts.mapInArrow(counted, "part int, shard int, hashes binary, counts binary")
    # All parts together are the bit table, whose size is fixed.
    parts = found.groupBy("part").applyInArrow(frequent, "part int, marks binary").collect()
    table = np.zeros((1 << part_bits, 1 << (TABLE_BITS - part_bits - 3)), np.uint8)
    for row in parts:
        table[row.part] = np.frombuffer(row.marks, np.uint8)
    return table.reshape(-1)


def phrase_counts(documents: DataFrame, support: int = 30, longest: int = 4, shards: int = 4) -> DataFrame:
    """``lang, phrase, words, n``: exact counts of all phrases of 1 to ``longest`` words that occur ``support`` times.

    A row with a NULL phrase holds the language's number of words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sent = documents.sparkSession.sparkContext.broadcast(_mine(texts, support, longest, shards))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value

        def wanted(hashes: np.ndarray) -> np.ndarray:
            place = hashes >> np.uint64(64 - TABLE_BITS)
            bit = np.uint8(128) >> (place & np.uint64(7)).astype(np.uint8)
            return (table[place >> np.uint64(3)] & bit) > 0

        for block in _blocks(batches, BLOCK_BYTES):
            for lang, held in block.items():
                phrases = Phrases(lang, held)
                yield _counts(lang, pa.nulls(1, pa.string()), 0, np.array([len(phrases.code)]))
                for words, (_, counts, found) in enumerate(phrases.levels(longest, wanted), 1):
                    yield _counts(lang, found.cast(pa.string()), words, counts)

    found = texts.mapInArrow(counted, "lang string, phrase string, words int, n long")
    total = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return materialize(total.where((F.col("n") >= support) | F.col("phrase").isNull()))


def _counts(lang: str, phrase: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(np.full(len(phrase), words, np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def collocations(
    documents: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, covered_percent: int = 80, shards: int = 4
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases whose words belong together.

    ``documents`` has ``lang`` and ``text``; other columns are ignored. A NULL
    language is ``und``, a NULL text is empty, and repeated rows count each
    time. Phrases have 2 to ``longest`` words, don't reach over punctuation or
    line ends, and occur ``support`` times (``a``). ``l`` and ``r`` are the counts of
    the two parts at the cut where the phrase is weakest, ``score`` is
    ``floor(2000000 * a / (l + r))`` there, and ``n`` is the language's number of
    words. A phrase goes when a longer one around it has ``covered_percent`` of
    its count. Ties go to the higher count, then to the phrase that sorts first.
    """
    counts = phrase_counts(documents, support, longest, shards)
    known = counts.where("phrase is not null")
    phrases = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    parts = phrases.select("*", cut).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)").alias("score")
    weakest = (
        parts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("at"))
    )
    inner = F.expr(
        "explode(flatten(transform(sequence(2, words - 1), size -> "
        "transform(sequence(1, words - size + 1), i -> array_join(slice(split(phrase, ' '), i, size), ' ')))))"
    )
    around = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), inner.alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.col("at.score").desc(), F.col("a").desc(), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = counts.where("phrase is null").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "at.l", "at.r", "n", "at.score")
