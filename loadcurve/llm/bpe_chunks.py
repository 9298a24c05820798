"""Tokenize and decode texts with reuse of content-defined chunks.

A rolling hash of the last bytes decides where a text is cut, so a passage
that several documents share is cut alike in each and is encoded once per
worker. New chunks are put together from words met before. A tokenizer may treat the
text around a cut differently, so each join is checked by encoding the words
on both sides together, and chunks that disagree are encoded as one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(rb"[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$")
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)


def cuts(text: bytes, mean_words: int = 128) -> list[int]:
    """Places of white space at which the hash of the last 16 bytes cuts, about every ``mean_words`` words."""
    data = np.frombuffer(text, np.uint8)
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces > 0]
    return spaces[(rolling[spaces - 1] >> np.uint32(12)) % np.uint32(mean_words) == 0].tolist()


class ChunkEncoder:
    """Encodes like the tokenizer file at ``path``, keeping what it has encoded.

    ``max_words`` and ``max_chunks`` bound the memory: a full store of chunks is
    emptied, and a full store of words keeps those of the texts at hand.
    """

    def __init__(self, path: str, max_words: int = 400_000, max_chunks: int = 10_000, mean_words: int = 128):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words, self.max_chunks, self.mean_words = max_words, max_chunks, mean_words
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        # Without these the words of a chunk can depend on each other, and chunks are encoded whole.
        self.drops_space = self._ids("a \n b") == self._ids("a") + self._ids("b") == self._ids(" a") + self._ids("b\t")
        self.splits_at_space = self.tokenizer.pre_tokenizer is not None and self.drops_space

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, parts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each part, from the library."""
        found = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in parts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, texts: list[bytes]) -> None:
        """Encode the words of ``texts`` that aren't known yet, in one call."""
        if not self.splits_at_space:
            return
        needed = set().union(*map(bytes.split, texts))
        if len(self.words) > self.max_words:
            # The words in use now are mostly the common ones.
            self.words = {w: self.words[w] for w in needed & self.words.keys()}
        new = list(needed - self.words.keys())
        self.words.update(zip(new, self._encode(new)))

    def _chunk(self, chunk: bytes) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            ids = b"".join(map(self.words.__getitem__, chunk.split())) if self.splits_at_space else self._encode([chunk])[0]
            if len(self.chunks) >= self.max_chunks:
                self.chunks.clear()
            self.chunks[chunk] = ids
        return ids

    def _agrees(self, left: bytes, right: bytes) -> bool:
        """Whether the words next to a join have the same ids encoded together as apart."""
        tail, head = left[left.rfind(b" ", 0, -1) + 1 :], WORDS.match(right)[0]
        if (tail, head) not in self.joins:
            both, one, other = self._encode([tail + head, tail, head])
            if len(self.joins) >= self.max_chunks:
                self.joins.clear()
            self.joins[tail, head] = both == one + other
        return self.joins[tail, head]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text whose words were learnt, as little-endian unsigned 32-bit integers."""
        done: list[bytes] = []
        left, ids = b"", b""
        places = cuts(text, self.mean_words) if text else []
        for a, b in zip([0, *places], [*places, len(text)]):
            chunk = text[a:b]
            if left and not self._agrees(left, chunk):
                left += chunk
                ids = self._encode([left])[0]
                continue
            done.append(ids)
            left, ids = chunk, self._chunk(chunk)
        return b"".join([*done, ids])

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join([self.tokens[i] for i in numbers])
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@cache
def _encoder(tokenizer: str) -> ChunkEncoder:
    """Kept between the tasks of a worker process, so that they share what they have encoded."""
    return ChunkEncoder(tokenizer)


def encode_texts(documents: DataFrame, tokenizer: str, batch_chars: int = 2_000_000) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``documents`` (``doc_id, text``).

    ``tokenizer`` is a tokenizer file that every executor can read. ``ids`` holds
    the token ids as little-endian unsigned 32-bit integers, without special
    tokens added, and ``decoded`` the text they decode to. NULL is an empty text.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = max(1, batch.num_rows * batch_chars // max(batch["text"].nbytes, 1))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                texts = [t or b"" for t in part["text"].to_pylist()]
                encoder.learn(texts)
                ids = [encoder.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        encoded, f"doc_id {kind}, n_tokens long, ids binary, decoded string"
    )
