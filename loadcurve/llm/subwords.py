"""Words of many texts at once, as arrays, with hashed character n-grams.

Both classifiers score a word by table rows of its n-grams. Here a block of
texts becomes one array of code points, every word is looked at once however
often the block repeats it, and n-gram hashes come from differences of one
running polynomial hash, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK_CHARS = 400_000


@dataclass
class Words:
    """Words of a block of texts.

    ``text``: the text each word stands in; ``kind``: its row among the distinct
    words; ``features`` and ``first``: the table rows of each distinct word, from
    ``first[k]`` up to ``first[k + 1]``. ``hashes`` tells distinct words apart, in
    ascending order.
    """

    text: np.ndarray
    kind: np.ndarray
    features: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per distinct word, the sum of its rows of ``table``."""
        if not len(self.first) - 1:
            return np.zeros((0, *table.shape[1:]), table.dtype)
        return np.add.reduceat(table[self.features], self.first[:-1], axis=0)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@cache
def _letters(digits: bool) -> np.ndarray:
    test = str.isalnum if digits else str.isalpha
    return np.fromiter((test(chr(i)) for i in range(0x110000)), bool, 0x110000)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64."""
    with np.errstate(over="ignore"):
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
        up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def _mixed(x: np.ndarray, salt) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.asarray(salt, np.uint64) * np.uint64(0xCA5A826395121157)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def words(texts: list[str | None], bits: int, sizes: tuple[int, ...] = (3, 4, 5), digits: bool = True) -> Words:
    """The lower-cased runs of letters (and digits) of ``texts``, features in ``2 ** bits`` rows.

    A word's features are itself and its n-grams of the given sizes; an n-gram
    at a word's start or end differs from the same one inside.
    """
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_word = _letters(digits)[points]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    start, stop = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    text = np.searchsorted(ends, start - 1, side="right")
    size = 1 << (len(points) + 1).bit_length()
    up, down = _powers(size)
    with np.errstate(over="ignore"):
        running = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[: len(points)], out=running[1:])
        whole = (running[stop] - running[start]) * down[start]
        hashes, one, kind = np.unique(whole, return_index=True, return_inverse=True)
        start, stop = start[one], stop[one]
        shift = np.uint64(64 - bits)
        length = stop - start
        found, owner = [_mixed(whole[one], 99) >> shift], [np.arange(len(one))]
        for n in sizes:
            many = np.maximum(length - n + 1, 0)
            word = np.repeat(np.arange(len(one)), many)
            at = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + start[word]
            gram = (running[at + n] - running[at]) * down[at]
            edge = (at == start[word]) + 2 * (at + n == stop[word])
            found.append(_mixed(gram, edge) >> shift)
            owner.append(word)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(one)))]).astype(np.int64)
    return Words(text, kind, np.concatenate(found)[order].astype(np.int64), first, hashes)


def words_by_block(texts: list[str | None], bits: int) -> Words:
    """What ``words`` returns for all ``texts``, found block by block so that the memory for it stays small."""
    parts = [(a, words(texts[a:b], bits)) for a, b in blocks(texts)]
    if not parts:
        return words(texts, bits)
    hashes, one, kind = np.unique(np.concatenate([w.hashes for _, w in parts]), return_index=True, return_inverse=True)
    kinds = np.cumsum([0, *[len(w.hashes) for _, w in parts]])
    rows = np.cumsum([0, *[len(w.features) for _, w in parts]])
    counts = np.concatenate([w.counts() for _, w in parts])[one]
    begin = np.concatenate([w.first[:-1] + row for row, (_, w) in zip(rows, parts)])[one]
    first = np.concatenate([[0], np.cumsum(counts)])
    taken = np.arange(first[-1]) + np.repeat(begin - first[:-1], counts)
    return Words(
        np.concatenate([w.text + a for a, w in parts]),
        np.concatenate([kind[w.kind + k] for k, (_, w) in zip(kinds, parts)]),
        np.concatenate([w.features for _, w in parts])[taken],
        first,
        hashes,
    )


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``BLOCK_CHARS`` characters; a longer text is alone."""
    begin = total = 0
    for i, t in enumerate(texts):
        n = len(t or "") + 1
        if i > begin and total + n > BLOCK_CHARS:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield begin, len(texts)
