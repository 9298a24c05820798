"""Language of every word, and from that of every text, by a linear-chain CRF.

A word's affixes, inner n-grams and the word itself (the lexicon) score each
language; learned transitions say how readily a text changes language between
neighbouring words. Forward-backward turns both into each word's probabilities,
so a quotation inside a text gets its own label, and a text's language is the
one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcurve.llm.subwords import blocks, words

BITS = 17
UNKNOWN = "und"
# Texts are labelled in sequences of so many words, and the last one of a text is shorter.
SEQUENCE = 64


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row of scores, one for each language, for each n-gram
    transitions: np.ndarray  # score of changing from one language (row) to the next word's (column)


def _forward_backward(
    scores: np.ndarray, there: np.ndarray, transitions: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Word probabilities and, if wanted, expected transitions of sequences.

    ``scores`` has the shape (time, sequence, language) and ``there`` marks the
    words; each sequence's words come first.
    """
    step = np.exp(transitions - transitions.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        x = (forward[t - 1] @ step) * local[t]
        forward[t] = x / x.sum(axis=1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        x = (local[t + 1] * backward[t + 1]) @ step.T
        backward[t] = np.where(there[t + 1][:, None], x / x.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    if not count_moves:
        return both, None
    moves = np.zeros_like(step)
    for t in range(len(local) - 1):
        after = local[t + 1] * backward[t + 1]
        share = there[t + 1] / ((forward[t] @ step) * after).sum(axis=1)
        moves += (forward[t] * share[:, None]).T @ after * step
    return both, moves


def train(texts: list[str], languages: list[str], steps: int = 300, batch: int = 64, seed: int = 3) -> LanguageModel:
    """Fit weights and transitions by Adagrad on the likelihood of labelled sequences.

    Labels are known per text only, so code-switched sequences are spliced from
    runs of words of the texts: after each word a run ends with probability 1/16,
    and the next one comes from a text of any language.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    found = words(texts, BITS, sizes=(2, 3, 4), digits=False)
    size = len(names)
    weights, transitions = np.zeros((1 << BITS, size), np.float32), np.zeros((size, size))
    if size < 2 or not len(found.text):
        return LanguageModel(names or [UNKNOWN], weights, transitions)
    label = np.searchsorted(names, languages)[found.text]
    places = [np.flatnonzero(label == k) for k in range(size)]
    places = [p for p in places if len(p)]
    seen, seen_steps = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    counts = found.counts()
    there = np.ones((SEQUENCE, batch), bool)
    for _ in range(steps):
        token = np.empty((SEQUENCE, batch), np.int64)
        for s in range(batch):
            t = 0
            while t < SEQUENCE:
                run = min(int(random.geometric(1 / 16)), SEQUENCE - t)
                start = random.choice(places[random.integers(len(places))])
                token[t : t + run, s] = np.minimum(np.arange(start, start + run), len(label) - 1)
                t += run
        gold = np.eye(size)[label[token]]
        kinds, inverse = np.unique(found.kind[token], return_inverse=True)
        many = counts[kinds]
        rows = found.features[np.repeat(found.first[kinds], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
        scores = np.add.reduceat(weights[rows], np.cumsum(many) - many, axis=0)[inverse.reshape(token.shape)]
        likely, moves = _forward_backward(scores.astype(float), there, transitions, count_moves=True)
        error = (gold - likely).reshape(-1, size)
        by_kind = np.stack([np.bincount(inverse.ravel(), error[:, k], len(kinds)) for k in range(size)], axis=1)
        used, at = np.unique(rows, return_inverse=True)
        spread = np.repeat(by_kind, many, axis=0)
        gradient = np.stack([np.bincount(at, spread[:, k], len(used)) for k in range(size)], axis=1)
        seen[used] += gradient**2
        weights[used] += 0.1 * gradient / np.sqrt(seen[used])
        gold_moves = np.einsum("tsi,tsj->ij", gold[:-1], gold[1:])
        seen_steps += (gold_moves - moves) ** 2
        transitions += 0.1 * (gold_moves - moves) / np.sqrt(seen_steps)
    return LanguageModel(names, weights, transitions)


def word_languages(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text each word stands in, and its probability of each language."""
    found = words(texts, BITS, sizes=(2, 3, 4), digits=False)
    count = len(found.text)
    if not count:
        return found.text, np.zeros((0, len(model.languages)))
    scores = found.sums(model.weights)[found.kind]
    first = np.flatnonzero(np.diff(found.text, prepend=-1))
    place = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    begins = place % SEQUENCE == 0
    sequence, at = np.cumsum(begins) - 1, place % SEQUENCE
    there = np.zeros((SEQUENCE, sequence[-1] + 1), bool)
    there[at, sequence] = True
    padded = np.zeros((*there.shape, len(model.languages)), np.float32)
    padded[at, sequence] = scores
    likely, _ = _forward_backward(padded, there, model.transitions.astype(np.float32))
    return found.text, likely[at, sequence]


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's language and its share of the words; ``und`` and 0 without a letter."""
    shares = np.zeros((len(texts), len(model.languages)))
    total = np.zeros(len(texts))
    for a, b in blocks(texts):
        text, likely = word_languages(model, texts[a:b])
        for k in range(shares.shape[1]):
            shares[a:b, k] += np.bincount(text, likely[:, k], b - a)
        total[a:b] += np.bincount(text, minlength=b - a)
    names = [model.languages[k] if n else UNKNOWN for k, n in zip(shares.argmax(axis=1), total)]
    return names, shares.max(axis=1, initial=0) / np.maximum(total, 1)


def fit(documents: DataFrame, per_language: int = 300, max_chars: int = 10_000, **options) -> LanguageModel:
    """Train on a bounded sample of ``documents`` (``doc_id, text, lang``) that have a ``lang``.

    At most ``per_language`` texts of each language are used, the lowest by hash
    of their id, all of at most ``max_chars`` characters.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= per_language)
    # The sample has at most per_language ids for each language.
    sample = usable.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select("doc_id", "lang", "text")
    sample = sample.toPandas().sort_values(["doc_id", "lang"])
    return train(sample["text"].tolist(), sample["lang"].tolist(), **options)


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score`` (0 to 1).

    ``score`` is the language's share of the words of ``text``. A text that is
    NULL or has no letter is ``und`` with score 0.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = predict(model, batch["__text"].to_pylist())
            columns = [*(batch[c] for c in keep), pa.array(names, pa.string()), pa.array(np.minimum(shares, 1.0))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score"])

    wanted = documents.select(*keep)
    schema = StructType(wanted.schema.fields).add("lang_pred", "string").add("score", "double")
    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(labelled, schema)
