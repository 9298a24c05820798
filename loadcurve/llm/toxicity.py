"""Toxicity of whole texts by averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt word shares most of its vector with the word it hides. A passage's
vector is the mean of its words; a linear softmax gives its probability, and a
text is as toxic as its worst passage, however long the text is. Embeddings
and softmax are trained together, each labelled text through the passage that
is worst at that moment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.subwords import Words, blocks, words, words_by_block

BITS = 17


@dataclass
class ToxicityModel:
    """What scoring needs: each table row's share of the logit, the passage length and the offset.

    The softmax is linear, so embedding times weight difference is one number
    per n-gram, and a passage's logit is the mean over its words.
    """

    logits: np.ndarray
    passage: int
    offset: float


def _passage_logits(word_logits: np.ndarray, text: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean logit of the passage that starts at each word, its last word + 1, and each text's first word.

    Passages stay inside their text; a start with fewer words after it has the text's last full passage.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    stop = np.repeat(np.append(first[1:], len(text)), np.diff(np.append(first, len(text))))
    begin = np.repeat(first, np.diff(np.append(first, len(text))))
    end = np.minimum(np.arange(len(text)) + passage, stop)
    start = np.maximum(end - passage, begin)
    running = np.concatenate([[0.0], np.cumsum(word_logits, dtype=np.float64)])
    return (running[end] - running[start]) / (end - start), end, first


def train(texts: list[str], toxic: np.ndarray, passage: int = 4, width: int = 4, steps: int = 120, rate: float = 300.0, decay: float = 5e-3, limit: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax by gradient steps with momentum, each of bounded length; ``toxic`` holds 0 or 1 for each text."""
    random = np.random.default_rng(seed)
    found = words_by_block(texts, BITS)
    toxic = np.asarray(toxic, float)
    if not len(found.text) or not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), passage, float(np.log(share / (1 - share))))
    embeddings = random.normal(0, 0.1, (1 << BITS, width))
    softmax = random.normal(0, 1, (width, 2))
    offset = np.array([0.0, -2.0])
    counts = found.counts()
    labels = toxic[np.unique(found.text)]
    weight = np.where(labels > 0, 0.5 * len(labels) / max(1, labels.sum()), 1.0)
    parameters = (embeddings, softmax, offset)
    momentum = [np.zeros_like(x) for x in parameters]
    for step in range(1, steps + 1):
        slope = softmax[:, 1] - softmax[:, 0]
        per_word = found.sums(embeddings @ slope) / counts
        logits, end, first = _passage_logits(per_word[found.kind], found.text, passage)
        worst = np.array([a + np.argmax(logits[a:b]) for a, b in zip(first, np.append(first[1:], len(logits)))])
        error = weight * (1 / (1 + np.exp(-np.clip(logits[worst] + offset[1] - offset[0], -60, 60))) - labels) / len(labels)
        stop = end[worst]
        size = np.minimum(passage, stop - first)
        token = np.repeat(stop - size, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        by_kind = np.bincount(found.kind[token], np.repeat(error / size, size), len(counts))
        used = np.flatnonzero(by_kind)
        rows = np.repeat(found.first[used], counts[used]) + np.arange(counts[used].sum()) - np.repeat(np.cumsum(counts[used]) - counts[used], counts[used])
        by_row = np.bincount(found.features[rows], np.repeat(by_kind[used] / counts[used], counts[used]), 1 << BITS)
        to_slope = by_row @ embeddings
        gradients = (np.outer(by_row, slope), np.stack([-to_slope, to_slope], axis=1), np.array([-error.sum(), error.sum()]))
        for value, mean, gradient, speed in zip(parameters, momentum, gradients, (rate, rate / 100, rate / 100)):
            mean *= 0.9
            mean -= speed * gradient / max(1.0, speed * np.sqrt((gradient**2).sum()) / limit)
            value += mean
            value *= 1 - decay
    logits = (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    return ToxicityModel(logits, passage, float(offset[1] - offset[0]))


def scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability of each text's worst passage; a text without words has the model's offset alone."""
    result = np.full(len(texts), model.offset)
    for a, b in blocks(texts):
        found: Words = words(texts[a:b], BITS)
        if len(found.text):
            per_word = found.sums(model.logits) / found.counts()
            logits, _, first = _passage_logits(per_word[found.kind], found.text, model.passage)
            result[a + found.text[first]] += np.maximum.reduceat(logits, first)
    return 1 / (1 + np.exp(-np.clip(result, -60, 60)))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 10_000, **options) -> ToxicityModel:
    """Train on a bounded sample of the labelled texts of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, others ignored). At most
    ``per_label`` texts of each label, the lowest by hash of their id, are used,
    and of these the ones of at most ``max_chars`` characters.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    chosen = None
    for label in (0, 1):
        few = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = few if chosen is None else chosen.unionAll(few)
    texts = documents.select("doc_id", "text").where((F.length("text") <= max_chars) & (F.length("text") > 0))
    # The sample has at most 2 * per_label ids.
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "toxic"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(), **options)


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; NULL and empty texts are scored too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(model, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
