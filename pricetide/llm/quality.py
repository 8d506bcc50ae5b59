"""Text quality scores from random-indexing word vectors and a small neural network.

Every word and every word shape (its pattern of letters, digits and signs) has
a fixed random index vector. A word's context vector is the mean of the index
vectors around it in the training texts. A document is the mean of its words'
context vectors and of their shapes' index vectors, with the strength of its
word mixture, which is high where few words repeat. Two dense layers turn that
into a score, and a temperature fitted on texts left out of the training makes
the scores probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns

WORDS, SHAPES, SIZE = 1 << 14, 1 << 10, 48
# The model is fitted on at most so many labelled texts, and so many words of them.
TRAINING_TEXTS, TRAINING_WORDS = 6_000, 6_000_000
REJECT_BELOW = 0.3

_random = np.random.default_rng(5)
_WORD_INDEX = _random.choice([-1.0, 0.0, 1.0], (WORDS, SIZE), p=[0.1, 0.8, 0.1]).astype(np.float32)
_SHAPE_INDEX = _random.normal(size=(SHAPES, SIZE)).astype(np.float32)
_RUNS = [(re.compile(r"[^\W\d_]+"), lambda m: "X" if len(m[0]) > 1 and m[0].isupper() else
          "Xx" if m[0][0].isupper() else "x"), (re.compile(r"\d+"), "9"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


class _Terms(dict):
    """Word -> its word number times SHAPES plus its shape's number; works out unknown words."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, by in _RUNS:
            shape = pattern.sub(by, shape)
        term = (xxhash.xxh3_64_intdigest(word.lower()) % WORDS) * SHAPES + xxhash.xxh3_64_intdigest(shape) % SHAPES
        if len(self) > 150_000:
            self.clear()
        self[word] = term
        return term


_terms = _Terms()


def terms_of(text: str | None) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(_terms.__getitem__, words), dtype=np.int32, count=len(words))


def context_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Mean index vector of the two words on either side, for every word number."""
    total, seen = np.zeros((WORDS, SIZE), dtype=np.float32), np.zeros(WORDS, dtype=np.float32)
    for terms in texts:
        word, shape = terms // SHAPES, terms % SHAPES
        index = _WORD_INDEX[word] + _SHAPE_INDEX[shape]
        for away in (1, 2):
            for here, there in ((slice(away, None), slice(None, -away)), (slice(None, -away), slice(away, None))):
                np.add.at(total, word[here], index[there])
                np.add.at(seen, word[here], 1)
    return total / np.maximum(seen, 1)[:, None]


def pooled(terms: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The document vector; zeros for a text without words."""
    if not len(terms):
        return np.zeros(2 * SIZE + 2, dtype=np.float32)
    word, shape = terms // SHAPES, terms % SHAPES
    mixture = _WORD_INDEX[word].mean(axis=0)
    return np.concatenate([context[word].mean(axis=0), _SHAPE_INDEX[shape].mean(axis=0),
                           [np.log(np.linalg.norm(mixture) + 0.01), np.log1p(len(terms))]]).astype(np.float32)


@dataclass
class Model:
    context: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of the two layers
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((x - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        x = np.stack([pooled(t, self.context) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit(texts: list[np.ndarray], labels: np.ndarray, hidden: int = 24, steps: int = 1500) -> Model:
    """Train on four of five texts; choose the stopping point and the temperature on the fifth."""
    random, y = np.random.default_rng(1), np.asarray(labels, dtype=np.float32)
    left_out = np.arange(len(y)) % 5 == 0
    context = context_vectors([t for t, out in zip(texts, left_out) if not out])
    x = np.stack([pooled(t, context) for t in texts]) if texts else np.zeros((0, 2 * SIZE + 2), dtype=np.float32)
    width = x.shape[1]
    layers = [random.normal(size=(width, hidden)) * np.sqrt(2 / width), np.zeros(hidden),
              random.normal(size=(hidden, 1)) * 0.1, np.zeros(1)]
    if len(np.unique(y[~left_out])) < 2:
        # One class or none: its smoothed share is all there is to learn.
        share = (y.sum() + 1) / (len(y) + 2)
        layers[2][:], layers[3][:] = 0, np.log(share / (1 - share))
        return Model(context, np.zeros(width), np.ones(width), layers, 1.0)
    model = Model(context, x[~left_out].mean(axis=0), x[~left_out].std(axis=0) + 1e-3, layers, 1.0)
    inputs, wanted = (x[~left_out] - model.mean) / model.spread, y[~left_out]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    best = np.inf, [p.copy() for p in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(wanted), 256)
        a = inputs[rows]
        h = np.maximum(a @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-(h @ layers[2] + layers[3])[:, 0])) - wanted[rows])[:, None] / len(rows)
        back = error @ layers[2].T * (h > 0)
        slopes = [a.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if step % 50 == 0 and (loss := _loss(model.logits(x[left_out]), y[left_out])) < best[0]:
            best = loss, [p.copy() for p in layers]
    model.layers = best[1]
    z = model.logits(x[left_out])
    model.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(z / t, y[left_out])))
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS,
                  words: int = TRAINING_WORDS) -> Model:
    """Fit on a random sample of at most `texts` labelled documents, cut off after `words` words.

    `labels` has doc_id and quality (0 or 1); other values and null ids are left
    out. Workers turn texts into numbers, so the texts stay where they are.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `texts` short rows at most
    numbers = with_python_columns(sample, "text", "terms binary", lambda: lambda rows: [
        [terms_of(t).tobytes() for t in rows]]).select("doc_id", "quality", "terms")
    found, marks, held = [], [], 0
    for row in numbers.orderBy(F.xxhash64("doc_id"), "doc_id", "terms").toLocalIterator():
        found.append(np.frombuffer(row.terms, dtype=np.int32))
        marks.append(row.quality)
        held += len(found[-1])
        if held > words or len(found) == 2 * texts:
            break
    return fit(found, np.array(marks))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with `score`, from 0 to 1. Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_python_columns(docs, "text", "score double", lambda: lambda texts: [
        shared.value.scores([terms_of(t) for t in texts]).astype(float).tolist()])


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learnt from; a fifth of all documents, by checksum of the id, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on labels that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, training_labels(spark.read.parquet(f"{base_dir}/labels.parquet")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
