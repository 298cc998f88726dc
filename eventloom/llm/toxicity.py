"""A toxicity classifier over pieces of words.

Every run of three to six characters inside a word, with the word's edges marked, has a small vector. A text is the mean
of the vectors of all its pieces, and a linear softmax over that mean gives the probability of a toxic text. Vectors and
softmax are learnt together, so a misspelt or inflected insult that no training text holds still
scores by the pieces it shares with known ones.

Vectors are filed under a hash of their piece. As the model is linear from the vectors on, each
bucket comes down to one number after training, and scoring a text is one look-up for each piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_LENGTHS = range(3, 7)
BUCKET_BITS = 18
#: Every mean also counts so many pieces without weight, so that a few odd words don't decide over a short text.
BLANK_PIECES = 500
#: Labelled texts of each kind that the model is learnt from at most, picked by a hash of their ids.
TRAINING_ROWS = 3_000
#: Pieces of a training text that are learnt from at most, taken at equal distances over the whole text.
TRAINING_PIECES = 4_096
#: Pieces of fewer training texts than this get no vector and weigh nothing.
FEWEST_TEXTS = 12
#: Words whose pieces are looked up at a time; bounds the memory that a very long text takes.
WORDS_AT_ONCE = 1 << 16
DIMENSIONS = 8
STEPS = 1_100
BATCH = 64
VECTOR_RATE, SOFTMAX_RATE, MOMENTUM, DECAY = 1.0, 0.01, 0.9, 0.002


def pieces(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all pieces of a text, as arrays of bounded size; none for a text without words."""
    words = (text or "").lower().split()
    for first in range(0, len(words), WORDS_AT_ONCE):
        padded = f" {' '.join(words[first:first + WORDS_AT_ONCE])} "
        characters = np.frombuffer(padded.encode("utf-32-le", "replace"), np.uint32)
        space = characters == ord(" ")
        hashes, across_words, found = characters, np.zeros(len(characters), bool), []
        for length in range(2, min(PIECE_LENGTHS.stop, len(characters) + 1)):
            hashes = hashes[:-1] * np.uint32(0x01000193) ^ characters[length - 1:]
            across_words = across_words[:-1] | (space[length - 2:-1] if length > 2 else False)
            if length in PIECE_LENGTHS:
                found.append(hashes[~across_words])
        every = np.concatenate(found)
        yield (every ^ every >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)


def training_pieces(text: str | None) -> bytes:
    """At most ``TRAINING_PIECES`` buckets of a text, spread evenly over it."""
    every = np.concatenate([np.empty(0, np.uint32), *pieces(text)])
    if len(every) > TRAINING_PIECES:
        every = every[np.linspace(0, len(every) - 1, TRAINING_PIECES).astype(np.int64)]
    return every.tobytes()


@dataclass(frozen=True)
class ToxicityModel:
    """What a piece of each bucket adds to the log odds of a toxic text."""

    weights: np.ndarray
    intercept: float
    #: The log odds of a text without words: those of any labelled text.
    without_words: float

    def log_odds(self, text: str | None) -> float:
        total, count = 0.0, 0
        for found in pieces(text):
            total += float(self.weights[found].sum(dtype=np.float64))
            count += len(found)
        return self.intercept + total / (count + BLANK_PIECES) if count else self.without_words

    def score(self, text: Column) -> Column:
        """The probability of a toxic text, from 0 to 1; a null text counts as empty."""
        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            odds = np.array([self.log_odds(t.as_py()) for t in texts], np.float64)
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))), pa.float64())

        return scored(text)


def percentages(found: bytes, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The known pieces of a text by number, each once, and how much of the text's mean they make up."""
    every = np.frombuffer(found, np.uint32)
    known = numbers[every]
    distinct, count = np.unique(known[known >= 0], return_counts=True)
    return distinct, (100 * count / (len(every) + BLANK_PIECES)).astype(np.float32)


def fit(texts: list[bytes], toxic: list[bool]) -> tuple[np.ndarray, float]:
    """Weights by bucket and the intercept, learnt from the ``training_pieces`` of texts and their labels."""
    texts_with = np.zeros(1 << BUCKET_BITS, np.int64)
    for found in texts:
        texts_with[np.unique(np.frombuffer(found, np.uint32))] += 1
    known = np.flatnonzero(texts_with >= FEWEST_TEXTS)
    numbers = np.full(1 << BUCKET_BITS, -1, np.int32)
    numbers[known] = np.arange(len(known))
    bags = [percentages(found, numbers) for found in texts]
    labels = np.eye(2, dtype=np.float32)[np.array(toxic, np.int64)]
    balance = (labels @ (1 / (2 * labels.mean(axis=0) + np.float32(1e-6))))[:, None]

    random = np.random.default_rng(1)
    vectors = np.zeros((len(known), DIMENSIONS), np.float32)
    softmax = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    learnt = [(p, np.zeros_like(p), rate) for p, rate in ((vectors, VECTOR_RATE), (softmax, SOFTMAX_RATE), (bias, SOFTMAX_RATE))]
    epochs = -(-STEPS * BATCH // len(texts))
    for epoch in range(epochs):
        pace = 1 - epoch / epochs
        order = random.permutation(len(texts))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            shares = np.zeros((len(rows), len(known)), np.float32)
            for k, r in enumerate(rows):
                shares[k, bags[r][0]] = bags[r][1]
            means = shares @ vectors
            scores = means @ softmax + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (chances / chances.sum(axis=1, keepdims=True) - labels[rows]) * balance[rows] / len(rows)
            for (p, speed, rate), slope in zip(learnt, (shares.T @ (error @ softmax.T), means.T @ error, error.sum(axis=0))):
                speed *= MOMENTUM
                speed -= pace * rate * slope
                p += speed
            vectors *= 1 - DECAY
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = 100 * vectors @ (softmax[:, 1] - softmax[:, 0])
    return weights, float(bias[1] - bias[0])


def trained_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts of at most ``rows`` toxic and ``rows`` clean labelled documents, in one task.

    Null labels are ignored; an id with several labels gets the more frequent one, toxic if tied. Equal texts of
    a kind are learnt once. Without labels of both kinds every text scores the share of toxic labels, or 0.5 without any.
    """
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("is_toxic"))
             .where("is_toxic IS NOT NULL").select("doc_id", "is_toxic"))
    counts = dict(known.groupBy("is_toxic").count().collect())
    share = (counts.get(True, 0) + 0.01) / (sum(counts.values()) + 0.02)
    prior = math.log(share / (1 - share))
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior, prior)

    @F.arrow_udf("binary")
    def taken(texts: pa.Array) -> pa.Array:
        return pa.array([training_pieces(t.as_py()) for t in texts], pa.binary())

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, texts = [], []
        for batch in batches:
            toxic += batch.column(0).to_pylist()
            texts += batch.column(1).to_pylist()
        if texts:
            weights, intercept = fit(texts, toxic)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([intercept])], ["weights", "intercept"])

    order = (F.xxhash64("doc_id"), "doc_id")
    picked = known.where("is_toxic").orderBy(*order).limit(rows).union(known.where("NOT is_toxic").orderBy(*order).limit(rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("is_toxic", taken("text").alias("pieces"))
    model = texts.distinct().coalesce(1).mapInArrow(fitted, "weights binary, intercept double").first()
    if not model:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior, prior)
    return ToxicityModel(np.frombuffer(model["weights"], np.float32), model["intercept"], prior)


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents``, repeated rows and rows without an id included."""
    return documents.select("doc_id", model.score(F.col("text")).alias("score"))
