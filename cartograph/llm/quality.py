"""Text quality from positive-unlabelled learning.

A small network is trained on trusted good texts and unlabelled web text alone.
Unlabelled text is a blend of good and bad, so the risk of calling bad text
good is the unlabelled risk less the share that the good texts explain, given
the class prior. That difference can't be negative; where a fit pushes it below
zero, the step goes the other way (the non-negative risk estimator). The prior
is the share of good texts among the labels or, where only good texts have
labels, estimated from the same two kinds of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.sources.tables import read_table

# Rows of each kind that training takes at most, chosen by a hash of doc_id. Scoring reads every row.
MAX_TRAINING_ROWS = 8_000
HIDDEN, STEPS, BATCH, LEARNING_RATE, DECAY, SEED = 16, 1500, 512, 0.01, 1e-4, 5
N_FEATURES = 256 + 8


def text_features(text: str | None) -> np.ndarray:
    """Shares of byte values and measures of shape and repetition over the whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, bytes_ = max(len(words), 1), max(len(raw), 1)
    shares = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / bytes_)
    lines = raw.split(b"\n")
    different = len(set(words))
    shape = [
        np.log1p(len(words)),
        len(raw) / n / 10,
        sum(map(eq, words, words[1:])) / n,  # words said twice in a row
        different / n,
        np.log1p(different) / np.log1p(n) if words else 1.0,
        len(set(lines)) / len(lines),
        sum(map(bytes.isalpha, words)) / n,
        sum(map(bytes.isupper, words)) / n,
    ]
    return np.concatenate([shares, shape]).astype(np.float32)


class Model:
    """One hidden layer over standardized features; `score` is the chance that a text is good.

    Without a prior it tells trusted texts from unlabelled ones instead.
    """

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None):
        rng = np.random.default_rng(SEED)
        both = np.concatenate([good, unlabelled])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 0.01
        good, unlabelled = self._standard(good), self._standard(unlabelled)
        self.weights = [rng.normal(0, 0.05, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.array(np.log(prior / (1 - prior)) if prior else 0.0)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            p, u = (rows[rng.integers(0, len(rows), BATCH)] for rows in (good, unlabelled))
            gradient = self._gradient(p, u, prior)
            for i, g in enumerate(gradient):  # Adam
                g = g + DECAY * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(self._standard(features))[1])

    def _standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.weights
        hidden = np.tanh(x @ w + b)
        return hidden, hidden @ v + c

    def _gradient(self, p: np.ndarray, u: np.ndarray, prior: float | None) -> list[np.ndarray]:
        (hidden_p, out_p), (hidden_u, out_u) = self._forward(p), self._forward(u)
        good_p, good_u = _sigmoid(out_p), _sigmoid(out_u)
        if prior is None:
            return self._back(((p, hidden_p, (good_p - 1) / 2), (u, hidden_u, good_u / 2)))
        # Logistic loss: calling x bad costs log(1 + e^out), calling it good log(1 + e^-out).
        bad_risk = np.logaddexp(0, out_u).mean() - prior * np.logaddexp(0, out_p).mean()
        if bad_risk >= 0:
            slope_p, slope_u = prior * (good_p - 1) - prior * good_p, good_u
        else:
            slope_p, slope_u = prior * good_p, -good_u
        return self._back(((p, hidden_p, slope_p), (u, hidden_u, slope_u)))

    def _back(self, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The gradient of the weights from the mean slope of the output over each kind of rows."""
        total = [np.zeros_like(w) for w in self.weights]
        for x, hidden, slope in parts:
            slope = slope / len(x)
            back = slope[:, None] * self.weights[2] * (1 - hidden**2)
            for part, g in zip(total, (x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum()), strict=True):
                part += g
        return total


class Untrained:
    """Without trusted texts nothing is known, so every text gets the benefit of the doubt."""

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), 0.5)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    A model that tells the two kinds apart is fitted to half of each. Where it is
    surest, nearly all unlabelled texts are good, so there the shares that both
    kinds have on the other halves differ by the prior. The cut is the one at
    which an upper bound of that ratio, for so few texts, is least.
    """
    model = Model(good[::2], unlabelled[::2], None)
    sure, other = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    of_good = 1 - np.arange(len(sure)) / len(sure)
    of_other = 1 - np.searchsorted(other, sure) / len(other)
    spread = sum(np.sqrt(np.log(40) / 2 / len(x)) for x in (sure, other))
    best = np.argmin((of_other + spread) / of_good)
    return float(np.clip(of_other[best] / of_good[best], 0.05, 0.95))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame) -> Model | Untrained:
    """Fit on texts labelled good and on unlabelled text of the same tables.

    Only features of a bounded sample reach the driver. Labels of held-out
    documents, null labels and labels without a document play no part. With
    fewer than two texts labelled good every text gets a score of 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    n_good, n_all = usable.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    trusted = usable.where("quality = 1").select("doc_id").distinct()
    other = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    good = _features(docs.select("doc_id", "text").join(_sample(trusted, n_good), "doc_id", "left_semi"))
    if len(good) < 2:
        return Untrained()
    unlabelled = _features(_sample(other, other.count()))
    prior = min(max(n_good / n_all, 0.05), 0.95) if n_good < n_all else estimate_prior(good, unlabelled)
    return Model(good, unlabelled, prior)


def score_quality(docs: DataFrame, model: Model | Untrained) -> DataFrame:
    """(doc_id, score) of each row, from its whole text only; null and empty texts get a score too."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column("text")]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.score(features).astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns; each row is judged by its own text."""
    model = train(docs, labels)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column("text")]).reshape(-1, N_FEATURES)
            yield batch.filter(pa.array(model.score(features) >= 0.5))

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier trained on the labels that aren't held out."""
    docs = read_table(spark, root, "documents")
    scores = score_quality(docs, train(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _sample(rows: DataFrame, count: int) -> DataFrame:
    """About MAX_TRAINING_ROWS rows by a hash of their id, or all if there are fewer."""
    share = MAX_TRAINING_ROWS / max(count, 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _features(docs: DataFrame) -> np.ndarray:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(values, pa.binary())], ["doc_id", "features"])

    table = docs.mapInArrow(compute, "doc_id long, features binary").toArrow().sort_by([("doc_id", "ascending"), ("features", "ascending")])
    return np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, N_FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))
