"""Text quality from trusted positives and unlabelled web text.

Positive-unlabelled learning: a small network is trained to minimise the
non-negative unbiased risk, which needs good texts, unlabelled texts and the
share of good texts among them (the class prior), but no trusted bad texts.
The score depends on the text alone, through how its characters, words and
lines are made up.

Null and empty texts get the score of a text without characters.  Every row is
scored on its own, so repeated rows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most texts of each kind that a model is fitted on, taken in the order of an id hash.
FIT_ROWS = 8_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 24, 20, 512, 0.01, 1e-4
FEATURES = 128 + 10


def features(text: str | None) -> np.ndarray:
    """Shares of characters, repeated words, shouted words and repeated lines of a whole text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, np.float32)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    out[:128] = np.sqrt(counts[:128] / size)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(len(words), 1)
    distinct = len(set(words))
    letters = max(int(counts[65:91].sum() + counts[97:123].sum()), 1)
    marks = size - letters - int(counts[128:].sum() + counts[9:33].sum())
    out[128:] = (
        counts[128:].sum() / size,
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        counts[65:91].sum() / letters,
        max(marks, 0) / n / 4,
        min(size / n, 40) / 20,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(lines)) / np.log1p(n),
        np.log1p(n) / 10,
    )
    return out


@dataclass
class QualityModel:
    """Standardisation and weights of a network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        z = np.tanh(_with_one(np.clip((x - self.mean) / self.scale, -5, 5)) @ self.hidden)
        return _with_one(z) @ self.out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimises prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)).

    R+ and R- are mean logistic losses for the labels good and bad.  Where the
    bracket turns negative, the step goes up its slope instead, which keeps the
    network from learning the positives by heart.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -5, 5) for x in (positive, unlabelled))
    weights = [rng.normal(0, FEATURES ** -0.5, (p.shape[1] + 1, HIDDEN)), rng.normal(0, HIDDEN ** -0.5, HIDDEN + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(u))
        for at in range(0, len(u), BATCH):
            xu, xp = u[order[at:at + BATCH]], p[rng.integers(0, len(p), min(BATCH, len(p)))]
            x = _with_one(np.concatenate([xp, xu]))
            z = np.tanh(x @ weights[0])
            g = np.clip(_with_one(z) @ weights[1], -30, 30)
            good, n = 1 / (1 + np.exp(-g)), len(xp)
            bad_risk = np.logaddexp(0, g[n:]).mean() - prior * np.logaddexp(0, g[:n]).mean()
            slope = np.concatenate([-prior * good[:n] / n, good[n:] / len(xu)])
            if bad_risk >= 0:
                slope[:n] -= prior * (1 - good[:n]) / n
            else:
                slope = -slope
            grads = [x.T @ (np.outer(slope, weights[1][:-1]) * (1 - z * z)), _with_one(z).T @ slope]
            step += 1
            for k, (w, d) in enumerate(zip(weights, grads)):
                d = d + DECAY * w
                m, v = moments[k]
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(mean, scale, *weights)
    model.out[-1] -= _cut(np.sort(model.logits(unlabelled)), prior)
    return model


def _cut(logits: np.ndarray, prior: float) -> float:
    """Where to part sorted logits so that about ``prior`` of them lie above.

    The widest gap within two hundredths of that rank is taken, so texts that are
    alike fall on one side.
    """
    if len(logits) < 2:
        return 0.0
    rank, reach = round((1 - prior) * len(logits)), max(1, len(logits) // 50)
    lo, hi = max(rank - reach, 1), min(rank + reach, len(logits) - 1)
    if hi < lo:
        return 0.0
    k = lo + int(np.argmax(logits[lo:hi + 1] - logits[lo - 1:hi]))
    return float(logits[k - 1] + logits[k]) / 2


def _sampled_features(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the ``rows`` documents of ``ids`` with the smallest id hashes."""
    chosen = ids.select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(rows).select("doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py()).tobytes() for t in batch.column(0)],
                                                       pa.binary())], ["x"])

    # At most `rows` ids: a bounded broadcast.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    raw = [bytes(r[0]) for r in found.mapInArrow(extract, "x binary").collect()]
    return np.frombuffer(b"".join(raw), np.float32).reshape(-1, FEATURES)


def train_quality(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame | None = None,
                  fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fits a model on documents labelled good and a sample of unlabelled ones.

    ``labels`` has doc_id and quality (1: good; other values only count towards
    the class prior).  ``unlabelled`` (default: ``docs``) names the rows that may
    serve as web text.  Without any good text every document scores 1.
    """
    counts = labels.agg(F.count("quality"), F.count_if(F.col("quality") == 1)).first()
    positive = _sampled_features(docs, labels.where("quality = 1"), fit_rows)
    if not len(positive):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES + 1, 1)), np.array([0.0, 30.0]))
    web = _sampled_features(docs, docs if unlabelled is None else unlabelled, fit_rows)
    # The share of good texts among those that were judged, smoothed by one text of each kind.
    prior = (counts[1] + 1) / (counts[0] + 2)
    return fit_nnpu(positive, web if len(web) else positive, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) to every document; other columns pass through."""
    names = [c for c in docs.columns if c != "score"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names) + ", score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((batch.num_rows, FEATURES), np.float32)
            for k, text in enumerate(batch.column("text")):
                x[k] = features(text.as_py())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(x), pa.float64())],
                                             [*names, "score"])

    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(score, schema)
