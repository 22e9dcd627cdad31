"""Toxic texts, found by a linear classifier over character n-grams.

A text is described by which character n-grams its words hold.  Each n-gram is
scaled by its naive Bayes log-count ratio (how much more often toxic texts hold it
than others do), and a logistic regression weighs the scaled n-grams.  N-grams whose
ratio could be chance are left out, so a few labelled texts suffice.

Words are runs of letters: case, and digits and punctuation around a word, don't
matter.  Every text is read whole.  Null and empty texts hold no n-gram and get the
score of the intercept alone.  Every row is scored on its own, so repeated rows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbolife.session import fresh_folder

# Most texts of each class that a model is fitted on, taken in the order of an id hash.
FIT_ROWS = 4_000
# Lengths of the n-grams, counting the marks at both ends of a word, and the slots they are hashed to.
SIZES = (4, 6, 8)
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# Standard errors that a log-count ratio must differ from zero.
MIN_EVIDENCE = 3.0
EPOCHS, BATCH, RATE, DECAY = 20, 256, 0.02, 1e-3
# Characters looked at together.
WINDOW = 1 << 20

# Letters and marks of any script; what lies beyond the table counts as a letter.
_LETTER = np.array([chr(c).isalpha() or 0x300 <= c < 0x370 for c in range(0x3000)] + [True])


def _windows(texts: list[str | None]) -> Iterator[tuple[str, list[int], list[int]]]:
    """(characters, where each text begins in them, its number); longer texts span several windows."""
    parts, starts, owners, size = [], [], [], 0
    for k, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        # N-grams across a seam lie whole in the window after it.
        for at in range(0, len(text), WINDOW - max(SIZES)):
            part = text[at:at + WINDOW]
            if size + len(part) > WINDOW and parts:
                yield "".join(parts), starts, owners
                parts, starts, owners, size = [], [], [], 0
            parts.append(part)
            starts.append(size)
            owners.append(k)
            size += len(part)
    if parts:
        yield "".join(parts), starts, owners


def held_slots(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every distinct n-gram of each whole text, in order.

    With ``wanted`` (a boolean for every slot), other slots are left out.
    """
    found = [np.zeros(0, np.int64)]
    for text, starts, owners in _windows(texts):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        letter = _LETTER[np.minimum(codes, len(_LETTER) - 1)]
        codes[~letter] = 1
        gaps = np.concatenate([[0], np.cumsum(~letter, dtype=np.int32)])
        rolled = codes
        for n in range(2, min(max(SIZES), len(codes)) + 1):
            rolled = rolled[:-1] * np.uint64(1_000_003) + codes[n - 1:]
            if n in SIZES:
                # Only the first and the last character may be something else than a letter.
                at = np.flatnonzero(gaps[n - 1:n - 1 + len(rolled)] == gaps[1:1 + len(rolled)])
                slots = ((rolled[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                if wanted is not None:
                    hit = wanted[slots]
                    at, slots = at[hit], slots[hit]
                owner = np.array(owners)[np.searchsorted(starts, at, "right") - 1]
                found.append(np.unique(owner * SLOTS + slots))
    both = np.unique(np.concatenate(found))
    return both >> SLOT_BITS, both & (SLOTS - 1)


@dataclass
class ToxicityModel:
    """The slots that count, their weights (ratio times coefficient), and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        table = np.zeros(SLOTS, np.float64)
        table[self.slots] = self.weights
        text, slot = held_slots(texts, table != 0)
        logit = self.intercept + np.bincount(text, weights=table[slot], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_scaled(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, share: float,
               seed: int = 0) -> tuple[np.ndarray, float]:
    """Logistic regression of ``toxic`` on n-grams scaled by their ratios: (weights, intercept).

    ``rows`` has the n-grams of each text as places in ``ratios``.  ``share`` is the share of
    toxic texts to expect, where ``rows`` holds another.
    """
    rng, lengths = np.random.default_rng(seed), np.fromiter(map(len, rows), np.int64, len(rows))
    weights, square = np.zeros(len(ratios)), np.full(len(ratios), 1e-8)
    bias, bias_square = 0.0, 1e-8
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            own = order[at:at + BATCH]
            slots = np.concatenate([rows[i] for i in own])
            text = np.repeat(np.arange(len(own)), lengths[own])
            logit = bias + np.bincount(text, weights=(weights * ratios)[slots], minlength=len(own))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[own]) / len(own)
            slope = np.bincount(slots, weights=error[text], minlength=len(ratios)) * ratios + DECAY * weights
            square += slope * slope
            weights -= RATE * slope / np.sqrt(square)
            bias_square += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_square)
    fitted = toxic.mean()
    return weights * ratios, float(bias + np.log(share / (1 - share)) - np.log(fitted / (1 - fitted)))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of this task hold each slot."""
    held = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        toxic = np.asarray(batch.column("toxic")).astype(bool)
        text, slot = held_slots(batch.column("text").to_pylist())
        for side in (0, 1):
            held[side] += np.bincount(slot[toxic[text] == bool(side)], minlength=SLOTS)
    some = np.flatnonzero(held.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, held[1][some], held[0][some])],
                                     ["slot", "toxic", "other"])


def train_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fits a model on texts labelled toxic (1) or not (0); other labels are ignored.

    At most ``fit_rows`` texts of each class are read.  Where one class is missing, every
    text scores 0 (no toxic ones) or 1.
    """
    spark = docs.sparkSession
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sides = {side: labels.where(F.col("toxic") == side).select("doc_id", F.lit(side).alias("toxic"),
                                                               F.xxhash64("doc_id").alias("h"))
             .orderBy("h", "doc_id").limit(fit_rows).drop("h") for side in (1, 0)}
    folder = fresh_folder(spark, "labelled-texts")
    # At most twice fit_rows ids: a bounded broadcast.
    (docs.select("doc_id", "text").join(F.broadcast(sides[1].unionByName(sides[0])), "doc_id")
     .select("text", "toxic").repartition(16).write.parquet(folder))
    sample = spark.read.parquet(folder)
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if 1 in sizes else -30.0)
    a, b = F.col("toxic") + 1, F.col("other") + 1
    ratio = F.log(a / (sizes[1] + 2)) - F.log(b / (sizes[0] + 2))
    # At most one row for each slot, whatever the texts.
    kept = (sample.mapInArrow(_count_slots, "slot bigint, toxic bigint, other bigint")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .select("slot", ratio.alias("ratio")).where(F.abs("ratio") >= MIN_EVIDENCE * F.sqrt(1 / a + 1 / b))
            .orderBy("slot").collect())
    slots, ratios = np.array([r.slot for r in kept], np.int64), np.array([r.ratio for r in kept])
    wanted = np.zeros(SLOTS, bool)
    wanted[slots] = True

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, slot = held_slots(batch.column("text").to_pylist(), wanted)
            cuts = np.searchsorted(text, np.arange(1, batch.num_rows))
            own = [np.searchsorted(slots, s).astype("<i4").tobytes() for s in np.split(slot, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], ["toxic", "held"])

    rows = sample.mapInArrow(pick, "toxic int, held binary").collect()
    share = labels.agg(F.avg("toxic")).first()[0]
    weights, intercept = fit_scaled([np.frombuffer(bytes(r.held), "<i4") for r in rows],
                                    np.array([r.toxic == 1 for r in rows]), ratios, share)
    return ToxicityModel(slots, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: toxic likelier) to every document; other columns pass through."""
    names = [c for c in docs.columns if c != "score"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names) + ", score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.scores(batch.column("text").to_pylist()), pa.float64())],
                [*names, "score"])

    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(score, schema)
