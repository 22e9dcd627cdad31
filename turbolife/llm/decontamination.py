"""Benchmark decontamination: find documents that contain test items.

The test items form a BM25 inverted index whose terms are pairs of
neighbouring words.  Every training document is read in overlapping passages,
long enough to hold any item whole, and each passage queries the index with
block-max WAND.  Scores are shares of the score that the item itself would get,
so one threshold serves all items.  Every item above it is then looked for in stretches
twice its own length, so other items have no say in it: one of them must reach the
threshold, and hold enough of its question and of its answer.  An answer
of one word must follow the question's last word or stand close to the question.

Null and empty documents and items match nothing; items of one word have no
pair and are left out.  Rows are handled singly, so repeated ids give one row
per document and item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Score, as a share of the item's own, from which a passage is compared in full.
MIN_SCORE = 0.5
# Shares of the question's and the answer's word pairs that must occur in the passage.
MIN_QUESTION, MIN_ANSWER = 0.6, 0.6
# Words that may lie between a question and an answer of one word.
NEAR_WORDS = 12
# Items indexed and broadcast at a time; larger benchmarks take several passes.
INDEX_ITEMS = 20_000
BLOCK = 32
K1, B = 1.2, 0.75

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text: ASCII letters and digits, and everything beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item in one text: the answer is its last sentence."""
    cut = [m.end() for m in re.finditer(r"[.?!:]\s+", text.strip())]
    return (text[:cut[-1]], text[cut[-1]:]) if cut else (text, "")


def word_near_question(words: list[bytes], word: bytes, question: set[tuple[bytes, bytes]], length: int,
                       min_question: float) -> bool:
    """Whether ``word`` stands close before or after the question, and not as a part of it.

    ``question`` has the word pairs of a question of ``length`` words.
    """
    reach = length + NEAR_WORDS
    for at in (k for k, w in enumerate(words) if w == word):
        if question.isdisjoint(_pairs(words[max(at - 1, 0):at + 2])):
            sides = _pairs(words[max(at - reach, 0):at]), _pairs(words[at + 1:at + 1 + reach])
            if max(len(question & side) for side in sides) >= min_question * len(question):
                return True
    return False


class Totals(NamedTuple):
    """Facts of a whole benchmark that scores and passages depend on."""

    items: int
    mean: float
    longest: int
    # Word pair: number of items that hold it.
    spread: dict[tuple[bytes, bytes], int]


class ItemIndex:
    """BM25 postings of the items, in blocks with their largest impact.

    ``totals`` are those of the whole benchmark when ``items`` are a part of it.
    """

    def __init__(self, items: list[tuple[int, str, str]], totals: Totals | None = None):
        self.items, self.single, self.impacts, lists = [], [], [], []
        for name, question, answer in items:
            question, answer = words_of(question), words_of(answer)
            terms = Counter(zip(question + answer, (question + answer)[1:]))
            if terms:
                self.items.append((name, _pairs(question), _pairs(answer), len(question) + len(answer)))
                # For answers of one word: the word, and the pair that joins it to the question.
                self.single.append((answer[0], (question[-1], answer[0])) if len(answer) == 1 else None)
                lists.append(terms)
        count, mean, self.longest, spread = totals or Totals(
            len(lists), sum(item[3] for item in self.items) / max(len(lists), 1),
            max((item[3] for item in self.items), default=0), Counter(t for terms in lists for t in terms))
        postings: dict[tuple[bytes, bytes], list[tuple[int, float]]] = {}
        for i, terms in enumerate(lists):
            length = K1 * (1 - B + B * self.items[i][3] / mean)
            impact = {t: np.log1p((count - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1) / (n + length)
                      for t, n in terms.items()}
            whole = sum(impact.values())
            self.impacts.append({t: x / whole for t, x in impact.items()})
            for t, x in self.impacts[i].items():
                postings.setdefault(t, []).append((i, x))
        # Term: (items, impacts, largest impact, last item and largest impact of each block).
        self.terms = {t: ([i for i, _ in p], [x for _, x in p], max(x for _, x in p),
                          [(p[min(k + BLOCK, len(p)) - 1][0], max(x for _, x in p[k:k + BLOCK]))
                           for k in range(0, len(p), BLOCK)]) for t, p in postings.items()}
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for t in self.terms for w in t}))}
        keys = sorted((self.vocabulary[a] * len(self.vocabulary) + self.vocabulary[b], (a, b)) for a, b in self.terms)
        self.keys = np.array([k for k, _ in keys] or [-1], np.int64)
        self.by_key = [t for _, t in keys]
        self.bounds = np.array([self.terms[t][2] for t in self.by_key] or [0.0])

    def search(self, terms: list[tuple[bytes, bytes]], threshold: float) -> list[tuple[int, float]]:
        """Every item whose score reaches ``threshold``, by block-max WAND."""
        cursors = [[self.terms[t], 0] for t in terms]
        found = []
        while cursors := sorted((c for c in cursors if c[1] < len(c[0][0])), key=lambda c: c[0][0][c[1]]):
            bound, pivot = 0.0, None
            for k, (term, _) in enumerate(cursors):
                bound += term[2]
                if bound >= threshold - 1e-12:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0][0][cursors[pivot][1]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0][0][cursors[pivot + 1][1]] == item:
                pivot += 1
            head = cursors[:pivot + 1]
            blocks = [next(b for b in term[3][at // BLOCK:] if b[0] >= item) if term[0][-1] >= item else (item, 0.0)
                      for term, at in head]
            if sum(b[1] for b in blocks) < threshold - 1e-12:
                # No item up to the nearest end of these blocks can reach the threshold.
                beyond = min(b[0] for b in blocks) + 1
                if pivot + 1 < len(cursors):
                    beyond = min(beyond, cursors[pivot + 1][0][0][cursors[pivot + 1][1]])
                target = max(beyond, item + 1)
            elif cursors[0][0][0][cursors[0][1]] == item:
                score = sum(term[1][at] for term, at in head)
                if score >= threshold - 1e-12:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for c in head:
                items, at = c[0][0], c[1]
                while at < len(items) and items[at] < target:
                    at += 1
                c[1] = at
        return found

    def matches(self, text: str | None, min_score: float, min_question: float,
                min_answer: float) -> dict[int, tuple[float, float, float]]:
        """{item: (score, question overlap, answer overlap)} of the items that a text contains."""
        words = words_of(text)
        if len(words) < 2 or not self.items:
            return {}
        none = -1 - len(self.vocabulary) ** 2
        ids = np.fromiter((self.vocabulary.get(w, none) for w in words), np.int64, len(words))
        pairs = ids[:-1] * len(self.vocabulary) + ids[1:]
        row = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[row] == pairs)
        if not len(at):
            return {}
        row, step = row[at], self.longest
        bound = np.concatenate([[0.0], np.cumsum(self.bounds[row])])
        # Passages of three steps hold every stretch of two item lengths whole.
        starts = np.unique(np.maximum(at // step - np.arange(3)[:, None], 0)) * step
        lo, hi = np.searchsorted(at, starts), np.searchsorted(at, starts + 3 * step)
        best: dict[int, tuple[float, float, float]] = {}
        # A passage whose terms cannot reach the threshold together needs no search.
        for a, b in zip(*(x[bound[hi] - bound[lo] >= min_score - 1e-9] for x in (lo, hi))):
            terms = [self.by_key[r] for r in np.unique(row[a:b])]
            for item, _ in self.search(terms, min_score):
                name = self.items[item][0]
                for found in self._stretches(item, words, at[a:b], row[a:b], min_score, min_question):
                    if found[1] >= min_question and found[2] >= min_answer and found > best.get(name, (0.0, 0.0, 0.0)):
                        best[name] = found
        return best

    def _stretches(self, item: int, words: list[bytes], at: np.ndarray, row: np.ndarray, min_score: float,
                   min_question: float) -> Iterator[tuple[float, float, float]]:
        """(score, question overlap, answer overlap) of stretches of twice an item's length that
        reach ``min_score``; its terms are looked up among those at the places ``at``."""
        _, question, answer, length = self.items[item]
        impacts = self.impacts[item]
        hits = [(p, self.by_key[r]) for p, r in zip(at.tolist(), row.tolist()) if self.by_key[r] in impacts]
        stretches: dict[int, set[tuple[bytes, bytes]]] = {}
        for p, term in hits:
            for k in {p // length, max(p // length - 1, 0)}:
                stretches.setdefault(k, set()).add(term)
        for k, held in stretches.items():
            score = sum(impacts[t] for t in held)
            if score >= min_score - 1e-12:
                r = len(answer & held) / len(answer) if answer else 1.0
                if self.single[item]:
                    word, joint = self.single[item]
                    reach = length + NEAR_WORDS
                    near = words[max(k * length - reach, 0):(k + 2) * length + reach]
                    r = float(joint in held - question or word_near_question(near, word, question, length - 1, min_question))
                yield score, len(question & held) / len(question) if question else 1.0, r


def _parts(texts: tuple[str | None, ...]) -> tuple[str, str]:
    """Question and answer from a row's question and answer, or from its one text."""
    return (texts[0] or "", texts[1] or "") if len(texts) == 2 else split_item(texts[0] or "")


def _benchmark_terms(items: DataFrame) -> DataFrame:
    """For each item of two words or more: a row with its length, and one for each of its word pairs."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, *texts, part in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w for text in _parts(texts) for w in words_of(text)]
                if len(words) > 1:
                    rows += [(part, len(words), None), *((part, None, b" ".join(pair)) for pair in _pairs(words))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                    ["part", "length", "pair"])

    return items.mapInArrow(terms, "part bigint, length bigint, pair binary")


def find_contamination(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
                       min_question: float = MIN_QUESTION, min_answer: float = MIN_ANSWER) -> DataFrame:
    """Documents that contain items: doc_id, item_id, score, question_overlap, answer_overlap.

    ``items`` has item_id and text, or question and answer in place of text.  Its
    index is broadcast in blocks of ``INDEX_ITEMS`` items, all scored by the totals of the
    whole benchmark; documents are scanned where they lie, without a shuffle.
    """
    spark = docs.sparkSession
    split = "question" in items.columns and "answer" in items.columns
    items = items.select("item_id", *(["question", "answer"] if split else ["text"])).where("item_id is not null")
    passes = -(-items.count() // INDEX_ITEMS) or 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(passes)))
    if passes > 1:
        terms = _benchmark_terms(items)
        count, mean, longest = terms.where("length is not null").agg(
            F.count("*"), F.coalesce(F.avg("length"), F.lit(0.0)), F.coalesce(F.max("length"), F.lit(0))).first()
        spread = (terms.where("pair is not null").groupBy("pair")
                  .agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).persist())
    results, totals = None, None
    for k in range(passes):
        own = items.where(F.col("part") == k).drop("part").orderBy("item_id").collect()
        if passes > 1:
            held = spread.where(F.array_contains("parts", F.lit(k).cast("bigint"))).select("pair", "n").collect()
            totals = Totals(count, mean, longest, {tuple(bytes(r.pair).split(b" ")): r.n for r in held})
        index = spark.sparkContext.broadcast(ItemIndex([(r[0], *_parts(r[1:])) for r in own], totals))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(name, item, *found) for name, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, found in index.value.matches(text.as_py(), min_score, min_question, min_answer).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

        found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            scan, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")
        results = found if results is None else results.unionByName(found)
    if passes > 1:
        spread.unpersist()
    return results


_NAMES = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
_TYPES = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
