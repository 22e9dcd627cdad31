"""Phrases whose words occur together far more often than chance would have it.

Every word of a text starts a suffix, and phrases are the beginnings of suffixes.  A
first pass counts neighbouring words, so that suffixes can end where no frequent phrase
goes on.  The suffixes are then routed by their two leading words, and each task sorts
its own with a three-way quicksort, one word deeper at a time: the size of the part that
equals the pivot is the count of a phrase, and parts too small to hold a frequent one
are abandoned.  Leading words with more suffixes than a task should hold are counted by
plain aggregation instead, with the same result.

Words are never compared across languages or punctuation.  Null and empty texts have no
words; rows are counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turbolife.session import fresh_folder, join_small

DEPTH, MIN_COUNT = 5, 100
# Bytes of text read at a time, up to the next mark that ends a piece.
SLICE_BYTES = 1 << 20
# Suffixes sorted together, and suffixes of the same two leading words that one task may hold.
SORT_ROWS, CROWDED_ROWS = 2_000_000, 1_000_000
# Word pairs are counted by a hash of 30 bits; the frequent ones are sent out as one bit each.
PAIR_BITS = 30
FILTER_WORDS = 1 << 20

_SPACES, _ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(_SPACES)], _CLASS[list(_ENDS)] = 1, 2
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a stretch of text, one space apart in ``raw``."""

    def __init__(self, text: np.ndarray):
        kind = _CLASS[text]
        word = kind == 0
        starts = word & np.concatenate([[True], ~word[:-1]])
        # A space is put where a word ends, other separators go.
        ends = ~word & np.concatenate([[False], word[:-1]])
        stops = np.cumsum(kind == 2, dtype=np.int32)
        raw = _LOWER[text]
        raw[ends] = 32
        kept = word | ends
        self.raw = raw[kept]
        place = np.cumsum(kept) - 1
        self.starts = place[starts]
        self.ends = place[ends] if len(text) and not word[-1] else np.append(place[ends], len(self.raw))
        piece = stops[starts]
        # Whether the next word belongs to the same piece.
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(piece)]

    def pair_keys(self, language: str) -> np.ndarray:
        """A hash of each word, its successor and the language."""
        n = len(self.raw)
        longest = max(n, SLICE_BYTES)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.raw + np.uint64(1)) * _powers(_BASE, longest)[:n], out=sums[1:])
        own = (sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, longest)[self.starts]
        own = (own ^ (own >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        seed = np.uint64(int.from_bytes(language.encode()[:7], "little"))
        both = (own ^ (own >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) + np.append(own[1:], own[:1])[:len(own)] + seed
        both = (both ^ (both >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return (both >> np.uint64(64 - PAIR_BITS)).astype(np.int64)

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from ``first`` to ``last``, each phrase one string."""
        begin, sizes = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(begin - offsets[:-1], sizes) + np.arange(offsets[-1])
        return pa.Array.from_buffers(pa.large_string(), len(first), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.raw[where])])


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """(language, words) of whole texts, cut only where a piece ends."""
    texts, languages = batch.column("text"), batch.column("lang")
    for language in pc.unique(languages).to_pylist():
        own = pc.fill_null(texts.filter(pc.equal(languages, language)), "").cast(pa.large_string())
        if not len(own):
            continue
        # Each text ends a piece.
        ended = pc.binary_join_element_wise(own, *[pa.scalar(x, pa.large_string()) for x in ("", "\n")])
        raw = np.frombuffer(ended.buffers()[2], np.uint8)[:np.frombuffer(ended.buffers()[1], np.int64)[len(ended)]]
        at = 0
        while at < len(raw):
            end = _end_of_slice(raw, at)
            yield language, Words(raw[at:end])
            at = end


def _end_of_slice(raw: np.ndarray, at: int) -> int:
    """The last end of a piece within ``SLICE_BYTES`` from ``at``, or the next one beyond."""
    for end in range(at + SLICE_BYTES, len(raw), SLICE_BYTES):
        marks = np.flatnonzero(_CLASS[raw[end - SLICE_BYTES:end]] == 2)
        if len(marks):
            return end - SLICE_BYTES + int(marks[-1]) + 1
    return len(raw)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, words in _stretches(batch):
            keys, counts = np.unique(words.pair_keys(language)[words.joined], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(counts)], ["pair", "n"])


def _frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each pair hash: set where pairs of that hash are frequent together.

    Hashes are folded when the table would grow beyond ``FILTER_WORDS`` numbers, so its size is
    bounded.  A bit too many costs time, never a result.
    """
    pairs = (docs.mapInArrow(_count_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count))
    slot = F.col("pair") % (FILTER_WORDS * 32)
    rows = pairs.groupBy(F.floor(slot / 32).cast("int").alias("at")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 32).cast("int"))).alias("bits")).collect()
    bits = np.zeros(FILTER_WORDS, np.uint32)
    for r in rows:
        bits[r.at] = r.bits
    return bits


def count_phrases(words: np.ndarray, weights: np.ndarray, min_count: int) -> list[tuple[int, int, int]]:
    """Three-way quicksort of suffixes: (row that begins with the phrase, words in it, count).

    ``words`` has a suffix per row, as numbers, filled up with -1; ``weights`` says how often each
    occurs.  Phrases with fewer than ``min_count`` are left out.
    """
    found, open_parts = [], [(np.arange(len(words)), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if not len(rows) or weights[rows].sum() < min_count:
            continue
        own = words[rows, depth]
        pivot = own[len(own) // 2]
        same = own == pivot
        if not same.all():
            open_parts += [(rows[own < pivot], depth), (rows[own > pivot], depth)]
            rows = rows[same]
        count = int(weights[rows].sum())
        if pivot >= 0 and count >= min_count:
            found.append((int(rows[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                open_parts.append((rows, depth + 1))
    return found


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, depth: int = DEPTH,
                  crowded_rows: int = CROWDED_ROWS) -> tuple[DataFrame, DataFrame]:
    """(phrases, words): how often each frequent phrase of up to ``depth`` words occurs in its
    language (lang, phrase, size, n), and the number of all words of each language (lang, total).
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = spark.sparkContext.broadcast(_frequent_pairs(docs, min_count))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct suffixes of two words or more, and all single words, with their counts."""
        for batch in batches:
            for language, words in _stretches(batch):
                slot = words.pair_keys(language) % (FILTER_WORDS * 32)
                goes_on = words.joined & (frequent.value[slot >> 5] >> (slot & 31).astype(np.uint32) & 1).astype(bool)
                reach = np.zeros(len(goes_on) + depth, np.int64)
                for _ in range(depth - 1):
                    reach[:len(goes_on)] = np.where(goes_on, reach[1:len(goes_on) + 1] + 1, 0)
                first = np.flatnonzero(goes_on)
                every = np.arange(len(goes_on))
                for some, last in ((every, every), (first, first + reach[first])):
                    for at in range(0, len(some), 1 << 18):
                        counted = words.phrases(some[at:at + (1 << 18)], last[at:at + (1 << 18)]).value_counts()
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(language, len(counted)), counted.field("values").cast(pa.string()),
                             counted.field("counts"), pa.repeat(some is first, len(counted))],
                            ["lang", "phrase", "n", "several"])

    folder = fresh_folder(spark, "suffixes")
    (docs.mapInArrow(cut, "lang string, phrase string, n bigint, several boolean")
     .write.partitionBy("several").option("compression", "zstd").parquet(folder))
    cuts = spark.read.schema("lang string, phrase string, n bigint, several boolean").parquet(folder)
    words = cuts.where("not several").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    suffixes = cuts.where("several").select(
        "lang", "phrase", "n", F.xxhash64("lang", F.substring_index("phrase", " ", 2)).alias("lead"))
    crowded = suffixes.groupBy("lead").agg(F.count("*").alias("rows")).where(F.col("rows") > crowded_rows).select("lead")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts phrases of whole leads, which arrive one after another."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            leads = np.asarray(batch.column("lead"))
            new = np.flatnonzero(leads[1:] != leads[:-1]) + 1
            if held and leads[0] != held[-1].column("lead")[-1].as_py():
                new = np.concatenate([[0], new])
            if len(new) and sum(map(len, held)) + int(new[-1]) >= SORT_ROWS:
                yield from _sorted_counts([*held, batch.slice(0, int(new[-1]))], min_count, depth)
                held = [batch.slice(int(new[-1]))]
            else:
                held.append(batch)
        if held:
            yield from _sorted_counts(held, min_count, depth)

    schema = "lang string, phrase string, size int, n bigint"
    quiet = (join_small(suffixes, crowded, ["lead"], "left_anti").repartition("lead").sortWithinPartitions("lead")
             .select("lang", "phrase", "n", "lead").mapInArrow(sort, schema))
    parts = F.split("phrase", " ")
    beginnings = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda k: F.struct(
        F.array_join(F.slice(parts, 1, k), " ").alias("phrase"), k.alias("size")))
    loud = (join_small(suffixes, crowded, ["lead"], "left_semi").select("lang", "n", F.inline(beginnings))
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    singles = words.where(F.col("n") >= min_count).withColumn("size", F.lit(1))
    counted = quiet.unionByName(loud).unionByName(singles)
    return counted, words.groupBy("lang").agg(F.sum("n").alias("total"))


def _sorted_counts(batches: list[pa.RecordBatch], min_count: int, depth: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    if not len(table):
        return
    split = pc.split_pattern(table["phrase"].combine_chunks(), " ")
    offsets = np.asarray(split.offsets)
    coded = split.flatten().dictionary_encode()
    sizes, numbers = np.diff(offsets), np.asarray(coded.indices)
    # The language is compared first, as a word of its own.
    words = np.full((len(table), depth + 1), -1, np.int32)
    words[:, 0] = np.asarray(table["lang"].combine_chunks().dictionary_encode().indices)
    words[np.repeat(np.arange(len(table)), sizes), np.arange(len(numbers)) - np.repeat(offsets[:-1] - offsets[0], sizes) + 1] = numbers
    found = [f for f in count_phrases(words, np.asarray(table["n"]), min_count) if f[1] > 2]
    if found:
        rows, lengths, counts = map(np.array, zip(*found))
        spelled, languages = coded.dictionary.to_pylist(), table["lang"].take(pa.array(rows)).combine_chunks()
        phrases = [" ".join(spelled[w] for w in words[r, 1:k]) for r, k in zip(rows, lengths)]
        yield pa.RecordBatch.from_arrays([languages, pa.array(phrases, pa.string()), pa.array((lengths - 1).astype(np.int32)),
                                          pa.array(counts.astype(np.int64))], ["lang", "phrase", "size", "n"])


def mine_collocations(docs: DataFrame, top: int, min_count: int = MIN_COUNT, depth: int = DEPTH,
                      crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """The ``top`` phrases of each language, best first: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words; the score is
    floor(1000 * a * n / (l * r)) at the cut where that is lowest.  A phrase that always occurs
    inside the same longer one is left out.
    """
    counted, totals = phrase_counts(docs, min_count, depth, crowded_rows)
    folder = fresh_folder(docs.sparkSession, "phrases")
    counted.write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    parts = F.split("phrase", " ")

    def stretch(first: int | F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice(parts, first, size), " ")

    phrases = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: stretch(i, k))))
    covered = (phrases.where("size > 2").select("lang", "a", F.explode(F.array_distinct(inner)).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    apart = phrases.join(covered, ["lang", "phrase"], "left").where("_longer is null or _longer < a").drop("_longer")
    cuts = apart.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", stretch(1, F.col("k")).alias("_left"), stretch(F.col("k") + 1, F.col("size")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    # Whole-number division of decimals: the products may exceed 64 bits.
    cuts = join_small(cuts, totals, ["lang"]).withColumns({"_over": wide["a"] * 1000 * wide["total"], "_under": wide["l"] * wide["r"]}) \
        .withColumn("score", F.expr("_over div _under"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("total").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("_cut")) \
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that no task ranks a whole one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("_n", F.row_number().over(part)).where(F.col("_n") <= top).drop("_n")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
