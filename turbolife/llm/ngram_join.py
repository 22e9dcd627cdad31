"""Exact similarity join of documents on their word n-grams, by prefix trees.

A document's set holds its distinct runs of five words.  Two documents link when
their sets have a Jaccard similarity of 0.8 or more; the result names each
document's group of linked documents.  No pair of copies is ever expanded.

1. Every n-gram is sent, as a short hash, to where all its occurrences meet.  A
   document that shares fewer than 80 % of its n-grams with anyone has no link.
2. Equal sets of the remaining documents become one.  Their n-grams get a global
   order, most frequent first; those that occur once only count towards the size.
3. Documents that share their most frequent n-gram, and then those that share
   their smallest hash, are joined in prefix trees.  This links most groups.
4. What is left is complete by the prefix principle: two linked sets share one of
   their rarest fifth of n-grams.  Groups that do so without being linked yet are
   compared, again in prefix trees.

A prefix tree stores the ordered sets, so sets with the same beginning share the
overlap found there, and a subtree is left as soon as the n-grams that remain
cannot reach the similarity.

Null and empty texts have an empty set and link with nothing.  Rows without an id are
left out; rows that repeat an id count as one document with the larger set's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbolife.llm.components import _written, connected_components

WORDS = 5
# Occurrences that meet in one task, and documents in one prefix tree.
BUCKET_TOKENS, TREE_SETS = 4_000_000, 400
_FLUSH_TOKENS = 1_000_000
# Groups that share a rare n-gram from which their pairs are named once only.
CROWDED = 12
# 64-bit words in the parity map of a set.
PARITY_WORDS = 8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_SPAN, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hash of each word, from running sums over spans of the text."""
    letters = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[letters], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        end = int(np.searchsorted(ends, first + _SPAN, "left"))
        if end == at:  # one word longer than a span
            digest = hashlib.blake2b(raw[first:ends[at]], digest_size=8).digest()
            out[at], at = np.frombuffer(digest, np.uint64)[0], at + 1
            continue
        part = letters[first:ends[end - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * _UP[:len(part)], out=sums[1:])
        lo = starts[at:end] - first
        out[at:end] = (sums[ends[at:end] - first] - sums[lo]) * _DOWN[lo]
        at = end
    return _mix(out)


def ngram_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a whole text.

    A-Z are lower-cased; words end at ASCII white space.  A text with fewer words
    than an n-gram has one for its whole sequence.
    """
    words = _word_hashes((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not len(words):
        return words
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - width + 1 + k]
    return np.unique(_mix(runs))


def _count_shared(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, n_shingles, alone): the size of every set and how many of its n-grams no other set has."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sets, size = [], [], 0
            ids = batch.column(0).to_pylist()
            for k, text in enumerate(batch.column(1), 1):
                names.append(ids[k - 1])
                sets.append(ngram_set(text.as_py()))
                size += len(sets[-1])
                if size >= _FLUSH_TOKENS or k == len(ids):
                    yield from _dealt(np.array(names, np.int64), sets, buckets)
                    names, sets, size = [], [], 0

    dealt = docs.mapInArrow(deal, "bucket int, docs binary, sizes binary, owners binary, counts binary, "
                                  "tokens binary, common binary")
    return (dealt.groupBy("bucket").applyInArrow(_count_alone(buckets), _COUNTS).groupBy("share")
            .applyInArrow(_add_up, "doc_id bigint, n_shingles bigint, alone bigint"))


_COUNTS = "share int, docs binary, sizes binary, alone binary"


def _dealt(names: np.ndarray, sets: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket: the n-grams that fall there, as 32-bit hashes, with their documents.

    N-grams that several of these sets have are sent once, without a document.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, bool)
    alone = new & np.concatenate([new[1:], [True]]) if len(tokens) else new
    common = tokens[new & ~alone]
    tokens, owners = tokens[alone], owners[alone]
    bucket = lambda t: ((t >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket(tokens), np.arange(buckets + 1))
    shared_cuts = np.searchsorted(bucket(common), np.arange(buckets + 1))
    home = names % buckets
    rows = []
    for b in range(buckets):
        own, part = owners[cuts[b]:cuts[b + 1]], tokens[cuts[b]:cuts[b + 1]]
        by_owner = np.argsort(own, kind="stable")
        who, counts = np.unique(own, return_counts=True)
        at_home = np.flatnonzero(home == b)
        rows.append((b, names[at_home].tobytes(), sizes[at_home].tobytes(), names[who].tobytes(),
                     counts.astype(np.uint32).tobytes(), part[by_owner].astype(np.uint32).tobytes(),
                     common[shared_cuts[b]:shared_cuts[b + 1]].astype(np.uint32).tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + 6 * [pa.binary()])],
                                     ["bucket", "docs", "sizes", "owners", "counts", "tokens", "common"])


def _read(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All numbers of a column that holds arrays as bytes."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _count_alone(shares: int):
    """Counts the n-grams of a bucket that one document has alone, a row for each share of the documents."""

    def count(table: pa.Table) -> pa.Table:
        tokens, common = _read(table, "tokens", np.uint32), _read(table, "common", np.uint32)
        owners = np.repeat(_read(table, "owners", np.int64), _read(table, "counts", np.uint32))
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        new = np.concatenate([[True], tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, bool)
        alone = new & np.concatenate([new[1:], [True]]) if len(tokens) else new
        alone[alone] = ~np.isin(tokens[alone], common)
        who, counts = np.unique(owners[order][alone], return_counts=True)
        home, sizes = _read(table, "docs", np.int64), _read(table, "sizes", np.int64)
        docs = np.concatenate([home, who])
        sizes = np.concatenate([sizes, np.zeros(len(who), np.int64)]).astype(np.uint32)
        counts = np.concatenate([np.zeros(len(home), np.int64), counts]).astype(np.uint32)
        order = np.argsort(docs % shares, kind="stable")
        cuts = np.searchsorted(docs[order] % shares, np.arange(shares + 1))
        rows = [(k, *(x[order[lo:hi]].tobytes() for x in (docs, sizes, counts)))
                for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, [pa.int32()] + 3 * [pa.binary()])],
                        ["share", "docs", "sizes", "alone"])

    return count


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each document of a share."""
    docs, where = np.unique(_read(table, "docs", np.int64), return_inverse=True)
    sizes = np.zeros(len(docs), np.int64)
    np.maximum.at(sizes, where, _read(table, "sizes", np.uint32).astype(np.int64))
    alone = np.bincount(where, _read(table, "alone", np.uint32), len(docs)).astype(np.int64)
    return pa.table({"doc_id": docs, "n_shingles": sizes, "alone": alone})


def _likely_in(ids: DataFrame, name: Column, count: int) -> tuple[DataFrame, Column, Column]:
    """A bit map of ``ids`` as a small table, with the key of ``name`` in it and the test of its bit.

    At most 2^28 bits (32 MB) whatever the number of ids; a few other names pass too.
    """
    bits = 1 << min(28, max(18, (16 * count).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    at = place(F.col("doc_id"))
    table = (ids.groupBy(F.floor(at / 32768).alias("_page"))
             .agg(F.expr(f"bitmap_construct_agg(pmod(xxhash64(doc_id), {bits}) % 32768)").alias("_bits")))
    own = place(name) % 32768
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(own / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return table, F.floor(place(name) / 32768), F.floor(byte / F.pow(F.lit(2.0), own % 8)) % 2 == 1


def _ngram_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n, digest, tokens) of every document with a set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py()) for t in batch.column(1)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            if len(sets):
                tokens = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(offsets, tokens)], ["doc_id", "n", "digest", "tokens"])

    return docs.mapInArrow(read, "doc_id bigint, n bigint, digest binary, tokens array<bigint>").where("n > 0")


def _ordered_sets(sets: DataFrame) -> DataFrame:
    """(doc_id, n, tokens): n-grams that other sets have too, most frequent first."""
    tokens = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return (tokens.join(common, "token").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("df")).alias("d"), "token"))).alias("t"))
            .select("doc_id", "n", F.col("t.token").alias("tokens"), F.col("t.d").alias("order"))
            # Linked sets have four fifths of their n-grams in common.
            .where("5 * size(tokens) >= 4 * n"))


class PrefixTree:
    """Ordered sets with shared beginnings stored once; members are indices into the given lists."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        self.sizes = sizes
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.members = sorted(range(len(sets)), key=keys.__getitem__)
        self.sets = [sets[i] for i in self.members]
        # Node: tokens, members that end here, children, smallest size and most tokens below.
        self.root = self._node(0, len(sets), 0) if sets else None

    def _node(self, lo: int, hi: int, depth: int) -> tuple:
        first, last = self.sets[lo][depth:], self.sets[hi - 1][depth:]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[:n] != last[:n])
        shared = int(differ[0]) if len(differ) else n
        end = depth + shared
        here, at, children = [], lo, []
        while at < hi and len(self.sets[at]) == end:
            here.append(self.members[at])
            at += 1
        while at < hi:
            token, start = self.sets[at][end], at
            while at < hi and self.sets[at][end] == token:
                at += 1
            children.append(self._node(start, at, end))
        sizes = [self.sizes[m] for m in here] + [c[3] for c in children]
        below = max((len(c[0]) + c[4] for c in children), default=0)
        return first[:shared], here, children, min(sizes), below

    def similar(self, marks: np.ndarray, own: np.ndarray, size: int) -> Iterator[int]:
        """Members whose Jaccard similarity with a set of ``size`` is 0.8 or more.

        ``marks`` is true at the set's tokens, ``own`` lists them in order.
        """
        stack = [(self.root, 0)] if self.root else []
        while stack:
            (tokens, here, children, least, below), overlap = stack.pop()
            if len(tokens):
                if 9 * (overlap + len(tokens) + below) < 4 * (size + least):
                    continue
                overlap += int(np.count_nonzero(marks[tokens]))
                left = len(own) - int(np.searchsorted(own, tokens[-1], "right"))
            else:
                left = len(own)
            for m in here:
                if 9 * overlap >= 4 * (size + self.sizes[m]):
                    yield m
            if 9 * (overlap + min(left, below)) >= 4 * (size + least):
                stack.extend((c, overlap) for c in children)


def _local(columns: list[tuple[list, list]]) -> tuple[list[np.ndarray], int]:
    """Sets as ranks in the global order, from (tokens, order) lists."""
    lengths = [len(t) for t, _ in columns]
    tokens = np.concatenate([np.asarray(t, np.int64) for t, _ in columns])
    order = np.concatenate([np.asarray(o, np.int64) for _, o in columns])
    places = np.lexsort((tokens, order))
    new = np.concatenate([[False], tokens[places][1:] != tokens[places][:-1]])
    ranks = np.empty(len(tokens), np.int64)
    ranks[places] = np.cumsum(new)
    return np.split(ranks, np.cumsum(lengths)[:-1]), int(new.sum()) + 1


def _tables(table: pa.Table) -> Iterator[tuple[tuple, pa.Table]]:
    """The runs of rows with the same (key, chunk)."""
    table = table.sort_by([("key", "ascending"), ("chunk", "ascending")])
    key, chunk = (np.asarray(table.column(c)) for c in ("key", "chunk"))
    cuts = np.flatnonzero((key[1:] != key[:-1]) | (chunk[1:] != chunk[:-1])) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(key)]):
        if hi > lo:
            yield (int(key[lo]), int(chunk[lo])), table.slice(lo, hi - lo)


def _sets_of(table: pa.Table) -> tuple[list[int], list[int], list[tuple]]:
    return (table.column("doc_id").to_pylist(), table.column("n").to_pylist(),
            [(t.values.to_numpy(), o.values.to_numpy()) for t, o in zip(table.column("tokens"), table.column("order"))])


def _links(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _join_crowds(table: pa.Table) -> pa.Table:
    """Links that connect all similar sets of each (key, chunk), without those that add nothing."""
    found = []
    for _, rows in _tables(table):
        if rows.num_rows < 2:
            continue
        names, sizes, columns = _sets_of(rows)
        sets, width = _local(columns)
        tree, marks, root = PrefixTree(sets, sizes), np.zeros(width, bool), list(range(len(sets)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, own in enumerate(sets):
            marks[own] = True
            for m in tree.similar(marks, own, sizes[i]):
                if top(i) != top(m):
                    root[top(i)] = top(m)
                    found.append((names[i], names[m]))
            marks[own] = False
    return _links(found)


def _join_groups(stored: pa.Table, asked: pa.Table) -> pa.Table:
    """One link for each asked set that is similar to a set stored under the same (key, chunk)."""
    found, questions = [], dict(_tables(asked)) if asked.num_rows else {}
    for key, rows in _tables(stored) if stored.num_rows else ():
        if key not in questions:
            continue
        names, sizes, columns = _sets_of(rows)
        others, other_sizes, other_columns = _sets_of(questions[key])
        sets, width = _local(columns + other_columns)
        tree, marks = PrefixTree(sets[:len(names)], sizes), np.zeros(width, bool)
        for name, size, own in zip(others, other_sizes, sets[len(names):]):
            marks[own] = True
            if (m := next(tree.similar(marks, own, size), None)) is not None:
                found.append((name, names[m]))
            marks[own] = False
    return _links(found)


def _chunked(sets: DataFrame, key: Column, bins: int, seed: int) -> DataFrame:
    """Adds key, chunk (so that no tree exceeds its size) and the bin that a task handles at once."""
    keyed = sets.withColumn("key", key)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1")
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("_n") / TREE_SETS)).cast("int")
    return (keyed.join(sizes, "key").withColumn("chunk", chunk).drop("_n")
            .withColumn("bin", F.pmod(F.xxhash64("key", "chunk"), F.lit(bins)).cast("int")))


_SET = "doc_id", "n", "tokens", "order", "key", "chunk", "bin"


def _pairs(rare: DataFrame, wanted: Column) -> DataFrame:
    """(component, other) of the groups that share an n-gram."""
    other = rare.select("token", *[F.col(c).alias(f"other_{c}") for c in rare.columns[1:]])
    return (rare.join(other, "token").where((F.col("component") < F.col("other_component")) & wanted)
            .select("component", F.col("other_component").alias("other")))


def _outlines(member: DataFrame) -> DataFrame:
    """What all sets of a group share, to tell groups apart without comparing their sets.

    A set's parity map has a bit for each of 512 places: whether an odd number of its
    n-grams fall there.  ``all_k`` has the bits that are set in every map of the group,
    ``any_k`` those set in any.  ``slack`` is nine times the share of a set in the n-grams
    that it and a linked set may have apart, less those that it has alone.
    """
    maps = [F.expr(f"aggregate(tokens, 0L, (x, t) -> if((t & {PARITY_WORDS - 1}) = {k}, "
                   f"x ^ shiftleft(1L, int(shiftright(t, 8) & 63)), x))").alias(f"map_{k}") for k in range(PARITY_WORDS)]
    return (member.select("component", (9 * F.size("tokens") - 8 * F.col("n")).alias("slack"), *maps)
            .groupBy("component").agg(F.max("slack").alias("slack"),
                                      *[F.bit_and(f"map_{k}").alias(f"all_{k}") for k in range(PARITY_WORDS)],
                                      *[F.bit_or(f"map_{k}").alias(f"any_{k}") for k in range(PARITY_WORDS)]))


def _may_link() -> Column:
    """False only if no set of a group can reach the similarity with one of the other group.

    Linked sets have at most a ninth of their summed sizes apart, and every place
    whose parity differs holds at least one such n-gram.
    """
    apart = sum(F.bit_count(F.col(f"{a}all_{k}").bitwiseAND(F.bitwise_not(F.col(f"{b}any_{k}"))))
                for k in range(PARITY_WORDS) for a, b in (("", "other_"), ("other_", "")))
    return 9 * apart <= F.col("slack") + F.col("other_slack")


def _remaining_links(sets: DataFrame, groups: DataFrame, bins: int) -> DataFrame:
    """Links between groups that share one of the rarest n-grams of their sets."""
    member = sets.select("doc_id", "n", "tokens", "order").join(
        groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    member = _written(member, "grouped-sets")
    # N-grams that occur once are the rarest, so they come first in the rarest fifth.
    prefix = F.floor(F.col("n") / 5) + 1 - (F.col("n") - F.size("tokens"))
    rare = (member.select("component", F.explode(F.slice(F.reverse("tokens"), 1, prefix.cast("int"))).alias("token"))
            .distinct())
    several = rare.groupBy("token").agg(F.count("*").alias("_n")).where("_n > 1")
    rare = _written(rare.join(several, "token"), "rare-ngrams")
    # Where many groups share n-grams, each keeps up to 64 of them in mind, and a pair
    # is named only at the smallest that both know, if their outlines allow a link.
    known = (rare.where(F.col("_n") >= CROWDED).groupBy("component", F.pmod("token", F.lit(64)).alias("_slot"))
             .agg(F.min("token").alias("token")).groupBy("component").agg(F.collect_list("token").alias("known")))
    outlines = _outlines(member.join(known, "component", "left_semi"))
    crowded = (rare.where(F.col("_n") >= CROWDED).drop("_n").join(known.join(outlines, "component"), "component")
               .select("token", "component", "known", *outlines.columns[1:]))
    first = F.coalesce(F.array_min(F.array_intersect("known", "other_known")) >= F.col("token"), F.lit(True))
    pairs = _pairs(rare.where(F.col("_n") < CROWDED).select("token", "component"), F.lit(True)).unionByName(
        _pairs(crowded, _may_link() & first)).distinct()
    sizes = member.groupBy("component").agg(F.count("*").alias("size"))
    pairs = (pairs.join(sizes, "component")
             .join(sizes.select(F.col("component").alias("other"), F.col("size").alias("other_size")), "other"))
    larger = F.col("size") >= F.col("other_size")
    pairs = pairs.select(F.when(larger, F.col("component")).otherwise(F.col("other")).alias("key"),
                         F.when(larger, F.col("other")).otherwise(F.col("component")).alias("component"),
                         F.ceil(F.greatest("size", "other_size") / TREE_SETS).cast("int").alias("chunks"))
    pairs = _written(pairs, "group-pairs")
    bin_of = F.pmod(F.xxhash64("key", "chunk"), F.lit(bins)).cast("int")
    stored = (member.join(pairs.select(F.col("key").alias("component"), "chunks").distinct(), "component")
              .withColumn("key", F.col("component"))
              .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
              .withColumn("bin", bin_of).select(*_SET))
    asked = (member.join(pairs, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("bin", bin_of).select(*_SET))
    asked = asked.toDF(*asked.columns)  # both sides come from one table
    return stored.groupBy("bin").cogroup(asked.groupBy("bin")).applyInArrow(_join_groups, "a bigint, b bigint")


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (set size) and component_id (smallest id reachable by links) of every document."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    # A word with its space takes five bytes or more in most languages.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = _written(_count_shared(docs, int(size / 5 / BUCKET_TOKENS) + 1), "shingle-counts")
    linked = counted.where("n_shingles > 0 and 5 * alone <= n_shingles").select("doc_id")
    many = linked.count()
    bits, page, is_set = _likely_in(linked, F.col("doc_id"), many)
    likely = docs.withColumn("_page", page).join(F.broadcast(bits), "_page").where(is_set).select("doc_id", "text")
    sets = _written(_ngram_sets(likely), "shingle-sets")
    distinct = sets.groupBy("digest", "n").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
    ordered = _written(_ordered_sets(distinct), "ordered-sets")
    bins = max(1, many // 1000)
    crowds = [_chunked(ordered, key, bins, seed).select(*_SET).groupBy("bin")
              .applyInArrow(_join_crowds, "a bigint, b bigint")
              for seed, key in enumerate((F.col("tokens")[0], F.array_min("tokens")))]
    links = _written(crowds[0].unionByName(crowds[1]), "links")
    more = _remaining_links(ordered, connected_components(links), bins)
    groups = connected_components(links.unionByName(more))
    # Equal sets share the component of the one that stood for them.
    standing = sets.groupBy("digest", "n").agg(F.min("doc_id").alias("node"), F.count("*").alias("_n"))
    copies = (sets.join(standing.where("_n > 1"), ["digest", "n"]).groupBy("doc_id").agg(F.min("node").alias("copy_of")))
    return (counted.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
            .withColumn("node", F.coalesce("copy_of", "doc_id")).join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
