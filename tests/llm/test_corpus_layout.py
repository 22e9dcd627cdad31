"""Joining, encoding, packing, sharding and searching small tables that the tests make up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from turbolife.llm import nearest, ngram_join, packing, quality, sharding, token_files, url_reputation
from turbolife.llm.components import connected_components
from turbolife.llm.pieces import PieceEncoder
from turbolife.session import fresh_folder

ODD_TEXTS = [None, "", " \n", "one", "one two  three", "a  \n b  ", "<|endoftext|> é́ ß", "x " * 6000, "one", "\x01 \x0b y"]


def docs_of(spark, texts):
    rows = [(i * 3, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, part string, place int").repartition(3)


def ids_of(texts, name, end_id):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*e.ids, end_id] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def near_copies():
    """Groups of edited copies, a passage shared by unrelated texts, exact copies and short texts."""
    r = random.Random(5)
    words = [f"w{k}" for k in range(4000)]
    passage, texts = " ".join(r.choices(words, k=40)), [None, "", "one two", "One  TWO", "one two three four five"]
    for size, edits in ((2, 1), (30, 4), (60, 9)):
        base = r.choices(words, k=150)
        for _ in range(size):
            own = list(base)
            for _ in range(r.randint(0, edits)):
                own[r.randrange(len(own))] = r.choice(words)
            texts.append(" ".join(own))
    texts += [" ".join(r.choices(words, k=r.randint(10, 60))) + " " + passage for _ in range(40)] + [texts[-1]] * 5
    return texts + ["long " * 30 + "x" * 200_000 + " tail", " ".join(r.choices(words, k=30_000))]


def test_similarity_groups_equal_brute_force(spark):
    texts = near_copies()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                lo, hi = sorted((root[i], root[j]))
                root = [lo if x == hi else x for x in root]
    got = {r.doc_id: r for r in ngram_join.link_documents(docs_of(spark, texts)).collect()}
    assert {i: (len(s), root[i] * 3) for i, s in enumerate(sets)} == \
        {k // 3: (r.n_shingles, r.component_id) for k, r in got.items()}


def test_small_trees_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_SETS", 7)
    texts = near_copies()[5:97]
    split = {r.doc_id: r.component_id for r in ngram_join.link_documents(docs_of(spark, texts)).collect()}
    monkeypatch.undo()
    assert split == {r.doc_id: r.component_id for r in ngram_join.link_documents(docs_of(spark, texts)).collect()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_token_files_round_trip(spark):
    folder = fresh_folder(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs_of(spark, ODD_TEXTS), folder, path, end_id=2)
    got = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(got, ids_of(ODD_TEXTS, "byte_bpe_50k.json", 2), strict=True)):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.doc_id, row.start, row.n_tokens) == (3 * i, start, len(ids))
        start += len(ids)
    (one,) = token_files.read_token_files(spark, folder, doc_ids=[12]).collect()
    assert (one.doc_id, bytes(one.ids), one.start) == (12, bytes(got[4].ids), got[4].start)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(docs_of(spark, ODD_TEXTS), fresh_folder(spark, "pieces"), path, 0, capacity=64)
    rows = packing.place_pieces(pieces, 64).collect()
    back, bins = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(back[r.doc_id])
        back[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        bins[r.sequence_id].append((r.offset, r.length))
    assert list(back.values()) == ids_of(ODD_TEXTS, "word_bpe_49k.json", 0)
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("seed", range(40))
def test_packing_plan_equals_placing_one_by_one(seed):
    r = random.Random(seed)
    capacity = r.choice([1, 5, 16, 64])
    lengths, rest = [r.randint(1, capacity) for _ in range(r.randint(0, 90))], []
    for n in sorted(lengths, reverse=True):
        fits = [(left, k) for k, left in enumerate(rest) if left >= n]
        if fits:
            rest[min(fits)[1]] -= n
        else:
            rest.append(capacity - n)
    used = Counter()
    for length, _, count, per_bin, first, _ in packing.plan(Counter(lengths), capacity):
        for k in range(count):
            used[first + k // per_bin] += length
    assert sorted(capacity - n for n in used.values()) == sorted(rest)


def test_shards_differ_by_one_row_and_mostly_follow_the_ring(spark):
    docs = docs_of(spark, ["x"] * 1003)
    rows = sharding.assign_shards(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 9).collect()}
    assert sum(again[r.doc_id] != r.shard for r in rows) < 0.4 * len(rows)
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0
    few = sharding.assign_shards(docs.limit(3).withColumn("doc_id", F.lit(None).cast("bigint")), 8).collect()
    assert len(few) == 3 and len({r.shard for r in few}) == 3


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "https://A.Example.ORG/es/1?x", "http://example.org/en/12#t", "http://example.org/en/2",
            "ftp://notexample.org/es/", "http://spam.com"] + ["http://spam.com/de/%d" % k for k in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, rules).collect()}
    assert got[0][:3] == ("", "", None) and got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[3] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[4] == ("example.org", "/en/2", "org/", "allow") and got[5][2:] == ("org/", "allow")
    assert got[6] == ("spam.com", "", None, "block")  # its other pages are blocked by a rule
    assert len(got) == len(urls)


def test_nearest_vectors_reach_the_recall_and_skip_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 12)).round(3)
    x[50:60] = x[40]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [1.0] * 11 + [None]), (2003, [float("nan")] * 12), (2004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.find_nearest(rows, rows.where("vec_id % 20 = 0"), k=5, chunk_rows=30).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        exact = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), exact)) if i != q][:5]
        hits += len({i for i, _ in found} & set(best))
        assert all(np.isclose(s, exact[i], rtol=1e-12) for i, s in found) and len(found) == 5
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[40]] == [50, 51, 52, 53, 54]
    assert nearest.find_nearest(rows.limit(0), rows).count() == 0


def test_quality_scores_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train_quality(docs, labels.where(~held))
    rows = quality.score_quality(docs, model).join(labels.where(held), "doc_id").select("score", "quality").collect()
    assert len(rows) > 500
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.97


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = docs_of(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = quality.score_quality(docs, quality.train_quality(docs, none)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.score > 0.5 and r.part == "clash" for r in rows)
    some = spark.createDataFrame([(9, 1), (12, 1), (15, 0)], "doc_id bigint, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, quality.train_quality(docs, some)).collect())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_around_full_stops_give_the_ids_of_whole_texts(name):
    # Made up for the test, with control characters among the words.
    texts = ["", "a.", "a. ", "a.  b", ". a", ", ,", "A.B. c", "x\x02. y", "\x02.", "é. é. b", "中. 文, 字", "a.\nb. c",
             "a.. b, c,", "1. 2, b1. c", "it's, x", " a. b", "\x01 a. b", "a\x01. b"]
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == encoder.encode_whole(texts)
