"""Phrase mining against a count of all phrases in plain Python. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from turbolife.llm import collocations

SCHEMA = "doc_id bigint, lang string, text string, phrase string"


def mined_plainly(rows, min_count, top):
    counts = {}
    for _, lang, text, _ in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        best = []
        for p, a in frequent.items():
            if longer[p] < a:
                score, k = min((1000 * a * total // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def texts():
    rng = random.Random(5)
    words = ["New", "york", "é", "of", "the", "x" * 30, "日本", "a"]
    rows = [(i, rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"])
                                                       for _ in range(rng.randrange(60))), "clash") for i in range(80)]
    return rows + [(90, "en", None, None), (91, "en", "", None), (92, "fr", " .,; ", None), (93, "en", "new york " * 3000, None),
                   *[(94, "de", "all in one go again", "copy")] * 9]


@pytest.mark.parametrize("crowded", [1_000_000, 3])
@pytest.mark.parametrize("slice_bytes", [1 << 22, 40])
def test_collocations_match_plain_counts(spark, monkeypatch, crowded, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.mine_collocations(docs, top=20, min_count=5, crowded_rows=crowded).collect()
    assert sorted(map(tuple, got)) == mined_plainly(rows, 5, 20)


def test_no_texts_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA), top=5).collect() == []


def test_slices_end_where_pieces_end(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 8)
    raw = np.frombuffer(b"one two three four five. six\nseven", np.uint8)
    assert collocations._end_of_slice(raw, 0) == 24
    assert collocations._end_of_slice(raw, 24) == 29
    assert collocations._end_of_slice(raw, 29) == len(raw)
