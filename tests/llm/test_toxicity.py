"""Toxicity scores: n-grams against plain Python, and accuracy on held-out labels. All texts are made up."""

import random

import numpy as np

from turbolife.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string"


def plain_slots(text):
    text = f" {(text or '').lower()} "
    codes = [ord(c) if c.isalpha() else 1 for c in text]
    found = set()
    for n in toxicity.SIZES:
        for at in range(len(codes) - n + 1):
            own = codes[at:at + n]
            if 1 not in own[1:-1]:
                rolled = own[0]
                for c in own[1:]:
                    rolled = (rolled * 1_000_003 + c) % 2 ** 64
                found.add(rolled * 0x9E3779B97F4A7C15 % 2 ** 64 >> 64 - toxicity.SLOT_BITS)
    return sorted(found)


def test_slots_match_plain_ngrams(monkeypatch):
    texts = [None, "", "a", "You IDIOT!", "straße größer", "ab12cd efghij", "日本語の文章です", "lang " * 300]
    for window in (toxicity.WINDOW, 50):
        monkeypatch.setattr(toxicity, "WINDOW", window)
        text, slot = toxicity.held_slots(texts)
        assert [slot[text == k].tolist() for k in range(len(texts))] == [plain_slots(t) for t in texts]
        wanted = np.zeros(toxicity.SLOTS, bool)
        wanted[slot[::3]] = True
        text, some = toxicity.held_slots(texts, wanted)
        assert set(some) == set(slot[::3])


def made_up(n, seed):
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mon", "tor", "su", "ra"]
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randrange(5, 200))]
        if toxic := rng.random() < 0.3:
            words[rng.randrange(len(words))] = "Scoundrel" + rng.choice(["", "s", "!"])
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = made_up(600, 1)
    odd = [(1000, None, None), (1001, "", None), (1002, "fine " * 100_000 + "scoundrel", None), (0, rows[0][1], None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] % 2] + [(None, 1), (4, None), (5000, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    held = [(score[i] >= 0.5) == bool(t) for i, t in labels if i % 2 == 0]
    assert sum(held) / len(held) > 0.97
    assert score[1000] == score[1001] < 0.5 <= score[1002]
    assert len({r.score for r in scored if r.doc_id == 0}) == 1


def test_labels_of_one_class_only(spark):
    docs = spark.createDataFrame([(1, "text", None)], SCHEMA)
    for side in (0, 1):
        model = toxicity.train_toxicity(docs, spark.createDataFrame([(1, side)], "doc_id bigint, toxic int"))
        assert round(toxicity.score_toxicity(docs, model).first().score) == side
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
