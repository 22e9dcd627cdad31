"""The whole pipeline on a small made-up corpus: what goes, what stays, and how it is packed."""

import random

import pytest

import corpus_pipeline
from turbolife.session import fresh_folder

ITEM = "which river flows through the old town of the northern valley? The silver brook behind the mill."


def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    good = [(i, prose(80)) for i in range(120)]
    bad = [(i, "$$$ ### " * 60) for i in range(200, 260)]
    copied = prose(200)
    # The password is made up.
    special = [(300, copied), (301, copied), (302, copied + " more"), (303, f"{prose(30)} {ITEM} {prose(30)}"),
               (304, prose(60) + " password=hunter22x " + prose(20)), (305, None), (306, "")]
    return good, bad, special


@pytest.mark.parametrize("with_size", [True, False])
def test_stages_take_effect_and_keep_clean_texts(spark, with_size):
    good, bad, special = corpus()
    folder = fresh_folder(spark, "tables")
    rows = [(i, t, "en", len(t or "")) for i, t in [*good, *bad, *special]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars int")
    (docs if with_size else docs.drop("n_chars")).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200)) for i, _ in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = fresh_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(out)
        if name != "packing":
            assert spark.read.parquet(out).columns == docs.columns
        docs = spark.read.parquet(out)
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = {i for i, _ in good}
    assert not kept["quality"] & {i for i, _ in bad} and len(kept["quality"] & clean) > 110
    assert kept["near copies"] == kept["quality"] - {301, 302}
    assert kept["benchmark leaks"] == kept["near copies"] - {303}
    assert kept["secrets"] == kept["benchmark leaks"] == kept["packing"]
    by_sequence = {}
    for r in docs.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
