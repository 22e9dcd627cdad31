"""The manifest against a tree built in plain Python. All texts are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from turbolife.llm import manifest

SCHEMA = "doc_id bigint, source string, text string, subroot string, _at string"


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(root, siblings before and after each leaf, level by level)"""
    chains, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            first = p // 16 * 16
            chains[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + 16])))
        nodes = [joined(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return nodes[0], chains


def rows_of(sizes):
    rows = [(i, source, None if i % 7 == 0 else f"text é {i}" * (i % 5), "clash", None)
            for source, n in sizes.items() for i in range(n)]
    # Rows that share an id, one of them whole.
    return rows + [rows[0], (0, rows[0][1], "another text", None, None)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"big": 300, None: 17, "": 16, "é": 1, "z": 33}, {f"s{i}": 1 for i in range(40)}])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    by_source = {}
    for doc_id, source, text, *_ in rows:
        by_source.setdefault(source, []).append((doc_id, leaf(doc_id, source, text)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in sorted(by_source[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = sorted((doc_id, own, trees[s][0], root, [*chain, *above[k]]) for k, s in enumerate(order)
                  for (doc_id, own), chain in zip(sorted(by_source[s]), trees[s][1]))

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    built = manifest.build_manifest(docs.withColumn("leaf", manifest.leaf_digest("doc_id", "source", "text")).drop("text"))
    assert built.columns == ["doc_id", "source", "_at", "leaf", "siblings", "subroot", "root"]
    got = built.withColumn("folded", manifest.fold("leaf", "siblings")).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_a_changed_text_is_noticed(spark):
    docs = spark.createDataFrame(rows_of({"a": 40, "b": 3}), SCHEMA)
    rows = docs.select("doc_id", "source", manifest.leaf_digest("doc_id", "text").alias("leaf"),
                       manifest.leaf_digest("doc_id", F.when(F.col("doc_id") == 5, "TEXT").otherwise(F.col("text"))).alias("copy"))
    built = manifest.build_manifest(rows).withColumn("same", manifest.fold("copy", "siblings") == F.col("root"))
    assert {r.doc_id for r in built.where("not same").collect()} == {5}


def test_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, leaf string")
    assert manifest.build_manifest(docs).collect() == []
