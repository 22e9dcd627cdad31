"""Nearest neighbours against a full comparison. The vectors are made up."""

import numpy as np

from turbolife.llm import nearest


def test_repeated_rows_take_no_neighbour_away(spark):
    x = np.random.default_rng(0).normal(size=(60, 4))
    rows = [(i, [float(v) for v in x[i]]) for i in range(60)]
    vectors = spark.createDataFrame(rows * 3, "vec_id bigint, embedding array<double>")
    found = nearest.find_nearest(vectors, vectors.where("vec_id < 5").dropDuplicates(["vec_id"]), k=10, parts=64).collect()
    # Too few rows for 64 parts, so all are compared.
    for i in range(5):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        want = [int(j) for j in np.argsort(distance) if j != i][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == i] == want
