"""KS distances against a brute-force computation on made-up samples."""

import numpy as np

from turbolife.operators.drift import ks_approx, ks_exact


def brute_ks(a, b):
    xs = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_exact_and_approx_match_brute_force(spark):
    rng = np.random.default_rng(11)
    groups = {"f1": rng.normal(0, 1, 400).round(2), "f2": rng.normal(0.5, 1, 300).round(2),
              "f3": rng.integers(0, 5, 200).astype(float)}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("f1", None)]
    df = spark.createDataFrame(rows, "filename string, x double")
    exact = {(r.file_a, r.file_b): r for r in ks_exact(df, ["x"]).collect()}
    approx = {(r.file_a, r.file_b): r for r in ks_approx(df, ["x"]).collect()}
    assert set(exact) == {("f1", "f2"), ("f1", "f3"), ("f2", "f3")}
    for (a, b), r in exact.items():
        want = brute_ks(groups[a], groups[b])
        assert abs(r.distance - want) < 1e-12
        assert (r.n_a, r.n_b) == (len(groups[a]), len(groups[b]))
        assert abs(approx[(a, b)].distance - want) <= 0.01


def test_single_file_and_names_that_differ_in_case(spark):
    df = spark.createDataFrame([("a", 1.0), ("A", 2.0), ("a", 2.0), (None, 5.0)], "filename string, x double")
    assert ks_exact(df.where("filename = 'a'"), ["x"]).collect() == []
    assert [tuple(r) for r in ks_exact(df, ["x"]).collect()] == [("x", "A", "a", 1, 2, 0.5)]
