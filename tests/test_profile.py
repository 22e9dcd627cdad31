"""Summaries, decile buckets, histograms and regression on made-up columns."""

import math

from turbolife.operators import profile as P


def test_describe_quartiles_and_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = P.describe(df, ["x"]).collect()[0]
    assert (r["count"], r.q25, r.q50, r.q75) == (4, 1.75, 2.5, 4.75)
    assert math.isclose(r["std"], 4.082483, rel_tol=1e-6)
    one = P.describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).collect()[0]
    assert one["std"] is None
    empty = P.describe(spark.createDataFrame([(None,)], "x double"), ["x"]).collect()[0]
    assert empty["count"] == 0 and empty["mean"] is None


def test_decile_edges_and_buckets(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)], "cycle double")
    edges = P.quantile_edges(df, "cycle").collect()[0].edges
    assert edges[:3] == [1.0, 2.9, 4.8] and edges[-1] == 20.0
    e = P.quantile_edges(df, "cycle")
    probe = spark.createDataFrame([(1.0,), (2.9,), (3.0,), (20.0,), (21.0,)], "cycle double")
    low = {r.cycle: r.bucket for r in P.assign_buckets(probe, "cycle", e, include_lowest=True).collect()}
    assert low == {1.0: 0, 2.9: 0, 3.0: 1, 20.0: 9, 21.0: None}
    applied = {r.cycle: (r.bucket, r.lo, r.hi) for r in P.assign_buckets(probe, "cycle", e, False).collect()}
    assert applied[1.0] == (None, None, None) and applied[2.9] == (0, 1.0, 2.9) and applied[21.0][0] is None


def test_deciles_of_1_to_91_round_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 92)], "cycle double")
    e = P.quantile_edges(df, "cycle")
    got = P.assign_buckets(df.where("cycle = 64"), "cycle", e, True).collect()[0].bucket
    assert got == 6


def test_equal_edges_merge(spark):
    df = spark.createDataFrame([(1.0,)] * 8 + [(2.0,), (3.0,)], "x double")
    edges = P.quantile_edges(df, "x").collect()[0].edges
    assert edges == sorted(set(edges))


def test_linear_fit_and_flat_setting(spark):
    df = spark.createDataFrame([(float(x), 1.0, 3.0 * x + 2) for x in range(10)], "a double, b double, y double")
    got = {r.setting: r for r in P.linear_fit(df, ["a", "b"], "y").collect()}
    assert math.isclose(got["a"].slope, 3.0) and math.isclose(got["a"].intercept, 2.0)
    assert math.isclose(got["a"].corr, 1.0)
    assert got["b"].slope is None and got["b"].corr is None and got["b"].n == 10


def test_joint_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 5.0), (10.0, 5.0), (5.0, 2.5)], "x double, y double")
    got = {(r.x_bin, r.y_bin): r["count"] for r in P.joint_histogram(df, "x", "y", 20).collect()}
    assert got == {(0, 0): 1, (19, 19): 2, (10, 10): 1}
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "x double, y double")
    assert [tuple(r) for r in P.joint_histogram(flat, "x", "y", 20).collect()] == [(0, 0, 2)]


def test_feature_distribution_shared_edges(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0)], "filename string, v double")
    got = {(r.filename, r.bin): (r.lo, r.hi, r["count"]) for r in P.feature_distribution(df, ["v"]).collect()}
    assert got == {("a", 0): (0.0, 1.0, 1), ("a", 9): (9.0, 10.0, 1), ("b", 5): (5.0, 6.0, 1)}


def test_buckets_of_a_single_value(spark):
    df = spark.createDataFrame([(5,), (5,)], "cycle bigint")
    rows = P.assign_buckets(df, "cycle", P.quantile_edges(df, "cycle"), include_lowest=True).collect()
    assert [(r.bucket, r.lo, r.hi) for r in rows] == [(0, 5.0, 5.0)] * 2
