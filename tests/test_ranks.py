"""Exact quantiles over many ranges against numpy, on made-up values."""

import numpy as np
import pytest

from turbolife.operators.ranks import summarise

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("range_values", [100, 1_000_000])
def test_statistics_match_numpy(spark, range_values):
    rng = np.random.default_rng(5)
    groups = {"even": rng.normal(0, 50, 3000), "ties": rng.integers(0, 4, 900).astype(float),
              "one": np.array([7.5]), None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, x double")
    got = {r.name: r for r in summarise(df, ["name"], "x", PROBS, range_values).collect()}
    assert set(got) == {*groups, "empty"}
    assert got["empty"].quantiles is None and got["empty"].mean is None and got["empty"].missing == 1
    assert (got["ties"]["count"], got["ties"].missing, got["ties"].fractional) == (900, 1, 0)
    assert got["one"].std is None
    for name, values in groups.items():
        assert np.allclose(got[name].quantiles, np.quantile(values, PROBS), rtol=0, atol=1e-9)
        assert np.isclose(got[name].mean, values.mean()) and (got[name].min, got[name].max) == (values.min(), values.max())
        assert len(values) == 1 or np.isclose(got[name].std, values.std(ddof=1))


def test_without_groups_there_is_one_row(spark):
    df = spark.createDataFrame([(3.0,), (1.0,)], "x double")
    assert [(r["count"], r.quantiles) for r in summarise(df, [], "x", [0.5]).collect()] == [(2, [2.0])]
    assert [(r["count"], r.quantiles) for r in summarise(df.limit(0), [], "x", [0.5]).collect()] == [(0, None)]
