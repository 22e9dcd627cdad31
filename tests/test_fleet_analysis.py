"""Survival, maintenance, truncation and regimes against plain Python versions, on small made-up fleets."""

import math
import random
import statistics

from turbolife.operators import censored


def test_survival_curve_matches_plain_product(spark):
    rng = random.Random(2)
    failed = [(f"train_{f}", rng.randrange(1, 12)) for f in ("A", "B") for _ in range(30)] + [("other", 3), ("train_train_A", 2)]
    running = [(f"test_{f}", rng.randrange(1, 15)) for f in ("A", "B", "C") for _ in range(12)]
    got = censored.survival_curve(spark.createDataFrame(failed, "filename string, last_cycle bigint"),
                                  spark.createDataFrame(running, "filename string, last_cycle bigint")).collect()
    want = {}
    for fleet in ("A", "B", "C", "other", "train_A"):
        dead = [c for f, c in failed if f == f"train_{fleet}" or f == fleet == "other"]
        alive, survival = [c for f, c in running if f == f"test_{fleet}"], 1.0
        for c in sorted(set(dead)):
            at_risk = sum(x >= c for x in dead + alive)
            survival *= 1 - dead.count(c) / at_risk
            want[fleet, c] = (at_risk, dead.count(c), survival)
    assert {(r.fleet, r.cycle) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        at_risk, failures, survival = want[r.fleet, r.cycle]
        assert (r.at_risk, r.failures) == (at_risk, failures) and math.isclose(r.survival, survival, abs_tol=1e-12)


def fleet(seed):
    rng = random.Random(seed)
    return [("f", unit, c, last - c, None if rng.random() < 0.1 else last - c + rng.gauss(0, 20))
            for unit in range(12) for last in [rng.randrange(1, 60)] for c in range(1, last + 1)]
