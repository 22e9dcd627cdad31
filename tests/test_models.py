"""Model laws: beat the mean predictor, stay in the label range, reload exactly.

The smallest tables hold too few training engines for a model to generalise,
so the comparison with the mean predictor runs on the sf0.01 tables.
"""

import math

from pyspark.sql import functions as F
from turbolife.plans import comparison, modeling
from turbolife.schema import EWMA_FEATURES
from turbolife.session import data_mark


def test_round_trip_is_exact(spark, sf0001):
    rt = modeling.model_round_trip(spark, sf0001)
    assert rt.count() > 0
    assert rt.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0


def test_the_log_forest_reads_stored_rows_in_one_partition_per_core(spark, sf0001, monkeypatch):
    """Smoothing the readings again for every pass over them would fill the disks with shuffled rows."""
    seen = []

    def watch(spark, name, pipeline, train, partitions=None):
        seen.append((bool(train.inputFiles()), "Exchange" in train._jdf.queryExecution().executedPlan().toString(), partitions))
        return None, name

    monkeypatch.setattr(modeling, "fit_saved", watch)
    rows = modeling.with_smoothed(modeling.holdout(spark, sf0001), modeling.readings(spark, sf0001))
    assert set(EWMA_FEATURES) < set(rows.columns)
    modeling.log_forest_model(spark, rows)
    assert seen == [(True, False, spark.sparkContext.defaultParallelism)]


def test_retraining_resolves_the_copies_once_and_keeps_the_current_model(spark, sf0001, monkeypatch):
    """The current model is found by the checksum of its rows, so these must be the holdout's, read from storage."""
    seen = {}

    def watch(spark, name, pipeline, train, partitions=None):
        seen[name] = (data_mark(train), "Exchange" in train._jdf.queryExecution().executedPlan().toString())
        return None, name

    monkeypatch.setattr(modeling, "fit_saved", watch)
    monkeypatch.setattr(comparison, "predict", lambda rows, kind, path: rows.withColumn("prediction", F.lit(100.0)))
    found = comparison.retrain_on_new_engines(spark, sf0001).collect()
    assert {(r.model, r.promote) for r in found} == {("current", False), ("retrained", False)}
    assert seen["boosted"] == (data_mark(modeling.train_rows(modeling.holdout(spark, sf0001))), False)
    assert seen["boosted-retrained"][0] != seen["boosted"][0] and not seen["boosted-retrained"][1]
