"""Choosing among trained models, and keeping the choice under a fixed name.

A stored model is a folder and its kind.  :func:`save_choice` writes which one a name stands for,
and scoring jobs load it by that name with :func:`load_choice`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.functions.numeric import inverse_log_target
from turbolife.operators.readings import split_by_unit
from turbolife.plans import modeling as M
from turbolife.plans import tuning
from turbolife.plans.curation import readings
from turbolife.plans.testset import label_censored, test_readings
from turbolife.schema import EWMA_FEATURES, FEATURES, LABEL, READING_KEY
from turbolife.session import checkpoint_root, fresh_folder, read_table
from turbolife.sources.records import parse_delivery_records
from turbolife.streaming.incremental import label_from_history

CHOSEN = "remaining-life"


def predict(rows: DataFrame, kind: str, path: str) -> DataFrame:
    """Adds ``prediction`` in cycles by a stored model; ``log_forest`` needs the smoothed sensors too."""
    spark = rows.sparkSession
    if kind == "mean":
        return rows.withColumn("prediction", F.lit(spark.read.parquet(path).first()[0]))
    if kind == "tuned":
        return tuning.score_tuned(rows, path)
    scored = M.score(PipelineModel.load(path), rows, FEATURES + EWMA_FEATURES if kind == "log_forest" else FEATURES)
    return scored.withColumn("prediction", inverse_log_target(F.col("prediction"))) if kind == "log_forest" else scored


def save_choice(spark: SparkSession, name: str, kind: str, path: str) -> None:
    """Makes ``name`` stand for a stored model, in place of any other."""
    spark.createDataFrame([(kind, path)], "kind string, path string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{checkpoint_root(spark)}/chosen/{name}")


def load_choice(spark: SparkSession, name: str) -> tuple[str, str]:
    """(kind, folder) of the model that ``name`` stands for."""
    return tuple(spark.read.parquet(f"{checkpoint_root(spark)}/chosen/{name}").first())


def _errors(scored: DataFrame) -> dict[str, tuple[int, float]]:
    square = F.pow(F.col("prediction") - F.col(LABEL), F.lit(2))
    return {r[0]: (r[1], r[2]) for r in scored.groupBy("set").agg(F.count("*"), F.sqrt(F.avg(square))).collect()}


def compare_models(spark: SparkSession, tables_dir: str, name: str = CHOSEN, **search: int) -> DataFrame:
    """Errors of every model on validation and test readings; the best on validation is stored as ``name``.

    Test errors never influence the choice.  Stored models and searches of the same readings are loaded.
    """
    data = M.stored_holdout(spark, tables_dir)
    smoothed = M.with_smoothed(data, readings(spark, tables_dir))
    mean = fresh_folder(spark, "mean")
    M.train_rows(data).agg(F.avg(LABEL).alias("prediction")).write.parquet(mean)
    searched = tuning.search_folder(data, **search)
    tuning.tune(data, searched, **search)
    models = {"boosted": M.boosted(spark, data)[1],
              "forest": M.forest_model(spark, data)[1], "log_forest": M.log_forest_model(spark, smoothed)[1],
              "mean": mean, "tuned": searched}

    test = test_readings(spark, tables_dir)
    labelled = label_censored(spark, tables_dir).withColumnRenamed("RUL", LABEL)
    test = M.with_smoothed(M.complete(labelled, FEATURES), test)
    columns = [*READING_KEY, *FEATURES[1:], *EWMA_FEATURES, LABEL]
    folder = fresh_folder(spark, "compared")
    (smoothed.where("split = 'validation'").select(*columns, F.lit("validation").alias("set"))
     .unionByName(test.select(*columns, F.lit("test").alias("set"))).write.parquet(folder))
    rows = spark.read.parquet(folder)
    errors = {kind: _errors(predict(rows, kind, path)) for kind, path in models.items()}
    best = min(models, key=lambda kind: (errors[kind].get("validation", (0, 0.0))[1], kind))
    save_choice(spark, name, best, models[best])
    errors[best] = _errors(predict(rows, *load_choice(spark, name)))
    none = (0, None)
    return spark.createDataFrame(
        [(kind, *found.get("validation", none), *found.get("test", none), kind == best) for kind, found in errors.items()],
        "model string, n_validation bigint, validation_rmse double, n_test bigint, test_rmse double, chosen boolean")


def retrain_on_new_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current boosted model against one that also learned from newly arrived engines.

    Both are scored on engines that neither has seen.  The new model is saved beside the current one,
    which stays in place: ``promote`` is advice.
    """
    known = M.holdout(spark, tables_dir).withColumn("source", F.lit("submissions"))
    arrived = label_from_history(parse_delivery_records(read_table(spark, tables_dir, "delivery_records")))
    new = M.complete(split_by_unit(arrived), [*FEATURES, LABEL]).withColumn("source", F.lit("delivery_records"))
    folder = fresh_folder(spark, "both-sources")
    known.unionByName(new.select(*known.columns)).write.parquet(folder)
    both = spark.read.parquet(folder)
    current = M.boosted(spark, both.where("source = 'submissions'").drop("source"))[1]
    retrained = M.fit_saved(spark, "boosted-retrained", M.boosted_pipeline(), M.train_rows(both))[1]
    held = both.where("split = 'validation'")
    square = F.pow(F.col("prediction") - F.col(LABEL), F.lit(2))
    sums = {model: {r[0]: (r[1], r[2]) for r in predict(held, "boosted", path).groupBy("source")
                    .agg(F.count("*"), F.sum(square)).collect()}
            for model, path in (("current", current), ("retrained", retrained))}
    total = {model: sum(t for _, t in found.values()) for model, found in sums.items()}
    return spark.createDataFrame(
        [(model, source, n, (t / n) ** 0.5, model == "retrained" and total["retrained"] < total["current"])
         for model, found in sums.items() for source, (n, t) in found.items()],
        "model string, source string, n bigint, rmse double, promote boolean")
