"""Model jobs: baselines, forests and boosted trees on the engine holdout.

Training rows are the 'train' split of the whole-engine holdout, validation
rows the 'validation' split; rows with a null model input are left out.
Models are ``pyspark.ml`` pipelines, fitted in a distributed way and saved under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.functions.numeric import ceil_cycles, inverse_log_target, log_target
from turbolife.operators import evaluation as EV
from turbolife.operators import readings as RD
from turbolife.operators.boosted_trees import BoostedTrees
from turbolife.operators.forest import Forest
from turbolife.operators.smoothing import ewma
from turbolife.plans.curation import curated, readings
from turbolife.plans.testset import label_censored
from turbolife.schema import ENGINE_KEY, EWMA_FEATURES, FEATURES, LABEL, READING_KEY
from turbolife.session import checkpoint_root, data_mark, fresh_folder, stored

SEED = 42

# The project's fixed boosted-tree parameters: squared error, depth 5,
# learning rate 0.2, minimum split gain 4, minimum child weight 6, row
# subsample 0.7, 100 rounds.
BOOSTED_PARAMS = {"max_depth": 5, "eta": 0.2, "gamma": 4.0, "min_child_weight": 6, "subsample": 0.7, "rounds": 100}
FOREST_TREES = 40
# Forests grow deep trees on all inputs.
FOREST_DEPTH = 12


def complete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every one of the columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def holdout(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Curated readings with ``split``, limited to rows with every input present."""
    split = RD.split_by_unit(curated(spark, tables_dir))
    return complete(split, FEATURES + [LABEL] + (extra or []))


def boosted_pipeline(params: dict | None = None, inputs: list[str] | None = None,
                     label: str = LABEL) -> Pipeline:
    return Pipeline(stages=[BoostedTrees(inputs or FEATURES, label, seed=SEED, **{**BOOSTED_PARAMS, **(params or {})})])


def forest_pipeline(inputs: list[str], label: str = LABEL) -> Pipeline:
    return Pipeline(stages=[Forest(inputs, label, FOREST_TREES, FOREST_DEPTH, SEED)])


def score(model: PipelineModel, df: DataFrame, inputs: list[str] | None = None,
          out: str = "prediction") -> DataFrame:
    """Adds the model's prediction as ``out``; null where an input is null."""
    complete = F.lit(True)
    for c in inputs or FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(df).withColumn("_p", F.when(complete, F.col("prediction")))
    return scored.drop("prediction").withColumnRenamed("_p", out)


def fit_saved(spark: SparkSession, name: str, pipeline: Pipeline, train: DataFrame,
              partitions: int | None = None) -> tuple[PipelineModel, str]:
    """The model of that name for these training rows, and its folder: loaded if it was saved, else fitted and saved.

    With ``partitions`` the fit gets its rows in that many even parts.
    """
    path = f"{checkpoint_root(spark)}/models/{name}-{data_mark(train)}"
    try:
        # Written last, so a model whose writing was cut off is fitted again.
        spark.read.text(f"{path}/done").first()
    except AnalysisException:
        pipeline.fit(train.repartition(partitions) if partitions else train).write().overwrite().save(f"{path}/model")
        spark.range(1).select(F.lit(name)).write.mode("overwrite").text(f"{path}/done")
    return PipelineModel.load(f"{path}/model"), f"{path}/model"


def train_rows(data: DataFrame) -> DataFrame:
    return data.where(F.col("split") == "train")


def stored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`holdout`, its copies resolved once: checksum, fit and scores all read the rows."""
    return stored(holdout(spark, tables_dir), "holdout")


def boosted(spark: SparkSession, data: DataFrame) -> tuple[PipelineModel, str]:
    """The boosted model of a holdout's training rows, and its folder."""
    return fit_saved(spark, "boosted", boosted_pipeline(), train_rows(data))


def boosted_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Storage folder of the fitted boosted model (fitting it if needed)."""
    return boosted(spark, stored_holdout(spark, tables_dir))[1]


def forest_model(spark: SparkSession, data: DataFrame) -> tuple[PipelineModel, str]:
    return fit_saved(spark, "forest", forest_pipeline(FEATURES), train_rows(data))


def _validation_out(df: DataFrame) -> DataFrame:
    return df.select(*READING_KEY, LABEL, "prediction")


def mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation reading predicted with the training mean of RUL."""
    data = holdout(spark, tables_dir)
    mean = data.where(F.col("split") == "train").agg(F.avg(F.col(LABEL).cast("double"))).scalar()
    return data.where(F.col("split") == "validation").withColumn("prediction", mean) \
        .select(*READING_KEY, LABEL, "prediction")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-tree forest on the 25 inputs; validation predictions."""
    data = stored_holdout(spark, tables_dir)
    model, _ = forest_model(spark, data)
    return _validation_out(score(model, data.where(F.col("split") == "validation")))


def forest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation n, RMSE and R2 of the forest, one row."""
    pred = train_forest(spark, tables_dir)
    y, p = F.col(LABEL).cast("double"), F.col("prediction")
    return pred.agg(F.count("*").alias("n"), F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
                    (1 - F.avg(F.pow(y - p, 2)) / F.var_pop(y)).alias("r2"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised impurity importance per input of the fitted forest."""
    trees = forest_model(spark, stored_holdout(spark, tables_dir))[0].stages[-1]
    return spark.createDataFrame(list(zip(FEATURES, trees.getOrDefault("importances"))), "feature string, importance double")


def with_smoothed(data: DataFrame, series: DataFrame) -> DataFrame:
    """Rows with the smoothed sensors of their engines' whole series, written once: a fit reads them many times."""
    return stored(complete(data.join(ewma(series), READING_KEY), EWMA_FEATURES), "smoothed-readings")


def log_forest_model(spark: SparkSession, data: DataFrame) -> tuple[PipelineModel, str]:
    train = train_rows(data).withColumn("_log_label", log_target(F.col(LABEL)))
    # Every partition shuffles sums for every node of every tree, so there is one for each core and no more.
    return fit_saved(spark, "log-forest", forest_pipeline(FEATURES + EWMA_FEATURES, "_log_label"), train,
                     spark.sparkContext.defaultParallelism)


def train_log_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest on 25 inputs + 21 smoothed sensors, trained on ln(1 + RUL).

    Predictions are mapped back with exp(z) - 1 and reported for both splits.
    """
    data = with_smoothed(holdout(spark, tables_dir), readings(spark, tables_dir))
    model, _ = log_forest_model(spark, data)
    inputs = FEATURES + EWMA_FEATURES
    scored = score(model, data, inputs)
    return scored.select("split", *READING_KEY, LABEL,
                         inverse_log_target(F.col("prediction")).alias("prediction"))


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees with the fixed parameters; unrounded validation predictions."""
    data = stored_holdout(spark, tables_dir)
    model, _ = boosted(spark, data)
    return _validation_out(score(model, data.where(F.col("split") == "validation")))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation RMSE after each boosting round, and the best round."""
    data = stored_holdout(spark, tables_dir)
    trees = boosted(spark, data)[0].stages[-1]
    errors = [trees.errors_by_round(data.where(F.col("split") == split), LABEL) for split in ("train", "validation")]
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(zip(*errors))]
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return spark.createDataFrame([(r, a, b, i == best) for i, (r, a, b) in enumerate(rows)],
                                 "round int, train_rmse double, validation_rmse double, is_best boolean")


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted model and of its reloaded copy, side by side."""
    data = stored_holdout(spark, tables_dir)
    model = boosted_pipeline().fit(data.where(F.col("split") == "train"))
    path = fresh_folder(spark, "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    val = data.where(F.col("split") == "validation").select(*ENGINE_KEY, *FEATURES)
    before = score(model, val, out="before")
    both = score(reloaded, before, out="after")
    return both.select(*READING_KEY, "before", "after")


def score_test(model: PipelineModel, spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = score(model, label_censored(spark, tables_dir))
    return scored.select(*READING_KEY, "RUL", "prediction",
                         ceil_cycles(F.col("prediction")).alias("prediction_ceil"))


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled test reading scored, unrounded and rounded up."""
    return score_test(boosted(spark, stored_holdout(spark, tables_dir))[0], spark, tables_dir)


def test_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (set, filename): engines, readings and RMSE of the chosen model."""
    data = stored_holdout(spark, tables_dir)
    model, _ = boosted(spark, data)
    test = score_test(model, spark, tables_dir).select(
        F.lit("test").alias("set"), *READING_KEY, F.col("RUL").alias("label"), "prediction")
    val = score(model, data.where(F.col("split") == "validation")) \
        .select(F.lit("validation").alias("set"), *READING_KEY, F.col(LABEL).alias("label"), "prediction")
    both = test.unionByName(val)
    stats = EV.rmse(both, "label", "prediction", ["set", "filename"])
    engines = both.groupBy("set", "filename").agg(F.count_distinct("unit_number").alias("engines"))
    return engines.join(stats, ["set", "filename"]).select("set", "filename", "engines", "n", "rmse",
                                                           "rmse_ceil")
