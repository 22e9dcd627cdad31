"""Profiling jobs: summaries, buckets, trajectories, histograms and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.operators import drift as D
from turbolife.operators import profile as P
from turbolife.operators import readings as RD
from turbolife.operators.regimes import normalise_by_regime
from turbolife.operators.smoothing import ewma
from turbolife.plans.curation import curated, readings
from turbolife.plans.testset import label_censored
from turbolife.schema import FEATURES, LABEL, SENSORS, SETTINGS

NUMERIC_COLUMNS = ["unit_number", LABEL, "cycle"] + SETTINGS + SENSORS


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe(curated(spark, tables_dir), NUMERIC_COLUMNS)


def describe_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe(curated(spark, tables_dir), NUMERIC_COLUMNS, approx=True)


def describe_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe(curated(spark, tables_dir), ["cycle", LABEL], by=["filename"])


def describe_columns_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary of every column for training and validation engines apart."""
    return P.describe(RD.split_by_unit(curated(spark, tables_dir)), NUMERIC_COLUMNS, by=["split"])


def validation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = RD.split_by_unit(curated(spark, tables_dir))
    return split.where(F.col("split") == "validation").drop("split")


def validation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile edges of cycle over the validation readings (one row)."""
    return P.quantile_edges(validation_rows(spark, tables_dir), "cycle", 10)


def quantile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    val = validation_rows(spark, tables_dir)
    edges = P.quantile_edges(val, "cycle", 10)
    return P.assign_buckets(val, "cycle", edges, include_lowest=True) \
        .select("filename", "unit_number", "cycle", "bucket", "lo", "hi")


def apply_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = validation_edges(spark, tables_dir)
    return P.assign_buckets(label_censored(spark, tables_dir), "cycle", edges, include_lowest=False) \
        .select("filename", "unit_number", "cycle", "bucket", "lo", "hi")


def lifetime_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = curated(spark, tables_dir).where(F.col("cycle") == 1)
    return P.describe_values(first.select((F.col(LABEL) + 1).alias("life")), "life")


def sensor_trajectories(spark: SparkSession, tables_dir: str, filename: str = "train_FD001.txt",
                        units: list[int] | None = None) -> DataFrame:
    """Cycle-by-engine series of all 21 sensors for chosen engines of one file.

    Every cycle from 1 to the largest cycle of the listed engines appears for
    each listed unit; a unit without a reading at a cycle gets null.  The cycles are cut
    into ranges over many tasks, so their number does not matter.
    """
    units = sorted(set(units if units is not None else [1, 2, 3]))
    cur = curated(spark, tables_dir)
    chosen = cur.where((F.col("filename") == filename) & F.col("unit_number").isin(units))
    last = chosen.agg(F.max("cycle")).first()[0] or 0
    grid = spark.range(1, last + 1).select(
        F.explode(F.array(*map(F.lit, units)).cast("array<bigint>")).alias("unit_number"), F.col("id").alias("cycle"))
    filled = grid.join(chosen.select("unit_number", "cycle", *SENSORS), ["unit_number", "cycle"], "left")
    long = P.to_long(filled, SENSORS, ["unit_number", "cycle"], "sensor", "value")
    return long.select("sensor", "cycle", "unit_number", "value")


def setting_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.linear_fit(curated(spark, tables_dir), SETTINGS, LABEL)


def joint_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.joint_histogram(curated(spark, tables_dir), "op_3", LABEL, 20, "op3_bin", "rul_bin")


def feature_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.feature_distribution(curated(spark, tables_dir), FEATURES, "filename", 10)


def fleet_drift_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ks_exact(curated(spark, tables_dir), FEATURES, "filename")


def fleet_drift_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ks_approx(curated(spark, tables_dir), FEATURES, "filename")


def ewma_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma(readings(spark, tables_dir))


def regime_normalised_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's sensors relative to the usual level of its operating regime."""
    return normalise_by_regime(RD.split_by_unit(curated(spark, tables_dir)))
