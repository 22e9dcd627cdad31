"""Monitoring jobs: capture sampling, baseline documents, violations and alerts.

The baseline is the train channel of the published table, read back from its
headed CSV export.  Captured traffic is the endpoint's capture log with
retried captures collapsed to one request each.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turbolife.functions.time import arrival_partitions
from turbolife.operators import monitoring as MO
from turbolife.plans.publishing import export_baseline_csv
from turbolife.schema import FEATURES, PARTITION_COLS
from turbolife.session import checkpoint_root, data_mark, fresh_folder, read_table

STATISTICS_COLUMNS = ["feature", "present", "missing", "mean", "std", "min", "max", "edges"]
ALERT_MIN_ROWS = 30


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_log")


def sampled_requests(spark: SparkSession, tables_dir: str, pct: float = 100.0) -> DataFrame:
    """Captured requests (first capture per event), sampled by a fixed hash."""
    first = MO.first_capture_per_request(captures(spark, tables_dir))
    kept = MO.sample_requests(first, pct)
    return kept.select("event_id", "capture_id", "inference_ts", *arrival_partitions(F.col("inference_ts")),
                       "variant_name", "input_data", "output_data")


def capture_inference(spark: SparkSession, tables_dir: str, pct: float = 100.0,
                      path: str | None = None) -> DataFrame:
    """Write the sampled requests under hourly folders and return what the folder holds.

    A rerun replaces the hours it writes, so no request is repeated.
    """
    path = path or fresh_folder(spark, "captures")
    (sampled_requests(spark, tables_dir, pct).hint("rebalance", *PARTITION_COLS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLS).parquet(path))
    schema = ("event_id string, capture_id bigint, inference_ts timestamp, variant_name string, "
              "input_data string, output_data string, year string, month string, day string, hour string")
    return spark.read.schema(schema).parquet(path).select(
        "event_id", "capture_id", "inference_ts", *PARTITION_COLS, "variant_name", "input_data", "output_data")


def parse_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.parse_predictions(captures(spark, tables_dir))


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.parse_predictions(sampled_requests(spark, tables_dir),
                                ["event_id", "capture_id", "inference_ts"])


def capture_payload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.payload_problems(parsed_requests(spark, tables_dir), len(FEATURES))


def baseline_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of the baseline, made once for the same submissions and read back from then on."""
    path = f"{checkpoint_root(spark)}/baselines/{data_mark(read_table(spark, tables_dir, 'submissions'))}"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # One row per model input, in one file: it is there as a whole or not at all.
        MO.baseline_profile(export_baseline_csv(spark, tables_dir), FEATURES).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_document(df: DataFrame, path: str, key: str = "features") -> None:
    """Save rows as one JSON document ``{"features": [...]}``.

    The rows are one per model input, so gathering them into one document is
    bounded by the number of inputs.
    """
    doc = df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(key))
    doc.coalesce(1).write.mode("overwrite").json(path)


def baseline_statistics(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per-feature baseline statistics, also saved as a JSON document."""
    stats = baseline_profile(spark, tables_dir).select(*STATISTICS_COLUMNS)
    save_document(stats, path or fresh_folder(spark, "statistics"))
    return stats


def suggest_constraints(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per-feature constraints (kind, completeness, sign), also saved as JSON."""
    cons = baseline_profile(spark, tables_dir).select("feature", "kind", "completeness", "non_negative")
    save_document(cons, path or fresh_folder(spark, "constraints"))
    return cons


def flatten_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a saved statistics document back as one row per feature."""
    path = fresh_folder(spark, "statistics")
    baseline_statistics(spark, tables_dir, path)
    schema = ("features array<struct<feature: string, present: bigint, missing: bigint, mean: double, "
              "std: double, min: double, max: double, edges: array<double>>>")
    doc = spark.read.schema(schema).json(path)
    return doc.select(F.inline("features")).select(*STATISTICS_COLUMNS)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.violations(parsed_requests(spark, tables_dir), baseline_profile(spark, tables_dir), FEATURES)


def monitor_alerts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One row per hour of captured traffic: violations, drift alerts, retrain flag.

    The hourly runs are one grouped computation.  The report folder gets every hour's
    captures with its violations; an hour without any has one row without a check.
    """
    parsed = parsed_requests(spark, tables_dir).withColumn(
        "window_start", F.date_trunc("hour", F.col("inference_ts")))
    found = MO.violations(parsed, baseline_profile(spark, tables_dir), FEATURES, ["window_start"],
                          min_drift_rows=ALERT_MIN_ROWS)
    hours = parsed.groupBy("window_start").agg(F.count("*").alias("captures"))
    path = path or fresh_folder(spark, "monitor")
    hours.join(found, "window_start", "left").write.mode("overwrite").parquet(path)
    runs = spark.read.parquet(path).groupBy("window_start", "captures").agg(
        F.count("check").alias("violations"), F.count_if(F.col("check") == "drift").alias("drift_violations"))
    latest = F.max("window_start").over(Window.partitionBy())
    return runs.select("window_start", "captures", "violations", "drift_violations",
                       (F.col("drift_violations") > 0).alias("retrain"),
                       (F.col("window_start") == latest).alias("is_latest"))
