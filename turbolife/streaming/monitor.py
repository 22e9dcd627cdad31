"""Streaming drift check per one-hour window of captured traffic.

A retried request is captured more than once, and the capture with the smallest id counts.
The stream keeps that capture of every request as long as the watermark (3 hours behind the
latest request) lets others arrive; later ones are dropped.  Each micro-batch's new or
replaced captures are written under ``batch=<id>``, so a restart repeats none.  Reading the
result merges them and compares every hour with the baseline in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.operators import monitoring as MO
from turbolife.schema import FEATURES
from turbolife.streaming.common import CAPTURE_SCHEMA, read_stream, run, write_batch

LATENESS = "3 hours"
MIN_ROWS = 30
REQUEST_DDL = "event_id string, inference_ts timestamp, capture_id bigint, input_data string, output_data string"


def first_captures(captures: DataFrame) -> DataFrame:
    """The capture with the smallest id of every request; copies that differ in time are merged on reading."""
    first = captures.withWatermark("inference_ts", LATENESS).groupBy("event_id", "inference_ts").agg(
        F.min(F.struct("capture_id", "input_data", "output_data")).alias("c"))
    return first.select("event_id", "inference_ts", "c.*")


def monitor_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, max_files: int | None = None, whole: bool = False) -> None:
    """Collect the requests of the captured traffic.

    Files written in parallel are finished in any order.  ``whole`` takes all that wait as one
    micro-batch, so that none of them moves the watermark past the others.
    """
    requests = first_captures(read_stream(spark, source_dir, CAPTURE_SCHEMA, max_files, whole))
    run(requests.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, f"{out_dir}/requests", bid))
        .option("checkpointLocation", checkpoint_dir), available_now)


def read_windows(spark: SparkSession, out_dir: str, profile: DataFrame,
                 threshold: float = MO.DRIFT_THRESHOLD) -> DataFrame:
    """Drift distance from the baseline profile and alert per (hour, feature) with enough requests."""
    requests = MO.first_capture_per_request(spark.read.schema(REQUEST_DDL).parquet(f"{out_dir}/requests"))
    parsed = MO.parse_predictions(requests, ["inference_ts"]).withColumn("window_start", F.date_trunc("hour", "inference_ts"))
    found = MO.feature_comparison(MO.with_features(parsed, FEATURES, ["window_start"]), profile, ["window_start"])
    return found.where(F.col("rows") >= MIN_ROWS).select(
        "window_start", "feature", "n", "distance", (F.col("distance") > threshold).alias("alert"))
