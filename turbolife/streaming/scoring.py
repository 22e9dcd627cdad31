"""Scoring readings as they arrive, with a model loaded from storage.

Stateless: each valid record is scored on its 25 per-reading inputs and
written through Spark's file sink, whose commit log makes a restart score
nothing twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from turbolife.sources.records import parse_delivery_records
from turbolife.streaming.common import DELIVERY_SCHEMA, read_stream, run

SCORE_SCHEMA = "record_id bigint, filename string, unit_number bigint, cycle bigint, prediction double"


def score_rows(model: PipelineModel, readings: DataFrame) -> DataFrame:
    from turbolife.plans.modeling import score
    return score(model, readings).select("record_id", "filename", "unit_number", "cycle", "prediction")


def score_stream(spark: SparkSession, source_dir: str, model_path: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files: int | None = None) -> None:
    model = PipelineModel.load(model_path)
    valid = parse_delivery_records(read_stream(spark, source_dir, DELIVERY_SCHEMA, max_files))
    run(score_rows(model, valid).writeStream.format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir), available_now)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(out_dir)
