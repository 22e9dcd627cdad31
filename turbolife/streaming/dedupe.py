"""Removing publisher resends from the reading stream.

Every micro-batch is reduced to the earliest copy of each of its readings and
written to a folder of its own, which a replayed batch overwrites.  Reading the
result takes the earliest of the copies that the batches kept.  The stream
therefore needs no state, and a copy counts however late it arrives: the result
equals the batch answer whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.schema import LINE_VALUES, READING_KEY, value_type
from turbolife.sources.records import parse_delivery_records
from turbolife.streaming.common import DELIVERY_SCHEMA, read_stream, run, write_batch

READING_COLUMNS = ["record_id", "arrival_ts", "filename"] + LINE_VALUES
OUTPUT_DDL = "record_id bigint, arrival_ts timestamp, filename string, " + ", ".join(
    f"{n} {value_type(n).simpleString()}" for n in LINE_VALUES)


def dedupe_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files: int | None = None) -> None:
    valid = parse_delivery_records(read_stream(spark, source_dir, DELIVERY_SCHEMA, max_files))
    run(valid.writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: write_batch(earliest_copies(df), out_dir, bid))
        .option("checkpointLocation", checkpoint_dir), available_now)


def earliest_copies(rows: DataFrame) -> DataFrame:
    """Per reading key, the copy with the earliest arrival, then smallest record_id."""
    order = F.struct("arrival_ts", "record_id")
    cols = [c for c in READING_COLUMNS if c not in READING_KEY]
    best = rows.groupBy(*READING_KEY).agg(F.min(F.struct(order.alias("_o"), *cols)).alias("_b"))
    return best.select(*READING_KEY, "_b.*").select(*READING_COLUMNS)


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    emitted = spark.read.schema(OUTPUT_DDL + ", batch string").parquet(out_dir).drop("batch")
    return earliest_copies(emitted)
