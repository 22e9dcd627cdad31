"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIVERY_SCHEMA = "record_id bigint, arrival_ts timestamp, data string"
CAPTURE_SCHEMA = ("capture_id bigint, event_id string, inference_ts timestamp, endpoint_name string, "
                  "variant_name string, input_content_type string, input_data string, output_data string")
# Ingest micro-batches: at most every 60 seconds and at most about 5 MB each.
TRIGGER_INTERVAL = "60 seconds"
MAX_BYTES_PER_TRIGGER = 5 * 1024 * 1024


def read_stream(spark: SparkSession, source_dir: str, schema: str, max_files: int | None = None,
                whole: bool = False) -> DataFrame:
    """A Parquet file stream of at most about 5 MB per micro-batch.

    ``max_files`` bounds the files per micro-batch instead (Spark accepts
    only one of the two limits).  With ``whole`` a micro-batch takes every waiting file.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return reader.parquet(source_dir)


def run(writer, available_now: bool = True, interval: str = TRIGGER_INTERVAL) -> None:
    """Start a stream writer; with ``available_now`` process what exists and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=interval).start()
        query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch into ``path/batch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(f"{path}/batch={batch_id:012d}")
