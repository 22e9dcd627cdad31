"""Landing the ingest stream as text lines in hourly arrival folders.

Landing does not judge content: every record is kept, blank and malformed
ones too, with only trailing spaces, tabs, carriage returns and line breaks
removed.  Each micro-batch writes its lines under
``lines/year=/month=/day=/hour=/batch=<id>/`` and a ledger row per record;
a replayed batch overwrites its own folders, so a stop and restart lands
every record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.functions.time import arrival_partitions
from turbolife.schema import PARTITION_COLS
from turbolife.streaming.common import DELIVERY_SCHEMA, read_stream, run

LEDGER_SCHEMA = "record_id bigint, line string, year string, month string, day string, hour string"


def landed_rows(records: DataFrame) -> DataFrame:
    line = F.regexp_replace(F.col("data"), r"[ \t\r\n]+$", "")
    return records.select("record_id", *arrival_partitions(F.col("arrival_ts")), line.alias("line"))


def land_stream(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint_dir: str,
                available_now: bool = True, max_files: int | None = None) -> None:
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = landed_rows(batch).withColumn("batch", F.lit(f"{batch_id:012d}")).persist()
        (rows.select("line", *PARTITION_COLS, "batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLS, "batch")
         .text(f"{landing_dir}/lines"))
        rows.drop("batch").write.mode("overwrite").parquet(f"{landing_dir}/ledger/batch={batch_id:012d}")
        rows.unpersist()

    stream = read_stream(spark, source_dir, DELIVERY_SCHEMA, max_files)
    run(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir), available_now)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per landed record: record_id, partition strings and line."""
    return (spark.read.schema(LEDGER_SCHEMA + ", batch string").parquet(f"{landing_dir}/ledger")
            .select("record_id", *PARTITION_COLS, "line"))


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed text lines with their hour folders, as a crawler reads them."""
    schema = "value string, year string, month string, day string, hour string, batch string"
    return spark.read.schema(schema).text(f"{landing_dir}/lines")
