"""Incremental curation: label only what new stream records change.

Engines are dealt into buckets by a hash, and both stores are partitioned by bucket.
Each micro-batch:

1. appends its valid typed readings to an append-only readings store
   (``readings/batch=<id>/bucket=<b>``; a replayed batch overwrites its own folder);
2. picks the buckets it touched that have doubled since they were last labelled;
3. reads the history of these buckets, and no others, from that store (never from the
   curated table being rewritten) and labels it: the earliest copy of each reading,
   RUL = the engine's largest cycle - cycle;
4. overwrites exactly those buckets of the curated table (dynamic partition overwrite);
5. notes how many readings each bucket holds and how many of them are labelled (``progress``).

A long stream thus writes each reading a few times, however many micro-batches it comes in.
Buckets with readings that are not labelled yet are labelled when a run has taken all that
waits, and by whoever reads the table before that.

The result equals one batch run over all records, however the stream is cut.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from turbolife.functions.time import arrival_partitions
from turbolife.schema import CURATED_COLUMNS, CURATED_SCHEMA, ENGINE_KEY, LABEL
from turbolife.session import join_small
from turbolife.sources.records import parse_delivery_records
from turbolife.streaming.common import DELIVERY_SCHEMA, read_stream, run, write_batch
from turbolife.streaming.dedupe import OUTPUT_DDL, earliest_copies

# A store keeps the number it began with.  Choose it so that a bucket of the whole history holds about 1 GB.
BUCKETS = 64
# A bucket is labelled anew when it holds this many times the readings it had the last time.
GROWTH = 2
PROGRESS_DDL = "bucket int, held bigint, labelled bigint"


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Adds the engine's bucket; a hot bucket is split over several writers."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*ENGINE_KEY), F.lit(buckets)).cast("int")).hint("rebalance", "bucket")


def label_from_history(history: DataFrame) -> DataFrame:
    """Curated rows (earliest copies, labelled, arrival folders) from typed readings."""
    kept = earliest_copies(history)
    last = history.groupBy(*ENGINE_KEY).agg(F.max("cycle").alias("_last"))
    labelled = join_small(kept, last, ENGINE_KEY).withColumn(LABEL, F.col("_last") - F.col("cycle"))
    return labelled.select("*", *arrival_partitions(F.col("arrival_ts"))).select(*CURATED_COLUMNS)


def history_of(spark: SparkSession, root: str, buckets: list[int]) -> DataFrame:
    """All readings received so far for some buckets."""
    store = spark.read.schema(OUTPUT_DDL + ", batch string, bucket int").parquet(f"{root}/readings")
    return store.where(F.col("bucket").isin(buckets)).drop("batch", "bucket")


def last_progress(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, dict[int, tuple[int, int]]]:
    """The last micro-batch (``before`` one) that was finished, and per bucket its readings held and labelled by then."""
    try:
        files = spark.read.schema(PROGRESS_DDL).parquet(f"{root}/progress").inputFiles()
    except AnalysisException:
        return -1, {}
    batches = [int(f.rsplit("batch=", 1)[1].split("/")[0]) for f in files]
    done = max((b for b in batches if before is None or b < before), default=-1)
    if done < 0:
        return done, {}
    # One row per bucket.
    return done, {r.bucket: (r.held, r.labelled) for r in
                  spark.read.schema(PROGRESS_DDL).parquet(f"{root}/progress/batch={done:012d}").collect()}


def label_buckets(spark: SparkSession, root: str, batch_id: int, progress: dict[int, tuple[int, int]], due: list[int],
                  buckets: int) -> None:
    """Replaces the ``due`` buckets of the curated table, labelled from their full history, and notes the progress."""
    # Before the first reading this makes an empty table.
    if due or not progress:
        (with_bucket(label_from_history(history_of(spark, root, due)), buckets).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{root}/curated"))
    rows = [(b, held, held if b in due else labelled) for b, (held, labelled) in progress.items()]
    write_batch(spark.createDataFrame(rows, PROGRESS_DDL).coalesce(1), f"{root}/progress", batch_id)


def curate_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    spark = batch.sparkSession
    write_batch(with_bucket(batch, buckets), f"{root}/readings", batch_id, partition_cols=["bucket"])
    own = spark.read.schema(OUTPUT_DDL + ", bucket int").parquet(f"{root}/readings/batch={batch_id:012d}")
    _, progress = last_progress(spark, root, batch_id)
    for bucket, count in own.groupBy("bucket").count().collect():
        held, labelled = progress.get(bucket, (0, 0))
        progress[bucket] = held + count, labelled
    due = [b for b, (held, labelled) in progress.items() if held > labelled and held >= GROWTH * labelled]
    label_buckets(spark, root, batch_id, progress, due, buckets)


def waiting(progress: dict[int, tuple[int, int]]) -> list[int]:
    """Buckets with readings that the curated table does not hold yet."""
    return [b for b, (held, labelled) in progress.items() if held > labelled]


def curate_stream(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                  available_now: bool = True, max_files: int | None = None, buckets: int = BUCKETS) -> None:
    valid = parse_delivery_records(read_stream(spark, source_dir, DELIVERY_SCHEMA, max_files))
    run(valid.writeStream.foreachBatch(lambda df, bid: curate_batch(df, bid, root, buckets))
        .option("checkpointLocation", checkpoint_dir), available_now)
    last, progress = last_progress(spark, root)
    if due := waiting(progress):
        label_buckets(spark, root, last, progress, due, buckets)


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated readings of all micro-batches so far."""
    due = waiting(last_progress(spark, root)[1])
    table = spark.read.schema(StructType([*CURATED_SCHEMA, StructField("bucket", IntegerType())])).parquet(f"{root}/curated")
    if not due:
        return table.select(*CURATED_COLUMNS)
    return table.where(~F.col("bucket").isin(due)).select(*CURATED_COLUMNS).unionByName(label_from_history(history_of(spark, root, due)))
