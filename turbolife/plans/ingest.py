"""Jobs over raw ingest-stream records: parsing, quarantine, arrivals, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.functions.numeric import is_decimal_token, is_integer_token
from turbolife.functions.time import arrival_partitions
from turbolife.schema import CRAWLED_PARTITIONS, PARTITION_COLS
from turbolife.session import fresh_folder, read_table
from turbolife.sources import records as R


def delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_records")


def parse_and_quarantine(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Typed readings of the valid records; what the run rejected goes to a new folder.

    ``quarantine_path`` must not exist yet.  It receives ``rejects`` (record_id,
    data, reason) and ``counts``, one row with the run's valid and rejected records.
    """
    R.reject_malformed_records(records).write.parquet(f"{quarantine_path}/rejects")
    (R.classify_records(records).agg(F.count_if("_valid").alias("valid"), F.count_if(~F.col("_valid")).alias("rejected"))
     .write.parquet(f"{quarantine_path}/counts"))
    return R.parse_delivery_records(records)


def parse_delivery_records(spark: SparkSession, tables_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    return parse_and_quarantine(delivery_records(spark, tables_dir),
                                quarantine_path or fresh_folder(spark, "quarantine"))


def reject_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reject_malformed_records(delivery_records(spark, tables_dir))


def arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid records and first/last arrival per UTC arrival hour."""
    classified = R.classify_records(delivery_records(spark, tables_dir))
    return (classified.select(*arrival_partitions(F.col("arrival_ts")), "arrival_ts", "_valid")
            .groupBy(*PARTITION_COLS)
            .agg(F.count("*").alias("records"), F.count_if(F.col("_valid")).alias("valid"),
                 F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("last_ts")))


def infer_layout(records: DataFrame, text_col: str = "data") -> DataFrame:
    """Column names and types of space-delimited lines, as a crawler infers them.

    Each line (trailing white space removed) is split on single spaces into
    ``col0, col1, ...``.  Per field, the non-empty tokens decide the type:
    'bigint' when all are 64-bit ASCII integers, else 'double' when all are
    ASCII decimals, else 'string' (also when a field has no token).  The
    arrival folders add ``partition_0..3`` as strings at positions 1000+k.
    """
    tokens = R.tokens_of(F.col(text_col))
    fields = records.select(F.posexplode(tokens).alias("position", "token"))
    counted = F.col("token") != ""
    per_field = fields.groupBy("position").agg(
        F.count_if(counted).alias("_n"),
        F.count_if(counted & ~is_integer_token(F.col("token"))).alias("_not_int"),
        F.count_if(counted & ~is_decimal_token(F.col("token"))).alias("_not_dec"))
    kind = (F.when(F.col("_n") == 0, "string").when(F.col("_not_int") == 0, "bigint")
            .when(F.col("_not_dec") == 0, "double").otherwise("string"))
    cols = per_field.select(F.concat(F.lit("col"), F.col("position").cast("string")).alias("column"),
                            F.col("position").cast("int").alias("position"), kind.alias("type"))
    spark = records.sparkSession
    parts = spark.createDataFrame([(name, 1000 + k, "string") for k, name in enumerate(CRAWLED_PARTITIONS)],
                                  "column string, position int, type string")
    return cols.unionByName(parts)


def infer_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infer_layout(delivery_records(spark, tables_dir))
