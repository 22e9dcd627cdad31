"""The labelling ETL job and the views of curated training readings.

``submissions`` is the crawled landing table.  ``curate_rul_labels`` maps it,
resolves resent copies, labels each reading with its RUL and writes Parquet
by arrival hour.  The other jobs are views of the same curated readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.operators import readings as RD
from turbolife.operators import views as V
from turbolife.schema import CURATED_COLUMNS, CURATED_SCHEMA, LABEL, PARTITION_COLS, READING_KEY
from turbolife.session import fresh_folder, read_table
from turbolife.sources.telemetry import apply_mapping

# Upper bound on rows per written file, so hot hours split into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_mapping(read_table(spark, tables_dir, "submissions"))


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated readings (not written): resolved copies labelled with RUL."""
    return RD.curate(mapped(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved readings without labels."""
    return RD.resolve_copies(mapped(spark, tables_dir))


def write_curated(df: DataFrame, path: str) -> None:
    """Write curated rows as Parquet by year/month/day/hour, replacing ``path``.

    A rebalance on the partition columns lets adaptive execution split hot
    hours across writers instead of funnelling each hour through one task.
    """
    (df.hint("rebalance", *PARTITION_COLS).write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*PARTITION_COLS).parquet(path))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Curated Parquet with its declared schema: partition strings stay strings."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def curate_rul_labels(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The ETL job: write the curated table and return it as read back."""
    out = out or fresh_folder(spark, "curated")
    write_curated(curated(spark, tables_dir), out)
    return read_curated(spark, out)


def apply_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapped(spark, tables_dir)


def label_rul(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = mapped(spark, tables_dir)
    return RD.label_rul(RD.resolve_copies(raw).select(*READING_KEY), raw).select(*READING_KEY, LABEL)


def unit_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.unit_lifetime(readings(spark, tables_dir))


def attach_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = mapped(spark, tables_dir)
    return RD.attach_lifetime(RD.resolve_copies(raw).select(*READING_KEY), raw).select(*READING_KEY, "last_cycle")


def find_lost_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle ranges per engine that never arrived, for the publisher to send again."""
    return RD.find_lost_readings(readings(spark, tables_dir))


def mean_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.mean_lifetime(RD.unit_lifetime(readings(spark, tables_dir)))


def split_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.split_by_unit(curated(spark, tables_dir)).select(*READING_KEY, LABEL, "split")


def split_by_time(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    raw = mapped(spark, tables_dir)
    return RD.split_by_time(RD.resolve_copies(raw).select(*READING_KEY), fraction, raw).select(*READING_KEY, "split")


def fleet_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.fleet_split_summary(RD.split_by_unit(curated(spark, tables_dir)))


def sort_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.sort_readings(curated(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return V.head_rows(curated(spark, tables_dir), n)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    return V.sample_rows(curated(spark, tables_dir), n, seed)


def unit_trajectory(spark: SparkSession, tables_dir: str, filename: str = "train_FD001.txt",
                    unit_number: int = 1) -> DataFrame:
    return V.unit_trajectory(curated(spark, tables_dir), filename, unit_number)


def filter_partition(spark: SparkSession, tables_dir: str, hour: str = "08") -> DataFrame:
    return V.filter_partition(curated(spark, tables_dir), hour)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.select_features(curated(spark, tables_dir))


def select_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.select_sensors(curated(spark, tables_dir))


def feature_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.feature_cross(curated(spark, tables_dir))


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.log_target_view(curated(spark, tables_dir))


def read_curated_partition(spark: SparkSession, tables_dir: str, year: str = "2026",
                           month: str = "03", day: str = "09", hour: str | None = None,
                           curated_path: str | None = None) -> DataFrame:
    """Rows of the written curated table under one arrival-time prefix.

    The prefix is a partition filter on string columns, so Spark prunes the
    folders it never lists; labels are those of the full table.
    """
    path = curated_path or fresh_folder(spark, "curated")
    if curated_path is None:
        write_curated(curated(spark, tables_dir), path)
    cond = (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    if hour is not None:
        cond = cond & (F.col("hour") == hour)
    return read_curated(spark, path).where(cond)


def register_table(spark: SparkSession, tables_dir: str, database: str | None = None,
                   table: str = "curated") -> DataFrame:
    """Write the curated table, register it in the catalog and return the table."""
    from turbolife.sources.catalog import register_folder
    path = fresh_folder(spark, "curated")
    write_curated(curated(spark, tables_dir), path)
    db = database or "turbolife_" + path.rsplit("-", 1)[-1]
    return register_folder(spark, path, db, table, PARTITION_COLS)
