"""The published training table: label and 25 inputs as gzip CSV by split and hour.

The table has no engine key (the model must not see it).  It is written as
headerless comma-separated gzip text, partitioned by split and arrival time,
and read back with an explicit schema so partition strings such as '08' keep
their leading zero.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from turbolife.operators.readings import split_by_unit
from turbolife.schema import BASELINE_SCHEMA, PARTITION_COLS, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA

PUBLISH_PARTITIONS = ["split"] + PARTITION_COLS


def published_rows(curated: DataFrame, *hours: str) -> DataFrame:
    """Rows of the given arrival hours (every day): label, inputs, split and folders."""
    rows = split_by_unit(curated.where(F.col("hour").isin(*hours)))
    return rows.select(*PUBLISHED_COLUMNS, "split", *PARTITION_COLS)


def write_published(rows: DataFrame, path: str, *hours: str) -> None:
    """Replace the given arrival hours in the table folder by ``rows``, which hold no others.

    Partitions that get rows are overwritten.  Overwriting cannot empty a folder, so a manifest names
    the partitions that count: each write adds a whole new version of it, last of all.
    """
    (rows.hint("rebalance", *PUBLISH_PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .option("header", "false").partitionBy(*PUBLISH_PARTITIONS).csv(path))
    spark = rows.sparkSession
    # One row for each split and hour, whatever the readings.
    kept = [r for r in _partitions(spark, path) if r.hour not in hours]
    valid = [*kept, *rows.select(*PUBLISH_PARTITIONS).distinct().collect()]
    version = max((r.version for r in kept), default=_version(spark, path)) + 1
    spark.createDataFrame([(*[r[c] for c in PUBLISH_PARTITIONS], version) for r in valid] or [(*[None] * 5, version)], _MANIFEST) \
        .coalesce(1).write.mode("append").parquet(f"{path}/_manifest")


_MANIFEST = ", ".join(f"{c} string" for c in PUBLISH_PARTITIONS) + ", version bigint"


def _version(spark: SparkSession, path: str) -> int:
    """Number of the manifest's last version; 0 before the first write."""
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{path}/_manifest").agg(F.max("version")).first()[0] or 0
    except AnalysisException:
        return 0


def _partitions(spark: SparkSession, path: str) -> list[Row]:
    """The partitions that the last version of the manifest names."""
    if not (version := _version(spark, path)):
        return []
    return spark.read.schema(_MANIFEST).parquet(f"{path}/_manifest").where((F.col("version") == version) & F.col("split").isNotNull()).collect()


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever written to the folder."""
    return _version(spark, path) > 0


def read_published(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(PUBLISHED_SCHEMA).option("header", "false").csv(path)
    valid = spark.createDataFrame([tuple(r) for r in _partitions(spark, path)], _MANIFEST).drop("version")
    # As many rows as partitions, which the folder listing holds anyway.
    return rows.join(F.broadcast(valid), PUBLISH_PARTITIONS, "left_semi").select(*rows.columns)


def register_published(spark: SparkSession, path: str, database: str, table: str) -> DataFrame:
    """Register the published folder as a partitioned CSV table."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PUBLISHED_SCHEMA.fields)
    parts = ", ".join(f"`{c}`" for c in PUBLISH_PARTITIONS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING csv "
              f"OPTIONS (header 'false', compression 'gzip') PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")
    valid = {tuple(r[c] for c in PUBLISH_PARTITIONS) for r in _partitions(spark, path)}
    for (name,) in spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").collect():
        values = tuple(part.split("=", 1)[1] for part in name.split("/"))
        if values not in valid:
            spec = ", ".join(f"`{c}` = '{v}'" for c, v in zip(PUBLISH_PARTITIONS, values))
            spark.sql(f"ALTER TABLE `{database}`.`{table}` DROP IF EXISTS PARTITION ({spec})")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def read_channel(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One split of the published table: the label, then the 25 inputs."""
    return read_published(spark, path).where(F.col("split") == F.lit(name)).select(*PUBLISHED_COLUMNS)


def export_csv(rows: DataFrame, path: str) -> None:
    """Write label and inputs as headed CSV.

    Doubles are written in their shortest round-trip text, so they read back
    exactly.
    """
    rows.select(*PUBLISHED_COLUMNS).write.mode("overwrite").option("header", "true").csv(path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BASELINE_SCHEMA).option("header", "true").csv(path)
