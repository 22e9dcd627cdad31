"""Publishing jobs: the training table, its channels and the monitoring baseline.

The hour '08' publish creates the table; the hour '19' append adds to it.
Both replace only their own partitions, so reruns never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turbolife.plans.curation import curated
from turbolife.session import fresh_folder
from turbolife.sources import published as PB


def publish(spark: SparkSession, tables_dir: str, path: str, *hours: str) -> None:
    """Write the readings of the given hours and bring the registered table up to date."""
    PB.write_published(PB.published_rows(curated(spark, tables_dir), *hours), path, *hours)
    PB.register_published(spark, path, "turbolife_" + path.rstrip("/").rsplit("/", 1)[-1].rsplit("-", 1)[-1], "train_validate")


def publish_training_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish hour '08' readings, register the table, and return the published rows."""
    path = path or fresh_folder(spark, "published")
    publish(spark, tables_dir, path, "08")
    return PB.read_published(spark, path)


def append_training_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The published table after adding hour '19'; hour '08' is written only where there is no table yet."""
    path = path or fresh_folder(spark, "published")
    publish(spark, tables_dir, path, *([] if PB.is_published(spark, path) else ["08"]), "19")
    return PB.read_published(spark, path)


def read_training_channel(spark: SparkSession, tables_dir: str, name: str = "train",
                          path: str | None = None) -> DataFrame:
    if path is None:
        path = fresh_folder(spark, "published")
        append_training_table(spark, tables_dir, path)
    return PB.read_channel(spark, path, name)


def export_baseline_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The train channel written as headed CSV and read back."""
    train = read_training_channel(spark, tables_dir, "train")
    path = path or fresh_folder(spark, "baseline-csv")
    PB.export_csv(train, path)
    return PB.read_exported_csv(spark, path)
