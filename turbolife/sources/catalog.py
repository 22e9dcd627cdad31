"""Registering folders of Parquet as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_folder(spark: SparkSession, path: str, database: str, table: str,
                    partition_cols: list[str]) -> DataFrame:
    """Register (or refresh) a partitioned Parquet folder as ``database.table``.

    A new table takes its schema from the files.  An existing one gains the
    columns that new files added (``ALTER TABLE ADD COLUMNS``); removed
    columns are kept, as files written earlier still hold them.  Partitions
    written since the last call are picked up with ``RECOVER PARTITIONS``.
    """
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    files = spark.read.option("mergeSchema", "true").parquet(path)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        parts = ", ".join(_quote(c) for c in partition_cols)
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in files.schema.fields
                         if f.name not in partition_cols)
        cols += ", " + ", ".join(f"{_quote(c)} string" for c in partition_cols)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet OPTIONS (mergeSchema 'true') "
                  f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    else:
        known = {f.name for f in spark.table(name).schema.fields}
        added = [f for f in files.schema.fields if f.name not in known]
        if added:
            cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)
