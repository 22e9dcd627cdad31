"""Session-level helpers: shared work folders and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a per-engine (or similarly small) table may have to be
# broadcast.  Above it the join falls back to a shuffle join, where adaptive
# execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that materialise intermediate tables or models write below it, so the
    data outlives any single executor.  Raises when no folder is configured.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no checkpoint folder configured: set spark.checkpoint.dir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once and read back: for rows that many jobs read, such as a model's input."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a table that is usually small (one row per engine).

    The small side is counted first (a cheap aggregate-sized job); it is
    broadcast only when that count is within ``max_rows``.  Otherwise a shuffle
    join is planned and adaptive execution handles skewed keys.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def data_mark(df: DataFrame) -> str:
    """A short name for the rows of a table, whatever their order: changed data get another one."""
    rows, mark = df.select(F.xxhash64(*df.columns).alias("h")).agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{rows}-{int(mark or 0) & 0xFFFFFFFFFFFF:012x}"
