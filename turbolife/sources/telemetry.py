"""Crawled training telemetry: the headerless landing table and its mapping.

The crawler leaves positional columns ``col0..col26`` plus the arrival-time
folders ``partition_0..3``.  ``apply_mapping`` names and types them once, in a
single projection, so every later job binds by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbolife.schema import (CRAWLED_PARTITIONS, CRAWLED_VALUE_COLS, LINE_VALUES,
                              PARTITION_COLS, value_type)


def apply_mapping(crawled: DataFrame) -> DataFrame:
    """Rename and type crawled columns to the reading schema, keeping every row.

    ``col0`` becomes ``filename``, ``col1..col26`` the unit, cycle, settings
    and sensors, ``partition_0..3`` the arrival year, month, day and hour.
    Columns not listed are dropped; values that do not fit the type become null.
    """
    cols = [F.col("col0").cast("string").alias("filename")]
    for src, dst in zip(CRAWLED_VALUE_COLS, LINE_VALUES):
        cols.append(F.col(src).try_cast(value_type(dst)).alias(dst))
    for src, dst in zip(CRAWLED_PARTITIONS, PARTITION_COLS):
        cols.append(F.col(src).cast("string").alias(dst))
    return crawled.select(*cols)

