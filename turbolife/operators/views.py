"""Projections, orderings and small views over readings.

Row order is explicit everywhere: Spark has no implicit row position, so each
"first n" or "by position" view names the columns it orders by.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turbolife.functions.numeric import inverse_log_target, log_target, shortest_text
from turbolife.schema import (FEATURES, LABEL, PARTITION_COLS, PUBLISHED_COLUMNS,
                              READING_KEY, SETTINGS)

_SENSOR_NAME = r"^sensor_measurement_[0-9]+$"


def sort_readings(curated: DataFrame) -> DataFrame:
    """Readings in ascending unit_number, cycle, then filename (byte order).

    A global sort: Spark range-partitions on the sort keys, so one long engine
    spreads over many partitions instead of landing in one.
    """
    return (curated.select("filename", "unit_number", "cycle", LABEL)
            .orderBy("unit_number", "cycle", "filename"))


def head_rows(curated: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` readings in (filename, unit_number, cycle) order.

    Planned as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition.
    """
    return curated.select(*READING_KEY, LABEL).orderBy(*READING_KEY).limit(n)


def boundary_rows(labelled: DataFrame, label: str = "RUL") -> DataFrame:
    """The first two and the last reading in (filename, unit_number, cycle) order.

    Positions 'first', 'second' and 'last'; with fewer than three rows a
    reading appears under each position it holds.
    """
    cols = [*READING_KEY, label]
    first_two = (labelled.select(*cols).orderBy(*READING_KEY).limit(2)
                 .withColumn("_r", F.row_number().over(Window.orderBy(*READING_KEY))))
    first_two = first_two.select(F.when(F.col("_r") == 1, "first").otherwise("second").alias("position"), *cols)
    last = (labelled.select(*cols).orderBy(*[F.col(c).desc() for c in READING_KEY]).limit(1)
            .select(F.lit("last").alias("position"), *cols))
    return first_two.unionByName(last)


def sample_rows(curated: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """``min(n, rows)`` distinct readings chosen uniformly and repeatably.

    Readings are ranked by a seeded 64-bit hash of their key and the ``n``
    smallest are kept, so the same seed on the same data gives the same rows
    regardless of partitioning.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in READING_KEY])
    return (curated.select(*READING_KEY, LABEL, *SETTINGS, rank.alias("_rank"))
            .orderBy("_rank", *READING_KEY).limit(n).drop("_rank"))


def unit_trajectory(curated: DataFrame, filename: str, unit_number: int) -> DataFrame:
    """One engine's readings, all columns but the partition strings."""
    cond = (F.col("filename") == F.lit(filename)) & (F.col("unit_number") == F.lit(unit_number))
    return curated.where(cond).drop(*PARTITION_COLS)


def filter_partition(curated: DataFrame, hour: str) -> DataFrame:
    """Readings that arrived in hour ``hour`` (a string such as '08') of any day."""
    return (curated.where(F.col("hour") == F.lit(hour))
            .select(*READING_KEY, LABEL, *PARTITION_COLS))


def select_features(curated: DataFrame) -> DataFrame:
    """Label, then the 25 model inputs in their fixed order; nulls kept."""
    return curated.select(*PUBLISHED_COLUMNS)


def select_sensors(df: DataFrame) -> DataFrame:
    """Identifiers plus the columns named ``sensor_measurement_<digits>``.

    Matched by an anchored name pattern, so derived columns such as
    ``ewma_sensor_measurement_3`` are excluded; ordered by sensor number.
    """
    names = [c for c in df.columns if re.match(_SENSOR_NAME, c)]
    names.sort(key=lambda c: int(c.rsplit("_", 1)[1]))
    return df.select(*READING_KEY, *names)


def feature_cross(curated: DataFrame) -> DataFrame:
    """``op1_x_s11`` = op_1 * sensor_measurement_11 (null when either is)."""
    return curated.select(*READING_KEY,
                          (F.col("op_1") * F.col("sensor_measurement_11")).alias("op1_x_s11"))


def log_target_view(curated: DataFrame) -> DataFrame:
    """``log_rul`` = ln(1 + failure_cycle) and ``back`` = exp(log_rul) - 1."""
    lr = log_target(F.col(LABEL))
    return curated.select(*READING_KEY, lr.alias("log_rul"), inverse_log_target(lr).alias("back"))


def union_sources(curated: DataFrame, labelled_test: DataFrame) -> DataFrame:
    """Training and test readings stacked (UNION ALL) and tagged by set."""
    train = curated.select(F.lit("train").alias("set"), *READING_KEY, F.col(LABEL).alias("rul"))
    test = labelled_test.select(F.lit("test").alias("set"), *READING_KEY, F.col("RUL").alias("rul"))
    return train.unionByName(test)


def factorize(df: DataFrame, col: str, order_cols: list[str]) -> DataFrame:
    """Dense codes 0, 1, ... for values of ``col`` by first appearance.

    The first appearance of a value is its smallest (order_cols, col) tuple.
    The distinct values are ranked in a second, much smaller step; a null
    value gets -1.
    """
    first = df.groupBy(col).agg(F.min(F.struct(*order_cols)).alias("_first"))
    ranked = first.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.col(col).isNull(), "_first", col)) - 1)
    code = F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.col("_pos")).cast("int")
    return ranked.select(col, code.alias("code"))


def shape_of(name: str, df: DataFrame) -> DataFrame:
    """One row: dataset name, row count, column count."""
    return df.agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def inference_payload(test_rows: DataFrame) -> DataFrame:
    """Endpoint payload lines: the 25 inputs joined by ',' in model order."""
    return test_rows.select("file_name", "line_no",
                            F.concat_ws(",", *[shortest_text(F.col(c)) for c in FEATURES]).alias("payload"))

