"""Training readings: copy resolution, RUL labels, lifetimes and holdouts.

Landed telemetry repeats records (publisher resends) and spreads one engine
over many arrival-hour folders.  A reading is one ``(filename, unit_number,
cycle)``; an engine is ``(filename, unit_number)``.

Scale notes.  One engine may hold a large share of all rows, so nothing here
partitions by the engine alone: copies are resolved on the full reading key,
and per-engine facts are computed with partial (map-side) aggregation and
joined back, broadcast only after the per-engine table's size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turbolife.functions.time import partition_order
from turbolife.schema import (CURATED_COLUMNS, ENGINE_KEY, LABEL, LINE_VALUES, PARTITION_COLS,
                              READING_KEY)
from turbolife.session import join_small

_VALUES = [c for c in LINE_VALUES if c not in ("unit_number", "cycle")]


def _partition_strings(order: F.Column) -> list[F.Column]:
    """Inverse of :func:`partition_order`: zero-padded year, month, day, hour."""
    return [
        F.lpad((order / 1_000_000).cast("bigint").cast("string"), 4, "0").alias("year"),
        F.lpad(((order / 10_000).cast("bigint") % 100).cast("string"), 2, "0").alias("month"),
        F.lpad(((order / 100).cast("bigint") % 100).cast("string"), 2, "0").alias("day"),
        F.lpad((order % 100).cast("string"), 2, "0").alias("hour"),
    ]


def resolve_copies(mapped: DataFrame) -> DataFrame:
    """One row per reading from mapped telemetry with resent copies.

    Rows with a null unit number or cycle are dropped.  Each value column
    takes the value of the copy in the earliest arrival folder (smallest year,
    month, day, hour); when several copies share that folder, the largest
    non-null value among them.  The folder strings are those of that copy.

    Plan: one shuffle on the full reading key (never skewed), then two hash
    aggregations in the same stage: per (reading, folder) the largest value,
    then per reading the value of the earliest folder (``min_by``).
    """
    order = partition_order(*[F.col(c) for c in PARTITION_COLS])
    rows = (mapped.where(F.col("unit_number").isNotNull() & F.col("cycle").isNotNull())
            .select(*READING_KEY, *_VALUES, order.alias("_order"))
            .repartition(*READING_KEY))
    per_folder = rows.groupBy(*READING_KEY, "_order").agg(*[F.max(c).alias(c) for c in _VALUES])
    resolved = per_folder.groupBy(*READING_KEY).agg(
        *[F.min_by(c, "_order").alias(c) for c in _VALUES], F.min("_order").alias("_order"))
    return resolved.select(*READING_KEY, *_VALUES, *_partition_strings(F.col("_order")))


def unit_lifetime(readings: DataFrame) -> DataFrame:
    """Per engine: last_cycle (largest cycle) and readings (row count)."""
    return readings.groupBy(*ENGINE_KEY).agg(F.max("cycle").alias("last_cycle"),
                                             F.count("*").alias("readings"))


def attach_lifetime(readings: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """Every reading with its engine's last observed cycle as ``last_cycle``.

    ``observed`` may hold the raw copies that ``readings`` were resolved from.  The
    largest cycle is the same there, and costs one partial aggregate over three
    columns instead of resolving the copies again.
    """
    last = (readings if observed is None else observed).groupBy(*ENGINE_KEY).agg(F.max("cycle").alias("last_cycle"))
    return join_small(readings, last, ENGINE_KEY)


def label_rul(readings: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """Adds ``failure_cycle`` = engine's largest cycle - cycle (0 on the last).

    Computed as a partial aggregate per engine joined back to the readings,
    not as a window over the engine: a window would put a whole engine,
    however long, into one task.  ``observed`` is that of :func:`attach_lifetime`.
    """
    with_last = attach_lifetime(readings, observed)
    return with_last.withColumn(LABEL, F.col("last_cycle") - F.col("cycle")).drop("last_cycle")


def curate(mapped: DataFrame) -> DataFrame:
    """The curated table: resolved readings labelled with RUL, curated column order."""
    return label_rul(resolve_copies(mapped), mapped).select(*CURATED_COLUMNS)


def find_lost_readings(readings: DataFrame, span: int = 100_000) -> DataFrame:
    """Ranges of cycles from 1 to an engine's last that have no reading: first_missing, last_missing, missing.

    Each reading is compared with the one before it within a span of cycles; a table
    with one row per span supplies the reading before a span's first.
    """
    rows = readings.where("cycle >= 1").select(*READING_KEY, F.floor(F.col("cycle") / span).alias("_span"))
    earlier = Window.partitionBy(*ENGINE_KEY).orderBy("_span")
    spans = rows.groupBy(*ENGINE_KEY, "_span").agg(F.max("cycle").alias("_last")).select(
        *ENGINE_KEY, "_span", F.lag("_last", 1, 0).over(earlier).alias("_before"))
    within = Window.partitionBy(*ENGINE_KEY, "_span").orderBy("cycle")
    gaps = (rows.withColumn("_previous", F.lag("cycle").over(within)).join(spans, [*ENGINE_KEY, "_span"])
            .withColumn("first_missing", F.coalesce("_previous", "_before") + 1).where("first_missing < cycle"))
    return gaps.select(*ENGINE_KEY, "first_missing", (F.col("cycle") - 1).alias("last_missing"),
                       (F.col("cycle") - F.col("first_missing")).alias("missing"))


def mean_lifetime(lifetimes: DataFrame) -> DataFrame:
    """Mean last cycle per file, plus one row (filename null) over all engines."""
    return (lifetimes.rollup("filename")
            .agg(F.count("*").alias("engines"), F.avg("last_cycle").alias("mean_last_cycle"))
            .select("filename", "engines", "mean_last_cycle"))


def split_by_unit(curated: DataFrame, modulus: int = 3) -> DataFrame:
    """Adds ``split``: 'validation' for unit_number % modulus == 0, else 'train'.

    Whole engines move together, so no series leaks across the holdout.  A
    null unit number falls to 'train'.
    """
    is_val = F.coalesce(F.col("unit_number") % modulus == 0, F.lit(False))
    return curated.withColumn("split", F.when(is_val, "validation").otherwise("train"))


def split_by_time(readings: DataFrame, fraction: float = 0.8, observed: DataFrame | None = None) -> DataFrame:
    """Adds ``split``: 'train' for cycle <= fraction * engine's largest cycle."""
    with_last = attach_lifetime(readings, observed)
    is_train = F.col("cycle") <= F.lit(fraction) * F.col("last_cycle")
    return with_last.withColumn("split", F.when(is_train, "train").otherwise("validation")).drop("last_cycle")


def fleet_split_summary(split: DataFrame) -> DataFrame:
    """Engines, readings and mean RUL per (filename, split)."""
    return (split.groupBy("filename", "split")
            .agg(F.count_distinct("unit_number").alias("engines"),
                 F.count("*").alias("rows"),
                 F.avg(LABEL).alias("mean_rul")))
