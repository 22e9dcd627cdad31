"""Censored test series: resolved readings, true lifetimes and RUL labels.

Test series stop before failure; a truth file gives each engine's remaining
cycles after its last reading.  Labels are ``max_cycles - cycle`` with
``max_cycles = last observed cycle + remaining cycles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turbolife.schema import ENGINE_KEY, FEATURES, LINE_VALUES
from turbolife.session import join_small

_VALUES = [c for c in LINE_VALUES if c not in ("unit_number", "cycle")]


def test_readings(parsed: DataFrame) -> DataFrame:
    """One row per (file, unit, cycle) from parsed test lines: the smallest line_no.

    Output: filename, unit_number, cycle, line_no and the reading's values.
    ``min_by`` keeps fixed-width buffers, so this stays a hash aggregation.
    """
    keyed = parsed.withColumnRenamed("file_name", "filename")
    return keyed.groupBy("filename", "unit_number", "cycle").agg(
        F.min("line_no").alias("line_no"),
        *[F.min_by(c, "line_no").alias(c) for c in _VALUES])


def observed_lengths(readings: DataFrame) -> DataFrame:
    """Largest observed cycle per test engine, whether or not truth exists."""
    return readings.groupBy(*ENGINE_KEY).agg(F.max("cycle").alias("last_cycle"))


def true_lifetime(readings: DataFrame, truth: DataFrame) -> DataFrame:
    """Per engine present in both: last_cycle, remaining_cycles, max_cycles."""
    last = observed_lengths(readings)
    return (join_small(last, truth, ENGINE_KEY)
            .select(*ENGINE_KEY, "last_cycle", "remaining_cycles",
                    (F.col("last_cycle") + F.col("remaining_cycles")).alias("max_cycles")))


def label_censored(readings: DataFrame, truth: DataFrame) -> DataFrame:
    """Every test reading of an engine with truth, labelled ``RUL``.

    Engines without truth are dropped (inner join).  Output: filename,
    unit_number, the 25 inputs (cycle first) and RUL.
    """
    life = true_lifetime(readings, truth).select(*ENGINE_KEY, "max_cycles")
    labelled = join_small(readings, life, ENGINE_KEY)
    return labelled.select(*ENGINE_KEY, *FEATURES,
                           (F.col("max_cycles") - F.col("cycle")).alias("RUL"))


def survival_curve(failed: DataFrame, running: DataFrame) -> DataFrame:
    """Share of engines still running after each cycle at which one fails (Kaplan-Meier estimate).

    Both tables have filename and last_cycle: ``failed`` engines failed then, ``running`` ones were
    last seen then.  Output, per fleet and failure cycle: at_risk (engines that got there), failures,
    survival.
    """
    fleet = F.regexp_replace("filename", "^(train|test)_", "").alias("fleet")
    ends = (failed.select(fleet, F.col("last_cycle").alias("cycle"), F.lit(1).alias("failed"))
            .unionByName(running.select(fleet, F.col("last_cycle").alias("cycle"), F.lit(0).alias("failed")))
            .groupBy("fleet", "cycle").agg(F.count("*").alias("ended"), F.sum("failed").alias("failures")))
    # One row for each fleet and cycle at which an engine ends, however many engines there are.
    onwards = Window.partitionBy("fleet").orderBy(F.desc("cycle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("fleet").orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ends.withColumn("at_risk", F.sum("ended").over(onwards)).where("failures > 0")
            .withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far))
            .select("fleet", "cycle", "at_risk", "failures", "survival"))
