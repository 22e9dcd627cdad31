"""Exact ranks and quantiles of columns too large for one task.

The values of a group are counted in one pass over the input.  The counts are written, cut
into ranges at approximate quantiles, and cumulated within each range; a small table of range
totals carries the sums from range to range.  The cuts only balance the work: results are
exact wherever they lie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turbolife.session import fresh_folder

# Distinct values for which a further range, cumulated by its own task, is worth having.
RANGE_VALUES = 1_000_000


def _range_of(value: Column, blocks: Column, steps: int) -> Column:
    """Number of cuts below ``value``: first its block of cuts, then its place in that block."""
    block = F.greatest(F.coalesce(F.size(F.filter(blocks, lambda b: b[0] < value)), F.lit(0)) - 1, F.lit(0))
    place = F.size(F.filter(F.get(blocks, block), lambda cut: cut < value))
    return block * steps + F.coalesce(place, F.lit(0))


def cumulate(counts: DataFrame, group: str, value: str, amounts: list[str], range_values: int = RANGE_VALUES) -> DataFrame:
    """Adds running and whole sums of ``amounts`` to a table with one row per (group, value).

    ``upto_x`` is the sum of amount x over the group's values up to the row's own,
    ``all_x`` that over the whole group.  The number of ranges grows with the table.
    """
    folder = fresh_folder(counts.sparkSession, "counts")
    counts.write.parquet(folder)
    counts = counts.sparkSession.read.parquet(folder)
    steps = math.isqrt(counts.count() // range_values) + 1
    cuts = counts.groupBy(group).agg(
        F.percentile_approx(value, F.array(*[F.lit(i / steps ** 2) for i in range(steps ** 2)]), 20 * steps ** 2).alias("_cuts"),
        *[F.sum(a).alias(f"all_{a}") for a in amounts])
    blocks = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda i: F.slice("_cuts", i * steps + 1, steps))
    placed = counts.join(cuts.withColumn("_blocks", blocks).drop("_cuts"), group).withColumn(
        "_range", _range_of(F.col(value), F.col("_blocks"), steps)).drop("_blocks")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "_range").agg(*[F.sum(a).alias(a) for a in amounts]).select(
        group, "_range", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_before_{a}") for a in amounts])
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(before, [group, "_range"]).select(
        *counts.columns, *[f"all_{a}" for a in amounts],
        *[(F.col(f"_before_{a}") + F.sum(a).over(within)).alias(f"upto_{a}") for a in amounts])


def _at(p: float) -> Column:
    """The value at position (n - 1) p of a group's sorted values, interpolated linearly."""
    position = (F.col("all__n") - 1) * F.lit(float(p))
    low = F.min(F.when(F.col("upto__n") > F.floor(position), F.col("_value")))
    high = F.min(F.when(F.col("upto__n") > F.ceil(position), F.col("_value")))
    part = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise((1 - part) * low + part * high)


def summarise(df: DataFrame, by: list[str], value: str, probs: list[float],
              range_values: int = RANGE_VALUES) -> DataFrame:
    """Per group: count and missing (null) values, mean, sample std, min, max, fractional values and quantiles.

    All of it follows from the counted values, so the input is read once.  Without values the
    statistics and ``quantiles`` are null.  Without ``by`` the result has one row.
    """
    # Structs compare equal where both hold a null, so groups named null keep their values.
    group = F.struct(F.lit(0).alias("_"), *by).alias("_group")
    counts = (df.select(group, F.col(value).cast("double").alias("_value")).groupBy("_group", "_value")
              .agg(F.count("_value").alias("_n"), F.count_if(F.col("_value").isNull()).alias("_missing"))
              .withColumn("_sum", F.col("_value") * F.col("_n")))
    n, v = F.col("_n"), F.col("_value")
    spread = F.sum(n * F.pow(v - F.col("all__sum") / F.col("all__n"), F.lit(2)))
    found = cumulate(counts, "_group", "_value", ["_n", "_sum"], range_values).withColumn(
        "all__n", F.when(F.col("all__n") > 0, F.col("all__n"))).groupBy(*["_group"] * bool(by)).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("count"), F.coalesce(F.sum("_missing"), F.lit(0)).alias("missing"),
        F.max(F.col("all__sum") / F.col("all__n")).alias("mean"),
        F.when(F.sum(n) > 1, F.sqrt(spread / (F.sum(n) - 1))).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.coalesce(F.sum(F.when(v != F.floor(v), n)), F.lit(0)).alias("fractional"),
        F.when(F.sum(n) > 0, F.array(*[_at(p) for p in probs])).alias("quantiles"))
    return found.select(*[F.col("_group")[c].alias(c) for c in by],
                        "count", "missing", "mean", "std", "min", "max", "fractional", "quantiles")
