"""Profiles of readings: summary statistics, quantile buckets, histograms.

Summaries run on a long (unpivoted) view of the columns, grouped by column,
so each column's statistics are finished by a different task instead of
all columns meeting in one global aggregate.

Quantiles interpolate linearly at position ``(n - 1) p`` of the sorted
non-null values.  They are exact and spread each column over many tasks;
``describe(approx=True)`` uses a fixed-size sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbolife.operators.ranks import summarise

QUARTILES = [0.25, 0.5, 0.75]
# Sketch accuracy for approximate quartiles: rank error about count / 10000.
APPROX_ACCURACY = 10_000
EDGE_DECIMALS = 9


def to_long(df: DataFrame, columns: list[str], ids: list[str] | None = None,
            name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (ids..., name, value) rows."""
    ids = ids or []
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(ids, columns, name, value)


def summary_aggs(value: str = "value") -> list[Column]:
    v = F.col(value)
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def with_quartiles(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "count", "mean", "std", "min",
                     F.col("quantiles")[0].alias("q25"), F.col("quantiles")[1].alias("q50"),
                     F.col("quantiles")[2].alias("q75"), "max")


def describe(df: DataFrame, columns: list[str], by: list[str] | None = None,
             approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per (by..., column)."""
    by = by or []
    long = to_long(df, columns, by)
    keys = [*by, "column"]
    if approx:
        q = F.percentile_approx("value", F.array(*[F.lit(p) for p in QUARTILES]), APPROX_ACCURACY)
        return with_quartiles(long.groupBy(*keys).agg(*summary_aggs(), q.alias("quantiles")), keys)
    return with_quartiles(summarise(long, keys, "value", QUARTILES), keys)


def describe_values(df: DataFrame, value: str) -> DataFrame:
    """The same eight statistics over one column, as a single row."""
    return with_quartiles(summarise(df, [], value, QUARTILES), [])


def quantile_edges(df: DataFrame, col: str, n_buckets: int = 10) -> DataFrame:
    """One row with ``edges``: the 0, 1/n, ..., 1 quantiles of ``col``.

    Interpolated linearly, rounded to 9 decimals so interpolation noise does
    not move a whole value across an edge, and with equal edges merged.
    """
    probs = [i / n_buckets for i in range(n_buckets + 1)]
    found = summarise(df, [], col, probs)
    return found.select(F.array_distinct(F.transform("quantiles", lambda e: F.round(e, EDGE_DECIMALS))).alias("edges"))


def bucket_of(x: Column, edges: Column, include_lowest: bool, max_edges: int) -> Column:
    """Index b with edges[b] < x <= edges[b + 1].

    With ``include_lowest`` the lowest edge itself falls into bucket 0 (as
    when the edges were computed from the same values); otherwise it and
    anything outside the edges gets null.  ``edges`` holds at most
    ``max_edges`` values; the count of edges below x is a sum of comparisons,
    so ``edges`` may be a scalar subquery.
    """
    below = sum(F.coalesce((F.try_element_at(edges, F.lit(i + 1)) < x).cast("int"), F.lit(0))
                for i in range(max_edges)) - 1
    first, last = F.element_at(edges, 1), F.element_at(edges, -1)
    inside = (x > first) & (x <= last)
    if include_lowest:
        return F.when(x == first, F.lit(0)).when(inside, below).cast("int")
    return F.when(inside, below).cast("int")


def assign_buckets(df: DataFrame, col: str, edges: DataFrame, include_lowest: bool,
                   max_edges: int = 11) -> DataFrame:
    """Adds ``bucket``, ``lo`` and ``hi`` from a one-row edges table.

    The edges reach each row as a scalar subquery: a single small value,
    never a join.
    """
    e = edges.select("edges").scalar()
    x = F.col(col).cast("double")
    b = bucket_of(x, e, include_lowest, max_edges)
    return (df.withColumn("bucket", b)
            .withColumn("lo", F.when(F.col("bucket").isNotNull(), F.try_element_at(e, F.col("bucket") + 1)))
            .withColumn("hi", F.when(F.col("bucket").isNotNull(), F.coalesce(F.try_element_at(e, F.col("bucket") + 2), F.try_element_at(e, F.lit(-1))))))


def linear_fit(df: DataFrame, xs: list[str], y: str) -> DataFrame:
    """Per x column: n, least-squares slope and intercept of y on x, Pearson corr.

    Only rows where both are non-null count; an x with zero variance gives
    null slope, intercept and corr.
    """
    long = to_long(df.select(*xs, F.col(y).cast("double").alias("_y")), xs, ["_y"], "setting", "x")
    long = long.where(F.col("x").isNotNull() & F.col("_y").isNotNull())
    agg = long.groupBy("setting").agg(
        F.count("*").alias("n"), F.var_pop("x").alias("_vx"), F.var_pop("_y").alias("_vy"),
        F.covar_pop("x", "_y").alias("_cxy"), F.avg("x").alias("_mx"), F.avg("_y").alias("_my"))
    flat = F.col("_vx") == 0
    slope = F.when(~flat, F.try_divide(F.col("_cxy"), F.col("_vx")))
    corr = F.when(~flat & (F.col("_vy") != 0),
                  F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return agg.select("setting", "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"), corr.alias("corr"))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """floor(bins * (x - lo) / (hi - lo)), the maximum in the last bin, 0 when flat."""
    raw = F.floor(F.lit(bins) * (x - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 20,
                    x_name: str = "x_bin", y_name: str = "y_bin") -> DataFrame:
    """Counts on a bins x bins equal-width grid spanning each column's range."""
    both = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    rng = both.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y"))
    xlo, xhi, ylo, yhi = [rng.select(c).scalar() for c in rng.columns]
    return (both.select(equal_width_bin(F.col("_x"), xlo, xhi, bins).alias(x_name),
                        equal_width_bin(F.col("_y"), ylo, yhi, bins).alias(y_name))
            .groupBy(x_name, y_name).agg(F.count("*").alias("count")))


def feature_distribution(df: DataFrame, features: list[str], by: str = "filename",
                         bins: int = 10) -> DataFrame:
    """Per (by, feature, bin): count, with edges shared across all groups.

    Edges come from each feature's overall min and max (a 25-row table that
    is broadcast: its size is the number of features, not of rows).
    """
    long = to_long(df, features, [by], "feature", "value").where(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    binned = long.join(F.broadcast(ranges), "feature").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
    counted = binned.groupBy(by, "feature", "bin").agg(
        F.count("*").alias("count"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(by, "feature", "bin",
                          (F.col("_lo") + F.col("bin") * width).alias("lo"),
                          (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"), "count")
