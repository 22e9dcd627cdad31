"""Two-sample Kolmogorov-Smirnov distances between groups of readings.

The distance of a feature between groups a and b is the largest gap between
their empirical CDFs, F(x) = share of non-null values <= x.

``ks_exact`` compares the CDFs at every distinct value: values are counted
per (feature, value) and group, and cumulated over ranges of values, so a
feature spreads over many tasks.

``ks_approx`` summarises each (feature, group) with a fixed-size quantile
sketch and compares the sketched CDFs, so its memory does not depend on the
number of distinct values.  Its error is below 0.01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbolife.operators.profile import to_long
from turbolife.operators.ranks import cumulate

# Points of the sketched CDF and the sketch's rank accuracy.
APPROX_POINTS = 400
APPROX_ACCURACY = 10_000


def ks_exact(df: DataFrame, features: list[str], by: str = "filename") -> DataFrame:
    """Per (feature, a, b) with a < b: n_a, n_b and the exact KS distance.

    The groups are the few source files, whose names are listed first; rows without
    a name belong to none.  With fewer than two groups the result is empty.
    """
    groups = sorted(r[0] for r in df.select(by).where(F.col(by).isNotNull()).distinct().collect())
    pairs = [(i, j) for i in range(len(groups)) for j in range(i + 1, len(groups))]
    if not pairs:
        return df.sparkSession.createDataFrame([], "feature string, file_a string, file_b string, "
                                                   "n_a bigint, n_b bigint, distance double")
    long = to_long(df, features, [by], "feature", "value").where(F.col("value").isNotNull())
    amounts = [f"n{i}" for i in range(len(groups))]
    counts = long.groupBy("feature", "value").agg(
        *[F.count_if(F.col(by) == F.lit(g)).alias(n) for g, n in zip(groups, amounts)])
    sums = cumulate(counts, "feature", "value", amounts)
    share = [F.try_divide(F.col(f"upto_{n}"), F.col(f"all_{n}")) for n in amounts]
    rows = sums.groupBy("feature").agg(F.array(*[
        F.struct(F.lit(groups[i]).alias("file_a"), F.lit(groups[j]).alias("file_b"),
                 F.max(f"all_n{i}").alias("n_a"), F.max(f"all_n{j}").alias("n_b"),
                 F.max(F.abs(share[i] - share[j])).alias("distance")) for i, j in pairs]).alias("rows"))
    return rows.select("feature", F.inline("rows")).where((F.col("n_a") > 0) & (F.col("n_b") > 0))


def ks_approx(df: DataFrame, features: list[str], by: str = "filename",
              points: int = APPROX_POINTS) -> DataFrame:
    """As :func:`ks_exact` from per-group quantile sketches; exact counts."""
    long = to_long(df, features, [by], "feature", "value").where(F.col("value").isNotNull())
    probs = F.array(*[F.lit((j + 0.5) / points) for j in range(points)])
    sketches = long.groupBy("feature", by).agg(
        F.count("*").alias("n"), F.percentile_approx("value", probs, APPROX_ACCURACY).alias("q"))
    a = sketches.select("feature", F.col(by).alias("file_a"), F.col("n").alias("n_a"), F.col("q").alias("qa"))
    b = sketches.select("feature", F.col(by).alias("file_b"), F.col("n").alias("n_b"), F.col("q").alias("qb"))
    pairs = a.join(b, "feature").where(F.col("file_a") < F.col("file_b"))

    def cdf(q, x):
        return F.size(F.filter(q, lambda v: v <= x)) / F.lit(points)

    gap = F.array_max(F.transform(F.concat("qa", "qb"),
                                  lambda x: F.abs(cdf(F.col("qa"), x) - cdf(F.col("qb"), x))))
    return pairs.select("feature", "file_a", "file_b", "n_a", "n_b", gap.alias("distance"))
