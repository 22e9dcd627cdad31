"""Data-quality and drift checks of captured endpoint traffic against a baseline.

The baseline profile holds, per model input: counts, moments, range, decile
edges, whether values are integral, and the baseline's own CDF at its decile
edges.  Captured requests are compared with it per feature (and optionally
per group, e.g. per hour) in one aggregation; the profile is a table of one
row per feature and is broadcast on that bound.

Drift of a feature is the largest gap, over the baseline's decile edges e, of
|share of baseline values <= e - share of captured values <= e|: a
Kolmogorov-Smirnov distance measured on the baseline's edges, so its state
is features x edges counts whatever the traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbolife.functions.numeric import DECIMAL_PATTERN
from turbolife.operators.profile import EDGE_DECIMALS, to_long
from turbolife.operators.ranks import summarise

DECILES = [i / 10 for i in range(1, 10)]
DRIFT_THRESHOLD = 0.25


def strict_double(c: Column) -> Column:
    """Trimmed text as a double; null unless it is an ASCII decimal number."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_predictions(captures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per capture: prediction, number of input fields and the inputs as doubles."""
    fields = F.split(F.col("input_data"), ",", -1)
    return captures.select(
        *(keep or ["capture_id"]), strict_double(F.col("output_data")).alias("prediction"),
        F.size(fields).cast("int").alias("n_inputs"),
        F.transform(fields, strict_double).alias("inputs"))


def first_capture_per_request(captures: DataFrame) -> DataFrame:
    """One row per event_id: the capture with the smallest capture_id."""
    cols = [c for c in captures.columns if c not in ("event_id", "capture_id")]
    first = captures.groupBy("event_id").agg(
        F.min(F.struct("capture_id", *cols)).alias("_c"))
    return first.select("event_id", "_c.*")


def sample_requests(captures: DataFrame, pct: float = 100.0) -> DataFrame:
    """Requests whose fixed hash of event_id falls in the lowest ``pct`` percent.

    The same requests are kept on every run and under any partitioning.
    """
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(10_000))
    return captures.where(bucket < F.lit(int(round(pct * 100))))


def with_features(parsed: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Long rows (keep..., feature, value) from rows with exactly 25 inputs."""
    names = F.array(*[F.lit(f) for f in features])
    full = parsed.where(F.col("n_inputs") == len(features))
    return full.select(*keep, F.posexplode("inputs").alias("_pos", "value")) \
        .select(*keep, F.element_at(names, F.col("_pos") + 1).alias("feature"), "value")


def baseline_profile(baseline: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: present, missing, mean, std, min, max, edges, kind,
    completeness, non_negative and ``edge_cdf`` (baseline share <= each edge)."""
    long = to_long(baseline, features, [], "feature", "value")
    stats = summarise(long, ["feature"], "value", DECILES).withColumnRenamed("count", "present")
    stats = stats.withColumn("edges", F.transform("quantiles", lambda e: F.round(e, EDGE_DECIMALS))).drop("quantiles")
    stats = stats.select(
        "*", F.when(F.col("fractional") == 0, "integral").otherwise("fractional").alias("kind"),
        (F.col("present") / (F.col("present") + F.col("missing"))).alias("completeness"),
        (F.col("min") >= 0).alias("non_negative"))
    cdf = long.where(F.col("value").isNotNull()).join(F.broadcast(stats.select("feature", "edges")), "feature") \
        .groupBy("feature").agg(*[F.count_if(F.col("value") <= F.element_at("edges", k + 1)).alias(f"_le{k}")
                                  for k in range(len(DECILES))], F.count("*").alias("_n"))
    edge_cdf = F.array(*[F.col(f"_le{k}") / F.col("_n") for k in range(len(DECILES))])
    return stats.join(cdf.select("feature", edge_cdf.alias("edge_cdf")), "feature", "left").drop("fractional")


def feature_comparison(captured_long: DataFrame, profile: DataFrame, by: list[str]) -> DataFrame:
    """Per (by..., feature): rows, non-null, fractional and negative counts, drift distance."""
    prof = F.broadcast(profile.select("feature", "edges", "edge_cdf", "kind", "completeness",
                                      "non_negative"))
    joined = captured_long.join(prof, "feature")
    v = F.col("value")
    agg = joined.groupBy(*by, "feature").agg(
        F.count("*").alias("rows"), F.count(v).alias("n"),
        F.count_if(v != F.floor(v)).alias("fractional"), F.count_if(v < 0).alias("negative"),
        *[F.count_if(v <= F.element_at("edges", k + 1)).alias(f"_le{k}") for k in range(len(DECILES))],
        F.first("edge_cdf").alias("edge_cdf"), F.first("kind").alias("kind"),
        F.first("completeness").alias("base_completeness"), F.first("non_negative").alias("non_negative"))
    gaps = [F.abs(F.element_at("edge_cdf", k + 1) - F.col(f"_le{k}") / F.col("n")) for k in range(len(DECILES))]
    return agg.select(*by, "feature", "rows", "n", "fractional", "negative", "kind", "base_completeness",
                      "non_negative", F.when(F.col("n") > 0, F.greatest(*gaps)).alias("distance"))


def violations(parsed: DataFrame, profile: DataFrame, features: list[str], by: list[str] | None = None,
               drift_threshold: float = DRIFT_THRESHOLD, min_drift_rows: int = 0) -> DataFrame:
    """Every violated check per (by...): feature, check, observed, threshold.

    Checks: 'column_count' (feature '*') for rows without exactly 25 inputs;
    'data_type' for fractional values of an integral feature; 'completeness'
    when the non-null share is below the baseline's; 'negative' for values
    below 0 of a non-negative feature; 'drift' when the distance exceeds the
    threshold (only for groups with at least ``min_drift_rows`` full rows).
    """
    by = by or []
    count_rows = parsed.groupBy(*by).agg(F.count_if(F.col("n_inputs") != len(features)).alias("bad"))
    column_count = count_rows.where(F.col("bad") > 0).select(
        *by, F.lit("*").alias("feature"), F.lit("column_count").alias("check"),
        F.col("bad").cast("double").alias("observed"), F.lit(0.0).alias("threshold"))
    cmp = feature_comparison(with_features(parsed, features, by), profile, by)
    share = F.col("n") / F.col("rows")
    def check(name: str, hit: Column, observed: Column, threshold: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), hit.alias("hit"),
                        observed.cast("double").alias("observed"), threshold.cast("double").alias("threshold"))

    candidates = F.array(
        check("data_type", (F.col("kind") == "integral") & (F.col("fractional") > 0),
              F.col("fractional"), F.lit(0.0)),
        check("completeness", share < F.col("base_completeness"), share, F.col("base_completeness")),
        check("negative", F.col("non_negative") & (F.col("negative") > 0), F.col("negative"), F.lit(0.0)),
        check("drift", (F.col("rows") >= min_drift_rows) & (F.col("distance") > drift_threshold),
              F.col("distance"), F.lit(float(drift_threshold))))
    checks = cmp.select(*by, "feature", F.inline(candidates).alias("check", "hit", "observed", "threshold"))
    per_feature = checks.where(F.col("hit")).drop("hit")
    return column_count.unionByName(per_feature)


def payload_problems(parsed: DataFrame, n_features: int) -> DataFrame:
    """Per request with a bad payload: the first problem found.

    'field_count' when the input count is wrong, else 'not_numeric' when an
    input is null, else 'negative_cycle' when the first input is below 1,
    else 'no_response' when the prediction is null.
    """
    problem = (F.when(F.col("n_inputs") != n_features, "field_count")
               .when(F.exists("inputs", lambda x: x.isNull()), "not_numeric")
               .when(F.element_at("inputs", 1) < 1, "negative_cycle")
               .when(F.col("prediction").isNull(), "no_response"))
    return parsed.select("event_id", problem.alias("problem")).where(F.col("problem").isNotNull())
