"""Jobs over the censored test files and their remaining-life truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.operators import censored as C
from turbolife.operators import profile as P
from turbolife.operators import readings as RD
from turbolife.operators import views as V
from turbolife.plans.curation import curated, mapped
from turbolife.session import fresh_folder, read_table
from turbolife.sources import records as R


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_test_lines(read_table(spark, tables_dir, "test_lines"))


def parse_test_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings of the valid lines; the others go to a new folder.

    ``quarantine_path`` must not exist yet.  It receives ``rejects`` (file name, line
    number, line, reason) and ``counts``, the number of rejects per file.
    """
    folder = quarantine_path or fresh_folder(spark, "quarantine")
    test_line_rejects(spark, tables_dir).write.parquet(f"{folder}/rejects")
    R.rejects_per_file(spark.read.parquet(f"{folder}/rejects")).write.parquet(f"{folder}/counts")
    return valid_lines(spark, tables_dir)


def test_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined test lines with file name, line number and reason."""
    return R.test_line_rejects(read_table(spark, tables_dir, "test_lines"))


def read_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_truth(read_table(spark, tables_dir, "rul_lines"))


def test_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.test_readings(valid_lines(spark, tables_dir))


def true_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.true_lifetime(test_readings(spark, tables_dir), read_truth(spark, tables_dir))


def label_censored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.label_censored(test_readings(spark, tables_dir), read_truth(spark, tables_dir))


def boundary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.boundary_rows(label_censored(spark, tables_dir), "RUL")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.union_sources(curated(spark, tables_dir), label_censored(spark, tables_dir))


def factorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "test_lines")
    return V.factorize(lines, "file_name", ["line_no", "file_name"])


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (V.shape_of("curated", curated(spark, tables_dir))
            .unionByName(V.shape_of("test", label_censored(spark, tables_dir)))
            .unionByName(V.shape_of("truth", read_truth(spark, tables_dir))))


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tag_source_file(read_table(spark, tables_dir, "test_lines"))


def inference_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.inference_payload(valid_lines(spark, tables_dir))


def observed_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    lengths = C.observed_lengths(test_readings(spark, tables_dir))
    return P.describe_values(lengths, "last_cycle")


def median_observed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row, ``cutoff``: the median observed length of the test engines."""
    return observed_length_distribution(spark, tables_dir).select(F.col("q50").alias("cutoff"))


def survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each fleet still running after every cycle, from failed and censored engines together."""
    return C.survival_curve(RD.unit_lifetime(mapped(spark, tables_dir).where("unit_number is not null and cycle is not null")),
                            C.observed_lengths(test_readings(spark, tables_dir)))
