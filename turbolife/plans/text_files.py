"""Curation that starts from sensor text files, read at once or as a stream.

Files lie in arrival folders, ``2026/03/09/08/`` or ``year=2026/month=03/day=09/hour=08/``,
and hold one record a line: the source file's name and 26 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from turbolife.operators.readings import curate
from turbolife.plans.curation import read_curated, write_curated
from turbolife.schema import MAPPED_COLUMNS, PARTITION_COLS, struct_of
from turbolife.sources import records as R

_FOLDERS = r"/(?:year=)?(\d+)/(?:month=)?(\d+)/(?:day=)?(\d+)/(?:hour=)?(\d+)/[^/]+$"


def read_lines(reader: DataFrameReader | DataStreamReader, pattern: str) -> DataFrame:
    """Lines of all files below a path pattern: file_path, data and the arrival folder's year to hour.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  Readings of files outside arrival folders
    have no arrival time, so such a file stops the job.
    """
    lines = reader.option("recursiveFileLookup", "true").text(pattern)
    path = F.col("_metadata.file_path")
    known = F.when(path.rlike(_FOLDERS), path).otherwise(
        F.raise_error(F.concat(F.lit("not in an arrival folder such as 2026/03/09/08: "), path)))
    return lines.select(path.alias("file_path"), F.col("value").alias("data"),
                        *[F.regexp_extract(known, _FOLDERS, k).alias(c) for k, c in enumerate(PARTITION_COLS, 1)])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid lines, copies included."""
    return R.parse_delivery_records(lines, PARTITION_COLS).select(*MAPPED_COLUMNS)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """file_path, data and reason of the invalid lines that are not blank."""
    return (R.classify_records(lines).where("_reason <> 'blank'")
            .select("file_path", "data", F.col("_reason").alias("reason")))


def curate_text_files(spark: SparkSession, pattern: str, out: str, quarantine: str) -> DataFrame:
    """Write the curated table from all files that match, and the invalid lines to a quarantine folder.

    A rerun replaces both.
    """
    lines = read_lines(spark.read, pattern)
    invalid_lines(lines).write.mode("overwrite").parquet(quarantine)
    write_curated(curate(parse_lines(lines)), out)
    return read_curated(spark, out)


def curate_text_stream(spark: SparkSession, pattern: str, landed: str, out: str) -> DataFrame:
    """Take in the files that arrived since the last call, then write the curated table anew.

    ``landed`` keeps parsed readings, invalid lines and the stream's progress from call to call.
    """
    lines = read_lines(spark.readStream, pattern)
    for name, rows in (("readings", parse_lines(lines)), ("quarantine", invalid_lines(lines))):
        (rows.writeStream.format("parquet").option("path", f"{landed}/{name}")
         .option("checkpointLocation", f"{landed}/progress-{name}").trigger(availableNow=True).start().awaitTermination())
    readings = spark.read.schema(struct_of(MAPPED_COLUMNS)).parquet(f"{landed}/readings")
    write_curated(curate(readings), out)
    return read_curated(spark, out)
