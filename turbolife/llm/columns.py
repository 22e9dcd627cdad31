"""Column helpers shared by the text operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other letters keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few rows as a literal of the plan, without Python workers."""
    names = [field.split()[0] for field in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_colons(schema)}>>")))


def _colons(schema: str) -> str:
    return ",".join(":".join(field.split()) for field in schema.split(","))
