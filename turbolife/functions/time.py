"""Time expressions: arrival-time partition strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_partitions(ts: Column) -> list[Column]:
    """Year, month, day and hour of a timestamp in UTC as zero-padded strings.

    E.g. ``'2026', '03', '09', '08'``.  The instant is shifted by the session
    time zone's offset first, so the strings are UTC whatever the session's
    zone is.
    """
    ts = F.to_utc_timestamp(ts, F.current_timezone())
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
        F.date_format(ts, "HH").alias("hour"),
    ]


def partition_order(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """A sortable bigint for zero-padded partition strings: yyyymmddhh."""
    return (year.try_cast("bigint") * 1_000_000 + month.try_cast("bigint") * 10_000
            + day.try_cast("bigint") * 100 + hour.try_cast("bigint"))
