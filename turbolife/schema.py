"""Column names and schemas of the turbofan telemetry data model.

An engine is identified by ``(filename, unit_number)``: unit numbers repeat
across source files.  Every reading carries an integer ``cycle`` that orders
the engine's series.  ``failure_cycle`` holds the remaining useful life (RUL)
of a reading: the number of cycles left before the engine's last reading.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENGINE_KEY = ["filename", "unit_number"]
READING_KEY = ENGINE_KEY + ["cycle"]
PARTITION_COLS = ["year", "month", "day", "hour"]

SETTINGS = ["op_1", "op_2", "op_3"]
SENSORS = [f"sensor_measurement_{i}" for i in range(1, 22)]
# Sensors 17 and 18 are integral counts; every other sensor is a decimal.
INTEGRAL_SENSORS = {"sensor_measurement_17", "sensor_measurement_18"}

# The 25 model inputs, in the fixed order used everywhere a model sees them.
FEATURES = ["cycle"] + SETTINGS + SENSORS
LABEL = "failure_cycle"
EWMA_FEATURES = [f"ewma_{s}" for s in SENSORS]


def value_type(name: str) -> T.DataType:
    """Spark type of a reading column."""
    if name in ("unit_number", "cycle", LABEL, "RUL") or name in INTEGRAL_SENSORS:
        return T.LongType()
    return T.DoubleType()


# Values of one reading in the order they appear in a raw line:
# unit, cycle, three settings, 21 sensors.
LINE_VALUES = ["unit_number", "cycle"] + SETTINGS + SENSORS

# Crawled landing columns col1..col26 map positionally onto LINE_VALUES.
CRAWLED_VALUE_COLS = [f"col{i}" for i in range(1, 27)]
CRAWLED_PARTITIONS = [f"partition_{i}" for i in range(4)]

MAPPED_COLUMNS = ["filename"] + LINE_VALUES + PARTITION_COLS
CURATED_COLUMNS = ["filename", "unit_number", LABEL, "cycle"] + SETTINGS + SENSORS + PARTITION_COLS
PUBLISHED_COLUMNS = [LABEL] + FEATURES


def struct_of(names: list[str]) -> T.StructType:
    fields = []
    for n in names:
        if n in ("filename", "file_name", "split") or n in PARTITION_COLS:
            fields.append(T.StructField(n, T.StringType(), True))
        else:
            fields.append(T.StructField(n, value_type(n), True))
    return T.StructType(fields)


CURATED_SCHEMA = struct_of(CURATED_COLUMNS)
PUBLISHED_SCHEMA = struct_of(PUBLISHED_COLUMNS + ["split"] + PARTITION_COLS)
BASELINE_SCHEMA = struct_of(PUBLISHED_COLUMNS)
