"""Strict parsing of raw telemetry text.

Three raw shapes carry readings:

* ingest-stream records: ``<file base name> <26 values>``;
* lines of the censored test files: ``<26 values>``;
* lines of the remaining-life files: one integer per line.

A line is split on single spaces after trailing white space is removed.  It
is valid only with the exact token count and every token of its type; invalid
input is quarantined with a reason instead of being half-parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbolife.functions.numeric import is_integer_token, strip_trailing
from turbolife.schema import LINE_VALUES, value_type

RECORD_TOKENS = 1 + len(LINE_VALUES)
LINE_TOKENS = len(LINE_VALUES)

_INT = r"-?[0-9]+"
# Integers that may not fit in 64 bits: 19 digits or more after leading zeros.
_LONG_INT = r"(^| )-?0*[1-9][0-9]{18,}( |$)"
_DEC = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
# One anchored pattern for the 26 values of a reading, in line order:
# unit and cycle integers, 3 settings and sensors 1-16 decimals, sensors 17-18
# integers, sensors 19-21 decimals.  A match implies the exact token count.
VALUES_PATTERN = " ".join(_INT if value_type(n).typeName() == "long" else _DEC for n in LINE_VALUES)
LINE_PATTERN = "^" + VALUES_PATTERN + "$"
RECORD_PATTERN = "^[^ ]+ " + VALUES_PATTERN + "$"
_DDL = ", ".join(f"{n} {value_type(n).simpleString()}" for n in LINE_VALUES)


def tokens_of(text: Column) -> Column:
    """Tokens of a line: trailing white space removed, split on single spaces."""
    return F.split(strip_trailing(text), " ", -1)


def _reason(text: Column, tokens: int, valid: Callable[[Column], Column]) -> Column:
    """'blank', 'field_count', 'not_numeric', or null for a valid line."""
    body = strip_trailing(text)
    return (F.when(text.rlike(r"^\s*$"), F.lit("blank"))
            .when(F.size(F.split(body, " ", -1)) != tokens, F.lit("field_count"))
            .when(~valid(body), F.lit("not_numeric")))


def _values(values_text: Column) -> Column:
    """The 26 typed values of a line known to match the pattern, as a struct.

    One CSV parse per line on the JVM; the pattern guarantees every field
    parses, so no value is silently nulled.
    """
    return F.from_csv(values_text, _DDL, {"sep": " ", "mode": "PERMISSIVE"})


def _fits(values_text: Column) -> Column:
    """Whether the integers of a line known to match the pattern fit in 64 bits."""
    values = _values(values_text)
    whole = [values[n].isNotNull() for n in LINE_VALUES if value_type(n).typeName() == "long"]
    return F.when(values_text.rlike(_LONG_INT), reduce(and_, whole)).otherwise(True)


def _valid_record(body: Column) -> Column:
    return F.when(body.rlike(RECORD_PATTERN), _fits(F.regexp_replace(body, "^[^ ]+ ", ""))).otherwise(False)


def _valid_line(body: Column) -> Column:
    return F.when(body.rlike(LINE_PATTERN), _fits(body)).otherwise(False)


def classify_records(records: DataFrame, text_col: str = "data") -> DataFrame:
    """Adds ``_reason`` and ``_valid`` to ingest-stream records.

    ``_reason`` is 'blank' for white space only, else 'field_count' when the
    token count is not 27, else 'not_numeric' when a token is not of its
    type; null for valid records.
    """
    reason = _reason(F.col(text_col), RECORD_TOKENS, _valid_record)
    return records.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def parse_delivery_records(records: DataFrame, keep: Sequence[str] = ("record_id", "arrival_ts")) -> DataFrame:
    """Valid ingest-stream records as typed readings, repeats included.

    Output: the ``keep`` columns, filename (first token, case kept), unit,
    cycle, settings and sensors.  Validity is one anchored pattern match;
    only matching records are parsed.
    """
    body = strip_trailing(F.col("data"))
    valid = records.where(_valid_record(body))
    parsed = valid.select(*keep,
                          F.substring_index(body, " ", 1).alias("filename"),
                          _values(F.regexp_replace(body, "^[^ ]+ ", "")).alias("_v"))
    return parsed.select(*keep, "filename", "_v.*")


def reject_malformed_records(records: DataFrame) -> DataFrame:
    """Ingest-stream records that cannot be parsed: record_id, data, reason."""
    return (classify_records(records).where(~F.col("_valid"))
            .select("record_id", "data", F.col("_reason").alias("reason")))


def classify_test_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_reason`` and ``_valid`` to raw test-file lines."""
    reason = _reason(F.col("line"), LINE_TOKENS, _valid_line)
    return lines.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def parse_test_lines(lines: DataFrame) -> DataFrame:
    """Valid lines of the censored test files as typed readings.

    Output: file_name, line_no, unit, cycle, settings, sensors; repeated lines
    stay repeated.  Invalid lines are available from :func:`test_line_rejects`.
    """
    body = strip_trailing(F.col("line"))
    valid = lines.where(_valid_line(body))
    return valid.select("file_name", "line_no", _values(body).alias("_v")).select("file_name", "line_no", "_v.*")


def test_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid test-file lines with file name, line number and reason."""
    return (classify_test_lines(lines).where(~F.col("_valid"))
            .select("file_name", "line_no", "line", F.col("_reason").alias("reason")))


def rejects_per_file(rejects: DataFrame) -> DataFrame:
    """Rows of :func:`test_line_rejects` per test file."""
    return rejects.groupBy("file_name").agg(F.count("*").alias("rejected"))


def read_truth(rul_lines: DataFrame) -> DataFrame:
    """Remaining-life lines as (filename, unit_number, remaining_cycles).

    Line n of ``RUL_FD00k.txt`` belongs to unit n of ``test_FD00k.txt``; the
    test file name is the part after 'RUL_' prefixed with 'test_'.  Blank and
    non-integer lines give no row.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    base = F.substring_index(F.col("file_name"), "/", -1)
    filename = F.concat(F.lit("test_"), F.regexp_extract(base, r"^RUL_(.*)$", 1))
    return (rul_lines.where(is_integer_token(text) & base.startswith("RUL_"))
            .select(filename.alias("filename"),
                    F.col("line_no").cast("bigint").alias("unit_number"),
                    text.try_cast("bigint").alias("remaining_cycles")))


def tag_source_file(lines: DataFrame) -> DataFrame:
    """Prefix every raw line with its file's base name and one space.

    This is the text the publisher sends: blank lines give data ending in the
    space; repeated lines stay repeated.
    """
    base = F.substring_index(F.col("file_name"), "/", -1)
    return lines.select("file_name", "line_no",
                        F.concat(base, F.lit(" "), F.col("line")).alias("data"))
