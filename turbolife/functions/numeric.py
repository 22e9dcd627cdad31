"""Column expressions for strict number parsing and numeric transforms.

Raw telemetry arrives as text.  A token counts as a number only when it is
plain ASCII: an optional '-', digits, an optional fraction and an optional
exponent.  'NaN', 'n/a', '--', '1.2.3', a Unicode minus or an empty token are
rejected, unlike Spark's permissive string-to-double cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for ASCII integers and ASCII decimal numbers.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
# Trailing white space: spaces, tabs, carriage returns, line breaks.
TRAILING_SPACE = r"\s+$"


def strip_trailing(c: Column) -> Column:
    return F.regexp_replace(c, TRAILING_SPACE, "")


def is_integer_token(c: Column) -> Column:
    """True when the token is an ASCII integer that fits in 64 bits."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_decimal_token(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull()


def parse_integer(c: Column) -> Column:
    """Token as bigint, null unless it is a strict ASCII integer."""
    return F.when(is_integer_token(c), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """Token as double, null unless it is a strict ASCII decimal number."""
    return F.when(is_decimal_token(c), c.try_cast("double"))


def log_target(c: Column) -> Column:
    """ln(1 + y): the log transform of a non-negative label, 0 at 0."""
    return F.log1p(c.cast("double"))


def inverse_log_target(c: Column) -> Column:
    """exp(z) - 1: maps a log-scale prediction back to cycles."""
    return F.expm1(c)


def ceil_cycles(c: Column) -> Column:
    """Rounds a prediction up to whole cycles, without clamping at zero."""
    return F.ceil(c).cast("bigint")


def shortest_text(c: Column) -> Column:
    """Decimal text of a number without exponent or a redundant '.0'.

    Doubles start from the JVM's round-trip text (``1.0E-4``, ``100.0``).
    Text in exponent form goes through an exact decimal of that text and loses
    its trailing zeros (``0.0001``); other text loses only a trailing '.0'
    (``100``).  Longs print as digits.
    """
    s = c.cast("string")
    as_decimal = F.regexp_replace(c.cast("string").try_cast("decimal(38,18)").cast("string"),
                                  r"\.?0+$", "")
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.contains("E"), F.coalesce(as_decimal, s)).otherwise(plain)
