"""Column expressions for cleaning numbers and parsing CSV fields. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, when

INFINITY = float("inf")
WHITESPACE = " \t\n\v\f\r"

# Spark's casts also accept '1d', '0x1p3' and '2024-7', so validate the format before casting.
DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?$"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d$"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < INFINITY, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def parse_price(raw: Column) -> Column:
    """Parse a string as a finite double, or return null if it is invalid."""
    return finite_or_null(when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double")))


def parse_volume(raw: Column) -> Column:
    """Parse a string as a bigint, truncating any fraction, or return null if it is invalid.

    Casting through decimal preserves full 64-bit precision.
    """
    return when(
        raw.rlike(DECIMAL_PATTERN), raw.try_cast("decimal(38,18)").try_cast("bigint")
    )


def parse_date(raw: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, or return null if it is invalid."""
    return when(raw.rlike(ISO_DATE_PATTERN), raw.try_cast("date"))
