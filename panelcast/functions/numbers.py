"""Helpers for missing values, floating-point error and the European number format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    lit,
    nanvl,
    replace,
    when,
)

ZERO_TOLERANCE = 1e-9

# Number format in forecast files: a decimal comma, nine decimal places, and "nan" for missing values.
ZERO_TEXT = "0,000000000"
MISSING_TEXT = "nan"
_STRICT_NUMBER_PATTERN = r"\A-?[0-9]+,[0-9]{9}\z"
_LENIENT_NUMBER_PATTERN = r"\A *-?[0-9]+(,[0-9]+)? *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates would otherwise count and propagate it."""
    return nanvl(value, lit(None))


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point error, such as the computed sine of 180 degrees, with exact zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def decimal_comma(value: Column) -> Column:
    """Format a number with a decimal comma, nine decimal places and no thousands separator, or ``nan`` if missing."""
    number = value.cast("double") + 0.0  # Adding zero normalizes -0.0 to 0.0.
    text = replace(format_string("%.9f", number), lit("."), lit(","))
    return when(nan_to_null(number).isNull(), MISSING_TEXT).otherwise(text)


def integer_decimal_comma(value: Column) -> Column:
    """Format an integer like ``decimal_comma``, without losing precision beyond a double's 53 bits."""
    return coalesce(concat(value.cast("string"), lit(ZERO_TEXT[1:])), lit(MISSING_TEXT))


def is_decimal_comma(text: Column) -> Column:
    """Check whether the text is a number in the exact format produced by ``decimal_comma``."""
    return text.rlike(_STRICT_NUMBER_PATTERN)


def parse_decimal_comma(text: Column) -> Column:
    """Parse digits with an optional minus and decimal comma. Return null for dots, thousands separators or words."""
    return when(
        text.rlike(_LENIENT_NUMBER_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at position ``place`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), place)
