"""Lenient numeric conversions: unparseable values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from lapledger.functions.columns import ColumnOrName, as_column
from lapledger.functions.text import matches

_DECIMAL_TYPE = "decimal(27,9)"


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of one to nine ASCII digits as an integer."""
    return when(matches(text, "[0-9]{1,9}"), as_column(text)).cast("int")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string with no exponent or padding, such as ``-3`` or ``12.5``, as a double."""
    return when(matches(text, r"-?[0-9]+(\.[0-9]+)?"), as_column(text)).cast("double")


def any_number(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, exponent and surrounding spaces. A plain cast would also accept ``25d``."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return when(matches(text, pattern), as_column(text)).cast("double")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(as_column(value).cast("double")) < math.inf, as_column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return when(as_column(value) > 0, as_column(value))


def to_decimal_amount(value: ColumnOrName) -> Column:
    """Cast a double to a decimal, returning 0 for null, NaN, infinity and overflow (see ``overflow_amount``).

    Decimal sums do not depend on row order, so ties are deterministic across runs.
    """
    return coalesce(as_column(value).try_cast(_DECIMAL_TYPE), lit(0))


def overflow_amount(value: ColumnOrName) -> Column:
    """Return the value if it is a finite double that overflows ``to_decimal_amount``, otherwise 0."""
    return coalesce(
        when(as_column(value).try_cast(_DECIMAL_TYPE).isNull(), finite(value)), lit(0.0)
    )
