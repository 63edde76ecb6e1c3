"""Date and lap time expressions. Durations are stored as integers and formatted as strings only when published."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    dayofmonth,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    nullif,
    replace,
    substring_index,
    translate,
    when,
    year,
)

from lapledger.functions.columns import ColumnOrName, as_column
from lapledger.functions.text import matches

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def calendar_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for invalid dates."""
    return when(matches(text, DATE_PATTERN), as_column(text)).try_cast("date")


def without_zone_mark(time_of_day: ColumnOrName) -> Column:
    """Remove the ``Z`` designator from a UTC time such as ``14:00:00Z``."""
    return replace(time_of_day, lit("Z"))


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide an integer by ``divisor``, truncating toward zero with no precision loss for large values."""
    return call_function("div", as_column(value), lit(divisor))


def clock_text(duration_us: ColumnOrName) -> Column:
    """Format a duration as ``mm:ss.ffffff`` (``h:mm:ss.ffffff`` for an hour or more), or ``'0'`` if null or negative."""
    duration = as_column(duration_us)
    hours = when(duration >= HOUR_US, integer_divide(duration, HOUR_US).cast("string"))
    minutes = _zero_pad(integer_divide(duration % HOUR_US, MINUTE_US), 2)
    seconds = _zero_pad(integer_divide(duration % MINUTE_US, SECOND_US), 2)
    formatted = concat_ws(
        ".", concat_ws(":", hours, minutes, seconds), _zero_pad(duration % SECOND_US, 6)
    )
    return when(duration >= 0, formatted).otherwise("0")


def lap_text_ms(text: ColumnOrName) -> Column:
    """Parse an ``m:ss.SSS`` lap time into milliseconds, returning null for malformed or zero times."""
    valid_text = when(
        matches(text, r"[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}"), as_column(text)
    )
    minutes = substring_index(valid_text, ":", 1).cast("long")
    milliseconds = translate(substring_index(valid_text, ":", -1), ".", "").cast("long")
    return nullif(minutes * 60_000 + milliseconds, lit(0))


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` value to the minute, regardless of the session time zone."""
    extractors = (year, month, dayofmonth, hour, minute)
    return make_timestamp_ntz(*(extract(timestamp) for extract in extractors), lit(0))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
