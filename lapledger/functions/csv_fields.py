"""Column expressions for parsing CSV records.

Spark's CSV reader maps fields by position, with one schema for all files. Staged files vary in column
order and may have extra columns, so records are split here and fields are then selected by header name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

from lapledger.functions.numbers import any_number
from lapledger.functions.times import calendar_day

_FIELD_AFTER_COMMA = r',((?:"[^"]*+"?|[^,"]++)*+)'


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Commas inside quotes are not treated as delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted string to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, DateType):
        return calendar_day(text)
    if isinstance(data_type, DoubleType):
        return any_number(text)
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)
